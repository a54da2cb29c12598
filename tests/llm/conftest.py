import sys
from pathlib import Path

import pytest

sys.path[:0] = [str(Path(__file__).resolve().parents[2]), str(Path(__file__).resolve().parent)]

from conftest_rows import edited, prose


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty and long texts, null and repeated rows, equal texts, and columns that operators use themselves."""
    base = prose(1, 120)
    texts = [None, "", "   \n", base, base.upper(), edited(base, 2, 0.01), prose(3, 9), "!!! 123", prose(4, 40_000), "a" * 50_000,
             "é中🎉 <|endoftext|> don't", prose(5, 300) + " " + base]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", None, "b", "c"][i % 4], 7) for i, t in enumerate(texts)]
    rows += [rows[3], (None, base, None, None, None)]
    return spark.createDataFrame([(*r, "clash", 1, True) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, key string, size int, kept boolean")
