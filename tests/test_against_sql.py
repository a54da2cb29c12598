"""Every table-folder query against its SQL statement at the sf0.01 scale."""

import pytest

from tests.compare import assert_same_rows
from velostat.plans import duration, ingest, registry, retention


STREAM_CASES = [
    ("velostat.streaming.registry", "streaming_registry_update", registry.REGISTRY_FROM_ALL_TRIPS_SQL),
    ("velostat.streaming.duration", "streaming_daily_duration", duration.DAILY_MEAN_DURATION_SQL),
    ("velostat.streaming.ingest", "streaming_trip_lines_ingest", ingest.PARSED_TRIP_LINES_SQL),
    ("velostat.streaming.retention", "streaming_retention_flags", retention.RECOMPUTED_RETENTION_SQL),
]


@pytest.mark.parametrize("module, name, sql", STREAM_CASES, ids=[c[1] for c in STREAM_CASES])
def test_stream_ends_at_its_sql(spark, tables, module, name, sql):
    import importlib

    query = getattr(importlib.import_module(module), name)
    assert_same_rows(query(spark, tables), tables, sql)
