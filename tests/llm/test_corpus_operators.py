"""Each operator against a plain computation of the same result, on rows built here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tokenizers
from conftest_rows import edited, prose
from pyspark.sql import functions as F

from velostat.llm import (byte_bpe, exact_copies, language_id, near_copies, near_vectors, repeated_passages, site_quality,
                          source_mix, token_counts, token_files)
from velostat.llm.blocks import strays_in_blocks
from velostat.llm.workers import small_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLDER = os.environ["TOKENIZER_DIR"]
LABELS = "doc_id long, quality int, toxic int"


def texts_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_exact_copies_keep_one_row_of_each_text(spark, odd_documents):
    rows = exact_copies.mark_exact_copies(odd_documents).collect()
    size = Counter(lowered(t) for _, t in texts_of(odd_documents))
    largest = {}
    for doc_id, text in texts_of(odd_documents):
        largest[lowered(text)] = max(largest.get(lowered(text), -1), -1 if doc_id is None else doc_id)
    want = Counter((d, largest[lowered(t)], size[lowered(t)], hashlib.sha256(lowered(t).encode()).hexdigest())
                   for d, t in texts_of(odd_documents))
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
    assert sum(r.kept for r in rows) == len(size)
    left = exact_copies.drop_exact_copies(odd_documents)
    assert left.columns == odd_documents.columns and left.count() == len(size)


def test_exact_copies_of_a_very_frequent_text(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "Same").otherwise(
        F.concat(F.lit("t"), (F.col("id") / 2).cast("int"))).alias("text"))
    docs.toPandas().pipe(lambda d: duckdb.register("documents", d))
    want = set(duckdb.sql(exact_copies.EXACT_COPIES_SQL).fetchall())
    assert {tuple(r) for r in exact_copies.mark_exact_copies(docs).collect()} == want


def test_near_copies_match_all_pairs(spark, odd_documents):
    bases = [prose(s, 150) for s in range(12)]
    copies = [(1000 + 60 * b + c, edited(text, 99 * b + c, 0.004 * (c % 12))) for b, text in enumerate(bases)
              for c in range(60 if b == 0 else 5)]
    docs = odd_documents.where("doc_id IS NOT NULL").select("doc_id", "text").distinct().union(
        spark.createDataFrame(copies, "doc_id long, text string"))
    sets = {}
    for doc_id, text in texts_of(docs):
        words = WORD.findall(lowered(text))
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    rows = near_copies.group_near_copies(docs, n_words=4).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (d, len(sets[d]), group[d], group[d] == d) for d in sets}


def test_thousands_of_near_copies_are_one_group(spark):
    """Copies with two words changed, one chain of copies that drift apart, and unrelated texts."""
    words = prose(80, 200).split()
    texts = [" ".join(w if i not in (n * 7 % 200, n * 13 % 200) else f"x{n}" for i, w in enumerate(words)) for n in range(4000)]
    chain = prose(81, 200).split()
    for n in range(40):
        chain[n * 5] = f"y{n}"
        texts.append(" ".join(chain))
    texts += [prose(9000 + n, 100) for n in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copies.group_near_copies(docs).collect()}
    assert found == {i: 0 if i < 4000 else 4000 if i < 4040 else i for i in range(len(texts))}


def test_near_copies_unlike_their_first_one_are_not_compared_for_each_key(spark, monkeypatch):
    """Document 0 shares most keys with the others, which are similar to each other but not to it."""
    words = prose(82, 200).split()
    places = [(41, 83, 127, 169), *((n * 7 % 200, n * 13 % 200) for n in range(1, 900))]
    texts = [" ".join(w if i not in changed else f"z{n}" for i, w in enumerate(words)) for n, changed in enumerate(places)]
    compared = []

    def counted(*args):
        rows = strays_in_blocks(*args)
        compared.append(rows.count())
        return rows

    monkeypatch.setattr(near_copies, "strays_in_blocks", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert len({r.component_id for r in near_copies.group_near_copies(docs).collect() if r.doc_id}) == 1
    assert sum(compared) < 3 * len(texts)


def test_strays_meet_each_row_of_their_key_once(spark):
    rows = spark.range(3000).select(F.lit(5).alias("key"), F.lit(3000).alias("size"), F.col("id").alias("doc_id"),
                                    F.when(F.col("id") % 1000 == 0, F.col("id")).otherwise(1).alias("group"),
                                    F.lit(1).alias("largest"), F.lit(3).alias("n_strays"))
    placed = strays_in_blocks(rows, 100).select("doc_id", "part", "block").toPandas()
    assert (placed["part"] == 1).sum() == 3000 and (placed["part"] == 0).sum() == 3 * 30
    met = placed[placed["part"] == 0].merge(placed[placed["part"] == 1], on="block")
    assert len(met) == len(met[["doc_id_x", "doc_id_y"]].drop_duplicates()) == 3 * 3000


def test_near_copies_of_odd_rows(odd_documents):
    rows = near_copies.group_near_copies(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.kept and r.component_id == r.doc_id for r in rows if r.n_shingles == 0 or r.doc_id is None)
    assert near_copies.drop_near_copies(odd_documents).columns == odd_documents.columns


def test_repeated_passages_are_found_and_nothing_else(spark):
    passage = prose(50, 60)
    texts = [prose(100 + i, 200) + " " + passage + " " + prose(200 + i, 100) for i in range(6)]
    texts += [prose(300 + i, 250) for i in range(6)] + [prose(400, 30) + " " + " ".join(passage.split()[:45]), None, "", passage[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} == set(range(6))
    for r in rows:
        assert " ".join(texts[r.doc_id].split()[r.start_word:r.end_word]) == passage
        assert r.n_words == 60 and r.other_doc_id != r.doc_id and r.other_doc_id < 6


def test_passages_that_mostly_lie_before_a_frequent_line(spark):
    line = prose(60, 40)
    texts = [f"{prose(1000 + i, 20)} {prose(3000 + i // 2 if i < 200 else 5000 + i, 15)} {line} {prose(7000 + i, 20)}" for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with small_batches(spark, 50):
        rows = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} == set(range(200))
    assert all(r.other_doc_id == r.doc_id ^ 1 and r.n_words in (55, 56) for r in rows)


def test_passages_around_a_line_that_also_stands_alone(spark):
    texts = []
    for i in range(300):
        line = prose(20_000 + i, 30)
        passage = f"{prose(21_000 + i, 12)} {line} {prose(22_000 + i, 13)}"
        texts += [f"{prose(23_000 + i, 40)} {line} {prose(24_000 + i, 60)} {passage} {prose(25_000 + i, 30)}",
                  f"{prose(26_000 + i, 50)} {passage} {prose(27_000 + i, 30)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeated_passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.other_doc_id) for r in rows} == {(i, i ^ 1) for i in range(600)}


def test_a_passage_that_one_document_repeats_is_found_at_each_place(spark):
    passage = prose(70, 60)
    texts = [" ".join(f"{prose(30_000 + i, 30)} {passage}" for i in range(40)), f"{prose(71, 50)} {passage}", "na " * 3000, "na " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with small_batches(spark, 7):
        rows = repeated_passages.repeated_passages(docs).collect()
    # Spans can be a word too long at either end.
    assert Counter((r.doc_id, round(r.start_word, -1), round(r.n_words, -1)) for r in rows) == Counter(
        [(0, 30 + 90 * i, 60) for i in range(40)] + [(1, 50, 60), (2, 0, 3000), (3, 0, 2000)])


def test_source_mix_meets_its_targets(spark, odd_documents):
    docs = spark.createDataFrame([(i, prose(i, 1 + i * 7 % 90), f"s{i % 5}") for i in range(800)],
                                 "doc_id long, text string, source string")
    rows = source_mix.mix_sources(docs).toPandas()
    rows["source"] = rows["doc_id"] % 5
    found = rows.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    want, weights = dict.fromkeys(range(5), 0.0), dict(enumerate([5, 2, 1, 5, 2]))
    left, open_sources = 1.5 * found["size"].sum(), set(range(5))
    while True:  # fill the sources that reach their limit, share the rest again
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] >= 2 * found["size"][s]}
        want |= {s: 2.0 * found["size"][s] if s in full else level * weights[s] for s in open_sources}
        left, open_sources = left - sum(want[s] for s in full), open_sources - full
        if not full:
            break
    assert found["target"].to_dict() == pytest.approx(want)
    assert ((found["taken"] - found["target"]).abs() <= 1).all()
    assert (rows["taken"] <= 2 * rows["size"]).all() and (rows["taken"] % rows["size"] == 0).all()
    assert source_mix.mix_sources(docs).exceptAll(source_mix.mix_sources(docs.repartition(3))).isEmpty()
    assert source_mix.mix_sources(odd_documents).count() == odd_documents.count()
    assert source_mix.mixed_documents(odd_documents).columns == odd_documents.columns


def test_budget_is_filled_exactly_where_possible():
    assert sum(k * v for k, v in source_mix.fill_budget(23, {5: 2, 4: 3, 9: 1}).items()) == 23
    assert sum(k * v for k, v in source_mix.fill_budget(7, {4: 1, 5: 1}).items()) == 5
    assert source_mix.fill_budget(3, {4: 9}) == {}


def test_the_words_taken_are_the_best_possible_sum():
    draw = random.Random(12)
    for _ in range(300):
        lengths = [draw.choice([1, 3, 7, 20, 50, 90, 400]) * draw.randint(1, 9) for _ in range(draw.randint(1, 12))]
        target = draw.uniform(0, 1.9) * sum(lengths)
        counts = pd.DataFrame(sorted(Counter(lengths).items()), columns=["size", "n"]).assign(
            source="s", source_size=sum(lengths), target=target)
        chosen = source_mix._choose_lengths(counts)
        budget = round(target - int(target // sum(lengths)) * sum(lengths))
        sums = {0}
        for length in lengths:
            sums |= {s + length for s in sums if s + length <= budget}
        assert (chosen["size"] * chosen["extra"]).sum() == max(sums)
        assert (chosen["extra"] <= chosen.merge(counts, on="size")["n"]).all()


def test_filters_keep_tables_with_any_column_names(spark):
    """The names are those that the operators give to columns of their own."""
    names = ["kept_id", "kept_digest", "digest", "repeat", "dropped_id", "picked_id", "copies", "copy", "size", "taken", "_kept_id", "_id",
             "_copies", "_digest", "_repeat", "_copy", "_dropped_id"]
    rows = [(i, prose(i % 12, 40 + i % 12), "en", f"s{i % 3}", *["own"] * len(names)) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    labels = spark.createDataFrame([(0, 1, 0), (1, 0, 0), (2, None, 0)], LABELS)
    for left in (site_quality.good_documents(docs, labels), exact_copies.drop_exact_copies(docs), near_copies.drop_near_copies(docs),
                 source_mix.mixed_documents(docs)):
        assert left.columns == docs.columns and not left.isEmpty()
        assert {tuple(r)[4:] for r in left.collect()} == {("own",) * len(names)}


def test_byte_bpe_equals_the_whole_text_encoding_and_round_trips(odd_documents):
    with open(byte_bpe.ranks_file(), "rb") as file:
        encoder, lengths = byte_bpe.encoding_of(file.read())
    for seed in range(300):
        text = re.sub("o", " \n"[seed % 2] * (seed % 3), prose(seed, 12)) + "é's  \t中 12"
        assert byte_bpe.encode(text, encoder, lengths, leaf_chars=1 + seed % 9) == encoder.encode_ordinary(text)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_documents)).collect()
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in decoded) == Counter(
        (d, tuple(encoder.encode_ordinary(t or "")), (t or "").encode()) for d, t in texts_of(odd_documents))


@pytest.mark.parametrize("chunk_chars", [50, token_counts.CHUNK_CHARS])
def test_token_counts_equal_the_tokenizer(odd_documents, chunk_chars):
    tokenizer = tokenizers.Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    docs = odd_documents.where(F.length(F.coalesce("text", F.lit(""))) < 60_000)
    want = Counter((d, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, t in texts_of(docs))
    rows = token_counts.count_tokens(docs, chunk_chars=chunk_chars).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == want
    assert all(r.over_limit == (r.n_tokens > 2048) for r in rows)


def test_token_files_hold_the_tokenizers_ids_in_order(spark, odd_documents, tmp_path):
    token_files.write_token_files(odd_documents, f"{tmp_path}/ids")
    tokenizer = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    start, want = 0, []
    for doc_id, text in sorted(texts_of(odd_documents), key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    files = token_files.read_token_files(spark, f"{tmp_path}/ids")
    assert sorted(map(tuple, token_files.token_positions(files).collect()), key=lambda r: r[1]) == want
    plan = files.where("doc_id = 5")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(doc_id,5\)", plan)


def test_pieces_are_looked_up_once_a_batch_and_give_the_tokenizers_ids():
    # Made up: random strings of characters that tokenizers treat differently.
    parts = ["a", "Zq", "é", "中文", " ", " ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "'s", "'T", "don't", "’", "12", ".", ",",
             "🎉", "\u0301", "»", "À", "\x00", "<|endoftext|>", "<|end"]
    draw = random.Random(3)
    texts = [None, *("".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)), " same words" * 10_000]
    with open(f"{FOLDER}/byte_bpe_50k.json", "rb") as file:
        encoder = token_files.PieceEncoder(file.read())
    lookups = []

    class Numbers(type(encoder.numbers)):
        def __getitem__(self, piece):
            lookups.append(piece)
            return super().__getitem__(piece)

    encoder.numbers = Numbers(encoder.numbers.default_factory)
    column = pa.array(texts, pa.string())
    found = [ids for start in (0, 2000, 4000) for ids in encoder.encode(column.slice(start, 2000), 2).to_pylist()]
    assert found == [[*one.ids, 2] for one in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert lookups.count(b" same") == 1


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_id.document_languages(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    unseen = found[found["held_out"] & found["lang"].notna()]
    assert len(unseen) > 150 and (unseen["lang"] == unseen["lang_pred"]).mean() > 0.98
    assert found["score"].between(0, 1).all()


def test_languages_of_odd_rows(spark, odd_documents):
    rows = language_id.predict_languages(odd_documents, language_id.fit_languages(odd_documents)).collect()
    assert len(rows) == odd_documents.count()
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {0, 1, 2, 7}
    unlearned = language_id.predict_languages(odd_documents, language_id.fit_languages(odd_documents.limit(0)))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 12, 40):
        codes = language_id.codewords(n)
        distance = (codes[:, None, :] != codes[None, :, :]).sum(axis=2) + 99 * np.eye(n)
        assert distance.min() >= max(1, codes.shape[1] // 4)


def test_quality_of_unseen_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    seen, unseen = labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0")
    judged = site_quality.score_quality(docs, site_quality.fit_quality(docs, seen)).join(
        unseen.withColumnRenamed("quality", "label"), "doc_id").toPandas()
    good = (judged["label"] == 1) & (judged["toxic"] == 0)
    assert judged["kept"][good].mean() > 0.98
    assert judged["kept"][~good].mean() < 0.05


def test_quality_of_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(3, 1, 0), (7, 0, None), (99, None, 1)], LABELS)
    scored = site_quality.score_quality(odd_documents, site_quality.fit_quality(odd_documents, labels)).collect()
    assert len(scored) == odd_documents.count()
    assert all(0 <= r.quality <= 1 for r in scored)
    unlabelled = site_quality.good_documents(odd_documents, labels.limit(0))
    assert unlabelled.count() == odd_documents.count()


def test_sparse_sites_are_shrunk_toward_all_others(spark):
    sites = spark.createDataFrame([("big", 1000, 900.0), ("small", 2, 0.0), *((f"s{i}", 500, 400.0 + i * 9) for i in range(9))],
                                  "host string, n long, good double")
    share = {r["host"]: r["share"] for r in sites.select("host", site_quality._shrunk(sites, F.lit(0.85)).alias("share")).collect()}
    assert share["big"] == pytest.approx(0.9, abs=0.01) and share["small"] > 0.5


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 16))
    x = np.concatenate([c + draw.normal(size=(40, 16)) * 0.12 for c in centres] + [draw.normal(size=(200, 16)), centres[:1], centres[:1]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, x[0].tolist(), None),
             (905, [1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.minimum(group, np.where(linked, group, len(x)).min(axis=1))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.group_near_vectors(vectors).collect()}
    assert all(found[i] == (0, i, True) for i in range(900, 906))
    links = sum(found[i][0] for i in range(len(x)))
    assert 0.9 * linked.sum() <= links <= linked.sum()
    assert np.mean([found[i][1] == group[i] for i in range(len(x))]) > 0.95


def test_near_vectors_of_a_group_with_a_third_of_the_rows(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(6000, 64))
    x[:2000] = x[0] + draw.normal(size=(2000, 64)) * 0.12
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum() - len(x)
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = near_vectors.group_near_vectors(vectors).toPandas()
    assert 0.9 * links <= found["n_links"].sum() <= links
    assert found["component_id"].nunique() == 4001


def test_near_vectors_of_several_lengths(spark):
    draw, rows, want = np.random.default_rng(6), [], {}
    for width, n in ((8, 300), (16, 90), (3, 2), (5, 1)):
        for v in draw.normal(size=(n, width)):
            first = len(rows)
            rows += [(first, v.tolist(), 1), (first + 1, (v * 2.5).tolist(), 1), (first + 2, v.tolist(), 1)]
            want |= dict.fromkeys(range(first, first + 3), first)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = near_vectors.group_near_vectors(vectors, least=0.99999).collect()
    assert {r.vec_id: r.component_id for r in found} == want
    assert all(r.n_links == 2 for r in found)


def test_empty_tables_give_empty_results(spark, odd_documents, tmp_path):
    docs = odd_documents.limit(0)
    token_files.write_token_files(docs, f"{tmp_path}/none")
    labels = spark.createDataFrame([], LABELS)
    for result in (exact_copies.mark_exact_copies(docs), near_copies.group_near_copies(docs), repeated_passages.repeated_passages(docs),
                   source_mix.mix_sources(docs), source_mix.mixed_documents(docs), byte_bpe.token_digests(docs),
                   token_counts.count_tokens(docs), token_files.token_positions(token_files.read_token_files(spark, f"{tmp_path}/none")),
                   language_id.predict_languages(docs, language_id.fit_languages(docs)), site_quality.good_documents(docs, labels),
                   near_vectors.group_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert result.count() == 0
