"""Operators on whole tables against brute force over small rows made by the tests."""

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from schemaward.llm import byte_bpe, curve, packing, simhash, training_shards, url_filter, vector_search
from schemaward.llm.components import connected_components


@pytest.fixture(scope="module")
def vocabulary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.load_vocabulary(spark, path)


def _documents(spark, n=120):
    random.seed(5)
    words = "river stone mill bridge under past old sea runs".split()
    rows = [(i, " ".join(random.choices(words, k=random.randint(0, 90))), "x") for i in range(n)]
    rows += [(7, "river stone", "copy"), (None, "no key", "x"), (900, None, "x"), (901, "word " * 9000, "long")]
    return spark.createDataFrame(rows, "doc_id long, text string, row string")


def test_hilbert_keys_number_every_cell_and_move_one_step():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = np.argsort(curve.hilbert_keys(cells, 3))
    assert sorted(curve.hilbert_keys(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_packing_places_every_token_once(spark, vocabulary):
    documents = _documents(spark)
    pieces = packing.pack_documents(documents, vocabulary, end_id=1, sequence_length=256).collect()
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)
    at = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 256 + p.offset == at and len(p.ids) == 4 * p.length
        at += p.length
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(vocabulary.value))
    whole = sorted((p for p in pieces if p.doc_id == 901), key=lambda p: p.start)
    ids = np.frombuffer(b"".join(bytes(p.ids) for p in whole), "<u4")
    assert coder.decode(ids[:-1].tolist()).decode() == "word " * 9000 and ids[-1] == 1
    assert {p.doc_id for p in pieces} == {r.doc_id for r in documents.collect()}
    assert packing.pack_documents(documents.limit(0), vocabulary, end_id=1).count() == 0


def test_training_order_reads_back_and_resumes(spark, vocabulary, scratch):
    documents = _documents(spark).repartition(3)
    sequences = training_shards.token_sequences(documents, vocabulary, end_id=1, length=64)
    order = {"length": 64, "key": 3, "slots_per_shard": 10, "padding_id": 50_256}
    rows = sorted(training_shards.write_training_order(sequences, scratch, **order).collect())
    read = list(training_shards.read_training_order(scratch))
    assert [r.slot for r in rows] == list(range(len(read)))
    assert [r.n_tokens for r in rows] == list(map(len, read))
    padded = [np.append(x, np.full(64 - len(x), 50_256, x.dtype)) for x in read]
    assert [r.crc32 for r in rows] == [zlib.crc32(x.tobytes()) for x in padded]
    resumed = next(training_shards.read_training_order(scratch, slot=23))
    assert (resumed == read[23]).all()
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(vocabulary.value))
    ids = Counter(i for r in documents.collect() for i in [*coder.encode(r.text or "").tolist(), 1])
    assert Counter(np.concatenate(read).tolist()) == ids


def test_training_order_without_sequences(spark, vocabulary, scratch):
    sequences = training_shards.token_sequences(_documents(spark).limit(0), vocabulary, end_id=1, length=64)
    order = {"length": 64, "key": 3, "slots_per_shard": 10, "padding_id": 50_256}
    assert training_shards.write_training_order(sequences, scratch, **order).count() == 0
    assert list(training_shards.read_training_order(scratch)) == []


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_is_a_bijection_that_depends_on_the_key(size):
    slots = training_shards.permute(np.arange(size), size, key=1)
    assert sorted(slots) == list(range(size))
    assert size < 17 or (slots != training_shards.permute(np.arange(size), size, key=2)).any()


def _components(values, max_bits):
    root = {v: v for v in values}
    for _ in values:
        for a, b in combinations(values, 2):
            if bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits:
                root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("part", [4, 8192])
def test_fingerprint_groups_by_brute_force(spark, monkeypatch, part):
    """A small ``part`` deals large groups out over several tasks."""
    monkeypatch.setattr(simhash, "PART", part)
    random.seed(2)
    values = {0, -1, 1 << 62}
    for _ in range(12):
        near = random.getrandbits(64)
        for _ in range(6):
            near ^= sum(1 << b for b in random.sample(range(64), random.randint(1, 4)))
            values.add(near - (1 << 64) if near >> 63 else near)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = dict(connected_components(simhash.fingerprint_links(table, 3)).collect())
    expected = _components(sorted(values), 3)
    assert {v: found.get(v, v) for v in values} == expected


def test_near_duplicates_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base), (3, base.upper()), (9, base + " end"), (1, "other words here"), (1, "other words here"), (None, base), (8, None), (2, " ")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.near_duplicates(table).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in found) == [
        (-1, 3), (1, 1), (1, 1), (2, 2), (3, 3), (5, 3), (8, 2), (9, 3)
    ]
    assert simhash.keep_one_of_each(table).count() == 3
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_one_document_of_each_group_stays_however_the_table_is_split(spark, scratch):
    rows = [(i, f"text number {i % 300} of a small corpus {'x' * (i % 300)}", i) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, extra long").repartition(4).write.parquet(f"{scratch}/docs")
    kept = simhash.keep_one_of_each(spark.read.parquet(f"{scratch}/docs"))
    expected = {g.component_id for g in simhash.near_duplicates(spark.read.parquet(f"{scratch}/docs")).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    try:
        found = kept.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert len(found) == len(expected) and all(tuple(r) in set(rows) for r in found)


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in connected_components(chain).collect()} == {0}


def test_neighbours_by_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(400, 24)).astype("float32")
    vectors[50:150] = vectors[0]  # ties go by key
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [1.0]), (1004, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, neighbours=5)
    exact = vectors.astype(float)
    expected = []
    for i in range(0, 400, 20):
        scores = (exact * exact[i]).sum(axis=1)
        order = [j for j in np.lexsort((np.arange(400), -scores)) if j != i][:5]
        expected += [(i, rank + 1, j) for rank, j in enumerate(order)]
    assert sorted(r[:3] for r in found.collect()) == expected
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("a.net", "/en", "allow"), ("b.a.net", "/", "block")],
        "host string, path string, verdict string",
    )
    urls = {
        "http://x.NET/": "block", "http://a.net/english?q": "allow", "http://b.a.net/en": "block",
        "http://net": "allow", "http://anet/": "allow", "no url": "allow", None: "allow", "http://c.a.net/#/en": "block",
    }
    pages = spark.createDataFrame([(u, 1) for u in urls] * 2, "url string, rule int")
    found = url_filter.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls)
    assert {r.url: r.judged.verdict for r in found} == urls
