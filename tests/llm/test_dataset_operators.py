"""Exact duplicates, dataset manifests and hard negatives against plain versions."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from schemaward.llm import exact_dedup, manifest, negative_mining


@pytest.fixture
def index(spark, scratch):
    table = exact_dedup.open_index(spark, "text_digests", f"{scratch}/index", buckets=3)
    yield table
    spark.sql(f"drop table {table}")


def _texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, digest string")


def test_one_row_of_equal_texts_stays(spark, index):
    # Made-up texts: case, accents, white space, nulls, and a key that occurs twice.
    texts = ["Same Text", "same text", "SAME TEXT", "same text ", "É", "é", "", None, "x" * 100_000]
    rows = [(i, texts[i % len(texts)], "other column") for i in range(60)] + [(59, texts[59 % 9], ""), (None, "É", "")]
    found = exact_dedup.deduplicate(index, _texts(spark, rows)).collect()

    def normal(text):
        return "".join(c.lower() if c.isascii() else c for c in text or "")

    groups = {}
    for key, text, _ in rows:
        groups.setdefault(hashlib.sha256(normal(text).encode()).digest(), []).append(key)
    assert len(found) == len(rows)
    assert sum(r.kept for r in found) == len(groups)
    for r in found:
        keys = groups[bytes(r.digest)]
        assert r.group_size == len(keys) and r.keep_id == max(k for k in keys if k is not None)
        assert not r.kept or r.doc_id == r.keep_id


def test_later_batches_keep_new_texts_only_and_may_be_repeated(spark, index):
    exact_dedup.deduplicate(index, _texts(spark, [(1, "a", ""), (2, "b", "")])).count()
    later = _texts(spark, [(8, "A", ""), (9, "c", ""), (10, "C", "")])
    for _ in range(2):
        found = exact_dedup.deduplicate(index, later).collect()
        assert sorted((r.doc_id, r.keep_id, r.kept) for r in found) == [(8, 1, False), (9, 10, False), (10, 10, True)]
    assert exact_dedup.deduplicate(index, later.limit(0)).count() == 0
    assert spark.table(index).count() == 3


def _joined(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        pairs = ["".join(below[i : i + 2]) for i in range(0, len(below), 2)]
        levels.append([hashlib.sha256(pair.encode()).hexdigest() for pair in pairs])
    return levels[-1][0]


def test_every_proof_leads_to_the_root(spark):
    random.seed(8)
    keys = random.sample(range(-200_000, 200_000), 9_000) + [2**63 - 1, -(2**63)]
    langs = [None, "", "de", "de", "de", "é", "zz"]  # one group needs several arrays
    rows = [(key, random.choice(langs), f"text {key}", "clash") for key in keys]
    rows += [(5_000_000, "one", None, "clash")]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").repartition(5)
    leaves = leaves.withColumn("leaf", manifest.leaf_column(F.col("doc_id"), F.col("text")))
    proved = manifest.prove_rows(leaves).withColumn(
        "folded", manifest.folded_root_column(F.col("row.leaf"), F.col("sides"), F.col("proof"))
    ).collect()

    groups = {}
    for r in sorted(proved, key=lambda r: r.row.doc_id):
        fields = [None if v is None else str(v) for v in (r.row.doc_id, r.row.text)]
        text = "".join("-" if v is None else f"{len(v.encode())}:{v}" for v in fields)
        assert r.row.leaf == hashlib.sha256(text.encode()).hexdigest() and r.row.root == "clash"
        groups.setdefault(r.row.lang, []).append(r.row.leaf)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: _joined(groups[lang]) for lang in order}
    root = _joined([subroots[lang] for lang in order])
    assert len(proved) == len(rows)
    assert all((r.subroot, r.root, r.folded) == (subroots[r.row.lang], root, root) for r in proved)


def test_repeated_missing_and_no_keys_in_a_manifest(spark):
    rows = [(1, "a", "11"), (1, "a", "11"), (1, "a", "22"), (None, "a", "33"), (2, None, "44")]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    proved = manifest.prove_rows(leaves)
    folded = manifest.folded_root_column(F.col("row.leaf"), F.col("sides"), F.col("proof"))
    found = proved.select("row.leaf", (folded == F.col("root")).alias("fits")).collect()
    assert sorted(map(tuple, found)) == [("11", True), ("11", True), ("22", False), ("33", None), ("44", True)]
    assert manifest.prove_rows(leaves.limit(0)).count() == 0


def _plain_negatives(rows):
    """All scores of every anchor, by whole numbers of any size."""
    found = []
    rows = [
        (key, label, [math.floor(256 * x) for x in vector])
        for key, vector, label in rows
        if None not in (key, vector, label) and len(vector) == 4 and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for at, (anchor, label, vector) in enumerate(rows):
        if anchor % 5:
            continue
        scored = [
            (-sum(map(int.__mul__, vector, other)), key, other_label)
            for i, (key, other_label, other) in enumerate(rows) if i != at
        ]
        scored.sort()
        for score, positive, _ in [s for s in scored if s[2] == label][:3]:
            inside = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:4]
            found += [(anchor, positive, i + 1, key, -score, -low) for i, (low, key, _) in enumerate(inside)]
    return sorted(found)


@pytest.mark.parametrize("longest", [1.0, 1e6])
def test_negatives_equal_those_of_all_scores(spark, monkeypatch, longest):
    monkeypatch.setattr(negative_mining, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(negative_mining, "ANCHOR_BLOCK", 10)
    random.seed(4)
    rows = [(i, [random.gauss(0.3, 0.4) * longest for _ in range(4)], i % 3) for i in range(160)]
    rows += [(200 + i, rows[i][1], 2) for i in range(30)]  # ties
    rows += [(300, [0.0] * 4, 1), (305, None, 1), (310, [1.0, None, 0.0, 1.0], 1), (315, [1.0, math.nan, 0.0, 1.0], 1)]
    rows += [(320, [math.inf] * 4, 1), (325, [1.0] * 4, None), (None, [1.0] * 4, 1), (330, [1.0] * 3, 1), (335, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("row", F.lit("clash"))
    found = negative_mining.hard_negatives(vectors, F.col("vec_id") % 5 == 0, positives=3, negatives=4)
    expected = _plain_negatives(rows)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected
    assert negative_mining.hard_negatives(vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_spanning_tree_is_as_short_as_possible():
    points = np.random.default_rng(3).normal(size=(7, 2))
    tree = negative_mining.spanning_tree(points)
    assert [point for point, parent, _ in tree if point == parent] == [0]
    reached = {0}
    for point, parent, edge in tree[1:]:
        others = [i for i in range(7) if i not in reached]
        shortest = min(np.linalg.norm(points[a] - points[b]) for a in reached for b in others)
        assert parent in reached and math.isclose(edge, shortest)
        reached.add(point)
