"""Drift located by digest trees against plain counts of rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from schemaward.jobs import warehouse
from schemaward.operators import digest_tree
from schemaward.sources.endpoints import Endpoint


def _drift(source, target, width=10):
    """Rows of both sides, and those in surplus, by range."""
    found = {}
    one, other = Counter(source), Counter(target)
    for side, rows in enumerate((one, other, one - other, other - one)):
        for (key, _), n in rows.items():
            place = None if key is None else key // width * width
            found.setdefault(place, [0, 0, 0, 0])[side] += n
    return {place: tuple(counts) for place, counts in found.items() if counts[2] or counts[3]}


def _located(spark, folder):
    drift = digest_tree.locate_drift(spark, Endpoint(f"{folder}/source"), Endpoint(f"{folder}/copy"), "t", f"{folder}/digests", "key")
    return {r.range_start: tuple(r)[2:] for r in drift.collect()}


def test_located_drift_by_brute_force_over_later_changes(spark, scratch, monkeypatch):
    random.seed(6)
    keys = [None, *range(-500, 3000, 7), 10**12]
    source = [(key, random.choice(["a", "b", None])) for key in keys for _ in range(3)]
    target = [row for row in source if row[0] is None or row[0] % 100 != 4] + [(None, "b"), (-495, "new"), (77, "a")]

    def write(side, rows, mode="overwrite"):
        spark.createDataFrame(rows, "key long, text string").repartition(3).write.mode(mode).parquet(f"{scratch}/{side}/t")

    write("source", source)
    write("copy", target)
    assert _drift(source, target) == _located(spark, scratch)

    summed = []
    plain = digest_tree.range_sums

    def watched(rows, *others):
        summed.append(rows.count())
        return plain(rows, *others)

    monkeypatch.setattr(digest_tree, "range_sums", watched)
    assert _drift(source, target) == _located(spark, scratch) and summed == []
    more = [(1_000, "late"), (5_000_000, "late")]
    write("source", more, "append")
    assert _drift(source + more, target) == _located(spark, scratch) and summed == [2]
    write("copy", source + more)
    assert _located(spark, scratch) == {}


@pytest.mark.parametrize("source, target", [([], []), ([(1, "a")], []), ([], [(None, "a")]), ([(5, "a")], [(5, "a")])])
def test_drift_of_tiny_tables(spark, scratch, source, target):
    for side, rows in (("source", source), ("copy", target)):
        spark.createDataFrame(rows, "key long, text string").write.parquet(f"{scratch}/{side}/t")
    assert _drift(source, target) == _located(spark, scratch)


def test_located_surplus_adds_up_to_the_copy_check(spark, data_root):
    folder = f"{data_root}/odd"
    located = warehouse.locate_copy_drift(spark, folder).groupBy("table_name").agg(F.sum("source_only"), F.sum("target_only"))
    findings = warehouse.verify_copy_half_up(spark, folder).where("kind in ('source_only', 'target_only')")
    sums = findings.groupBy("table_name").pivot("kind", ["source_only", "target_only"]).sum("surplus")
    assert sorted(located.collect()) == sorted(sums.collect())
