"""Balanced read ranges and stored lifetimes of value counts."""

import random

import pytest
from pyspark.sql import functions as F

from schemaward.jobs import warehouse
from schemaward.operators import archive
from schemaward.sources.endpoints import Endpoint
from schemaward.sources.ranges import balanced_ranges, read_balanced


def _keys(kind):
    random.seed(3)
    if kind == "skewed":
        return [7] * 3_000 + [8] * 400 + [int(random.paretovariate(0.5)) for _ in range(6_000)] + [None] * 5
    if kind == "even":
        return list(range(-4_000, 4_000))
    return {"one": [3], "few": [1, 1, 2], "empty": [], "hot": [5] * 500 + [6]}[kind]


@pytest.mark.parametrize("kind", ["skewed", "even", "one", "few", "empty", "hot"])
def test_ranges_hold_every_row_once_and_none_too_many(spark, scratch, kind):
    keys = _keys(kind)
    source = Endpoint(scratch)
    source.write(spark.createDataFrame([(k,) for k in keys], "key long").repartition(3), "t")
    found = balanced_ranges(spark, source, "t", "key", 32).collect()
    assert sum(r.rows for r in found) == len(keys) == read_balanced(spark, source, "t", "key").count() and len(found) <= 65
    ranges = sorted((r.lower, r.upper, r.rows) for r in found if r.lower is not None)
    for low, high, rows in ranges:
        assert rows == sum(k is not None and low <= k <= high for k in keys)
        assert low == high or rows <= 2 * len(keys) / 32
    assert all(high < low for (_, high, _), (low, *_) in zip(ranges, ranges[1:]))


def test_any_run_is_read_back_from_its_lifetimes(spark, data_root, scratch):
    docs = warehouse._archive(spark, f"{data_root}/odd")
    stored = archive.write_lifetimes(docs, f"{scratch}/lifetimes")
    counts = archive.merged_counts(docs).where("sound > 0").select("collection", "run_id", "column_name", "value", "count")
    runs = [r.run_id for r in docs.select("run_id").distinct().collect()]
    for run in runs:
        back = archive.read_run(spark, f"{scratch}/lifetimes", run)
        expected = counts.where(F.col("run_id") == run).drop("run_id")
        assert sorted(map(repr, back.collect())) == sorted(map(repr, expected.collect()))
    assert len(runs) > 2 and stored.count() < counts.count()
