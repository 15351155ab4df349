"""Profiles refreshed from changed rows, and copies of tables that change meanwhile."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from schemaward.jobs import warehouse
from schemaward.operators.histograms import table_histograms
from schemaward.plans import live_copy, refresh
from schemaward.sources.endpoints import Endpoint, range_predicates
from schemaward.sources.store import scan_store

SCHEMA = "id long, name string, rate double, at timestamp_ntz"


def _profile(df):
    return Counter({(r.column_name, r.value): r["count"] for r in table_histograms(df).collect()})


def _stored(spark, store, run):
    entries = scan_store(spark, store).where(F.col("run_id") == run).select("columnName", F.inline("entryHistograms"))
    rows = entries.collect()
    assert len({(r.columnName, r.value) for r in rows}) == len(rows)
    return Counter({(r.columnName, r.value): int(r["count"]) for r in rows})


def _rows(n, seed):
    random.seed(seed)
    return [
        (random.choice([None, *range(9)]), random.choice([None, "null", "Ann", "Ann ", ""]), random.choice([0.0, -0.0, 1.5, None]), None)
        for _ in range(n)
    ]


def test_changed_rows_are_found_without_writing_every_row_as_text(spark):
    before = spark.createDataFrame([(1, "a", 0.0), (2, None, None), (2, None, None), (3, "c", 1.5)], "id long, text string, x double")
    now = spark.createDataFrame([(1, "a", -0.0), (2, None, None), (3, "d", 1.5)], "id int, text string, x double")
    changes = refresh.row_changes(before, now)
    assert sorted((*r.row[:2], r.removed, r.added) for r in changes.collect() if r.row.text) == [(3, "c", 1, 0), (3, "d", 0, 1)]
    assert [(r.removed, r.added) for r in changes.collect() if not r.row.text] == [(1, 0)]
    assert "sha2(" not in changes._jdf.queryExecution().optimizedPlan().toString()


def test_refreshed_profiles_of_drifted_copies(spark, data_root):
    folder = f"{data_root}/odd"
    found = warehouse.refresh_profile(spark, folder).collect()
    for table, df in warehouse.frames(spark, folder, list(warehouse.COPY_OF)).items():
        now = {(r.column_name, r.value): r["count"] for r in found if r.table_name == table and r["count"]}
        assert now == _profile(warehouse.val.round_timestamps(df, "up"))


class Changing:
    """A table made up for the test: its log grows by some changes at every look at it."""

    def __init__(self, spark, changes, looks):
        self.spark, self.changes, self.seen = spark, changes, len(changes) // 4
        self.step = (len(changes) - self.seen) // looks

    def place(self):
        self.seen += self.step
        return self.seen - self.step - 1

    def read(self, part):
        self.seen += self.step
        return self.spark.createDataFrame(_state(self.changes[: self.seen]), "key long, pay long, version long").where(part)

    def log(self):
        rows = [(*change, place) for place, change in enumerate(self.changes)]
        return self.spark.createDataFrame(rows, "key long, pay long, version long, removed boolean, place long")


def _state(changes):
    latest = {}
    for key, pay, version, removed in sorted(changes, key=lambda c: (c[2], c[3], c[1])):
        latest[key] = None if removed else (key, pay, version)
    return [row for row in latest.values() if row]


@pytest.mark.parametrize("seed", [1, 2])
def test_a_copy_equals_the_table_after_its_last_change(spark, scratch, seed):
    random.seed(seed)
    changes = [(random.choice([None, *range(40)]), random.randint(1, 5), i // 3, random.random() < 0.2) for i in range(600)]
    # Some changes arrive twice, late or out of order.
    changes += random.sample(changes, 40)
    for i in range(0, len(changes) - 30, 30):
        changes[i : i + 30] = random.sample(changes[i : i + 30], 30)
    source = Changing(spark, changes, 10)
    parts = range_predicates("key", 0, 40, 4)
    random.shuffle(parts)
    copy = live_copy.copy_changing_table(source, parts, "key", ["version", "pay"], Endpoint(scratch), "copy")
    assert sorted(map(tuple, copy.collect()), key=repr) == sorted(_state(changes), key=repr)
