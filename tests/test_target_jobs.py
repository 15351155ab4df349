"""Repair, constraint, type and key jobs against plain Python versions and small made-up tables."""

import datetime as dt
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from schemaward.jobs import warehouse
from schemaward.operators import archive, keys, targets
from schemaward.plans import repair
from schemaward.plans.repair import repair_copy
from schemaward.plans.verify import verify_copy
from schemaward.sources.endpoints import Endpoint, EndpointError
from schemaward.sources.store import scan_store

FOLDERS = ["sf0.001", "odd"]


def at(text):
    return dt.datetime.fromisoformat(text)


# ---------------------------------------------------------------------------
# Repair
# ---------------------------------------------------------------------------

ROW = "id long, at timestamp_ntz, note string"


def _endpoints(scratch):
    return [Endpoint(f"{scratch}/{name}", "parquet", "{table}") for name in ("source", "copy", "repaired", "again")]


def test_repair_keeps_equal_rows_and_takes_the_rest_from_the_source(spark, scratch):
    src, copy, repaired, again = _endpoints(scratch)
    noon = "2024-05-01 12:00:00"
    source = [(1, at(noon + ".2"), "a")] * 3 + [(2, at(noon + ".7"), "b"), (3, None, None), (None, None, "c")]
    target = [(1, at(noon), "a")] * 5 + [(2, at(noon), "b"), (3, None, None), (None, None, "c")]
    src.write(spark.createDataFrame(source, ROW).repartition(3), "t")
    copy.write(spark.createDataFrame(target, ROW).repartition(4), "t")
    src.write(spark.createDataFrame(source, ROW), "new")
    src.write(spark.createDataFrame(source, ROW), "retyped")
    copy.write(spark.createDataFrame(target, ROW).withColumn("id", F.col("id").cast("int")), "retyped")
    tables = ["new", "retyped", "t"]

    changes = {r[0]: tuple(r[1:]) for r in repair_copy(spark, src, copy, repaired, tables).collect()}
    assert changes == {"t": (5, 3, 1), "new": (0, 0, 6), "retyped": (0, 8, 6)}
    rows = Counter(map(tuple, repaired.read(spark, "t").collect()))
    assert rows == Counter([(1, at(noon), "a")] * 3 + [(2, at(noon + ".7"), "b"), (3, None, None), (None, None, "c")])
    assert verify_copy(spark, src, repaired, tables).count() == 0
    assert {tuple(r[1:]) for r in repair_copy(spark, src, repaired, again, tables).collect()} == {(6, 0, 0)}


def test_repair_adds_missing_copies_of_a_repeated_row(spark, scratch):
    src, copy, repaired, _ = _endpoints(scratch)
    row = (1, None, "same")
    src.write(spark.createDataFrame([row] * 1000, ROW).repartition(7), "t")
    copy.write(spark.createDataFrame([row] * 10, ROW).repartition(2), "t")
    assert tuple(repair_copy(spark, src, copy, repaired, ["t"]).first()) == ("t", 10, 0, 990)
    assert repaired.read(spark, "t").count() == 1000


def test_repair_moves_only_rows_that_may_differ(spark, scratch, monkeypatch):
    src, copy, repaired, _ = _endpoints(scratch)
    rows = spark.range(5000).selectExpr("id", "cast(id % 7 as string) as text")
    src.write(rows, "t")
    copy.write(rows.where("id <> 3").union(rows.where("id in (8, 9)")), "t")
    stored = []
    write = repair.write_intermediate
    monkeypatch.setattr(repair, "write_intermediate", lambda df: stored.append(df.count()) or write(df))
    assert tuple(repair_copy(spark, src, copy, repaired, ["t"]).first()) == ("t", 4999, 2, 1)
    assert sorted(repaired.read(spark, "t").collect()) == sorted(rows.collect())
    assert sum(stored) < 100


def test_repair_refuses_the_source_and_the_current_copy(spark, scratch):
    src, copy, _, _ = _endpoints(scratch)
    for endpoint in (src, copy):
        endpoint.write(spark.createDataFrame([(1, None, "a")], ROW), "t")
        with pytest.raises(EndpointError):
            repair_copy(spark, src, copy, endpoint, ["t"])
        assert endpoint.read(spark, "t").count() == 1


# ---------------------------------------------------------------------------
# Keys
# ---------------------------------------------------------------------------


def _references(tables):
    columns = {}
    for name, table in tables.items():
        rows = table.collect()
        for i, field in enumerate(table.schema.fields):
            values = [bytes(r[i]) if isinstance(r[i], bytearray) else "nan" if r[i] != r[i] else r[i] for r in rows]
            columns[name, field.name] = field.dataType.simpleString(), Counter(values)
    found = set()
    for parent, (kind, key) in columns.items():
        if None in key or not key or max(key.values()) > 1:
            continue
        for child, (other, counts) in columns.items():
            held = {v: n for v, n in counts.items() if v is not None}
            lost = {v: n for v, n in held.items() if v not in key}
            if child != parent and kind == other and len(lost) < len(held):
                found.add((*child, *parent, sum(held.values()), sum(lost.values()), len(held), len(lost)))
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_candidates(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = warehouse.foreign_key_candidates(spark, path).collect()
    assert len(got) > 0
    assert {tuple(r) for r in got} == _references(warehouse.frames(spark, path)) and len(set(got)) == len(got)


def test_key_candidates_of_empty_tables(spark):
    empty = spark.createDataFrame([], "a long, b long")
    assert keys.foreign_key_candidates(spark, {"x": empty, "y": empty}).count() == 0


# ---------------------------------------------------------------------------
# Target types and constraints
# ---------------------------------------------------------------------------


def test_values_that_do_not_fit_target_types(spark, scratch):
    src = Endpoint(f"{scratch}/source", "parquet", "{table}")
    rows = [
        (at("1970-01-01 00:00:00"), at("2024-01-01 00:00:00.120"), "x" * 65_535, b"x" * 65_536),
        (at("1970-01-01 00:00:01"), at("2024-01-01 00:00:00.123"), "é" * 32_768, b""),
        (at("2038-01-19 03:14:07.499999"), at("2024-01-01 00:00:00.123400"), "\U0001f600", None),
        (at("2038-01-19 03:14:07.500000"), None, "￿", None),
        (None, None, None, None),
    ]
    src.write(spark.createDataFrame(rows, "moment timestamp_ntz, fine timestamp_ntz, words string, picture binary"), "t")
    types = {"moment": "timestamp", "fine": "datetime(3)", "words": "text", "picture": "blob"}
    catalog = [("a", "t", name, None) for name in [*types, "lost"]] + [("b", "t", *item) for item in types.items()]
    columns = spark.createDataFrame(catalog, "table_schema string, table_name string, column_name string, column_type string")
    got = {r.column_name: tuple(r[2:]) for r in targets.preflight_target_types(spark, src, columns, "a", "b").collect()}
    assert got == {
        "moment": ("timestamp", 2, 2, 0, 0),
        "fine": ("datetime(3)", 1, 0, 0, 0),
        "words": ("text", 0, 0, 1, 1),
        "picture": ("blob", 0, 0, 1, 0),
        "lost": (None,) * 5,
    }


def _violations(catalog, tables):
    """Rows that break each constraint, found one constraint at a time."""
    found = {}
    for name in {c.table_name for c in catalog}:
        listed = sorted((c for c in catalog if c.table_name == name), key=lambda c: c.ordinal_position)
        rows = tables.get(name)

        def count(breaks):
            return None if rows is None else sum(map(breaks, rows))

        for c in listed:
            column = c.column_name
            if c.is_nullable == "NO":
                found[name, column, "not_null"] = count(lambda r: r[column] is None)
            if c.data_type in ("char", "varchar") and c.character_maximum_length is not None:
                most = c.character_maximum_length
                found[name, column, "max_length"] = count(lambda r: r[column] is not None and len(r[column]) > most)
            if c.data_type == "enum":
                allowed = re.findall("'(.*?)'", c.column_type)
                found[name, column, "enum"] = count(lambda r: r[column] is not None and r[column] not in allowed)
        key = [c.column_name for c in listed if c.column_key == "PRI"]
        if key:
            times = Counter(tuple(r[k] for k in key) for r in rows or ())
            found[name, ",".join(key), "primary_key"] = count(
                lambda r: any(r[k] is None for k in key) or times[tuple(r[k] for k in key)] > 1
            )
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_constraints_of_the_copies(spark, data_root, scratch, folder):
    path = os.path.join(data_root, folder)
    columns = warehouse.read(spark, path, "schema_columns")
    copies = warehouse.copies(path)
    got = targets.check_target_constraints(spark, copies, columns, "hr", f"{scratch}/offending").collect()
    rows = {name: copies.read(spark, name).collect() for name in warehouse.COPY_OF}
    expected = _violations(columns.where("table_schema = 'hr'").collect(), rows)
    assert {tuple(r[:3]): r.violations for r in got} == expected and len(got) == len(expected)
    for name in rows:
        written = spark.read.parquet(f"{scratch}/offending/{name}").count()
        assert written == sum(n for (table, *_), n in expected.items() if table == name)


# ---------------------------------------------------------------------------
# Archived runs
# ---------------------------------------------------------------------------


def test_compacting_twice_changes_nothing(spark, data_root, scratch):
    docs = warehouse._archive(spark, os.path.join(data_root, "sf0.001"))
    stores = [f"{scratch}/store{i}" for i in range(2)]
    first = archive.compact_histogram_store(docs, stores[0], f"{scratch}/faulty0", document_bytes=2_000).collect()
    compacted = scan_store(spark, stores[0])
    second = archive.compact_histogram_store(compacted, stores[1], f"{scratch}/faulty1").collect()

    def sums(rows):
        return {tuple(r[:3]): (r.entries, r.total) for r in rows}

    assert sums(first) == sums(second)
    assert {(r.copies, r.faulty) for r in second} == {(0, 0)}
    assert sum(r.faulty for r in first) == spark.read.parquet(f"{scratch}/faulty0").count() > 0
    values = compacted.select("collection", "run_id", "columnName", F.inline("entryHistograms")).drop("count")
    assert values.count() == values.distinct().count() == sum(r.entries for r in first)


def test_timeline_of_made_up_runs(spark):
    runs = {
        "1": [("a", "1"), (None, "1")],
        "2": [("a", "2"), (None, "2"), ("null", "x"), ("b", "0")],
        "3": [("null", "5")],
        "4": [],
        "5": [("a", "1")],
    }
    rows = [(f"o{run}", "t", run, 0, None, "c", entries, None) for run, entries in runs.items()]
    docs = spark.createDataFrame(rows, scan_store(spark, "/no/such/store").schema)
    got = {r.run_id: tuple(r[3:]) for r in archive.histogram_timeline(docs).collect()}
    assert got == {
        "1": (2, 2, None, None, None, None),
        "2": (4, 2, "1", 0, 0, 0.0),
        "3": (5, 1, "2", 1, 2, 1.0),
        "4": (0, 0, "3", 0, 1, None),
        "5": (1, 1, "4", 1, 0, None),
    }
