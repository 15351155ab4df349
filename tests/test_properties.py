"""Brute-force and property checks for jobs whose result plain SQL cannot state."""

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from schemaward.functions import fingerprint as fpr
from schemaward.functions import values as val
from schemaward.jobs import warehouse
from schemaward.operators import checks, diff, histograms
from schemaward.sources import endpoints as ep

from .helpers import duckdb_rows

FOLDERS = ["sf0.001", "odd"]


def java_poly_hash(text: str) -> int:
    h = 0
    units = text.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (h * 131 + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFFFFFFFFFF
    if h >= 1 << 63:
        h -= 1 << 64
    return h if h == -(1 << 63) else abs(h)


@pytest.mark.parametrize("folder", FOLDERS)
def test_compat_fingerprint_matches_a_plain_loop(spark, data_root, folder):
    staff = warehouse.read(spark, os.path.join(data_root, folder), "staff")
    payloads = fpr.row_serialize(staff, "compat").collect()
    prints = fpr.row_fingerprint(staff, "compat").collect()
    assert Counter((p.row_id, java_poly_hash(p.payload)) for p in payloads) == Counter(
        (r.row_id, r.fingerprint) for r in prints
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_chunked_documents_partition_the_histogram(spark, data_root, folder):
    staff = warehouse.read(spark, os.path.join(data_root, folder), "staff")
    limit = 20_000
    docs = histograms.histogram_documents_chunked(staff, limit=limit).collect()
    hist = Counter((r.column_name, r.value, r["count"]) for r in histograms.table_histograms(staff).collect())
    placed = Counter((d.column_name, e.value, e["count"]) for d in docs for e in d.entries)
    assert placed == hist
    for column in {d.column_name for d in docs}:
        mine = [d for d in docs if d.column_name == column]
        size = sum(len((e.value or "").encode()) + 8 for d in mine for e in d.entries)
        k = max(1, -(-size // limit))
        assert sorted(d.chunk for d in mine) == list(range(k))
        assert all(d.chunks == k for d in mine)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_sizes_within_bounds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {(r.table_name, r.column_name): r for r in warehouse.approx_column_sizes(spark, path).collect()}
    exact = histograms.schema_histograms(
        spark, warehouse.frames(spark, path, ["staff", "salary_history"])
    ).where(F.col("value").isNotNull()).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("d"), F.sum(F.octet_length("value")).alias("b")
    ).collect()
    for r in exact:
        g = got[(r.table_name, r.column_name)]
        assert abs(g.approx_distinct - r.d) <= max(1, 0.05 * r.d), (r, g)
        assert abs(g.approx_bytes - r.b) <= 0.1 * r.b, (r, g)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bad_entries_match_a_plain_scan(spark, data_root, folder, scratch):
    path = os.path.join(data_root, folder)
    docs = warehouse.docs(spark, path).collect()
    columns = warehouse.read(spark, path, "schema_columns").where("table_schema = 'hr'").collect()
    types = {(c.table_name, c.column_name): val.spark_type_of(c.data_type, c.column_type) for c in columns}
    tables = {c.table_name for c in columns}
    expected = []
    seen = {}
    to_parse = {}
    for d in sorted(docs, key=lambda d: (d.written_at, d.oid)):
        key = (d.collection, d.run_id, d.chunk, d.columnName, tuple(sorted((e.value, e["count"]) for e in d.entryHistograms)))
        if d.collection not in tables:
            expected.append((d.oid, d.columnName, None, "unknown_collection"))
        elif (d.collection, d.columnName) not in types:
            expected.append((d.oid, d.columnName, None, "unknown_column"))
        elif key in seen:
            expected.append((d.oid, d.columnName, None, "duplicate_document"))
        else:
            seen[key] = d.oid
            dtype = types[(d.collection, d.columnName)]
            for e in d.entryHistograms:
                if not (e["count"].isdigit() and int(e["count"]) > 0):
                    expected.append((d.oid, d.columnName, e.value, "bad_count"))
                if e.value != "null":
                    to_parse.setdefault(dtype.simpleString(), (dtype, []))[1].append((d.oid, d.columnName, e.value))
    for dtype, items in to_parse.values():
        texts = spark.createDataFrame([(v,) for _, _, v in items], "v string")
        parsed = texts.select(val.parse_typed(F.col("v"), dtype).isNotNull().alias("ok")).collect()
        expected += [(o, c, v, "bad_value") for (o, c, v), p in zip(items, parsed) if not p.ok]
    got = checks.histogram_bad_entries(
        spark, warehouse.docs(spark, path), warehouse.read(spark, path, "schema_columns"), "hr",
        quarantine=f"{scratch}/q", clean=f"{scratch}/c",
    ).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    clean = spark.read.parquet(f"{scratch}/c")
    flagged = spark.read.parquet(f"{scratch}/q/documents")
    assert clean.count() + flagged.count() == len(docs)
    assert {r.oid for r in flagged.collect()} == {e[0] for e in expected}


def test_partitioned_scan_keeps_nulls_and_outliers(spark):
    rows = [(None,), (None,), (-5,), (0,), (1,), (50,), (99,), (100,), (1000,)]
    df = spark.createDataFrame(rows, "k long")
    preds = ep.range_predicates("k", 0, 100, 8)
    assert len(preds) == 8
    parts = [df.where(p).collect() for p in preds]
    assert sorted((r.k is None, r.k or 0) for p in parts for r in p) == sorted((r[0] is None, r[0] or 0) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_partitioned_scan_equals_table(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    src = warehouse.source(path)
    whole = Counter(map(tuple, src.read(spark, "salary_history").collect()))
    for bounds in [(None, None), (5, 10), (10_000_000, 20_000_000)]:
        got = ep.scan_table_partitioned(spark, src, "salary_history", "approved_by", 8, *bounds).collect()
        assert Counter(map(tuple, got)) == whole


# ---------------------------------------------------------------------------
# Properties over generated rows
# ---------------------------------------------------------------------------

text = hs.one_of(hs.none(), hs.text(max_size=6), hs.sampled_from(["null", "NULL", "", " a", "a "]))
floats = hs.one_of(hs.none(), hs.floats(allow_nan=True, width=32), hs.sampled_from([0.0, -0.0, 0.1, 4.0]))
stamps = hs.one_of(
    hs.none(),
    hs.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)),
)
rows_strategy = hs.lists(hs.tuples(hs.integers(-3, 3), text, floats, stamps), max_size=25)
SCHEMA = "id long, s string, f float, at timestamp_ntz"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=rows_strategy)
def test_counts_add_up_to_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    totals = histograms.table_histograms(df).groupBy("column_name").agg(F.sum("count").alias("n")).collect()
    assert all(r.n == len(rows) for r in totals)
    assert len(totals) == (4 if rows else 0)


@SETTINGS
@given(rows=rows_strategy)
def test_parse_of_render_round_trips(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    for f in df.schema.fields:
        back = df.select(
            F.col(f.name).alias("v"),
            val.parse_typed(val.render_strict(F.col(f.name), f.dataType), f.dataType).alias("p"),
        )
        assert back.where(~F.col("v").eqNullSafe(F.col("p"))).count() == 0


@SETTINGS
@given(rows=rows_strategy, seed=hs.integers(0, 1000))
def test_row_order_never_matters(spark, rows, seed):
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    a = spark.createDataFrame(rows, SCHEMA)
    b = spark.createDataFrame(shuffled, SCHEMA)
    assert diff.row_findings("t", a, b).count() == 0


@SETTINGS
@given(left=rows_strategy, right=rows_strategy)
def test_unrounded_diff_is_except_all(spark, left, right):
    a = spark.createDataFrame(left, SCHEMA).select("id", "s", "at")
    b = spark.createDataFrame(right, SCHEMA).select("id", "s", "at")
    found = diff.row_findings("t", a, b, tie="none").collect()
    src_surplus = sum(r.surplus for r in found if r.kind == "source_only")
    tgt_surplus = sum(r.surplus for r in found if r.kind == "target_only")
    assert src_surplus == a.exceptAll(b).count()
    assert tgt_surplus == b.exceptAll(a).count()


def test_decimal_and_binary_round_trip(spark):
    df = spark.createDataFrame(
        [(Decimal("0.00000001"), bytearray(b"\x00\x01\xfe")), (Decimal("-123.45000000"), bytearray(b""))],
        "d decimal(18,8), b binary",
    )
    for f in df.schema.fields:
        back = df.select(F.col(f.name).alias("v"), val.parse_typed(val.render_strict(F.col(f.name), f.dataType), f.dataType).alias("p"))
        assert back.where(~F.col("v").eqNullSafe(F.col("p"))).count() == 0


def test_duckdb_helper_reads_folder(data_root):
    assert duckdb_rows(os.path.join(data_root, "sf0.001"), "select count(*) from departments")[0][0] == 24


@pytest.mark.parametrize("folder", FOLDERS)
def test_drift_agrees_with_recount_and_totals(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    drift = warehouse.histogram_drift(spark, path).collect()
    recount = checks.value_recount(spark, warehouse.frames(spark, path), warehouse.docs(spark, path)).collect()
    moved = {(r.table_name, r.column_name, r.value): (r.stored_count, r.source_count)
             for r in recount if r.stored_count != r.source_count}
    listed = {}
    for r in drift:
        # A stored 'null' (NULL in the legacy format) and a current text 'null'
        # can both be listed under the text null.
        listed.setdefault((r.table_name, r.column_name, r.value), []).append((r.stored_count, r.current_count))
    for k, v in moved.items():
        assert v in listed[k]
    stored_total = Counter()
    for r in recount:
        stored_total[(r.table_name, r.column_name)] += r.stored_count or 0
    change = Counter()
    for r in drift:
        change[(r.table_name, r.column_name)] += r.change
    rows = {t: warehouse.read(spark, path, t).count() for t in {k[0] for k in stored_total}}
    for (t, c), total in stored_total.items():
        assert change[(t, c)] == rows[t] - total


@pytest.mark.parametrize("folder", FOLDERS)
def test_legacy_copy_check_matches_a_plain_diff(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    expected = []
    for table in ("salary_history", "staff"):
        src = warehouse.read(spark, path, table)
        dst = warehouse.copies(path).read(spark, table)

        def counted(df):
            first = df.columns[0]
            ids = [r[0] for r in df.select(first).collect()]
            payloads = [r.payload for r in fpr.row_serialize(df, "compat").collect()]
            n, top = Counter(), {}
            for i, p in zip(ids, payloads):
                h = java_poly_hash(p)
                n[h] += 1
                if i is not None and (h not in top or i > top[h]):
                    top[h] = i
            return n, top

        ns, ts = counted(src)
        nt, tt = counted(dst)
        for h in set(ns) | set(nt):
            if ns[h] > nt[h]:
                expected.append((table, "source_only", str(ts.get(h)) if h in ts else None, ns[h] - nt[h]))
            elif nt[h] > ns[h]:
                expected.append((table, "target_only", str(tt.get(h)) if h in tt else None, nt[h] - ns[h]))
    expected.append(("departments", "missing_table", None, None))
    got = warehouse.verify_copy_compat(spark, path).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_declared_schema_matches_stored_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    columns = warehouse.read(spark, path, "schema_columns")
    for table in ("staff", "salary_history", "departments"):
        declared = ep.declared_schema(columns, "hr", table)
        stored = warehouse.read(spark, path, table).schema
        assert [(f.name, f.dataType) for f in declared.fields] == [(f.name, f.dataType) for f in stored.fields]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    values=hs.lists(hs.one_of(hs.none(), hs.floats(allow_nan=True, allow_infinity=True, width=64)), max_size=30),
    lower=hs.floats(-100, 100),
    width=hs.floats(0.5, 1000),
    n=hs.integers(1, 9),
)
def test_range_predicates_cover_each_row_once(spark, values, lower, width, n):
    df = spark.createDataFrame([(v,) for v in values], "k double")
    preds = ep.range_predicates("k", lower, lower + width, n)
    hits = df.select(sum((F.coalesce(p, F.lit(False))).cast("int") for p in preds).alias("hits")).collect()
    assert all(r.hits == 1 for r in hits)
