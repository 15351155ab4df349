"""Hand-made edge cases for text forms, rounding, fingerprints, diffs and checks.

All rows here are made up for the tests."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from schemaward.functions import fingerprint as fpr
from schemaward.functions import values as val
from schemaward.operators import checks, diff, histograms, profile
from schemaward.plans import verify
from schemaward.sources import endpoints as ep
from schemaward.sources import store as st

SCHEMA = (
    "id long, s string, t string, f float, d double, amount decimal(18,8), flag boolean, "
    "day date, at timestamp_ntz, raw binary, tail string"
)


def row(i, s="a", t="b", f=1.5, d=2.5, amount=Decimal("1.00000000"), flag=True, day=dt.date(2024, 1, 1),
        at=dt.datetime(2024, 1, 1, 10, 15, 0), raw=b"\x00\xff", tail="z"):
    return (i, s, t, f, d, amount, flag, day, at, raw, tail)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def findings(src, tgt, mode="strict", tie="down"):
    return sorted(
        (r.kind, r.row_id, r.surplus) for r in diff.row_findings("t", src, tgt, mode, tie).collect()
    )


def test_positional_window_hides_first_and_last_column(spark):
    a = frame(spark, [row(1, tail="x")])
    b = frame(spark, [row(1, tail="y")])
    assert findings(a, b, "strict") == [("source_only", "1", 1), ("target_only", "1", 1)]
    assert findings(a, b, "compat") == []
    c = frame(spark, [row(2)])
    assert findings(frame(spark, [row(1)]), c, "compat") == []


def test_strict_payload_separates_values_and_null(spark):
    a = frame(spark, [row(1, s="ab", t="c"), row(2, s=None, t="x")])
    b = frame(spark, [row(1, s="a", t="bc"), row(2, s="null", t="x")])
    assert len(findings(a, b, "strict")) == 4
    assert findings(a, b, "compat") == []


@pytest.mark.parametrize(
    "payload,expected",
    [
        ("", 0),
        ("a", 97),
        ("abc", 1677554),
        ("null", 249312103),
        ("Customer#000000001", 7084130115538186688),
        ("é\U0001F600", 11307112),
    ],
)
def test_polynomial_hash_vectors(spark, payload, expected):
    df = spark.createDataFrame([(payload,)], "p string")
    assert df.select(fpr.polynomial_hash(F.col("p")).alias("h")).first().h == expected


def test_multisets_not_read_order(spark):
    a = frame(spark, [row(1), row(1), row(2)])
    b = frame(spark, [row(2), row(2), row(1)])
    assert findings(a, b) == [("source_only", "1", 1), ("target_only", "2", 1)]
    c = frame(spark, [row(2), row(1), row(1)])
    assert findings(a, c) == []


def test_round_half_down_and_up(spark):
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    values = [
        base.replace(microsecond=499999),
        base.replace(microsecond=500000),
        base.replace(microsecond=500001),
        dt.datetime(2023, 12, 31, 23, 59, 59, 900000),
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "at timestamp_ntz")
    got = [r.r for r in df.select(val.round_to_second(F.col("at"), "down").alias("r")).collect()]
    assert got == [base, base, base + dt.timedelta(seconds=1), dt.datetime(2024, 1, 1), None]
    up = [r.r for r in df.select(val.round_to_second(F.col("at"), "up").alias("r")).collect()]
    assert up[1] == base + dt.timedelta(seconds=1)


def test_rounding_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 2, 30, 0, 700000),)], "at timestamp_ntz")
        assert df.select(val.round_to_second(F.col("at")).alias("r")).first().r == dt.datetime(2024, 3, 31, 2, 30, 1)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_null_and_null_text_are_separate_groups(spark):
    df = spark.createDataFrame([(None,), (None,), ("null",)], "s string")
    strict = {r.value: r["count"] for r in histograms.table_histograms(df, "strict").collect()}
    assert strict == {None: 2, "null": 1}
    compat = sorted(r["count"] for r in histograms.table_histograms(df, "compat").collect())
    assert compat == [1, 2]
    assert {r.value for r in histograms.table_histograms(df, "compat").collect()} == {"null"}


def test_compat_text_forms(spark):
    df = frame(spark, [row(1)])
    hist = {r.column_name: r.value for r in histograms.table_histograms(df, "compat").collect()}
    assert hist["at"] == "2024-01-01 10:15:00.0"
    payload = fpr.row_serialize(df, "compat").first().payload
    assert "2024-01-01T10:15" in payload and "2024-01-01T10:15:" not in payload


def test_binary_is_hex_and_equal_rows_agree(spark):
    df = frame(spark, [row(1, raw=b"\x00\xff")])
    hist = {r.column_name: r.value for r in histograms.table_histograms(df).collect()}
    assert hist["raw"] == "00FF"
    assert findings(df, frame(spark, [row(1, raw=b"\x00\xff")])) == []


def test_floats_group_by_value(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (1e7,)], "d double")
    hist = {r.value: r["count"] for r in histograms.table_histograms(df).collect()}
    assert hist["0.0"] == 2 and hist["NaN"] == 1 and hist["1.0E7"] == 1


def test_render_forms(spark):
    df = frame(spark, [row(1, f=0.1, d=0.75, amount=Decimal("0.00000001"))])
    out = df.select(*[val.render_strict(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]).first()
    assert (out.f, out.d, out.amount, out.flag, out.day, out.at, out.raw) == (
        "0.1", "0.75", "0.00000001", "true", "2024-01-01", "2024-01-01 10:15:00", "00FF"
    )


@pytest.mark.parametrize(
    "text,dtype,expected",
    [
        ("2021-06-24 12:05:23.0", "timestamp_ntz", dt.datetime(2021, 6, 24, 12, 5, 23)),
        ("2021-06-24 12:05:23.8495", "timestamp_ntz", dt.datetime(2021, 6, 24, 12, 5, 23, 849500)),
        ("2021-06-24", "timestamp_ntz", None),
        ("4", "float", 4.0),
        ("TRUE", "boolean", True),
        ("0", "boolean", False),
        ("yes", "boolean", None),
        ("+42", "bigint", 42),
        ("4.2", "bigint", None),
        ("00ff", "binary", bytearray(b"\x00\xff")),
        ("0f0", "binary", None),
        ("54521.0", "decimal(12,2)", Decimal("54521.00")),
        ("1e3", "decimal(12,2)", Decimal("1000.00")),
        ("2021-02-30", "date", None),
    ],
)
def test_parse_typed(spark, text, dtype, expected):
    from pyspark.sql.types import _parse_datatype_string

    t = _parse_datatype_string(dtype)
    got = spark.range(1).select(val.parse_typed(F.lit(text), t).alias("v")).first().v
    if isinstance(expected, float):
        assert math.isclose(got, expected)
    else:
        assert got == expected


def _docs(spark, collection, entries, run="r1", chunk=0, column="s", fmt=None, written=None):
    return spark.createDataFrame(
        [(f"{column}-{run}-{chunk}-{written}", collection, run, chunk, written or dt.datetime(2026, 1, 1), column,
          [{"value": v, "count": c} for v, c in entries], fmt)],
        st.STORE_SCHEMA,
    )


def test_special_strings_recount_literally(spark):
    values = ["O'Brien", "a\\b", "50%", "a", "A", "á", "a "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    docs = _docs(spark, "t", [(v, "1") for v in values])
    found = checks.verify_histogram_findings(spark, {"t": df}, docs)
    assert found.count() == 0


def test_big_and_bad_counts(spark):
    df = spark.createDataFrame([("a",)], "s string")
    docs = _docs(spark, "t", [("a", "3000000000"), ("b", "x")])
    got = {(r.value, r.stored_count, r.source_count) for r in checks.check_histogram_counts(spark, {"t": df}, docs).collect()}
    assert got == {("a", 3000000000, 1), ("b", None, 0)}


def test_unparsable_text_never_matches_null_rows(spark):
    df = spark.createDataFrame([(None,), (None,)], "n long")
    docs = _docs(spark, "t", [("abc", "2"), ("null", "2")], column="n")
    rc = {r.value: r.source_count for r in checks.value_recount(spark, {"t": df}, docs).collect()}
    assert rc == {"abc": 0, "null": 2}


def test_float_texts_match_by_value(spark):
    df = spark.createDataFrame([(0.1,), (5.0,), (5.0,)], "f float")
    docs = _docs(spark, "t", [("0.1", "1"), ("5", "2")], column="f")
    assert checks.verify_histogram_findings(spark, {"t": df}, docs).count() == 0


def test_latest_run_per_table_and_missing(spark):
    df = spark.createDataFrame([("a", 1)], "s string, n int")
    old = _docs(spark, "t", [("a", "1")], run="r1", column="n")
    new = _docs(spark, "t", [("a", "1")], run="r2", column="s")
    docs = old.unionByName(new)
    kinds = {(r.kind, r.column_name) for r in checks.verify_histogram_findings(spark, {"t": df}, docs).collect()}
    assert kinds == {("missing_histogram", "n")}
    first = {(r.kind, r.column_name) for r in checks.verify_histogram_findings(spark, {"t": df}, docs, "first").collect()}
    assert ("missing_histogram", "s") in first


def test_chunked_documents_hold_each_value_once(spark):
    df = spark.createDataFrame([(f"value-{i:05d}",) for i in range(3000)], "s string")
    docs = histograms.histogram_documents_chunked(df, limit=4096).collect()
    assert len(docs) == docs[0].chunks > 1
    values = [e.value for d in docs for e in d.entries]
    assert len(values) == len(set(values)) == 3000


def test_empty_table_gets_empty_documents(spark):
    df = spark.createDataFrame([], "a long, b string")
    docs = histograms.histogram_documents(df).collect()
    assert [(d.columnName, len(d.entryHistograms)) for d in docs] == [("a", 0), ("b", 0)]


def test_documents_sorted_null_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("a",)], "s string")
    doc = histograms.histogram_documents(df).first()
    assert [(e.value, e["count"]) for e in doc.entryHistograms] == [(None, 1), ("a", 2), ("b", 1)]


def test_compat_document_too_large_is_an_error(spark):
    df = spark.createDataFrame([(f"{i:050d}",) for i in range(100)], "s string")
    with pytest.raises(histograms.DocumentTooLarge):
        histograms.histogram_documents_compat(df, max_bytes=1000)


def test_copy_onto_itself_is_refused(spark, scratch):
    src = ep.Endpoint(scratch, "parquet", "{table}")
    spark.createDataFrame([(1,)], "a int").write.parquet(src.location("t"))
    with pytest.raises(ep.EndpointError):
        ep.copy_table(spark, src.read(spark, "t"), src, ep.Endpoint(scratch + "/", "parquet", "{table}"), "t")
    assert src.read(spark, "t").count() == 1


def test_manifest_name_clash_is_refused(spark, scratch):
    catalog = spark.createDataFrame([("hr", "copiedTables", "BASE TABLE")], "table_schema string, table_name string, table_type string")
    with pytest.raises(ep.EndpointError):
        ep.copy_manifest(spark, catalog, "hr", ep.Endpoint(scratch, "parquet", "{table}"))


def test_missing_table_and_drift_both_reported(spark, scratch):
    src = ep.Endpoint(f"{scratch}/src", "parquet", "{table}")
    dst = ep.Endpoint(f"{scratch}/dst", "parquet", "{table}")
    spark.createDataFrame([(1, "a")], "id long, s string").write.parquet(src.location("first"))
    spark.createDataFrame([(1, "a"), (2, "b")], "id long, s string").write.parquet(src.location("second"))
    spark.createDataFrame([(1, "a"), (2, "c")], "id long, s string").write.parquet(dst.location("second"))
    got = sorted((r.table_name, r.kind, r.row_id) for r in verify.verify_copy(spark, src, dst, ["first", "second"]).collect())
    assert got == [("first", "missing_table", None), ("second", "source_only", "2"), ("second", "target_only", "2")]
    with pytest.raises(verify.VerificationFailed):
        verify.raise_if_findings(verify.verify_copy(spark, src, dst, ["first", "second"]))


def test_discover_catalog_of_a_folder_and_a_catalog(spark, scratch):
    folder = ep.Endpoint(scratch, "parquet", "{table}.parquet")
    for t in ("alpha", "beta"):
        spark.createDataFrame([(1,)], "a int").write.parquet(folder.location(t))
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{scratch}/not_a_table.csv")
    got = sorted((r.table_schema, r.table_name) for r in ep.discover_catalog(spark, folder, "hr").collect())
    assert got == [("hr", "alpha"), ("hr", "beta")]
    assert ep.table_names(ep.discover_catalog(spark, folder, "hr"), "hr") == ["alpha", "beta"]
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("gamma_view")
    names = {r.table_name for r in ep.discover_catalog(spark, ep.Endpoint("default", "catalog"), "default").collect()}
    assert "gamma_view" in names


def test_row_oriented_source_is_staged_for_profiling(spark, scratch):
    src = ep.Endpoint(f"{scratch}/src", "json", "{table}")
    rows = [(1, "a", None), (2, "b", 2.5), (3, None, 2.5)]
    spark.createDataFrame(rows, "id long, s string, d double").write.json(src.location("t"))
    staged = src.read_columnar(spark, "t")
    assert "staged-" in staged.inputFiles()[0]
    docs = spark.createDataFrame(
        [(f"o{c}", "t", "r1", 0, dt.datetime(2026, 1, 1), c, e, "strict") for c, e in [
            ("id", [{"value": "1", "count": "1"}, {"value": "2", "count": "1"}, {"value": "3", "count": "1"}]),
            ("s", [{"value": "a", "count": "1"}, {"value": "b", "count": "1"}, {"value": None, "count": "1"}]),
            ("d", [{"value": "2.5", "count": "2"}, {"value": None, "count": "1"}]),
        ]],
        st.STORE_SCHEMA,
    )
    assert verify.verify_histograms(spark, src, docs, ["t"]).count() == 0


def test_failed_phase_skips_the_rest(spark, scratch):
    from schemaward.plans.phases import run_all_phases

    src = ep.Endpoint(f"{scratch}/src", "parquet", "{table}")
    spark.createDataFrame([(1, "a")], "id long, s string").write.parquet(src.location("t"))
    catalog = spark.createDataFrame([("hr", "t", "BASE TABLE")], "table_schema string, table_name string, table_type string")
    # Copying onto the source itself is refused, so migration fails.
    rows = {r.phase: (r.status, r.findings) for r in run_all_phases(spark, src, src, f"{scratch}/store", catalog, "hr").collect()}
    assert rows == {"migrate": ("failed", None), "verify_copy": ("skipped", None), "verify_histograms": ("skipped", None)}
    assert src.read(spark, "t").count() == 1


def test_profile_summary_of_empty_and_all_null_columns(spark):
    from schemaward.operators import profile

    tables = {
        "empty": spark.createDataFrame([], "a long"),
        "t": spark.createDataFrame([(None, "x"), (None, "y"), (None, "y")], "a long, b string"),
    }
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile.column_profile_summary(spark, tables).collect()}
    assert got == {
        ("empty", "a"): (0, 0, 0, None, None),
        ("t", "a"): (3, 3, 0, None, None),
        ("t", "b"): (3, 0, 2, "y", 2),
    }


def test_column_summaries_do_not_sort_the_values(spark):
    table = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (3, "b"), (2, "a")], "id long, text string")
    found = profile.column_profile_summary(spark, {"t": table, "none": table.limit(0)})
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("none", "id", 0, 0, 0, None, None),
        ("none", "text", 0, 0, 0, None, None),
        ("t", "id", 5, 0, 3, "2", 2),
        ("t", "text", 5, 1, 2, "a", 2),
    ]
    assert "Sort [" not in found._jdf.queryExecution().executedPlan().toString()
