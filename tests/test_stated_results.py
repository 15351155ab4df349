"""Small inputs with the results written out by hand."""

import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from schemaward.functions import fingerprint, values
from schemaward.operators import checks, diff, histograms
from schemaward.plans import phases
from schemaward.sources import endpoints as ep
from schemaward.sources import store


@pytest.mark.parametrize(
    "text, kind, value",
    [
        ("5", "int", 5), ("-5", "int", -5), ("5\n", "int", None), ("5.0", "int", None),
        ("0E-8", "decimal(12,2)", Decimal("0.00")), ("1.5e1", "decimal(12,2)", Decimal("15.00")),
        ("4.0\n", "float", None), ("2024-01-02\n", "date", None), ("2024-01-02 03:04:05.0\n", "timestamp_ntz", None),
    ],
)
def test_parsed_texts(spark, text, kind, value):
    kind = spark.createDataFrame([], f"v {kind}").schema["v"].dataType
    parsed = spark.createDataFrame([(text,)], "t string").select(values.parse_typed("t", kind)).first()[0]
    assert parsed == value


def test_counts_have_signs_and_nothing_else(spark):
    rows = spark.createDataFrame([(c,) for c in ("7", "-5", "+3", "7\n", "17.0", "", None)], "c string")
    assert [r[0] for r in rows.select(store.parse_count(F.col("c"))).collect()] == [7, -5, 3, None, None, None, None]


def _documents(spark, entries):
    """Stored documents made for the test: (oid, chunk, entries) of column ``v`` of table ``t``."""
    schema = (
        "oid string, collection string, run_id string, chunk int, written_at timestamp_ntz, columnName string,"
        " entryHistograms array<struct<value:string,count:string>>, text_format string"
    )
    rows = [(oid, "t", "r1", chunk, None, "v", pairs, None) for oid, chunk, pairs in entries]
    return spark.createDataFrame(rows, schema)


def test_chunks_add_up_and_a_repeated_document_counts_once(spark):
    docs = _documents(
        spark,
        [
            ("a", 0, [("1", "2"), ("null", "1")]),
            ("b", 1, [("1", "1"), ("2", "-5")]),
            ("c", 1, [("2", "-5"), ("1", "1")]),
        ],
    )
    table = spark.createDataFrame([(1,), (1,), (1,), (None,)], "v int")
    found = {r.value: (r.stored_count, r.source_count) for r in checks.value_recount(spark, {"t": table}, docs).collect()}
    assert found == {"1": (3, 3), "null": (1, 1), "2": (-5, 0)}


def test_recount_without_documents_is_empty(spark):
    table = spark.createDataFrame([(1,)], "v int")
    assert checks.value_recount(spark, {"t": table}, _documents(spark, []).limit(0)).count() == 0


@pytest.mark.parametrize("sums", [(0, 0, 0, 0), (1, 2, 3, 4), (65535, 65535, 65535, 65536), (1 << 40, 7, 1 << 33, (1 << 45) - 1)])
def test_checksum_folds_like_integers(spark, sums):
    row = spark.createDataFrame([sums], "a long, b long, c long, d long")
    total = sum(s << 16 * (3 - i) for i, s in enumerate(sums)) % 2**64
    assert row.select(diff.fold_sums("a", "b", "c", "d")).first()[0] == f"{total:016x}"


def test_legacy_text_of_a_time_ignores_the_sessions_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    row = spark.createDataFrame([(1,)], "id int").select(
        "id",
        F.lit("2024-03-31 02:30:05").cast("timestamp_ntz").alias("a"),
        F.lit("2024-03-31 02:30:00").cast("timestamp_ntz").alias("b"),
        F.lit(0).alias("last"),
    )
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
        assert fingerprint.row_serialize(row, "compat").first().payload == "2024-03-31T02:30:052024-03-31T02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_legacy_hash_is_the_same_in_slices(monkeypatch):
    texts = pd.Series(["abc", "", "x" * 50, "é🙂", "last"], index=[3, 4, 5, 6, 7])
    whole = fingerprint.polynomial_hash.func(texts)
    monkeypatch.setattr(fingerprint, "HASHED_UNITS", 5)
    assert fingerprint.polynomial_hash.func(texts).tolist() == whole.tolist()
    assert whole.tolist()[:2] == [(ord("a") * 131 + ord("b")) * 131 + ord("c"), 0]


def test_legacy_check_of_a_reordered_copy_gives_findings(spark):
    source = spark.createDataFrame([(1, "a", "b", 2)], "id int, x string, y string, z int")
    found = diff.side_counts(source, source.select("y", "x", "id", "z"), "compat").collect()
    assert sorted((r.n_source, r.n_target) for r in found) == [(0, 1), (1, 0)]


def test_document_size_counts_fields_and_indexes(spark):
    keys = spark.range(1_000_000, 1_400_000).select(F.col("id").alias("k"))
    with pytest.raises(histograms.DocumentTooLarge):
        histograms.histogram_documents_compat(keys, max_bytes=16 << 20)


@pytest.mark.parametrize(
    "name, column, kind",
    [("int", "int unsigned", "bigint"), ("bigint", "bigint unsigned", "decimal(20,0)"), ("bigint unsigned", None, "decimal(20,0)"),
     ("year", "year", "int"), ("time", "time", "string"), ("int", "int", "int"), ("tinyint", "tinyint unsigned", "int")],
)
def test_database_types(name, column, kind):
    assert values.spark_type_of(name, column).simpleString() == kind


def _schema(spark, folder, tables):
    for name in tables:
        spark.createDataFrame([(1, name)], "id int, s string").write.parquet(f"{folder}/{name}.parquet")
    rows = [("hr", name, "BASE TABLE") for name in tables]
    return spark.createDataFrame(rows, "table_schema string, table_name string, table_type string")


def test_second_phase_counts_a_planted_difference(spark, scratch, monkeypatch):
    catalog = _schema(spark, f"{scratch}/in", ["x"])
    source = ep.Endpoint(f"{scratch}/in", "parquet", "{table}.parquet")
    target = ep.Endpoint(f"{scratch}/out", "parquet", "{table}.parquet")
    real = phases.migrate_schema

    def migrate_and_spoil(*args, **options):
        real(*args, **options)
        spark.createDataFrame([(1, "changed")], "id int, s string").write.mode("overwrite").parquet(target.location("x"))

    monkeypatch.setattr(phases, "migrate_schema", migrate_and_spoil)
    found = phases.run_all_phases(spark, source, target, f"{scratch}/store", catalog, "hr").collect()
    assert [(r.status, r.findings) for r in found] == [("passed", 0), ("failed", 2), ("skipped", None)]
