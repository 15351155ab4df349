"""Checks of stored histograms against the current source tables.

A per-value check would send one count query per stored value.  Here every stored
value text is parsed by its column's type into a canonical key (``N`` for the
NULL marker, ``V`` + strict text for a value, NULL when it does not parse) and
joined with the source's own histogram keyed the same way.  One scan of each
source table and one shuffle join replace the per-value queries; a text that does
not parse has a NULL key and can match nothing, not even the NULL rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaward.functions.values import (
    canonical_key,
    is_null_marker,
    parse_typed,
    render_strict,
    spark_type_of,
    strict_key_of_text,
)
from schemaward.operators.histograms import schema_histograms
from schemaward.session import write_intermediate
from schemaward.sources.endpoints import columns_frame
from schemaward.sources.store import (
    COUNT_TEXT,
    distinct_documents,
    earliest_documents,
    histogram_entries,
    select_runs,
)

# Columns of a histogram finding; kind is count_mismatch, total_mismatch or
# missing_histogram.
FINDING_COLUMNS = ["table_name", "column_name", "kind", "value", "stored_count", "source_count"]


def _by_type(type_col: F.Column, types: dict, fn) -> F.Column:
    """CASE over the type names present in the schema; ``fn(dtype)`` gives each branch."""
    expr = None
    for name, dtype in types.items():
        branch = fn(dtype)
        expr = F.when(type_col == F.lit(name), branch) if expr is None else expr.when(type_col == F.lit(name), branch)
    return expr if expr is not None else F.lit(None)


def _types_of(schemas: dict) -> dict:
    return {f.dataType.simpleString(): f.dataType for st in schemas.values() for f in st.fields}


def _typed_columns(spark: SparkSession, tables: dict) -> DataFrame:
    schemas = {name: df.schema for name, df in tables.items()}
    return columns_frame(spark, schemas)


def source_keys(spark: SparkSession, tables: dict) -> DataFrame:
    """The source's histograms keyed for matching: ``(table_name, column_name, key, count)``."""
    hist = schema_histograms(spark, tables, "strict")
    return hist.select("table_name", "column_name", strict_key_of_text(F.col("value")).alias("key"), "count")


def _run_documents(docs: DataFrame, tables, run: str | None) -> DataFrame:
    """The distinct documents of each table's chosen run; with ``run`` None, ``docs`` are these."""
    if run is None:
        return docs
    docs = docs.where(F.col("collection").isin(list(tables)))
    return distinct_documents(select_runs(docs, run))


def documented_frames(docs: DataFrame, tables: dict, run: str | None = "latest") -> dict:
    """The source tables narrowed to the columns that have a document in the chosen
    run (in any run when ``run`` is None); tables without any are left out.  Recounting other columns could match
    nothing, so their histograms are never computed.  Only column names reach the
    driver."""
    docs = docs.where(F.col("collection").isin(list(tables)))
    if run is not None:
        docs = select_runs(docs, run)
    names = (
        docs.select("collection", "columnName")
        .distinct()
        .collect()
    )
    keep: dict = {}
    for r in names:
        keep.setdefault(r.collection, set()).add(r.columnName)
    out = {}
    for t, df in tables.items():
        cols = [c for c in df.columns if c in keep.get(t, ())]
        if cols:
            out[t] = df.select(*cols)
    return out


def stored_values(docs: DataFrame, tables, run: str | None = "latest") -> DataFrame:
    """Per table, column and stored value text of the chosen run: the summed count
    (NULL when any summed count is not an integer) and whether it is the NULL marker."""
    entries = histogram_entries(_run_documents(docs, tables, run))
    marker = is_null_marker(F.col("value"), F.col("text_format"))
    return entries.groupBy(
        F.col("collection").alias("table_name"), "column_name", "value", marker.alias("is_null")
    ).agg(
        F.when(F.count_if(F.col("count").isNull()) > 0, F.lit(None).cast("long"))
        .otherwise(F.sum("count"))
        .alias("stored_count")
    )


def _with_keys(spark: SparkSession, stored: DataFrame, tables: dict) -> DataFrame:
    """Attach each stored text's canonical key by its column's type; entries for
    names that are not columns of the table are dropped."""
    cols = _typed_columns(spark, tables)
    types = _types_of({n: df.schema for n, df in tables.items()})
    # cols is schema metadata: one row per source column.
    typed = stored.join(F.broadcast(cols.select("table_name", "column_name", "type_name")), ["table_name", "column_name"])
    key = F.when(F.col("is_null"), F.lit("N")).otherwise(
        _by_type(F.col("type_name"), types, lambda dt: canonical_key(F.col("value"), dt, F.lit("strict")))
    )
    return typed.withColumn("key", key)


def value_recount(spark: SparkSession, tables: dict, docs: DataFrame, run: str | None = "latest") -> DataFrame:
    """For each stored value text of each table's chosen run: ``stored_count`` and
    ``source_count``, the current rows it stands for (0 when none match or the text
    does not parse)."""
    stored = _with_keys(spark, stored_values(docs, list(tables), run), tables)
    src = source_keys(spark, documented_frames(docs, tables, run))
    joined = stored.join(src.withColumnRenamed("count", "source_count"), ["table_name", "column_name", "key"], "left")
    return joined.select(
        "table_name",
        "column_name",
        "value",
        "stored_count",
        F.coalesce(F.col("source_count"), F.lit(0)).cast("long").alias("source_count"),
    )


def histogram_drift(spark: SparkSession, tables: dict, docs: DataFrame, run: str = "latest") -> DataFrame:
    """Every value whose count moved between the chosen stored run and the current
    tables, in both directions: ``stored_count`` and ``current_count`` (0 where the
    value is absent on that side) and ``change``.

    Unlike the count check, values that appeared since profiling are listed too.
    Only columns with documents in the run are compared; the missing-histogram
    check covers the others.
    ``value`` is the stored text, or the strict text for values only present now.
    One full outer join of the stored entries with the source histogram on the
    canonical key; stored texts that do not parse stay unmatched."""
    stored = _with_keys(spark, stored_values(docs, list(tables), run), tables).select(
        "table_name", "column_name", "key", F.col("value").alias("stored_value"), "stored_count",
        F.lit(True).alias("_in_store"),
    )
    documented = (
        _run_documents(docs, list(tables), run)
        .select(F.col("collection").alias("table_name"), F.col("columnName").alias("column_name"))
        .distinct()
    )
    hist = schema_histograms(spark, documented_frames(docs, tables, run), "strict")
    # documented has one row per stored column: bounded by the schema.
    current = hist.join(F.broadcast(documented), ["table_name", "column_name"], "left_semi").select(
        "table_name", "column_name", strict_key_of_text(F.col("value")).alias("key"),
        F.col("value").alias("current_value"), F.col("count").alias("current_count"),
    )
    both = stored.join(current, ["table_name", "column_name", "key"], "full_outer")
    in_store = F.col("_in_store").isNotNull()
    s = F.when(in_store, F.col("stored_count")).otherwise(F.lit(0)).cast("long")
    c = F.coalesce("current_count", F.lit(0)).cast("long")
    return both.where(~s.eqNullSafe(c)).select(
        "table_name",
        "column_name",
        F.when(in_store, F.col("stored_value")).otherwise(F.col("current_value")).alias("value"),
        s.alias("stored_count"),
        c.alias("current_count"),
        (c - s).alias("change"),
    )


def check_histogram_counts(spark: SparkSession, tables: dict, docs: DataFrame, run: str | None = "latest") -> DataFrame:
    """``count_mismatch`` for every stored value whose count differs from a recount."""
    rc = value_recount(spark, tables, docs, run)
    return rc.where(~F.col("stored_count").eqNullSafe(F.col("source_count"))).select(
        "table_name", "column_name", F.lit("count_mismatch").alias("kind"), "value", "stored_count", "source_count"
    )


def _row_counts(tables: dict) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _doc_total() -> F.Column:
    return F.aggregate(
        "entryHistograms",
        F.lit(0).cast("long"),
        lambda acc, e: acc
        + F.coalesce(F.when(e["count"].rlike(COUNT_TEXT), e["count"].try_cast("long")), F.lit(0).cast("long")),
    )


def check_histogram_totals(spark: SparkSession, tables: dict, docs: DataFrame, run: str | None = "latest") -> DataFrame:
    """``total_mismatch`` for each documented column whose stored counts do not add
    up to the table's row count.  Empty documents add 0."""
    run_docs = _run_documents(docs, list(tables), run)
    cols = _typed_columns(spark, tables).select("table_name", "column_name")
    totals = (
        run_docs.select(
            F.col("collection").alias("table_name"), F.col("columnName").alias("column_name"), _doc_total().alias("t")
        )
        .groupBy("table_name", "column_name")
        .agg(F.sum("t").alias("stored_count"))
        .join(F.broadcast(cols), ["table_name", "column_name"], "left_semi")  # schema metadata
    )
    counts = _row_counts(tables)
    joined = totals.join(F.broadcast(counts), "table_name")  # one row per table
    return joined.where(F.col("stored_count") != F.col("row_count")).select(
        "table_name",
        "column_name",
        F.lit("total_mismatch").alias("kind"),
        F.lit(None).cast("string").alias("value"),
        F.col("stored_count").cast("long").alias("stored_count"),
        F.col("row_count").cast("long").alias("source_count"),
    )


def check_histogram_missing(spark: SparkSession, tables: dict, docs: DataFrame, run: str | None = "latest") -> DataFrame:
    """``missing_histogram`` for each source column with no document in its table's
    chosen run; documents for unknown names are ignored."""
    chosen = docs if run is None else select_runs(docs.where(F.col("collection").isin(list(tables))), run)
    have = chosen.select(F.col("collection").alias("table_name"), F.col("columnName").alias("column_name")).distinct()
    cols = _typed_columns(spark, tables)
    missing = cols.join(have, ["table_name", "column_name"], "left_anti")
    return missing.select(
        "table_name",
        "column_name",
        F.lit("missing_histogram").alias("kind"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("long").alias("stored_count"),
        F.lit(None).cast("long").alias("source_count"),
    )


def verify_histogram_findings(spark: SparkSession, tables: dict, docs: DataFrame, run: str = "latest") -> DataFrame:
    """All three checks for each source table's chosen run, as one findings frame.

    The run's documents are picked and written once, and feed all three."""
    chosen = write_intermediate(_run_documents(docs, list(tables), run))
    parts = [
        check(spark, tables, chosen, None)
        for check in (check_histogram_counts, check_histogram_totals, check_histogram_missing)
    ]
    return reduce(DataFrame.unionByName, [p.select(*FINDING_COLUMNS) for p in parts])


def verify_histogram_findings_compat(spark: SparkSession, tables: dict, docs: DataFrame) -> DataFrame:
    """The legacy check: per column the earliest written document across all runs
    and chunks; each entry recounted on its own, ``null`` selecting the NULL rows;
    the document's total against the row count; columns without documents."""
    names = list(tables)
    first = write_intermediate(earliest_documents(docs.where(F.col("collection").isin(names))))
    cols = _typed_columns(spark, tables)
    types = _types_of({n: df.schema for n, df in tables.items()})
    known = first.join(
        F.broadcast(cols.select(F.col("table_name").alias("collection"), F.col("column_name").alias("columnName"), "type_name")),
        ["collection", "columnName"],
    )
    entries = histogram_entries(known.drop("type_name")).join(
        F.broadcast(cols.select(F.col("table_name").alias("collection"), "column_name", "type_name")),
        ["collection", "column_name"],
    )
    key = F.when(is_null_marker(F.col("value"), F.col("text_format")), F.lit("N")).otherwise(
        _by_type(F.col("type_name"), types, lambda dt: canonical_key(F.col("value"), dt, F.lit("strict")))
    )
    keyed = entries.select(
        F.col("collection").alias("table_name"), "column_name", "value", F.col("count").alias("stored_count"), key.alias("key")
    )
    src = source_keys(spark, documented_frames(first, tables, None)).withColumnRenamed("count", "source_count")
    counts = (
        keyed.join(src, ["table_name", "column_name", "key"], "left")
        .select(
            "table_name",
            "column_name",
            F.lit("count_mismatch").alias("kind"),
            "value",
            "stored_count",
            F.coalesce("source_count", F.lit(0)).cast("long").alias("source_count"),
        )
        .where(~F.col("stored_count").eqNullSafe(F.col("source_count")))
    )
    totals_per_doc = known.select(
        F.col("collection").alias("table_name"), F.col("columnName").alias("column_name"), _doc_total().alias("stored_count")
    )
    row_counts = _row_counts(tables)
    totals = (
        totals_per_doc.join(F.broadcast(row_counts), "table_name")
        .where(F.col("stored_count") != F.col("row_count"))
        .select(
            "table_name",
            "column_name",
            F.lit("total_mismatch").alias("kind"),
            F.lit(None).cast("string").alias("value"),
            F.col("stored_count").cast("long"),
            F.col("row_count").cast("long").alias("source_count"),
        )
    )
    have = first.select(F.col("collection").alias("table_name"), F.col("columnName").alias("column_name")).distinct()
    missing = cols.join(have, ["table_name", "column_name"], "left_anti").select(
        "table_name",
        "column_name",
        F.lit("missing_histogram").alias("kind"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("long").alias("stored_count"),
        F.lit(None).cast("long").alias("source_count"),
    )
    return reduce(DataFrame.unionByName, [p.select(*FINDING_COLUMNS) for p in (counts, totals, missing)])


# ---------------------------------------------------------------------------
# Parsing and validating the store
# ---------------------------------------------------------------------------


def parse_stored_values(spark: SparkSession, table: str, df: DataFrame, docs: DataFrame, run: str = "latest") -> DataFrame:
    """Each distinct ``(column_name, value)`` of one table's chosen run with
    ``status`` (``null``, ``ok``, ``unparsable``) and ``parsed``, the parsed value
    in strict text form."""
    entries = histogram_entries(select_runs(docs.where(F.col("collection") == F.lit(table)), run))
    pairs = entries.select("column_name", "value", "text_format").distinct()
    cols = _typed_columns(spark, {table: df}).select("column_name", "type_name")
    types = _types_of({table: df.schema})
    typed = pairs.join(F.broadcast(cols), "column_name")  # schema metadata
    marker = is_null_marker(F.col("value"), F.col("text_format"))
    parsed = _by_type(F.col("type_name"), types, lambda dt: render_strict(parse_typed(F.col("value"), dt), dt))
    status = F.when(marker, F.lit("null")).when(parsed.isNotNull(), F.lit("ok")).otherwise(F.lit("unparsable"))
    return typed.select(
        "column_name",
        "value",
        status.alias("status"),
        F.when(status == "ok", parsed).alias("parsed"),
    ).dropDuplicates(["column_name", "value"])


def histogram_bad_entries(
    spark: SparkSession, docs: DataFrame, columns: DataFrame, schema: str, quarantine: str | None = None,
    clean: str | None = None,
) -> DataFrame:
    """Problems that stop a document or entry from being checked.

    Document level (value null): ``unknown_collection``, ``unknown_column`` and
    ``duplicate_document`` (a later copy of a document with the same collection,
    run, chunk, column and multiset of entries).  Entry level, for the other
    documents: ``bad_count`` (not a positive base-10 integer) and ``bad_value``
    (neither ``null`` nor parsable by the column's database type).

    With ``quarantine`` the problems are written to ``<quarantine>/problems`` and
    the flagged documents, unchanged, to ``<quarantine>/documents``; with
    ``clean`` the documents without any problem are written there unchanged.
    """
    from pyspark.sql import Window

    from schemaward.sources.store import DOCUMENT_COLUMNS, document_digest

    cat = columns.where(F.col("table_schema") == F.lit(schema)).select(
        F.col("table_name").alias("collection"), F.col("column_name").alias("columnName"), "data_type", "column_type"
    )
    type_rows = cat.select("data_type", "column_type").distinct().collect()  # distinct type names only
    type_names = {}
    for r in type_rows:
        dt = spark_type_of(r.data_type, r.column_type)
        type_names[dt.simpleString()] = dt
    to_spark = None
    for r in type_rows:
        name = spark_type_of(r.data_type, r.column_type).simpleString()
        cond = (F.col("data_type") == r.data_type) & F.col("column_type").eqNullSafe(F.lit(r.column_type))
        to_spark = F.when(cond, F.lit(name)) if to_spark is None else to_spark.when(cond, F.lit(name))
    cat = cat.select("collection", "columnName", (to_spark if to_spark is not None else F.lit(None)).alias("type_name"))
    tables = cat.select("collection").distinct()

    w = Window.partitionBy("collection", "run_id", "_digest").orderBy("written_at", "oid")
    ranked = (
        docs.withColumn("_digest", document_digest())
        .select("oid", "collection", "columnName", "run_id", "written_at", "_digest")
        .withColumn("_copy", F.row_number().over(w))
    )
    flags = (
        ranked.join(F.broadcast(tables).withColumn("_known_table", F.lit(True)), "collection", "left")
        .join(F.broadcast(cat.withColumn("_known_col", F.lit(True))), ["collection", "columnName"], "left")
        .select(
            "oid",
            "columnName",
            "type_name",
            F.when(F.col("_known_table").isNull(), F.lit("unknown_collection"))
            .when(F.col("_known_col").isNull(), F.lit("unknown_column"))
            .when(F.col("_copy") > 1, F.lit("duplicate_document"))
            .alias("doc_reason"),
        )
    )
    doc_problems = flags.where(F.col("doc_reason").isNotNull()).select(
        "oid", F.col("columnName").alias("column_name"), F.lit(None).cast("string").alias("value"),
        F.col("doc_reason").alias("reason"),
    )
    ok_docs = flags.where(F.col("doc_reason").isNull()).select("oid", "type_name")
    entries = histogram_entries(docs.join(ok_docs.select("oid"), "oid", "left_semi")).join(ok_docs, "oid")
    count_ok = F.col("count").isNotNull() & (F.col("count") > 0)
    parsed_ok = F.when(is_null_marker(F.col("value"), F.col("text_format")), F.lit(True)).otherwise(
        _by_type(F.col("type_name"), type_names, lambda dt: parse_typed(F.col("value"), dt).isNotNull())
    )
    entry_problems = entries.select(
        "oid",
        "column_name",
        "value",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(~count_ok, F.lit("bad_count")),
                    F.when(~F.coalesce(parsed_ok, F.lit(False)), F.lit("bad_value")),
                )
            )
        ).alias("reason"),
    )
    problems = doc_problems.unionByName(entry_problems)
    if quarantine is not None:
        problems.write.mode("overwrite").parquet(f"{quarantine}/problems")
        problems = spark.read.parquet(f"{quarantine}/problems")
        flagged = problems.select("oid").distinct()
        docs.join(flagged, "oid", "left_semi").write.mode("overwrite").parquet(f"{quarantine}/documents")
    if clean is not None:
        bad_oids = problems.select("oid").distinct()
        docs.join(bad_oids, "oid", "left_anti").select(*DOCUMENT_COLUMNS, "text_format").write.mode(
            "overwrite"
        ).parquet(clean)
    return problems
