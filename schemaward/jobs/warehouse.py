"""Ready-to-run jobs over a warehouse directory.

The directory holds one Parquet table per name: the source schema's tables
(``staff.parquet``), their earlier copies in the target schema
(``staff_copy.parquet``), the database catalog (``schema_tables``,
``schema_columns``), the histogram store (``histogram_docs``) and a store grown over many
runs (``histogram_archive``).  Every job takes
``(spark, data_dir)`` and returns a DataFrame; jobs that write take their output
locations from :func:`work_dir`, a fresh folder under the session's checkpoint
directory.
"""

from __future__ import annotations

import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaward.functions import fingerprint as fpr
from schemaward.functions import values as val
from schemaward.operators import archive, checks, column_sets, diff, digest_tree, drift_causes, histograms, keys
from schemaward.operators import profile, row_pairs, targets
from schemaward.plans import masking, migrate, phases, refresh, repair, verify
from schemaward.sources import dump, dump_types, ranges
from schemaward.sources import endpoints as ep
from schemaward.session import checkpoint_root
from schemaward.sources import store as st

SOURCE_SCHEMA, TARGET_SCHEMA = "hr", "hr_copy"
# Source tables and the name of each one's copy in the target schema.
COPY_OF = {"staff": "staff_copy", "salary_history": "salary_history_copy"}


def source(data_dir: str) -> ep.Endpoint:
    """The source schema: one Parquet table per name in the folder."""
    return ep.Endpoint(data_dir, "parquet", "{table}.parquet")


def copies(data_dir: str) -> ep.Endpoint:
    """The target schema of an earlier copy: ``<table>_copy.parquet`` in the folder."""
    return ep.Endpoint(data_dir, "parquet", "{table}_copy.parquet")


def store_path(data_dir: str) -> str:
    """The histogram store of earlier profiling runs."""
    return f"{data_dir.rstrip('/')}/histogram_docs.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One source table (or catalog table) of the folder."""
    return source(data_dir).read(spark, table)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The database's table catalog rows."""
    return read(spark, data_dir, "schema_tables")


def source_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the source schema's tables, from the catalog (metadata only)."""
    return ep.table_names(catalog(spark, data_dir), SOURCE_SCHEMA)


def frames(spark: SparkSession, data_dir: str, names=None) -> dict:
    """Source tables by name, as DataFrames."""
    names = names if names is not None else source_tables(spark, data_dir)
    return {t: read(spark, data_dir, t) for t in names}


def docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in the histogram store."""
    return st.scan_store(spark, store_path(data_dir))


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder for this job's outputs under the session's checkpoint directory,
    which on a cluster is a shared file system every executor can reach."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------------------
# Histograms
# ---------------------------------------------------------------------------


def column_histogram(spark, data_dir):
    """Rows per distinct ``staff.dept_no`` value, NULL its own group."""
    return histograms.column_histogram(read(spark, data_dir, "staff"), "dept_no")


def table_histograms(spark, data_dir):
    """Every column of ``staff``: value counts in strict text form."""
    return histograms.table_histograms(read(spark, data_dir, "staff"), "strict")


def table_histograms_compat(spark, data_dir):
    """Every column of ``staff`` in the legacy profiler's text forms."""
    return histograms.table_histograms(read(spark, data_dir, "staff"), "compat")


def schema_histograms(spark, data_dir):
    """Every column of every source table, one long result."""
    return histograms.schema_histograms(spark, frames(spark, data_dir), "strict")


def histogram_documents(spark, data_dir):
    """One document per ``staff`` column with its sorted (value, count) entries."""
    return histograms.histogram_documents(read(spark, data_dir, "staff"), "strict")


def histogram_documents_compat(spark, data_dir):
    """``staff`` documents in the legacy store format; fails if one is too large to store."""
    return histograms.histogram_documents_compat(read(spark, data_dir, "staff"))


def histogram_documents_chunked(spark, data_dir):
    """``staff`` documents split by value hash into chunks of about 1 MB."""
    return histograms.histogram_documents_chunked(read(spark, data_dir, "staff"), limit=1_000_000)


def histogram_totals(spark, data_dir):
    """Distinct documents and the sum of their counts per table, run and column."""
    return histograms.histogram_totals(docs(spark, data_dir))


def histogram_merge_chunks(spark, data_dir):
    """One merged histogram per table, run and column from chunked and repeated documents."""
    entries = st.histogram_entries(st.distinct_documents(docs(spark, data_dir)))
    return histograms.merged_histograms(entries)


def histogram_run_diff(spark, data_dir):
    """Values of ``staff`` whose stored count changed between the two profiling runs."""
    staff_docs = st.distinct_documents(st.histogram_store_scan(spark, store_path(data_dir), "staff"))
    entries = histograms.merged_histograms(st.histogram_entries(staff_docs))
    return histograms.histogram_run_diff(entries, "2026-11-01T02:00:00Z", "2026-11-24T02:00:00Z")


def histogram_store_runs(spark, data_dir):
    """The profiling runs in the store with document counts and write times."""
    return st.runs_in_store(docs(spark, data_dir))


# ---------------------------------------------------------------------------
# Store
# ---------------------------------------------------------------------------


def histogram_store_scan(spark, data_dir):
    """Every stored document of the ``staff`` collection, as stored."""
    return st.histogram_store_scan(spark, store_path(data_dir), "staff").select(*st.DOCUMENT_COLUMNS)


def histogram_lookup(spark, data_dir):
    """The ``rating`` documents of the latest ``staff`` run."""
    return st.histogram_lookup(spark, store_path(data_dir), "staff", "rating", "latest").select(*st.DOCUMENT_COLUMNS)


def histogram_entries(spark, data_dir):
    """Every stored entry with its count parsed as an integer."""
    return st.histogram_entries(docs(spark, data_dir)).select(
        "oid", "collection", "run_id", "chunk", "column_name", "value", "count"
    )


def histogram_store_append(spark, data_dir):
    """Append the histograms of ``departments`` to a new store as run ``R1``."""
    store = work_dir(spark, "store")
    return migrate.histogram_store_append(spark, read(spark, data_dir, "departments"), store, "departments", "R1")


def histogram_bad_entries(spark, data_dir):
    """Documents and entries of the store that cannot be checked, written to a quarantine folder."""
    out = work_dir(spark, "quarantine")
    return checks.histogram_bad_entries(
        spark,
        docs(spark, data_dir),
        read(spark, data_dir, "schema_columns"),
        SOURCE_SCHEMA,
        quarantine=f"{out}/quarantine",
        clean=f"{out}/clean",
    )


def _archive(spark, data_dir):
    """Every document of the store grown over many runs."""
    return st.scan_store(spark, f"{data_dir.rstrip('/')}/histogram_archive.parquet")


def compact_histogram_store(spark, data_dir):
    """The archived runs rewritten with every value of a column once; unusable counts set aside."""
    out = work_dir(spark, "compacted")
    return archive.compact_histogram_store(_archive(spark, data_dir), f"{out}/store", f"{out}/faulty-entries")


def histogram_lifetimes(spark, data_dir):
    """The archived runs stored as the times for which each value kept its count."""
    return archive.write_lifetimes(_archive(spark, data_dir), work_dir(spark, "lifetimes")).select(
        "collection", "column_name", "value", "first_run", "last_run", "count"
    )


def histogram_timeline(spark, data_dir):
    """How far each archived column's distribution moved since the run before."""
    return archive.histogram_timeline(_archive(spark, data_dir))


# ---------------------------------------------------------------------------
# Fingerprints and diffs
# ---------------------------------------------------------------------------


def row_serialize(spark, data_dir):
    """The strict payload text of every ``salary_history`` row."""
    return fpr.row_serialize(read(spark, data_dir, "salary_history"), "strict")


def row_fingerprint(spark, data_dir):
    """The SHA-256 fingerprint of every ``salary_history`` row."""
    return fpr.row_fingerprint(read(spark, data_dir, "salary_history"), "strict")


def row_fingerprint_compat(spark, data_dir):
    """The legacy 64-bit polynomial fingerprint of every ``staff`` row."""
    return fpr.row_fingerprint(read(spark, data_dir, "staff"), "compat")


def fingerprint_index(spark, data_dir):
    """Distinct ``salary_history`` fingerprints with row counts and a labelling row id."""
    return diff.fingerprint_index(read(spark, data_dir, "salary_history"), "strict")


def comparison_projection(spark, data_dir):
    """``staff`` rows split into row id and the legacy positional comparison window."""
    return fpr.comparison_projection(read(spark, data_dir, "staff"), "compat")


def _pair(spark, data_dir, table):
    """A source table and its earlier copy."""
    return read(spark, data_dir, table), copies(data_dir).read(spark, table)


def diff_source_only(spark, data_dir):
    """``salary_history`` rows missing from (or fewer in) its copy."""
    return diff.diff_source_only(*_pair(spark, data_dir, "salary_history"))


def diff_target_only(spark, data_dir):
    """Rows of the ``salary_history`` copy missing from (or fewer in) the source."""
    return diff.diff_target_only(*_pair(spark, data_dir, "salary_history"))


def diff_changed_rows(spark, data_dir):
    """``staff`` row ids whose rows differ from the copy, with the changed columns."""
    return diff.diff_changed_rows(*_pair(spark, data_dir, "staff"))


def duplicate_rows(spark, data_dir):
    """Whole ``salary_history`` rows stored more than once."""
    return diff.duplicate_rows(read(spark, data_dir, "salary_history"))


def repeated_row_ids(spark, data_dir):
    """Row ids carried by several rows in ``staff``, its copy and ``departments``."""
    tables = {
        "staff": read(spark, data_dir, "staff"),
        "staff_copy": copies(data_dir).read(spark, "staff"),
        "departments": read(spark, data_dir, "departments"),
    }
    return diff.repeated_row_ids(tables)


def _five_tables(spark, data_dir):
    """The source tables and both copies."""
    tables = frames(spark, data_dir)
    for t, copy_name in COPY_OF.items():
        tables[copy_name] = copies(data_dir).read(spark, t)
    return tables


def table_checksum(spark, data_dir):
    """Row count and order-independent checksum of each source table and copy."""
    return diff.table_checksum(spark, _five_tables(spark, data_dir))


def compare_row_counts(spark, data_dir):
    """Row counts of each source table beside its copy."""
    src = frames(spark, data_dir)
    dst = copies(data_dir)
    tgt = {t: dst.read(spark, t) if dst.exists(spark, t) else None for t in src}
    return profile.compare_row_counts(src, tgt)


# ---------------------------------------------------------------------------
# Values and predicates
# ---------------------------------------------------------------------------


def render_values(spark, data_dir):
    """Every ``staff`` value in its strict text form."""
    return val.render_values(read(spark, data_dir, "staff"), "strict")


def round_timestamps(spark, data_dir):
    """``salary_history`` with its timestamps rounded to whole seconds, halves down."""
    return val.round_timestamps(read(spark, data_dir, "salary_history"), "down")


def parse_stored_value(spark, data_dir):
    """Each stored value text of the latest ``staff`` run read back by its column's type."""
    return checks.parse_stored_values(spark, "staff", read(spark, data_dir, "staff"), docs(spark, data_dir))


def match_null(spark, data_dir):
    """NULL rows per ``staff`` column: what a stored ``null`` selects."""
    return profile.null_counts(read(spark, data_dir, "staff"))


def _matches(spark, data_dir, column):
    """Rows each stored text of one ``staff`` column selects, compared as values."""
    staff = read(spark, data_dir, "staff").select(column)
    rc = checks.value_recount(spark, {"staff": staff}, docs(spark, data_dir), "latest")
    return rc.select("value", F.col("source_count").alias("rows"))


def match_datetime(spark, data_dir):
    """Rows each stored ``updated_at`` text selects, compared as timestamps."""
    return _matches(spark, data_dir, "updated_at")


def match_float(spark, data_dir):
    """Rows each stored ``rating`` text selects, compared in single precision."""
    return _matches(spark, data_dir, "rating")


def match_bit(spark, data_dir):
    """Rows each stored ``is_active`` text selects, compared as booleans."""
    return _matches(spark, data_dir, "is_active")


def match_exact(spark, data_dir):
    """Rows each stored ``dept_no`` text selects, byte for byte."""
    return _matches(spark, data_dir, "dept_no")


# ---------------------------------------------------------------------------
# Catalog, scans and copies
# ---------------------------------------------------------------------------


def catalog_tables(spark, data_dir):
    """Tables of the source schema from the catalog, views included."""
    return ep.catalog_tables(catalog(spark, data_dir), SOURCE_SCHEMA)


def catalog_columns(spark, data_dir):
    """Columns of the source schema's tables with position and database type."""
    return ep.catalog_columns(read(spark, data_dir, "schema_columns"), SOURCE_SCHEMA)


def scan_table(spark, data_dir):
    """All of ``salary_history`` with the types the column catalog declares,
    spread over the session's parallelism."""
    declared = ep.declared_schema(read(spark, data_dir, "schema_columns"), SOURCE_SCHEMA, "salary_history")
    return ep.scan_table(
        spark, source(data_dir), "salary_history", schema=declared
    )


def scan_table_partitioned(spark, data_dir):
    """``salary_history`` read as eight ranges of ``approved_by``, NULLs included."""
    return ep.scan_table_partitioned(spark, source(data_dir), "salary_history", "approved_by", 8)


def balanced_read_ranges(spark, data_dir):
    """``salary_history`` read by 32 ranges of employees with similar numbers of rows."""
    return ranges.balanced_ranges(spark, source(data_dir), "salary_history", "emp_no", 32)


def table_row_counts(spark, data_dir):
    """Exact row count of each source table."""
    return ep.table_row_counts(spark, source(data_dir), source_tables(spark, data_dir))


def copy_table(spark, data_dir):
    """``staff`` copied to a new target folder and read back."""
    dst = ep.Endpoint(work_dir(spark, "target"), "parquet", "{table}")
    return ep.copy_table(spark, read(spark, data_dir, "staff"), source(data_dir), dst, "staff")


def copy_manifest(spark, data_dir):
    """The manifest of the source schema written to a new target folder and read back."""
    dst = ep.Endpoint(work_dir(spark, "target"), "parquet", "{table}")
    return ep.copy_manifest(spark, catalog(spark, data_dir), SOURCE_SCHEMA, dst)


def copy_schema_with_manifest(spark, data_dir):
    """Every source table copied to a new target, then the manifest."""
    dst = ep.Endpoint(work_dir(spark, "target"), "parquet", "{table}")
    return migrate.copy_schema_with_manifest(spark, source(data_dir), dst, catalog(spark, data_dir), SOURCE_SCHEMA)


def migrate_schema(spark, data_dir):
    """Copy and profile every source table into a new target and store, then the manifest."""
    out = work_dir(spark, "migration")
    dst = ep.Endpoint(f"{out}/target", "parquet", "{table}")
    return migrate.migrate_schema(spark, source(data_dir), dst, f"{out}/store", catalog(spark, data_dir), SOURCE_SCHEMA)


def profile_schema_to_store(spark, data_dir):
    """Histograms of every source column appended to a new store as one run."""
    store = work_dir(spark, "store")
    return migrate.profile_schema_to_store(spark, source(data_dir), store, catalog(spark, data_dir), SOURCE_SCHEMA)


def refresh_profile(spark, data_dir):
    """The profile of each earlier copy brought up to date with its source from the changed rows.

    Copies hold timestamps in whole seconds, so both states are compared and profiled that way."""
    store = work_dir(spark, "store")
    refreshed = []
    for table in COPY_OF:
        now, before = (val.round_timestamps(df, "up") for df in _pair(spark, data_dir, table))
        migrate.histogram_store_append(spark, before, store, table, "R1")
        merged = refresh.refresh_profile(spark, store, table, refresh.row_changes(before, now), "R1", "R2")
        refreshed.append(merged.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, refreshed)


def run_all_phases(spark, data_dir):
    """Migrate into a new target and store, then verify both; one row per phase."""
    out = work_dir(spark, "phases")
    dst = ep.Endpoint(f"{out}/target", "parquet", "{table}")
    return phases.run_all_phases(
        spark, source(data_dir), dst, f"{out}/store", catalog(spark, data_dir), SOURCE_SCHEMA
    )


# ---------------------------------------------------------------------------
# Verification
# ---------------------------------------------------------------------------


def verify_copy(spark, data_dir):
    """Differences between each source table and its copy; timestamps rounded half down."""
    return verify.verify_copy(spark, source(data_dir), copies(data_dir), source_tables(spark, data_dir), "strict", "down")


def verify_copy_half_up(spark, data_dir):
    """As the copy check, for targets that rounded exact half seconds up."""
    return verify.verify_copy(spark, source(data_dir), copies(data_dir), source_tables(spark, data_dir), "strict", "up")


def verify_copy_unrounded(spark, data_dir):
    """As the copy check, comparing timestamps to the microsecond."""
    return verify.verify_copy(spark, source(data_dir), copies(data_dir), source_tables(spark, data_dir), "strict", "none")


def verify_copy_compat(spark, data_dir):
    """The legacy copy check: positional window, text payload, 64-bit hash."""
    return verify.verify_copy(spark, source(data_dir), copies(data_dir), source_tables(spark, data_dir), "compat", "down")


def verify_copy_summary(spark, data_dir):
    """Per source table: status, rows on each side and the surplus on each side."""
    return verify.verify_copy_summary(spark, source(data_dir), copies(data_dir), source_tables(spark, data_dir))


def histogram_drift(spark, data_dir):
    """Values whose count moved between each table's latest stored run and now."""
    return checks.histogram_drift(spark, frames(spark, data_dir), docs(spark, data_dir))


def locate_copy_drift(spark, data_dir):
    """Ranges of ten employee numbers in which a copy differs from its source.

    Both copies hold timestamps in whole seconds, exact halves rounded up."""
    store = work_dir(spark, "digests")
    found = [
        digest_tree.locate_drift(spark, source(data_dir), copies(data_dir), table, f"{store}/{table}", "emp_no")
        for table in COPY_OF
    ]
    return reduce(DataFrame.unionByName, found)


def explain_copy_drift(spark, data_dir):
    """Which conversions altered the values of ``staff`` in its earlier copy, by column."""
    staff, copied = read(spark, data_dir, "staff"), copies(data_dir).read(spark, "staff")
    return drift_causes.explain_copy_drift(staff, copied, "emp_no")


def pair_changed_rows(spark, data_dir):
    """Changed pay changes beside their copies; no column of the table identifies its rows."""
    history, copied = read(spark, data_dir, "salary_history"), copies(data_dir).read(spark, "salary_history")
    return row_pairs.pair_changed_rows(history, copied)


def check_copy_schema(spark, data_dir):
    """Source tables whose copy is missing or differs in column names or types."""
    return verify.check_copy_schema(spark, source(data_dir), copies(data_dir), source_tables(spark, data_dir))


def repair_copy(spark, data_dir):
    """Each earlier copy brought back in line with its source, in a new folder."""
    repaired = ep.Endpoint(work_dir(spark, "repaired"), "parquet", "{table}")
    return repair.repair_copy(spark, source(data_dir), copies(data_dir), repaired, source_tables(spark, data_dir))


def preflight_target_types(spark, data_dir):
    """Source values that the target's column types cannot hold unchanged."""
    columns = read(spark, data_dir, "schema_columns")
    return targets.preflight_target_types(spark, source(data_dir), columns, SOURCE_SCHEMA, TARGET_SCHEMA)


def check_target_constraints(spark, data_dir):
    """Copied rows that break the constraints of the source schema."""
    columns = read(spark, data_dir, "schema_columns")
    offending = work_dir(spark, "offending-rows")
    return targets.check_target_constraints(spark, copies(data_dir), columns, SOURCE_SCHEMA, offending)


def masked_copy(spark, data_dir, secret=None):
    """``staff`` for a test system, without its personal values; a new secret if none is given."""
    personal = ["first_name", "last_name", "email", "photo_sha", "notes"]
    target = ep.Endpoint(work_dir(spark, "masked"), "parquet", "{table}")
    return masking.masked_copy(spark, source(data_dir), target, "staff", personal, secret or secrets.token_hex(32))


def infer_dump_types(spark, data_dir):
    """Types of the time-clock dump's fields, found from its lines, which are loaded by them."""
    lines = read(spark, data_dir, "clock_dump")
    types = dump_types.infer_dump_types(lines).orderBy("position")
    found = types.collect()
    out = work_dir(spark, "inferred-dump")
    dump_types.load_inferred(lines, [f.type for f in found], f"{out}/table", f"{out}/unfit-lines")
    return spark.createDataFrame(found, types.schema)


def load_table_dump(spark, data_dir):
    """Rows of the time-clock table from its text dump; lines that do not fit are set aside."""
    return dump.load_clock_dump(read(spark, data_dir, "clock_dump"), work_dir(spark, "unfit-lines"))


def _histogram_findings(spark, data_dir, run="latest", mode="strict"):
    """Findings of the histogram check for one run choice and mode."""
    return verify.verify_histograms(spark, source(data_dir), docs(spark, data_dir), source_tables(spark, data_dir), run, mode)


def verify_histograms(spark, data_dir):
    """Wrong counts, wrong totals and missing documents of each table's latest run."""
    return _histogram_findings(spark, data_dir)


def verify_histograms_first_run(spark, data_dir):
    """The histogram check against each table's earliest run."""
    return _histogram_findings(spark, data_dir, run="first")


def verify_histograms_compat(spark, data_dir):
    """The legacy histogram check: earliest document per column, entries one by one."""
    return _histogram_findings(spark, data_dir, mode="compat")


def value_recount(spark, data_dir):
    """Each stored value of ``staff`` and ``departments`` beside a recount of the current rows."""
    tables = frames(spark, data_dir, ["staff", "departments"])
    return checks.value_recount(spark, tables, docs(spark, data_dir))


def check_histogram_counts(spark, data_dir):
    """Stored values whose count differs from a recount."""
    return checks.check_histogram_counts(spark, frames(spark, data_dir), docs(spark, data_dir))


def check_histogram_totals(spark, data_dir):
    """Documented columns whose stored counts do not add up to the row count."""
    return checks.check_histogram_totals(spark, frames(spark, data_dir), docs(spark, data_dir))


def check_histogram_missing(spark, data_dir):
    """Source columns without a document in their table's latest run."""
    return checks.check_histogram_missing(spark, frames(spark, data_dir), docs(spark, data_dir))


# ---------------------------------------------------------------------------
# Profiles
# ---------------------------------------------------------------------------


def column_profile_summary(spark, data_dir):
    """Rows, NULLs, distinct values and the most frequent value of every source column."""
    return profile.column_profile_summary(spark, frames(spark, data_dir))


def foreign_key_candidates(spark, data_dir):
    """Source columns that share values with a key, and how many rows point nowhere."""
    return keys.foreign_key_candidates(spark, frames(spark, data_dir))


def composite_keys(spark, data_dir):
    """Every smallest set of up to three source columns that identifies rows."""
    return column_sets.composite_keys(spark, frames(spark, data_dir))


def column_dependencies(spark, data_dir):
    """Which source columns determine which others, alone or in pairs."""
    return column_sets.column_dependencies(spark, frames(spark, data_dir))


def approx_column_sizes(spark, data_dir):
    """Cheap estimates of distinct values and text size per column, to plan chunking."""
    return profile.approx_column_sizes(frames(spark, data_dir, ["staff", "salary_history"]))


def half_second_timestamps(spark, data_dir):
    """Timestamps on an exact half second, which round differently in copies."""
    return profile.half_second_timestamps(frames(spark, data_dir))


def null_text_collisions(spark, data_dir):
    """String columns where NULL and the text null would merge in the legacy store format."""
    return profile.null_text_collisions(frames(spark, data_dir))

