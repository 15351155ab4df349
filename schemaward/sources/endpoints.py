"""Endpoints: where the tables of a schema live, and how to list, read and write them.

An :class:`Endpoint` names a set of tables behind one location:

* a directory of files (``parquet``, ``orc``, ``json``, ``csv``), one folder or
  file per table, located through a name ``pattern`` such as ``{table}.parquet``;
* a JDBC schema (``format="jdbc"``), with connection ``options``;
* a Spark catalog database (``format="catalog"``).

The catalog of tables and columns is itself a DataFrame: the database's
``information_schema`` for JDBC, or a stored copy of it for file endpoints.
"""

from __future__ import annotations

import os
import posixpath
import re
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

FILE_FORMATS = ("parquet", "orc", "json", "csv")
# Formats whose scans read only the columns a plan needs.
COLUMNAR_FORMATS = ("parquet", "orc", "catalog")
MANIFEST_TABLE = "copiedTables"


class EndpointError(ValueError):
    """A job was asked to do something unsafe with its endpoints."""


@dataclass(frozen=True)
class Endpoint:
    root: str
    format: str = "parquet"
    pattern: str = "{table}"
    options: tuple = field(default_factory=tuple)
    schema: str | None = None
    #: For JDBC: pairs of a table and its range-partition options (``partitionColumn``,
    #: ``lowerBound``, ``upperBound``, ``numPartitions``), used whenever the table is read.
    partitioning: tuple = field(default_factory=tuple)

    # -- locations ---------------------------------------------------------
    def location(self, table: str) -> str:
        if self.format in FILE_FORMATS:
            return f"{self.root.rstrip('/')}/{self.pattern.format(table=table)}"
        if self.format == "jdbc":
            name = self.pattern.format(table=table)
            return f"{self.schema}.{name}" if self.schema else name
        if self.format == "catalog":
            return f"{self.root}.{self.pattern.format(table=table)}"
        raise EndpointError(f"unknown endpoint format {self.format!r}")

    def identity(self, table: str) -> str:
        """A string naming the stored table; equal identities are the same table."""
        if self.format in FILE_FORMATS:
            return _resolved_path(self.location(table))
        if self.format == "jdbc":
            url = dict(self.options).get("url", self.root)
            place = _database_place(url, dict(self.options))
            if place.startswith("mysql:") and self.schema:  # where a schema is a database
                place = f"{place.rpartition('/')[0]}/{self.schema.lower()}"
                return f"jdbc:{place}|{self.pattern.format(table=table).lower()}"
            return f"jdbc:{place}|{self.location(table).lower()}"
        return f"catalog:{self.location(table).lower()}"

    # -- reading -----------------------------------------------------------
    def reader(self, spark: SparkSession):
        r = spark.read.options(**dict(self.options))
        if self.format == "jdbc":
            r = r.format("jdbc").option("url", dict(self.options).get("url", self.root))
            if "preferTimestampNTZ" not in dict(self.options):
                r = r.option("preferTimestampNTZ", "true")
        return r

    def read(self, spark: SparkSession, table: str, partitioning: dict | None = None, schema=None) -> DataFrame:
        """The whole table.  ``partitioning`` passes JDBC range-partition options;
        ``schema`` (a ``StructType``) reads with declared column types instead of
        the ones the source reports."""
        if self.format in FILE_FORMATS:
            r = self.reader(spark).format(self.format)
            if schema is not None:
                r = r.schema(schema)
            return r.load(self.location(table))
        if self.format == "jdbc":
            r = self.reader(spark).option("dbtable", self.location(table))
            if schema is not None:
                r = r.option("customSchema", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields))
            for k, v in (partitioning or dict(self.partitioning).get(table, {})).items():
                r = r.option(k, str(v))
            return r.load()
        return spark.table(self.location(table))

    def read_columnar(self, spark: SparkSession, table: str) -> DataFrame:
        """The table from a columnar source, for plans that scan it once per column.

        Columnar endpoints are read directly.  Other tables (JDBC, CSV, JSON) are
        read once and staged as Parquet in a new folder under the session's
        checkpoint directory, so every later scan reads only its columns and a lost
        executor re-reads the staged copy, not the source."""
        if self.format in COLUMNAR_FORMATS:
            return self.read(spark, table)
        import uuid

        from schemaward.session import checkpoint_root

        staged = f"{checkpoint_root(spark).rstrip('/')}/staged-{uuid.uuid4().hex[:12]}/{table}"
        self.read(spark, table).write.parquet(staged)
        return spark.read.parquet(staged)

    def exists(self, spark: SparkSession, table: str) -> bool:
        if self.format in FILE_FORMATS:
            return path_exists(spark, self.location(table))
        try:
            self.read(spark, table).schema
            return True
        except AnalysisException:
            return False
        except Py4JJavaError as error:
            if self.format == "jdbc" and _is_missing_table(error.java_exception):
                return False
            raise

    # -- writing -----------------------------------------------------------
    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        w = df.write.mode(mode).options(**dict(self.options))
        if self.format in FILE_FORMATS:
            w.format(self.format).save(self.location(table))
        elif self.format == "jdbc":
            w.format("jdbc").option("url", dict(self.options).get("url", self.root)).option(
                "dbtable", self.location(table)
            ).save()
        else:
            w.saveAsTable(self.location(table))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system (local,
    HDFS or an object store alike) without starting a read."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _resolved_path(path: str) -> str:
    """One spelling for each stored file or folder: default file system filled in, ``.`` and
    ``..`` removed, and symbolic links of local paths followed."""
    context = SparkSession.active().sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(context._jsc.hadoopConfiguration())
    whole = files.makeQualified(target).toUri()
    location = posixpath.normpath(whole.getPath())
    if whole.getScheme() == "file":
        location = os.path.realpath(location)
    return f"{whole.getScheme()}://{whole.getAuthority() or ''}{location}"


# SQLSTATE codes by which databases report a table that does not exist.
MISSING_TABLE_STATES = ("42S02", "42P01", "42X05", "42704")


#: Ports that a JDBC URL may leave out, by the name of the database.
DEFAULT_PORTS = {"mysql": 3306, "mariadb": 3306, "postgresql": 5432, "sqlserver": 1433, "db2": 50000}


def _database_place(url: str, options: dict) -> str:
    """Host, port and database of a JDBC URL, whatever its spelling and other parameters.

    Databases without a host in their URL keep all but the parameters."""
    kind, _, rest = url.strip().removeprefix("jdbc:").partition(":")
    kind = {"mariadb": "mysql"}.get(kind.lower(), kind.lower())
    place, *parameters = re.split(r"[?;&]", rest)
    if not place.startswith("//"):
        return f"{kind}:{place}"
    given = {k.strip().lower(): v.strip() for k, _, v in (p.partition("=") for p in parameters)}
    given |= {k.lower(): v for k, v in options.items() if k.lower().startswith("database")}
    host, _, database = place[2:].partition("/")
    name, colon, port = host.rpartition("@")[2].lower().rpartition(":")
    if not (colon and port.isdigit()):
        name, port = host.rpartition("@")[2].lower(), DEFAULT_PORTS.get(kind, "")
    database = database or given.get("databasename") or given.get("database") or ""
    return f"{kind}://{name.strip(':')}:{port}/{database.strip('/').lower()}"


def _is_missing_table(error) -> bool:
    """Whether a Java exception, or one that caused it, says that a table does not exist."""
    while error is not None:
        if "SQL" in error.getClass().getSimpleName():
            return error.getSQLState() in MISSING_TABLE_STATES
        error = error.getCause()
    return False


def refuse_overwriting_sources(src: Endpoint, dst: Endpoint, tables, sources=None) -> None:
    """Refuse, before any write, targets that lie where a source table does.

    Every target of ``tables``, and the manifest's place, is compared with every table of
    ``sources`` (by default ``tables``): a copy of one table could otherwise replace another."""
    places = {src.identity(t): t for t in {*tables, *(sources or ())}}
    for t in [*tables, MANIFEST_TABLE]:
        place = dst.identity(t)
        for source, name in places.items():
            if place == source or place.startswith(f"{source}/") or source.startswith(f"{place}/"):
                raise EndpointError(f"the target of {t!r} is the source table {name!r}")


def refuse_manifest_clash(tables) -> None:
    if MANIFEST_TABLE in set(tables):
        raise EndpointError(f"a source table is named {MANIFEST_TABLE!r}, the manifest's name")


# ---------------------------------------------------------------------------
# Catalog
# ---------------------------------------------------------------------------


CATALOG_SCHEMA = "table_schema string, table_name string, table_type string"
# Table catalog query of databases that offer the standard information schema.
INFORMATION_SCHEMA_TABLES = "select * from information_schema.tables"


def discover_catalog(spark: SparkSession, endpoint: Endpoint, schema: str) -> DataFrame:
    """The endpoint's table catalog: ``table_schema``, ``table_name``, ``table_type`` and, from
    a database, every other column that it lists.

    JDBC endpoints ask the database (option ``catalogQuery`` overrides the
    standard information-schema query, e.g. for databases that list tables
    elsewhere); catalog endpoints list the database's tables; file endpoints list
    the folder and keep the names that fit the endpoint's pattern.  Only names
    are read, never table data.
    """
    if endpoint.format == "jdbc":
        query = dict(endpoint.options).get("catalogQuery", INFORMATION_SCHEMA_TABLES)
        opts = {k: v for k, v in endpoint.options if k != "catalogQuery"}
        return (
            spark.read.format("jdbc").options(**opts)
            .option("url", opts.get("url", endpoint.root))
            .option("query", query)
            .load()
            .transform(lambda rows: rows.toDF(*[name.lower() for name in rows.columns]))
        )
    if endpoint.format == "catalog":
        rows = [
            (schema, t.name, "VIEW" if t.tableType == "VIEW" or t.isTemporary else "BASE TABLE")
            for t in spark.catalog.listTables(endpoint.root)
        ]
        return spark.createDataFrame(rows, CATALOG_SCHEMA)
    prefix, _, suffix = endpoint.pattern.partition("{table}")
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(endpoint.root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(("_", ".")) or not (name.startswith(prefix) and name.endswith(suffix)):
                continue
            table = name[len(prefix): len(name) - len(suffix) if suffix else None]
            if table:
                names.append((schema, table, "BASE TABLE"))
    return spark.createDataFrame(sorted(names), CATALOG_SCHEMA)


def catalog_tables(catalog: DataFrame, schema: str, tables=None) -> DataFrame:
    """Tables of one schema from a table catalog, views included.

    ``schema`` matches exactly, case and spaces included; ``tables`` optionally keeps
    only those names.
    """
    out = catalog.where(F.col("table_schema") == F.lit(schema))
    if tables is not None:
        out = out.where(F.col("table_name").isin(list(tables)))
    return out.select("table_schema", "table_name", "table_type")


def catalog_columns(columns: DataFrame, schema: str) -> DataFrame:
    """Columns of each table of one schema with position and database type."""
    return columns.where(F.col("table_schema") == F.lit(schema)).select(
        "table_name",
        "column_name",
        F.col("ordinal_position").cast("long").alias("ordinal_position"),
        "data_type",
    )


def table_names(catalog: DataFrame, schema: str, tables=None) -> list[str]:
    """Names of the schema's tables, collected to drive the per-table plans.

    The catalog is metadata: one row per table, never table data.
    """
    rows = catalog_tables(catalog, schema, tables).select("table_name").distinct().collect()
    return sorted(r.table_name for r in rows)


def columns_frame(spark: SparkSession, schemas: dict) -> DataFrame:
    """``(table_name, column_name, ordinal_position, type_name)`` of in-memory schemas.

    Built from ``StructType`` metadata, so its size is bounded by the number of
    columns in the schema, not by the data.
    """
    rows = [
        (t, f.name, i + 1, f.dataType.simpleString())
        for t, st in schemas.items()
        for i, f in enumerate(st.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal_position long, type_name string"
    )


# ---------------------------------------------------------------------------
# Scans
# ---------------------------------------------------------------------------


def declared_schema(columns: DataFrame, schema: str, table: str):
    """The ``StructType`` a table declares in the column catalog, in column order,
    database types mapped to Spark types.  Only catalog rows reach the driver."""
    from pyspark.sql import types as T

    from schemaward.functions.values import spark_type_of

    rows = (
        columns.where((F.col("table_schema") == F.lit(schema)) & (F.col("table_name") == F.lit(table)))
        .select("column_name", "ordinal_position", "data_type", "column_type", "is_nullable")
        .distinct()
        .collect()
    )
    fields = [
        T.StructField(r.column_name, spark_type_of(r.data_type, r.column_type), True)
        for r in sorted(rows, key=lambda r: r.ordinal_position)
    ]
    return T.StructType(fields)


def scan_table(
    spark: SparkSession, src: Endpoint, table: str, schema=None
) -> DataFrame:
    """Read a whole table, every row kept, with its declared ``schema`` when given
    (see :func:`declared_schema`).

    File sources are split by Spark, JDBC tables by the endpoint's ``partitioning``.
    """
    return src.read(spark, table, schema=schema)


def range_predicates(column: str, lower, upper, num_partitions: int):
    """Predicates of ``num_partitions`` ranges over ``[lower, upper)`` that together
    cover every row once: the first also takes NULLs and values below ``lower``,
    the last values at or above ``upper``.  This is how Spark splits a JDBC read."""
    c = F.col(column)
    if num_partitions <= 1 or lower is None or upper is None or upper <= lower:
        return [F.lit(True)]
    n = num_partitions
    if isinstance(lower, int) and isinstance(upper, int):
        n = min(n, upper - lower)
        bounds = [lower + (upper - lower) * i // n for i in range(1, n)]
    else:
        bounds = [lower + (upper - lower) * i / n for i in range(1, n)]
    edges = [None, *bounds, None]
    preds = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        if lo is None and hi is None:
            preds.append(F.lit(True))
        elif lo is None:
            preds.append((c < F.lit(hi)) | c.isNull())
        elif hi is None:
            preds.append(c >= F.lit(lo))
        else:
            preds.append((c >= F.lit(lo)) & (c < F.lit(hi)))
    return preds


def scan_table_partitioned(
    spark: SparkSession,
    src: Endpoint,
    table: str,
    column: str,
    num_partitions: int = 8,
    lower=None,
    upper=None,
) -> DataFrame:
    """Read a large table in parallel, every row exactly once.

    A JDBC source is read as ``num_partitions`` ranges of a numeric column.  Missing bounds are
    taken from its least and greatest values; NULLs and values outside the bounds land in the
    first or last range.  Files and catalog tables take one scan, which Spark splits by itself,
    and need no ranges.
    """
    if src.format != "jdbc":
        return src.read(spark, table)
    if lower is None or upper is None:
        stats = src.read(spark, table).agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
        lower = stats.lo if lower is None else lower
        upper = stats.hi if upper is None else upper
    if lower is None or upper is None:
        return src.read(spark, table)
    ranges = {
        "partitionColumn": column,
        "lowerBound": lower,
        "upperBound": upper + 1 if isinstance(upper, int) else upper,
        "numPartitions": num_partitions,
    }
    return src.read(spark, table, ranges)


def table_row_counts(spark: SparkSession, src: Endpoint, tables) -> DataFrame:
    """Exact row count of every table, repeated rows included, in one job."""
    parts = [
        src.read(spark, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count long")
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------


def copy_table(spark: SparkSession, df: DataFrame, src: Endpoint, dst: Endpoint, table: str) -> DataFrame:
    """Replace the same-named target table with ``df``'s rows, unchanged.

    Refuses, before writing, a target that is the source itself (an overwrite would
    truncate the table it reads).  Returns the target read back.
    """
    refuse_overwriting_sources(src, dst, [table])
    dst.write(df, table, mode="overwrite")
    return dst.read(spark, table)


def copy_manifest(spark: SparkSession, catalog: DataFrame, schema: str, dst: Endpoint) -> DataFrame:
    """Overwrite the target's manifest table with the source schema's catalog rows.

    Refuses a source table named like the manifest, which the manifest would
    otherwise replace.  Returns the manifest read back.
    """
    rows = catalog.where(F.col("table_schema") == F.lit(schema))
    refuse_manifest_clash(r.table_name for r in rows.select("table_name").collect())
    dst.write(rows, MANIFEST_TABLE, mode="overwrite")
    return dst.read(spark, MANIFEST_TABLE)
