"""Where a copy differs from its source, by trees of digests over ranges of a key.

Every row adds its SHA-256 digest, cut into numbers, to the sums of its range.  Sums do not
depend on the order of rows, add up over files and tasks, and differ as soon as the rows do.
Ranges are the leaves of a tree: up to 64 neighbours share a node, whose digest is taken over
theirs, up to one node for the table.  Two tables are compared from the top down, and only rows
of ranges that differ are read.

Sums are kept for every file of a table, and a tree for every set of files: a later check reads
rows of new files only, and none of an unchanged table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaward.functions.fingerprint import fingerprint_frame
from schemaward.functions.values import column
from schemaward.session import write_intermediate
from schemaward.sources.endpoints import FILE_FORMATS, Endpoint, path_exists

#: Neighbours that share a node of the tree, as a power of two.
NODE_BITS = 6
#: Two-byte numbers that a digest is cut into; their sums stay exact for 2^47 rows.
PARTS = [f"s{i}" for i in range(16)]
FILE = ["file", "changed", "length"]
TREE = "node long, rows long, digest string, level int"


def range_sums(rows: DataFrame, key: str, width: int, tie: str, keep: list[str] = ()) -> DataFrame:
    """Rows and sums of their digests for each range of ``width`` keys, and of null keys."""
    table = [name for name in rows.columns if name not in keep]
    kept = [F.floor(column(key) / width).cast("long").alias("range"), *map(column, keep)]
    digests = fingerprint_frame(rows, "strict", tie, table, keep=kept)
    parts = [
        F.conv(F.hex(F.substring("_fp", 2 * i + 1, 2)), 16, 10).cast("long").alias(name) for i, name in enumerate(PARTS)
    ]
    numbers = digests.select("range", *keep, *parts)
    return numbers.groupBy("range", *keep).agg(F.count(F.lit(1)).alias("rows"), *[F.sum(name).alias(name) for name in PARTS])


def grow_tree(sums: DataFrame) -> DataFrame:
    """``(level, node, rows, digest)``: level 0 holds the ranges, the last the whole table.

    Null keys have a node of their own on every level below the last."""
    digest = F.sha2(F.concat_ws(",", "rows", *PARTS), 256)
    leaves = write_intermediate(sums.select(F.lit(0).alias("level"), F.col("range").alias("node"), "rows", digest.alias("digest")))
    first, last = leaves.agg(F.min("node"), F.max("node")).first()
    levels, whole = [leaves], first is None
    while not whole:
        shift = NODE_BITS * (len(levels) - 1)
        whole = (last >> shift) - (first >> shift) < 1 << NODE_BITS
        parent = F.lit(0).cast("long") if whole else F.shiftright("node", NODE_BITS)
        levels.append(_level_above(levels[-1], parent, len(levels)))
    return reduce(DataFrame.unionByName, levels)


def _level_above(nodes: DataFrame, parent: Column, level: int) -> DataFrame:
    name = F.coalesce(F.col("node").cast("string"), F.lit("null"))
    children = F.array_sort(F.collect_list(F.concat_ws(":", name, "digest")))  # 65 at most
    return nodes.groupBy(parent.alias("node")).agg(
        F.lit(level).alias("level"), F.sum("rows").alias("rows"), F.sha2(F.array_join(children, ","), 256).alias("digest")
    )


def stored_tree(spark: SparkSession, tables: Endpoint, table: str, store: str, key: str, width: int, tie: str) -> DataFrame:
    """The digest tree of a table, from what the folder ``store`` knows of the table's files.

    Tables that are not files show no sign of change and are read anew."""
    rows = tables.read(spark, table)
    if tables.format not in FILE_FORMATS:
        return write_intermediate(grow_tree(range_sums(rows, key, width, tie)))
    about = ["_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size"]
    about = [F.col(value).alias(name) for value, name in zip(about, FILE)]
    files = write_intermediate(rows.select(*about).distinct())
    mixed = F.xxhash64(*FILE)
    state = files.agg(F.count(F.lit(1)), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first()
    tree, sums = f"{store}/tree-{'_'.join(map(str, state))}", f"{store}/sums"
    if not path_exists(spark, f"{tree}/_SUCCESS"):
        told = rows.select("*", *about)
        if path_exists(spark, f"{sums}/_SUCCESS"):
            new = files.join(spark.read.parquet(sums), FILE, "left_anti").select("file").collect()  # names only
            told = told.where(F.col("_metadata.file_path").isin([r.file for r in new]))
        range_sums(told, key, width, tie, FILE).write.mode("append").parquet(sums)
        # Files that are gone do not count, nor does what a check that broke off wrote twice.
        known = spark.read.parquet(sums).join(files, FILE, "left_semi").dropDuplicates([*FILE, "range"])
        totals = known.groupBy("range").agg(*[F.sum(name).alias(name) for name in ("rows", *PARTS)])
        grow_tree(totals).write.mode("overwrite").partitionBy("level").parquet(tree)
    return spark.read.schema(TREE).parquet(tree)


def differing_ranges(source: DataFrame, target: DataFrame) -> DataFrame:
    """``(range, source_rows, target_rows)`` of the ranges whose digests differ.

    Both trees are followed from the top; below equal nodes nothing is compared."""
    tops = [tree.agg(F.max("level").alias("level"), F.max_by("digest", "level").alias("digest")).first() for tree in (source, target)]
    if tops[0] == tops[1]:
        return source.limit(0).select(F.col("node").alias("range"), *[F.col("rows").alias(f"{side}_rows") for side in ("source", "target")])
    # Trees of different height share all levels below the top of the lower one.
    level = max(0, min(top.level or 0 for top in tops) - 1)
    differing = None
    for at in range(level, -1, -1):
        nodes = [tree.where(F.col("level") == at) for tree in (source, target)]
        if differing is not None:
            above = differing.select(F.col("node").alias("above"))
            inside = F.shiftright("node", NODE_BITS).eqNullSafe(F.col("above"))
            nodes = [side.join(above, inside, "left_semi") for side in nodes]
        one, other = nodes[0].alias("one"), nodes[1].alias("other")
        differing = one.join(other, F.col("one.node").eqNullSafe(F.col("other.node")), "full").where(
            ~F.col("one.digest").eqNullSafe(F.col("other.digest"))
        ).select(
            F.coalesce("one.node", "other.node").alias("node"),
            F.coalesce("one.rows", F.lit(0)).alias("source_rows"),
            F.coalesce("other.rows", F.lit(0)).alias("target_rows"),
        )
    return differing.withColumnRenamed("node", "range")


def locate_drift(
    spark: SparkSession, src: Endpoint, dst: Endpoint, table: str, store: str, key: str, width: int = 10, tie: str = "up"
) -> DataFrame:
    """Ranges of ``width`` keys in which the copy of ``table`` differs from its source.

    Rows are compared as multisets, by all columns, with timestamps in whole seconds (``tie`` as
    in the copy check).  One row per range with a difference: ``range_start``, null for rows
    without a key, the rows of the range on each side, and those in surplus there.  ``store``
    keeps the digests; one folder serves one table, key, width and tie."""
    trees = [stored_tree(spark, ends, table, f"{store}/{side}", key, width, tie) for side, ends in (("source", src), ("target", dst))]
    ranges = write_intermediate(differing_ranges(*trees))
    first, last, nulls = ranges.agg(F.min("range"), F.max("range"), F.count_if(F.col("range").isNull())).first()
    source = src.read(spark, table)
    sides = []
    for step, ends in ((1, src), (-1, dst)):
        rows = ends.read(spark, table).select(*map(column, source.columns))
        # The bounds let the scan skip parts of the files.
        near = F.lit(False) if first is None else column(key).between(first * width, (last + 1) * width - 1)
        rows = rows.where(near | column(key).isNull() if nulls else near)
        place = F.floor(column(key) / width).cast("long").alias("range")
        marked = fingerprint_frame(rows, "strict", tie, keep=[place]).withColumn("step", F.lit(step))
        sides.append(marked.alias("rows").join(ranges.select(F.col("range").alias("wanted")), F.col("range").eqNullSafe(F.col("wanted")), "left_semi"))
    surplus = (
        sides[0].unionByName(sides[1]).groupBy("range", "_fp").agg(F.sum("step").alias("surplus"))
        .groupBy("range")
        .agg(F.sum(F.greatest("surplus", F.lit(0))).alias("source_only"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("target_only"))
        .where("source_only + target_only > 0")
        .withColumnRenamed("range", "place")
    )
    return surplus.join(ranges, F.col("place").eqNullSafe(F.col("range"))).select(
        F.lit(table).alias("table_name"), (F.col("range") * width).alias("range_start"),
        *[F.col(name).cast("long").alias(name) for name in ("source_rows", "target_rows", "source_only", "target_only")],
    )
