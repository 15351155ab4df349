"""Which sets of columns identify rows, and which columns determine others.

A set is a key if no two different rows agree in it, so a key determines the whole row.  Two
rows are enough to rule a set out, and most sets are ruled out by a few rows, so growing samples
are asked first: of the rows, then of the values of single columns.  All rows with such a value
are asked together, so they hold every row that agrees with them in a set with that column.
Only what samples leave is confirmed on all rows.  These are mostly sets in which hardly any
rows agree.  Those rows are kept, since no others can agree in a larger set with the same
columns.  Sets are tried by size, and none that holds a known key or determinant: only minimal
ones are wanted.

Values take part as two 64-bit codes, so different values have different codes for any number
of rows that can be stored; NULL has a code of its own.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemaward.functions.values import column, render
from schemaward.operators.candidates import candidates
from schemaward.session import write_intermediate

#: One row in so many is asked first, then more.
SAMPLES = (4096, 64)
#: All rows with one value in so many of a column are asked before all rows.
VALUES = 64
#: The rows that agree in a set are kept for larger sets if they are at most one in so many.
FEW = 64
LARGEST = 3
#: Stands for the whole row where dependents are given by position.
ROW = -1
_NESTED = (T.ArrayType, T.StructType, T.MapType)

Columns = tuple[int, ...]
#: Sets of columns, each with the columns that it may still determine.
Open = dict[Columns, set[int]]


def coded_rows(table: DataFrame) -> DataFrame:
    """The codes of every row's values in the arrays ``a`` and ``b``, that of the whole ``row``,
    and in ``nulls`` which values are null."""
    values = [
        render(column(f.name), f.dataType) if isinstance(f.dataType, _NESTED) else column(f.name) for f in table.schema.fields
    ]
    codes = [F.array(*[F.xxhash64(F.lit(salt), v.isNull(), v) for v in values]).alias(name) for name, salt in (("a", 1), ("b", 2))]
    coded = table.select(*codes, F.array(*[v.isNull() for v in values]).alias("nulls"))
    return coded.select("*", F.xxhash64("a", "b").alias("row"))


def _groups(rows: DataFrame, sets: list[Columns], *others: str) -> DataFrame:
    """Each row once per set, with the number of the ``set``, the codes ``ga`` and ``gb`` of its
    values in it, and the columns ``others``.

    All ``sets`` have the same size.  Rows with a column ``value_of`` are only in sets with that one."""
    size = len(sets[0])
    numbered = F.array(*[F.struct(F.lit(n).alias("set"), F.array(*map(F.lit, c)).alias("columns")) for n, c in enumerate(sets)])
    if "value_of" in rows.columns:
        numbered = F.filter(numbered, lambda s: F.array_contains(s["columns"], F.col("value_of")))

    def group(s: Column) -> Column:
        codes = [F.xxhash64(F.lit(0), *[F.get(c, F.get(s["columns"], F.lit(i))) for i in range(size)]).alias(f"g{c}") for c in "ab"]
        return F.struct(s["set"].alias("set"), *codes)

    return rows.select(F.explode(F.transform(numbered, group)).alias("group"), *others).select("group.*", *others)


def _determined(rows: DataFrame, width: int, dependents: Iterable[int], sizes: Iterable[int]) -> list[tuple[Columns, int]]:
    """All pairs of a minimal set with one of the ``sizes``, in ascending order, and one of the
    ``dependents`` that it determines."""
    place = F.pmod(F.xxhash64("row"), F.lit(max(SAMPLES)))
    sample = write_intermediate(rows.withColumn("place", place).where(F.col("place") < max(SAMPLES) // min(SAMPLES)))
    variety = sample.agg(F.array(*[F.approx_count_distinct(F.get("a", F.lit(i))) for i in range(width)])).first()[0]
    found: list[tuple[Columns, int]] = []
    asked: set[int] = set()
    agreeing: dict[Columns, DataFrame] = {}
    for size in sizes:
        left = {
            c: {a for a in dependents if a not in c and not any(set(x) <= set(c) for x, other in found if other == a)}
            for c in combinations(range(width), size)
        }
        left = _not_empty(left)
        for part in SAMPLES:
            left = _still_open(sample.where(F.col("place") < max(SAMPLES) // part), left)
        for smaller, few in agreeing.items():
            inside = {c: left.pop(c) for c in list(left) if set(smaller) <= set(c)}
            found += _pairs(_still_open(few, inside))
        if size and left:
            needed = {max(c, key=variety.__getitem__) for c in left}
            if needed - asked:
                more = _rows_of_some_values(rows, sorted(needed - asked))
                of_values = of_values.union(more) if asked else more
                asked |= needed
            left = _still_open(of_values, left)
        if left:
            sets = list(left)
            shared = _shared_groups(rows, sets)
            agree = {r.set: r.n for r in shared.groupBy("set").agg(F.sum("n").alias("n")).collect()}
            found += _pairs(_confirmed(rows, left, shared, agree))
            if size < max(sizes):
                agreeing |= _few_agreeing(rows, sets, shared, agree)
    return found


def _rows_of_some_values(rows: DataFrame, columns: list[int]) -> DataFrame:
    """All rows with some of the values of each of the ``columns``, never NULL, and that column
    as ``value_of``."""
    chosen = [F.when(~F.get("nulls", F.lit(i)) & (F.pmod(F.get("a", F.lit(i)), F.lit(VALUES)) == 0), F.lit(i)) for i in columns]
    return write_intermediate(rows.select("*", F.explode(F.array_compact(F.array(*chosen))).alias("value_of")))


def _pairs(determined: Open) -> list[tuple[Columns, int]]:
    return [(c, a) for c, dependents in determined.items() for a in sorted(dependents)]


def _still_open(rows: DataFrame, left: Open, among: DataFrame | None = None) -> Open:
    """``left`` without what ``rows`` rule out: columns in which rows differ that agree in the set.

    Asks only the groups that may be ``among`` others, if given."""
    if not left:
        return left
    dependents = sorted(set().union(*left.values()))
    values = [(F.col("row") if i == ROW else F.get("a", F.lit(i))).alias(f"v{n}") for n, i in enumerate(dependents)]
    names = [f"v{n}" for n in range(len(dependents))]
    groups = _groups(rows.select("*", *values), list(left), *names)
    if among is not None:
        groups = candidates(groups, among, "set", "ga")
    differ = groups.groupBy("set", "ga", "gb").agg(*[(F.min(v) != F.max(v)).alias(v) for v in names])
    by_set = differ.groupBy("set").agg(*[F.bool_or(v) for v in names])
    # One row per set.
    ruled_out = {r[0]: {a for a, differs in zip(dependents, r[1:]) if differs} for r in by_set.collect()}
    return _not_empty({c: dependents - ruled_out.get(i, set()) for i, (c, dependents) in enumerate(left.items())})


def _not_empty(left: Open) -> Open:
    return {c: dependents for c, dependents in left.items() if dependents}


def _shared_groups(rows: DataFrame, sets: list[Columns]) -> DataFrame:
    """The groups in which different rows agree, with their number of rows ``n``."""
    groups = _groups(rows, sets, "row").groupBy("set", "ga", "gb")
    return write_intermediate(
        groups.agg(F.min("row").alias("least"), F.max("row").alias("most"), F.count(F.lit(1)).alias("n"))
        .where("least != most")
        .select("set", "ga", "n")
    )


def _confirmed(rows: DataFrame, left: Open, shared: DataFrame, agree: dict[int, int]) -> Open:
    """What of ``left`` holds on all ``rows``, of which ``agree`` in each set, in ``shared`` groups."""
    if all(dependents == {ROW} for dependents in left.values()):
        return {c: dependents for i, (c, dependents) in enumerate(left.items()) if i not in agree}
    return _still_open(rows, left, among=shared)


def _few_agreeing(rows: DataFrame, sets: list[Columns], shared: DataFrame, agree: dict[int, int]) -> dict[Columns, DataFrame]:
    """For each set in which few rows agree, these rows, and maybe some others."""
    most = rows.count() // FEW
    few = [i for i in range(len(sets)) if 0 < agree.get(i, 0) <= most]
    if not few:
        return {}
    groups = _groups(rows, [sets[i] for i in few], "a", "b", "row")
    numbers = F.get(F.array(*map(F.lit, few)), F.col("set"))
    shared = shared.where(F.col("set").isin(few))
    kept = write_intermediate(candidates(groups.withColumn("set", numbers), shared, "set", "ga").select("set", "a", "b", "row"))
    return {sets[i]: kept.where(F.col("set") == i) for i in few}


def minimal_keys(table: DataFrame, largest: int = LARGEST) -> list[Columns]:
    """All minimal sets of up to ``largest`` columns, by position, in which no two different
    rows agree.  NULL equals NULL; repeated rows count once."""
    return _minimal_keys(coded_rows(table), len(table.columns), largest)


def _minimal_keys(rows: DataFrame, columns: int, largest: int) -> list[Columns]:
    return [key for key, _ in _determined(rows, columns, [ROW], range(1, largest + 1))]


def composite_keys(spark: SparkSession, tables: dict[str, DataFrame], largest: int = LARGEST) -> DataFrame:
    """``(table_name, columns, nulls)`` of every minimal key of every table.

    ``nulls`` counts the different rows with a NULL in one of the key's columns; only keys
    without any can become primary keys.  An empty table, and one with a single row, has every
    single column as a key."""
    found = []
    for name, table in tables.items():
        rows = coded_rows(table)
        keys = _minimal_keys(rows, len(table.columns), largest)
        with_null = [F.greatest(F.lit(False), F.lit(False), *[F.get("nulls", F.lit(i)) for i in key]) for key in keys]
        different = rows.select("row", F.array(*with_null).alias("null_in")).where(F.exists("null_in", lambda x: x)).distinct()
        nulls = different.agg(F.count(F.lit(1)), *[F.count_if(F.get("null_in", F.lit(i))) for i in range(len(keys))]).first()[1:]
        found += [(name, [table.columns[i] for i in key], n) for key, n in zip(keys, nulls)]
    return spark.createDataFrame(found, "table_name string, columns array<string>, nulls long")


def minimal_dependencies(table: DataFrame, largest: int = 2) -> list[tuple[Columns, int]]:
    """All pairs of a minimal set of up to ``largest`` columns and a column that it determines.

    Columns with one value in all rows are determined by the empty set."""
    width = len(table.columns)
    return _determined(coded_rows(table), width, range(width), range(largest + 1))


def column_dependencies(spark: SparkSession, tables: dict[str, DataFrame], largest: int = 2) -> DataFrame:
    """``(table_name, determinant, dependent)``: every column of every table with each minimal
    set of up to ``largest`` columns that determines it.

    NULL equals NULL and differs from every value.  In an empty table, and one with a single
    row, every column is determined by the empty set."""
    found = [
        (name, [table.columns[i] for i in columns], table.columns[dependent])
        for name, table in tables.items()
        for columns, dependent in minimal_dependencies(table, largest)
    ]
    return spark.createDataFrame(found, "table_name string, determinant array<string>, dependent string")
