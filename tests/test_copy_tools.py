"""Causes of drift, renamed columns, masked copies and dumps without a field list."""

import datetime as dt
import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from schemaward.jobs import warehouse
from schemaward.operators import renamed
from schemaward.operators.drift_causes import explain_copy_drift
from schemaward.plans import masking
from schemaward.sources import dump_types
from schemaward.sources.endpoints import Endpoint, EndpointError

HALF = dt.datetime(2024, 1, 1, 0, 0, 0, 500000)


def test_causes_of_drift(spark):
    schema = "id int, `at.time` timestamp_ntz, v string"
    old = [
        (1, HALF, "a"), (2, HALF, "\U0001f600x"), (3, HALF, " b "), (4, HALF, "Ç"), (5, None, "a"),
        (6, HALF, ""), (7, HALF, "twice"), (7, HALF, "twice"), (None, HALF, "no id"), (8, HALF, "a  b"),
    ]
    second = HALF.replace(microsecond=0)
    new = [
        (1, second, "a"), (2, second + dt.timedelta(seconds=1), "?x"), (3, HALF, "b"), (4, HALF, "ç"),
        (5, HALF, None), (6, second - dt.timedelta(seconds=1), " "), (7, HALF, "other"), (None, HALF, "x"), (8, HALF, "a b"),
    ]
    got = explain_copy_drift(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "id")
    assert {(r[0], r[1]): r[2] for r in got.collect()} == {
        ("at.time", "seconds"): 2, ("at.time", "null"): 1, ("at.time", "other"): 1,
        ("v", "characters"): 1, ("v", "spaces"): 2, ("v", "case"): 1, ("v", "null"): 1, ("v", "other"): 1,
    }


def test_overlaps_equal_plain_shares(spark):
    rng = random.Random(5)
    tables = [[tuple(rng.choice([None, *range(top)]) for top in (3, 9, 40)) for _ in range(80)] for _ in range(2)]
    frames = [spark.createDataFrame(t, "a int, b int, `c.d` int") for t in tables]
    got = {(r.source_column, r.target_column): r.overlap for r in renamed.column_overlaps(*frames).collect()}
    for i in range(3):
        for j in range(3):
            old, new = (Counter(r[k] for r in t if r[k] is not None) for t, k in zip(tables, (i, j)))
            plain = sum(min(n / old.total(), new[v] / new.total()) for v, n in old.items())
            assert got[i, j] == pytest.approx(plain)


def test_assignment_is_the_best_of_all():
    rng = random.Random(9)
    for _ in range(300):
        rows, width = rng.randint(1, 5), rng.randint(1, 5)
        weights = [[rng.choice([0, rng.random()]) for _ in range(width)] for _ in range(rows)]
        chosen = renamed.best_assignment(weights)
        used = [j for j in chosen if j is not None]
        assert len(used) == len(set(used))
        padded = [[*w, *[0] * rows] for w in weights]
        best = max(sum(padded[i][j] for i, j in enumerate(p)) for p in permutations(range(width + rows), rows)) if rows < 4 else None
        total = sum(weights[i][j] for i, j in enumerate(chosen) if j is not None)
        assert best is None or total == pytest.approx(best)


def test_renamed_columns_of_other_types_and_without_values(spark):
    source = spark.createDataFrame([(1, "1", None), (2, "2", None)], "a int, b string, c string")
    target = spark.createDataFrame([("2", 7), ("1", 8)], "x string, y int")
    got = renamed.match_renamed_columns(spark, source, target).collect()
    assert list(map(tuple, got)) == [("a", None, None), ("b", "x", 1.0), ("c", None, None)]


def test_masked_values_keep_their_counts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    source = warehouse.read(spark, folder, "staff")
    # Made-up secrets for the test.
    first, again, other = (warehouse.masked_copy(spark, folder, s) for s in ("one", "one", "two"))
    assert first.schema == source.schema
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    for name in ("first_name", "last_name", "email", "photo_sha", "notes"):
        old, new, changed = (Counter(r[0] if r[0] is None else bytes(r[0], "utf-8") if isinstance(r[0], str) else bytes(r[0])
                                     for r in df.select(name).collect()) for df in (source, first, other))
        assert sorted(old.values()) == sorted(new.values()) and old[None] == new[None]
        assert set(old) & set(new) <= {None} and set(changed) & set(new) <= {None}
    kept = [c for c in source.columns if c not in ("first_name", "last_name", "email", "photo_sha", "notes")]
    assert source.select(kept).exceptAll(first.select(kept)).isEmpty()


def test_masks_that_already_occur_are_replaced(spark, scratch):
    """A column that holds a value beside its own replacement."""
    plain = spark.createDataFrame([("Ann",), ("Ann ",), ("",), (None,)], "name string")
    masks = plain.select(masking.replacement(plain, "name", "s").alias("name"))
    src, dst = (Endpoint(f"{scratch}/{n}", "parquet", "{table}") for n in ("source", "target"))
    src.write(plain.union(masks), "people")
    got = [r[0] for r in masking.masked_copy(spark, src, dst, "people", ["name"], "s").collect()]
    before = {r[0] for r in plain.union(masks).collect()}
    assert len(set(got)) == 7 and set(got) & before == {None}
    with pytest.raises(EndpointError):
        masking.masked_copy(spark, src, src, "people", ["name"], "s")


def _plain_fields(line):
    if re.fullmatch(r"(?s)(?:[^\\]|\\.)*", line) is None:
        return None
    fields = re.findall(r"(?s)\t((?:[^\\\t]|\\.)*)", "\t" + line)
    letters = {"t": "\t", "n": "\n", "0": "\0"}
    return [None if f == r"\N" else re.sub(r"(?s)\\(.)", lambda m: letters.get(m[1], m[1]), f) for f in fields]


def test_fields_of_random_lines(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choice("\\\\\\\t\ttn0Na\n") for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    lines += ["\\\\" * 50_000 + "\t" + "\\\t" * 50_000]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    for row in df.select("line", dump_types.split_fields(df.line).alias("fields")).collect():
        assert row.fields == _plain_fields(row.line)


def test_types_by_value(spark, scratch):
    columns = {
        "int": ["-5", "007", "2147483647"], "bigint": ["2147483648", "1", "-3"],
        "decimal(20,0)": ["9" * 20, "-1", "0"], "date": ["2024-02-29", "1999-12-31", "0001-01-01"],
        "timestamp": ["2024-02-29 23:59:59", "2024-01-01 00:00:00.123456", r"\N"],
        "time": ["-838:59:59", "00:00:00", "25:10:00"], "string": ["1" * 21, "", "2023-02-29"],
    }
    good = ["\t".join(row) for row in zip(*columns.values(), [r"\N"] * 3)]
    bad = ["\t".join(["x", *good[0].split("\t")[1:]]), "a\tb", good[0] + "\\", ""]
    lines = spark.createDataFrame(enumerate(good * 40 + bad), "record_no long, line string")
    got = dump_types.infer_dump_types(lines).orderBy("position").collect()
    types = [*columns, "string"]
    assert [r.type for r in got] == types
    assert [r.misfits for r in got] == [1] + [0] * 7 and [r["values"] + r.nulls for r in got] == [121] * 8
    dump_types.load_inferred(lines, types, f"{scratch}/table", f"{scratch}/unfit")
    table = spark.read.parquet(f"{scratch}/table")
    assert table.count() == 120 and dict(table.dtypes)["field_5"] == "timestamp_ntz"
    assert {r.field_6 for r in table.select("field_6").collect()} == {-3020399, 0, 90600}
    assert sorted(r.line for r in spark.read.parquet(f"{scratch}/unfit").collect()) == sorted(bad)
