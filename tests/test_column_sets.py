"""Keys and dependencies between columns against a search over all rows."""

import random
from itertools import combinations

import pytest

from schemaward.jobs import warehouse
from schemaward.operators import column_sets


def _agree(rows, columns):
    """Groups of rows that agree in the columns."""
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[i] for i in columns), []).append(row)
    return groups.values()


def _plain_keys(rows, width):
    rows, keys = set(rows), []
    for size in (1, 2, 3):
        for c in combinations(range(width), size):
            if not any(set(k) <= set(c) for k in keys) and all(len(g) == 1 for g in _agree(rows, c)):
                keys.append(c)
    return keys


def _plain_dependencies(rows, width):
    found = []
    for size in (0, 1, 2):
        for c in combinations(range(width), size):
            groups = _agree(set(rows), c)
            for a in range(width):
                smaller = any(set(x) <= set(c) for x, other in found if other == a)
                if a not in c and not smaller and all(len({row[a] for row in g}) == 1 for g in groups):
                    found.append((c, a))
    return found


def _tables():
    random.seed(12)
    def pick(*values):
        return random.choice([None, *values])

    yield [(pick(1, 2, 3), pick("a", "b"), pick(0.0, -0.0, 1.5), pick(True), "same") for _ in range(14)]
    yield [(i // 6, str(i % 6), float(i // 6), None, i % 2 == 0) for i in range(40)] * 2
    yield [(None, "1", None, None, ""), (1, None, None, None, "")]
    yield [(1, "x", 2.0, True, "y")]
    yield []


@pytest.mark.parametrize("rows", list(_tables()), ids=["random", "grid", "nulls", "one row", "empty"])
def test_keys_and_dependencies_by_brute_force(spark, rows):
    table = spark.createDataFrame(rows, "`a.b` long, b string, c double, d boolean, e string")
    assert sorted(column_sets.minimal_keys(table)) == sorted(_plain_keys(rows, 5))
    assert sorted(column_sets.minimal_dependencies(table)) == sorted(_plain_dependencies(rows, 5))


def test_keys_and_dependencies_of_stored_tables(spark, data_root):
    folder = f"{data_root}/odd"
    tables = warehouse.frames(spark, folder, ["staff", "departments"])
    keys = {(r.table_name, *r["columns"]): r.nulls for r in warehouse.composite_keys(spark, folder).collect()}
    dependencies = {(r.table_name, *r.determinant, r.dependent) for r in warehouse.column_dependencies(spark, folder).collect()}
    for name, table in tables.items():
        rows = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in table.collect()]
        names = table.columns
        found = {key[1:]: nulls for key, nulls in keys.items() if key[0] == name}
        expected = [tuple(names[i] for i in key) for key in _plain_keys(rows, len(names))]
        assert sorted(found) == sorted(expected)
        assert all(n == sum(any(r[names.index(c)] is None for c in key) for r in set(rows)) for key, n in found.items())
        expected = {(name, *(names[i] for i in c), names[a]) for c, a in _plain_dependencies(rows, len(names))}
        assert {d for d in dependencies if d[0] == name} == expected


def test_sets_in_which_few_rows_agree_spare_the_larger_sets_a_full_search(spark, monkeypatch):
    random.seed(5)
    n = 6000
    rows = [(i % n, *(random.randrange(k) for k in (9, 40, 300)), i // 7) for i in range(n)]
    rows += [(1, *rows[1][1:4], 99_999), (2, 10, 41, 301, 2 // 7), (3, 10, *rows[3][2:])]
    asked = []
    groups = column_sets._groups

    def counted(part, sets, *others):
        asked.append(part.count() * len(sets))
        return groups(part, sets, *others)

    monkeypatch.setattr(column_sets, "_groups", counted)
    table = spark.createDataFrame(rows, "a long, b long, c long, d long, e long").repartition(4)
    assert sorted(column_sets.minimal_keys(table)) == sorted(_plain_keys(rows, 5))
    assert sorted(column_sets.minimal_dependencies(table)) == sorted(_plain_dependencies(rows, 5))
    assert max(asked) <= 5 * len(rows), max(asked) / len(rows)


def test_sets_that_some_values_rule_out_are_not_asked_on_all_rows(spark, monkeypatch):
    random.seed(8)
    rows = []
    for i in range(0, 9000, 2):
        # Each pair of rows agrees in about half of the columns.
        first = [random.randrange(10**9) for _ in range(7)]
        second = [v if random.random() < 0.5 else random.randrange(10**9) for v in first]
        rows += [(i, *first), (i + 1, *second)]
    asked = []
    groups = column_sets._groups

    def counted(part, sets, *others):
        if part.count() >= len(rows):
            asked.append(len(sets))
        return groups(part, sets, *others)

    monkeypatch.setattr(column_sets, "_groups", counted)
    table = spark.createDataFrame(rows, "a long, b long, c long, d long, e long, f long, g long, h long").repartition(4)
    assert sorted(column_sets.minimal_keys(table)) == sorted(_plain_keys(rows, 8)) == [(0,)]
    assert max(asked) <= 3, asked


def test_nulls_of_keys_count_repeated_rows_once(spark):
    rows = [(1, None, "x"), (1, None, "x"), (1, 2, "x"), (2, 2, "x"), (None, 2, None), (None, 2, None)]
    table = spark.createDataFrame(rows, "a long, b long, c string")
    assert [tuple(r) for r in column_sets.composite_keys(spark, {"t": table}).collect()] == [("t", ["a", "b"], 2)]
