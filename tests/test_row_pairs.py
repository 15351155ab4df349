"""Pairs of changed rows against taking the best pair again and again."""

import random
from collections import Counter

import pytest

from schemaward.operators import row_pairs


def _order(row):
    return [(v is not None, v if v is not None else 0) for v in row]


def _plain_pairs(source, target, names):
    old, new = Counter(map(tuple, source)), Counter(map(tuple, target))
    old, new = list((old - new).elements()), list((new - old).elements())
    found = []
    while True:
        options = [
            (sum(a != b for a, b in zip(s, t)), _order(s), _order(t), s, t) for s in set(old) for t in set(new)
        ]
        options = [o for o in options if o[0] <= 2]
        if not options:
            break
        *_, s, t = min(options, key=lambda o: o[:3])
        old.remove(s)
        new.remove(t)
        differing = [i for i in range(len(names)) if s[i] != t[i]]
        text = [[None if r[i] is None else str(r[i]) for i in differing] for r in (s, t)]
        found.append(("changed", None if s[0] is None else str(s[0]), [names[i] for i in differing], *text))
    for kind, rows in (("source_only", old), ("target_only", new)):
        found += [(kind, None if r[0] is None else str(r[0]), None, None, None) for r in rows]
    return found


@pytest.mark.parametrize(("seed", "values", "count"), [(1, 3, 25), (2, 6, 40), (3, 2, 12), (4, 30, 40)])
def test_same_pairs_as_one_by_one(spark, seed, values, count):
    rng = random.Random(seed)
    names = ["id", "a.b", "side", "c1", "n"]
    rows = [[tuple(rng.choice([None, *range(values)]) for _ in names) for _ in range(count)] for _ in range(2)]
    rows[1] += rows[0][: count // 3]
    schema = ", ".join(f"`{n}` int" for n in names)
    got = row_pairs.pair_changed_rows(*[spark.createDataFrame(r, schema) for r in rows]).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _plain_pairs(*rows, names)))


def test_a_large_block_takes_few_rounds(spark, monkeypatch):
    """Every row differs in one column from every other."""
    rounds = []
    ranks = row_pairs._equal_ranks
    monkeypatch.setattr(row_pairs, "_equal_ranks", lambda *a: rounds.append(1) or ranks(*a))
    schema = "a string, b int, c string"
    source = spark.createDataFrame([("x", i, None) for i in range(3000)], schema)
    target = spark.createDataFrame([("x", 5000 + i, None) for i in range(2990)], schema)
    got = row_pairs.pair_changed_rows(source, target)
    changed = got.where("kind = 'changed'").collect()
    assert len(changed) == 2990 and len(rounds) == 1
    assert all(int(r.target_values[0]) - int(r.source_values[0]) == 5000 for r in changed)
    assert got.where("kind = 'source_only'").count() == 10


def test_equal_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "k int, v string")
    assert row_pairs.pair_changed_rows(rows, rows).count() == 0
    assert [r.kind for r in row_pairs.pair_changed_rows(rows.limit(1), rows.where("false")).collect()] == ["source_only"]
