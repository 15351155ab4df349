"""Preference pairs against a plain version. All chat turns are made up for the tests."""

import random

import pytest

from schemaward.llm import preference_chat
from schemaward.llm.preference_chat import format_preferences, unusable_pairs

SCHEMA = "conv_id long, turn long, role string, text string"


def _plain(chosen, rejected):
    """Rendered parts and trained words of every usable pair."""
    sides = []
    for rows in (chosen, rejected):
        turns = {}
        for pair, turn, role, text in rows:
            turns.setdefault(pair, {}).setdefault((turn is not None, turn or 0), set()).add((role or "user", text or ""))
        sides.append(turns)
    pairs, unusable = {}, set()
    for pair in (set(sides[0]) | set(sides[1])) - {None}:
        both = [side.get(pair, {}) for side in sides]
        differing = [t for t in set(both[0]) | set(both[1]) if both[0].get(t) != both[1].get(t)]
        split = min(differing, default=(True, float("inf")))
        parts = [[x for t in sorted(both[0]) if t < split for x in sorted(both[0][t])]]
        parts += [[x for t in sorted(turns) if t >= split for x in sorted(turns[t])] for turns in both]
        if all(any(role == "assistant" for role, _ in part) for part in parts[1:]):
            texts = ["".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in part) for part in parts]
            pairs[pair] = (*texts, *[[f"{t}<|im_end|>" for r, t in part if r == "assistant"] for part in parts[1:]])
        else:
            unusable.add(pair)
    return pairs, unusable


def _joined(rows):
    """The pieces of each pair put together."""
    pairs = {}
    for r in sorted(rows, key=lambda r: (r.pair_id, r.piece)):
        texts = (r.prompt, r.chosen, r.rejected)
        words = [[text[m.start : m.end] for m in ranges] for text, ranges in ((r.chosen, r.chosen_trained), (r.rejected, r.rejected_trained))]
        pairs[r.pair_id] = tuple(a + b for a, b in zip(pairs.get(r.pair_id, ("", "", "", [], [])), (*texts, *words)))
    return pairs


@pytest.mark.parametrize("piece", [1000, 2])
def test_pairs_equal_a_plain_version(spark, monkeypatch, piece):
    monkeypatch.setattr(preference_chat, "PIECE", piece)
    rng = random.Random(4)
    chosen, rejected = [], []
    for pair in [None, *range(80)]:
        for turn in range(rng.randint(0, 6)):
            row = (pair, rng.choice([turn] * 9 + [None]), rng.choice(["user", "assistant", "assistant", None]), rng.choice(["", "Hi", "Ça 🚀", None]))
            chosen += [row] * rng.choice([0, 1, 1, 1, 1, 2])
            rejected += [row if rng.random() < 0.8 else (*row[:3], "No")] * rng.choice([0, 1, 1, 1, 1, 1])
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (chosen, rejected)]
    pairs, unusable = _plain(chosen, rejected)
    found = format_preferences(*frames).collect()
    assert len(pairs) > 20 and len(unusable) > 10
    assert _joined(found) == pairs
    assert {r.pair_id for r in unusable_pairs(*frames).collect()} == unusable
    assert piece == 2 or len(found) == len(pairs)


def test_empty_tables_and_more_columns(spark):
    rows = spark.createDataFrame([(1, 0, "assistant", "a", "x")], SCHEMA + ", piece string")
    assert format_preferences(rows.limit(0), rows.limit(0)).count() == 0
    assert format_preferences(rows, rows.limit(0)).count() == 0
    worse = rows.withColumn("text", rows.piece)
    assert [(r.prompt, r.piece) for r in format_preferences(rows, worse).collect()] == [("", 0)]
