"""Trigram queries derived from regular expressions, answered by an inverted index.

A text can match an expression only if it holds certain trigrams.  ``required`` derives
them from the parsed expression as a Boolean formula, and ``TrigramIndex`` intersects and
unites posting lists to find the rows that satisfy it.  Case is ignored on both sides, so
that one index serves every expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as codes
from re import _parser as parser

import numpy as np

#: More alternatives than this for one stretch of text end the stretch.
MAX_STRINGS = 64


@dataclass(frozen=True)
class Formula:
    """A trigram, or the conjunction or disjunction of formulas; an empty ``all`` is true."""

    kind: str
    parts: tuple = ()


ANY = Formula("all")


def required(pattern: str) -> Formula:
    """The trigrams that every text with a match must hold; ``ANY`` if there are none."""
    strings, formula = _sequence(parser.parse(pattern))
    return _both([formula, _holds_one(strings)])


def trigrams_of(formula: Formula) -> set[bytes]:
    """All trigrams that a formula names."""
    if formula.kind == "one":
        return set(formula.parts)
    return set().union(*map(trigrams_of, formula.parts))


def _sequence(nodes) -> tuple[set[str] | None, Formula]:
    """Strings that the whole sequence stands for, or None, and what its parts require.

    Neighbouring parts with few strings are joined to longer strings, which have more
    trigrams; a part that can be anything ends the stretch."""
    stretch, found, exact = {""}, [], True
    for node in nodes:
        strings, formula = _node(node)
        found.append(formula)
        if strings is not None and len(stretch) * len(strings) <= MAX_STRINGS:
            stretch = {a + b for a, b in product(stretch, strings)}
        else:
            found.append(_holds_one(stretch))
            stretch, exact = strings or {""}, False
    if exact:
        return stretch, _both(found)
    return None, _both([*found, _holds_one(stretch)])


def _node(node) -> tuple[set[str] | None, Formula]:
    kind, value = node
    if kind is codes.LITERAL:
        return {chr(value).lower()}, ANY
    if kind is codes.AT:
        return {""}, ANY
    if kind is codes.IN:
        if all(k is codes.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}, ANY
        return None, ANY
    if kind is codes.SUBPATTERN:
        return _sequence(value[-1])
    if kind is codes.BRANCH:
        options = [_sequence(option) for option in value[1]]
        if all(strings is not None for strings, _ in options):
            return set().union(*(strings for strings, _ in options)), ANY
        needs = [_both([f, _holds_one(s)]) for s, f in options]
        return None, ANY if ANY in needs else Formula("some", tuple(needs))
    if kind in (codes.MAX_REPEAT, codes.MIN_REPEAT):
        least, most, part = value
        strings, formula = _sequence(part)
        if strings is not None and most == 1:
            return strings | ({""} if least == 0 else set()), ANY
        if strings is not None and least == most and len(strings) ** least <= MAX_STRINGS:
            return {"".join(x) for x in product(strings, repeat=least)}, ANY
        return None, _both([formula, _holds_one(strings)]) if least else ANY
    return None, ANY


def _holds_one(strings: set[str] | None) -> Formula:
    """What a text that holds one of the strings must hold."""
    needs = [
        Formula("all", tuple(Formula("one", (t,)) for t in sorted(_trigrams(s.encode()))))
        for s in sorted(strings or {""})
    ]
    if ANY in needs:
        return ANY
    return needs[0] if len(needs) == 1 else Formula("some", tuple(needs))


def _trigrams(text: bytes) -> set[bytes]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


def _both(formulas: list[Formula]) -> Formula:
    needs = tuple(f for f in formulas if f != ANY)
    return needs[0] if len(needs) == 1 else Formula("all", needs)


class TrigramIndex:
    """Posting lists of chosen trigrams over a block of texts.

    Rows that a formula selects may or may not match; rows that it leaves out cannot."""

    def __init__(self, texts: list[bytes], trigrams: set[bytes]) -> None:
        self._rows = len(texts)
        chosen = sorted(trigrams)
        number = np.zeros(1 << 24, np.uint16)
        for i, t in enumerate(chosen):
            number[int.from_bytes(t)] = i + 1
        postings: dict[bytes, list[int]] = {t: [] for t in chosen}
        for row, text in enumerate(texts):
            data = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
            found = number[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
            for i in np.unique(found[found > 0]):
                postings[chosen[i - 1]].append(row)
        self._postings = {t: np.array(rows, np.int64) for t, rows in postings.items()}

    def rows(self, formula: Formula) -> np.ndarray:
        """Sorted numbers of the rows that satisfy a formula."""
        if formula == ANY:
            return np.arange(self._rows)
        if formula.kind == "one":
            return self._postings[formula.parts[0]]
        found = self.rows(formula.parts[0])
        combine = np.intersect1d if formula.kind == "all" else np.union1d
        for part in formula.parts[1:]:
            found = combine(found, self.rows(part))
        return found
