"""Find credentials in texts with regular expressions behind a trigram index.

Each block of texts that a task receives gets its own inverted index, as code search does
with its shards.  The rules' trigram formulas pick the texts worth a closer look, and only
those are searched with the expression itself.  A rule without mandatory trigrams searches
every text.  Nothing is shuffled, and memory depends on the block alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from schemaward.llm.trigrams import TrigramIndex, required, trigrams_of


@dataclass(frozen=True)
class Rule:
    """An expression, and the least length of one of its groups for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: White space and line breaks in a key: plain, escaped, or between the quoted parts of a string
#: in source code.
_BREAK = r"""\s|\\+[nr]|["'][\s+]*+["']"""
#: From the first line of a key to its own last line, whatever lies between.  Where that line
#: is missing, header lines and then key characters.
PRIVATE_KEY = (
    r"-----BEGIN ((?:[A-Z]+ )?)PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----|----END \1PRIVATE KEY-----))*+"
    r"-----END \1PRIVATE KEY-----"
    rf"|(?:(?:{_BREAK})++[A-Za-z][A-Za-z0-9-]*+:(?:[^\n\\-]|-(?!----))*+)*+(?:[A-Za-z0-9+/=]|{_BREAK})*+)"
)

#: Kinds of secrets, in the order in which spans with one start are listed.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", PRIVATE_KEY),
)

SPANS = "array<struct<kind:string,start:long,end:long>>"


def secrets_column(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans of secrets in whole texts, by start and then by the order of ``rules``.

    ``start`` and ``end`` count characters, the end not included.  Matches of one kind
    never overlap; those of different kinds can.  A null or empty text has no spans."""

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        found = find_secrets([t.as_py() or "" for t in texts], rules)
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return scan(text)


def redaction_column(text: Column, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> Column:
    """Texts that hold secrets, with ``mark`` in their place; null for all other texts.

    Searches and redacts in one step, so that texts go to Python once and a task needs a
    single Python worker."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        plain = [t.as_py() or "" for t in texts]
        found = find_secrets(plain, rules)
        return pa.array([_without(t, spans, mark) if spans else None for t, spans in zip(plain, found)], pa.string())

    return redact(text)


def redact_column(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """Texts with ``mark`` in place of each stretch covered by spans; null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, found: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), found.to_pylist())
        return pa.array([t and _without(t, spans or [], mark) for t, spans in pairs], pa.string())

    return redact(text, spans)


def _without(text: str, spans: list[dict], mark: str) -> str:
    kept, at = [], 0
    for span in spans:
        if span["start"] >= at:
            kept += [text[at : span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*kept, text[at:]])


def find_secrets(texts: list[str], rules: tuple[Rule, ...] = RULES) -> list[list[dict]]:
    """The spans of each text, candidates chosen by one trigram index over all of them."""
    formulas = [required(rule.pattern) for rule in rules]
    index = TrigramIndex([t.encode() for t in texts], set().union(*map(trigrams_of, formulas)))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for order, (rule, formula) in enumerate(zip(rules, formulas)):
        pattern = re.compile(rule.pattern, re.ASCII)
        for row in index.rows(formula).tolist():
            for match in pattern.finditer(texts[row]):
                if len(match[rule.group]) >= rule.least:
                    found[row].append((match.start(), order, match.end()))
    return [
        [{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(spans)]
        for spans in found
    ]
