"""Main text of web pages.

A page is cut into flat blocks of text at the borders of block elements.  A decision tree
judges each block by its word count and link density, those of the blocks before and after
it, and whether the elements around it are marked as boilerplate or as content.  The tree
is trained on ``block_labels.csv``, a small table of typical blocks labelled by hand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from schemaward.llm.decision_tree import DecisionTree

#: Elements whose contents are not text of the page.  The first ones hold everything up to their
#: end tag, whatever it looks like, and up to the end of the page without one.
RAW = frozenset("script style textarea title iframe noscript".split())
HIDDEN = RAW | frozenset("template select button svg object canvas audio video annotation".split())
#: Elements that begin and end a block.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol option p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
#: Elements that mark what they hold, and those closed by the next of their kind.
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog search".split())
CONTENT_TAGS = frozenset("article main".split())
UNNESTED = frozenset("p li dt dd tr td th option hr".split())
#: Words in classes and ids that mark a part of the page.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer disqus dialog footer form gdpr header login masthead
    menu modal nav navbar navigation newsletter notice overlay pagination pager popup promo promoted
    promotion recommended related reply replies respond search share sharing sidebar signup skip
    social sponsor sponsored sponsors subscribe subscription toolbar topbar widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
#: Marks that also occur on elements around a whole page: a form, these words, and names that say
#: what an element holds or how it looks, as in "with-sidebar".
LOOSE_WORDS = frozenset("form header widget".split())
WRAPPER_WORDS = frozenset("active enabled fixed has layout no open sticky visible with without".split())

#: Words that, beside those above, make up the ids of parts of a page: an id such as
#: "related-posts" names a part, one such as "related-work" a heading.
PART_WORDS = WRAPPER_WORDS | frozenset(
    """area articles bar block bottom box buttons column container content form group icons items left
    links list main page panel popular post posts right section site slot stories top wrap wrapper""".split()
)

_TAG = re.compile(r"<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>", re.IGNORECASE)
_PLAIN_TAG = re.compile(r"<(/?)([a-z][^\s/>]*)([^>]*)>", re.IGNORECASE)
_MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Around(NamedTuple):
    """An open element, and what it and those around it are marked as.

    ``loose`` is the number of the innermost element with a loose boilerplate mark, up to the
    nearest article; 0 is none."""

    tag: str
    boilerplate: bool
    content: bool
    loose: int


def main_text_column(page: Column) -> Column:
    """The main text of whole HTML pages, one line per block, in page order.

    Character references are decoded and white space inside a block becomes one space.
    A null or empty page, and one without main text, gives an empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return extract(page)


def main_text(page: str) -> str:
    """The main text of one page."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    kept = _trained_tree().predict(_features(blocks))
    return "\n".join(text for (text, *_), keep in zip(blocks, kept) if keep)


@lru_cache(maxsize=1)
def _trained_tree() -> DecisionTree:
    with files("schemaward.llm").joinpath("block_labels.csv").open() as file:
        table = np.loadtxt(file, delimiter=",", skiprows=1)
    return DecisionTree(table[:, :-1], table[:, -1] == 1)


def _features(blocks: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """Columns as in the labelled table."""
    words = np.array([block[1] for block in blocks], float)
    density = np.array([block[2] for block in blocks]) / words
    near = [np.concatenate(x) for v in (words, density) for x in (([0], v[:-1]), (v[1:], [0]))]
    marks = np.array([block[3:] for block in blocks], float)
    return np.column_stack([words, density, near[0], near[2], near[1], near[3], marks])


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Text, words, words in links, and whether inside boilerplate and content, per block."""
    blocks: list[tuple[str, int, int, bool, bool, int]] = []
    elements = _OpenElements()
    parts: list[str] = []
    linked, in_link = 0, False

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            blocks.append((text, words, min(linked, words), *elements.innermost[1:]))
        parts.clear()
        linked = 0

    for text, end, tag, attributes in _pieces(page):
        if text:
            parts.append(text)
            linked += len(text.split()) if in_link else 0
        if tag == "a":
            in_link = not end
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            finish()
            in_link = False
            if end:
                elements.leave(tag)
            else:
                elements.enter(tag, attributes)
    finish()
    hides = _hiding(blocks, elements.loose_parents)
    return [(*block, firm or hides[loose], content) for *block, firm, content, loose in blocks]


def _pieces(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Each text with the tag after it: whether it is an end tag, its name and attributes.

    The page is read once from front to back.  Comments, declarations and hidden elements count
    as tags without a name."""
    tag_pattern, last_end = _TAG, page.rfind(">")
    without_end: set[str] = set()
    begin = at = 0
    while (at := page.find("<", at)) >= 0:
        end, name, attributes, after = False, "", "", -1
        if page.startswith("<!--", at):
            after = page.find("-->", at + 4) + 3
            after = after if after > 2 else len(page)
        elif at > last_end:
            break
        elif page[at + 1 : at + 2] in ("!", "?"):
            after = page.find(">", at) + 1
        else:
            tag = tag_pattern.match(page, at)
            if not tag and page[at + 1 : at + 3].strip("/")[:1].isalpha():
                # A quote is never closed: from here on, tags end at the next ">".
                tag_pattern = _PLAIN_TAG
                tag = tag_pattern.match(page, at)
            if tag:
                end, name, attributes, after = bool(tag[1]), tag[2].lower(), tag[3], tag.end()
                if name in HIDDEN and not end:
                    after = _after_hidden(page, name, attributes, after, without_end)
                    name = ""
        if after < 0:
            at += 1
            continue
        yield page[begin:at], end, name, attributes
        begin = at = after
    yield page[begin:], False, "", ""


def _after_hidden(page: str, name: str, attributes: str, at: int, without_end: set[str]) -> int:
    """Where the page goes on after a hidden element whose start tag ends at ``at``."""
    if attributes.endswith("/") and name not in RAW:
        return at
    if name not in without_end:
        if found := re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at):
            return found.end()
        without_end.add(name)
    return len(page) if name in RAW else at


def _hiding(blocks: list[tuple[str, int, int, bool, bool, int]], parents: list[int]) -> list[bool]:
    """Which loosely marked elements, by number, hide what they hold.

    Those do not that hold most of the page's text and all of its content; inside others,
    everything is hidden.  An element's number is greater than its parent's."""
    held, held_content = [0] * len(parents), [0] * len(parents)
    for _, words, _, firm, content, loose in blocks:
        if not firm:
            held[loose] += words
            held_content[loose] += content
    for element in range(len(parents) - 1, 0, -1):
        held[parents[element]] += held[element]
        held_content[parents[element]] += held_content[element]
    hides = [False] * len(parents)
    for element in range(1, len(parents)):
        around_page = held[element] > held[0] / 2 and held_content[element] == held_content[0]
        hides[element] = hides[parents[element]] or not around_page
    return hides


class _OpenElements:
    """The elements open at a place of the page."""

    def __init__(self) -> None:
        self._open = [Around("", False, False, 0)]
        self._tags = Counter()
        #: For each loosely marked element the one around it.
        self.loose_parents = [0]

    @property
    def innermost(self) -> Around:
        return self._open[-1]

    def enter(self, tag: str, attributes: str) -> None:
        """Note an element and what it and those around it are marked as."""
        if tag in UNNESTED:
            return
        _, boilerplate, content, loose = self.innermost
        names = _part_names(attributes)
        marks = set().union(*names)
        # An article is not hidden by loose marks around it.
        around = 0 if tag in CONTENT_TAGS else loose
        if tag not in ("html", "body", "main"):
            # An article's own header holds its title.
            own = tag in BOILERPLATE_TAGS and not (tag == "header" and content)
            if tag != "header" and marks & BOILERPLATE_WORDS or own:
                firm = set().union(*(words for words in names if not words & WRAPPER_WORDS)) & BOILERPLATE_WORDS
                if own and tag != "form" or firm - LOOSE_WORDS:
                    boilerplate = True
                else:
                    self.loose_parents.append(around)
                    around = len(self.loose_parents) - 1
        content = content or tag in CONTENT_TAGS or bool(marks & CONTENT_WORDS)
        self._open.append(Around(tag, boilerplate, content, around))
        self._tags[tag] += 1

    def leave(self, tag: str) -> None:
        """Close the innermost open element of this kind with all inside it; ignore strays."""
        while self._tags[tag]:
            closed = self._open.pop().tag
            self._tags[closed] -= 1
            if closed == tag:
                return


def _part_names(attributes: str) -> list[set[str]]:
    """The words of each class, role and id, without ids that name no part of a page."""
    names = []
    for kind, *values in _MARKS.findall(attributes):
        for name in " ".join(values).split():
            words = {word.lower() for word in _WORD.findall(name)}
            if kind.lower() != "id" or words <= BOILERPLATE_WORDS | CONTENT_WORDS | PART_WORDS:
                names.append(words)
    return names
