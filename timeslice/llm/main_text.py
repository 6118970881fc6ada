"""The main text of web pages: the highest-scoring stretch between the tags.

A page is read as a sequence of tags and words.  Words score above zero where main text is
likely and below zero where it isn't, tags always score below zero.  One linear scan finds
the contiguous stretch with the highest sum, and its blocks of text are the result.

The weights come from labelled pages: pages that mark their main text with an ``article``
or ``main`` element.  For every kind of element - its name, and each word of its class, id
and role - they tell how often its words stand inside and outside of the main text.  The
marks themselves are kinds as well.  On a page that marks its main text, all other words
score below zero.  A few kinds that are never main text start with counts
against them, so that menus or comments are known even if no labelled page has any.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled pages to learn from, on average, and the most frequent kinds of elements that are kept.
SAMPLE_PAGES, KINDS_KEPT = 5_000, 5_000

MARKS = {"article", "main"}
# Elements, and words of class, id and role, that hold no main text by their purpose.
APART = {
    "nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu", "iframe",
    ".ad", ".ads", ".advert", ".advertisement", ".banner", ".breadcrumb", ".comment", ".comments", ".consent", ".cookie",
    ".disqus", ".footer", ".menu", ".modal", ".nav", ".navbar", ".navigation", ".newsletter", ".notice", ".popup", ".promo",
    ".related", ".share", ".sharing", ".sidebar", ".social", ".sponsored", ".subscribe", ".widget",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that hold text of any purpose, about which their name says nothing.
CONTAINERS = {"html", "body", "div", "section", "p", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tr", "td", "th"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
SELF_CLOSING = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}  # a new one ends an open one
PRIOR, TAG_COST, TAG_COST_INSIDE = 50, 0.2, 0.01

_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _kinds(name: str, attributes: str) -> tuple[str, ...]:
    found = [word for m in _NAMES.finditer(attributes) for word in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower()) if word]
    return (name, *dict.fromkeys("." + word for word in found))


def read_page(html: str | None) -> Iterator[tuple[str, str, tuple[tuple[str, ...], ...]]]:
    """The parts of a page in order: ``("tag", name, open elements)`` and ``("text", text, open elements)``."""
    html = html or ""
    open_elements: list[tuple[str, ...]] = []
    end = 0
    for m in _PARTS.finditer(html):
        if m.start() > end:
            yield "text", html[end : m.start()], tuple(open_elements)
        end = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if m[2]:
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    break
        elif name not in VOID:
            if name in SELF_CLOSING and open_elements and open_elements[-1][0] == name:
                open_elements.pop()
            open_elements.append(_kinds(name, m[4]))
        yield "tag", name, tuple(open_elements)
    if end < len(html):
        yield "text", html[end:], tuple(open_elements)


def count_kinds(html: str | None) -> dict[str, tuple[int, int]]:
    """Words inside and outside of the marked main text, for each kind of open element."""
    inside, outside = Counter(), Counter()
    for part, text, around in read_page(html):
        if part == "text" and (n := len(text.split())):
            kinds = {kind for element in around for kind in element}
            (inside if kinds & MARKS else outside).update(dict.fromkeys(kinds, n))
    return {kind: (inside[kind], outside[kind]) for kind in inside | outside}


def fit_weights(pages: DataFrame, html_column: str = "html", id_column: str = "page_id", sample_pages: int = SAMPLE_PAGES, kinds: int = KINDS_KEPT) -> dict[str, float]:
    """The weight of a word by the kinds of its elements, from about ``sample_pages`` labelled pages.

    The ``kinds`` most frequent kinds have weights; this bounds the model, not the text that is read.

    Without labelled pages only the kinds in ``APART`` have weights.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside, outside = Counter(), Counter()
            for html in batch["html"]:
                for kind, (a, b) in count_kinds(html.as_py()).items():
                    inside[kind] += a
                    outside[kind] += b
            rows = [{"kind": k, "inside": inside[k], "outside": outside[k]} for k in inside.keys() | outside.keys()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())]))

    share = min(1.0, sample_pages / max(1, pages.count()))
    chosen = pages.where(F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    labelled = chosen.where(F.col(html_column).rlike("(?i)<(article|main)[ >]")).select(F.col(html_column).alias("html"))
    sums = labelled.mapInArrow(count, "kind string, inside bigint, outside bigint").groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    rows = sums.orderBy((F.col("inside") + F.col("outside")).desc(), "kind").limit(kinds).collect()
    return weights_from({row.kind: (row.inside, row.outside) for row in rows})


def weights_from(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    full = {kind: counts.get(kind, (0, 0)) for kind in counts.keys() | APART}
    return {kind: log((a + 1) / (b + 1 + PRIOR * (kind in APART))) for kind, (a, b) in full.items()}


class _Page:
    """The parts of a page with the number of the element that each lies in, 0 for none.

    By number: the element's ``kinds``, its parent in ``parents``, the nearest marked element
    around it or itself in ``marks``, and the words directly in it.
    """

    def __init__(self, html: str | None):
        self.kinds: list[tuple[str, ...]] = [()]
        self.parents, self.marks, self.words = [0], [0], [0]
        self.parts: list[tuple[str, str, int, int]] = []
        path = [0]
        for part, text, around in read_page(html):
            while len(path) > len(around) + 1 or (len(path) > 1 and self.kinds[path[-1]] is not around[len(path) - 2]):
                path.pop()
            for kinds in around[len(path) - 1 :]:
                self.kinds.append(kinds)
                self.parents.append(path[-1])
                self.marks.append(len(self.marks) if MARKS & set(kinds) else self.marks[path[-1]])
                self.words.append(0)
                path.append(len(self.words) - 1)
            n = len(text.split()) if part == "text" else 0
            self.words[path[-1]] += n
            self.parts.append((part, text, path[-1], n))

    def wrappers(self) -> set[int]:
        """Elements with most words of the largest marked element, or of the page if none is marked."""
        of_mark = Counter()
        for mark, n in zip(self.marks, self.words):
            if mark and n:
                of_mark[mark] += n
        largest = max(of_mark, key=of_mark.__getitem__, default=0)
        held = [n if mark == largest else 0 for mark, n in zip(self.marks, self.words)]
        for i in range(len(held) - 1, 0, -1):
            held[self.parents[i]] += held[i]
        return {i for i, n in enumerate(held) if 2 * n > held[0]}


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best stretch, joined by blank lines; white space in a block is one blank.

    NULL, empty pages and pages without a word that scores above zero give an empty text.
    """
    page = _Page(html)
    wrappers = page.wrappers()
    own_purpose = lambda kind: kind in APART or kind in MARKS or kind[0] == "." or kind not in CONTAINERS | INLINE
    apart, lowest = [False], [0.0]  # by element, with those around it
    for i in range(1, len(page.kinds)):
        # What the name of a wrapper says about its purpose doesn't hold for the main text in it.
        kinds = [k for k in page.kinds[i] if k in weights and not (i in wrappers and k in APART)]
        special = min((weights[k] for k in kinds if own_purpose(k)), default=0.0)
        apart.append(apart[page.parents[i]] or any(k in APART and weights[k] < 0 for k in kinds))
        lowest.append(min(lowest[page.parents[i]], special))

    marked = any(mark and n and not aside for mark, n, aside in zip(page.marks, page.words, apart))

    blocks: list[tuple[float, list[str]]] = []  # score of tags and words since the block before, its text
    score, pieces = 0.0, []

    def close() -> None:
        nonlocal score, pieces
        blocks.append((score, pieces))
        score, pieces = 0.0, []

    for part, text, i, n in page.parts:
        if part == "tag":
            if text not in INLINE:
                close()
            elif text == "br":
                pieces.append(" ")
            score -= TAG_COST_INSIDE if page.marks[i] else TAG_COST
            continue
        if page.marks[i]:
            score += 0.0 if apart[i] else n  # comments within an article don't cut it in two
        else:
            score += n * (-2.0 if apart[i] or marked else max(-2.0, 1.0 + lowest[i]))
        if not apart[i]:
            pieces.append(text)
    close()

    best, best_range, start, total = 0.0, (0, 0), 0, 0.0
    for i, (score, _) in enumerate(blocks):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best:
            best, best_range = total, (start, i + 1)
    texts = (" ".join(unescape("".join(pieces)).split()) for _, pieces in blocks[slice(*best_range)])
    return "\n\n".join(text for text in texts if text)


def extract_main_text(pages: DataFrame, weights: dict[str, float], html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the html."""
    kept = [c for c in pages.columns if c not in (html_column, "text")]
    schema = pages.select(*kept).schema.add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), weights) for html in batch["_html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], texts], [*kept, "text"])

    return pages.select(*kept, F.col(html_column).alias("_html")).mapInArrow(extract, schema)
