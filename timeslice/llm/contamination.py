"""Passages of test items in training text, found with a generalised suffix automaton.

The automaton holds every run of words of all test items.  A document's words are streamed
through it; at each word it knows the longest run ending there that occurs in some item.
From ten words on, the run's last ten words are an occurrence of a window.  An item of
fewer words counts when it occurs as a whole.

Words are runs of letters and digits, with A-Z lower-cased; all characters beyond ASCII
belong to words.  The items are dealt over blocks of bounded size, so that each automaton
fits a worker.  Tasks build one automaton each and write it to the shared folder; each batch
of documents passes through one after another.
"""

from __future__ import annotations

import pickle
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timeslice.llm.files import open_store
from timeslice.sources.tables import new_run_folder

WINDOW = 10
# Words of test items in one automaton, about, and so in each worker at a time.
BLOCK_WORDS = 300_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


_FOUND = pa.schema(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")]))),
        ("items", pa.list_(pa.string())),
    ]
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


class Automaton:
    """Suffix automaton over the words of several items, with the items of each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.top = self._tops()
        self.items: dict[int, set[str]] = {}  # by state of a window
        self.short: dict[int, list[tuple[int, str]]] = {}  # by state: length and item
        for item, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.items.setdefault(self.top[state], set()).add(item)
            if 0 < len(words) < window:
                self.short.setdefault(state, []).append((len(words), item))
        for state in sorted(range(len(self.link)), key=self.length.__getitem__) if self.short else ():
            if above := self.short.get(self.link[state]):
                self.short[state] = [*self.short.get(state, []), *above]

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(moves)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of all runs that end with ``word`` after ``last``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            return new
        old = self.next[at][word]
        if self.length[old] != self.length[at] + 1:
            copy = self._state(self.length[at] + 1, self.link[old], dict(self.next[old]))
            self.link[old] = copy
            while at >= 0 and self.next[at].get(word) == old:
                self.next[at][word] = copy
                at = self.link[at]
            old = copy
        if new is None:
            return old
        self.link[new] = old
        return new

    def _tops(self) -> list[int]:
        """For each state that of the last ``window`` words of its runs."""
        top = list(range(len(self.link)))
        for state in sorted(top, key=self.length.__getitem__):
            if state and self.length[self.link[state]] >= self.window:
                top[state] = top[self.link[state]]
        return top

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Runs of hit words as ``[first, last]``, in order and apart, and the items found."""
        follow, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        spans: list[list[int]] = []
        states, items = set(), set()
        state = matched = 0
        for i, word in enumerate(words):
            to = follow[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = follow[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            width = 0
            if matched >= window:
                width = window
                states.add(self.top[state])
            if state in short:
                for size, item in short[state]:
                    if size <= matched:
                        items.add(item)
                        width = max(width, size)
            if width:
                first = i - width + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append([first, i])
        return spans, items.union(*(self.items.get(s, ()) for s in states))


def _write_automata(items: DataFrame, id_column: str, text_column: str, folder: str, window: int, block_words: int) -> list[str]:
    """Deal the items over blocks of about ``block_words`` words; one task builds and stores each block's automaton.

    Only the names of the stored files come back.  A task that runs twice writes two files,
    and only the name of the one that counts is returned.
    """
    known = items.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("string").alias("item"), F.coalesce(text_column, F.lit("")).alias("text"))
    words = known.agg(F.sum(F.regexp_count("text", F.lit(_WORD.pattern)))).first()[0] or 0
    block = F.pmod(F.xxhash64("item", "text"), F.lit(words // block_words + 1))

    def build(table: pa.Table) -> pa.Table:
        automaton = Automaton([(item, split_words(text)) for item, text in zip(*(c.to_pylist() for c in table.select(["item", "text"]).columns))], window)
        name = f"{folder}/items-{uuid.uuid4().hex}"
        store, path = open_store(name)
        store.create_dir(path.rsplit("/", 1)[0])
        with store.open_output_stream(path) as file:
            file.write(pickle.dumps(automaton))
        return pa.table({"name": [name]})

    return [row.name for row in known.withColumn("block", block).groupBy("block").applyInArrow(build, "name string").collect()]


@lru_cache(maxsize=1)
def _automaton(name: str | None) -> Automaton:
    """The one automaton that a worker holds at a time; without a name one that finds nothing."""
    if name is None:
        return Automaton([])
    store, path = open_store(name)
    with store.open_input_file(path) as file:
        return pickle.loads(file.read())


def find_passages(
    docs: DataFrame, items: DataFrame, carry: list[str], text_column: str = "text", item_column: str = "item_id", item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The columns ``carry`` of every row with ``n_words``, ``spans`` of hit words and the ``items`` found.

    A span has the first and last hit word and the characters they cover, ``start`` to
    ``end``, end exclusive; spans are in order and don't touch.  NULL texts have no words.
    Items with a NULL id or without words are not searched for.  Columns of ``docs`` that have
    the names of the new ones are left out.
    """
    carry = [c for c in carry if c not in _FOUND.names]
    new = StructType.fromDDL("n_words bigint, spans array<struct<first:int,last:int,start:int,end:int>>, items array<string>")
    schema = StructType([*docs.select(*carry).schema, *new])
    automata = _write_automata(items, item_column, item_text, new_run_folder(docs.sparkSession, "automata"), window, block_words) or [None]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[len(carry)]
            rows = [{"n_words": 0, "spans": [], "items": set()} for _ in texts]
            for name in automata:
                known = _automaton(name)
                for row, text in zip(rows, texts):
                    words = split_words(text.as_py())
                    spans, found = known.hits(words)
                    row["n_words"] = len(words)
                    row["spans"] += spans
                    row["items"] |= found
            for row, text in zip(rows, texts):
                if row["spans"]:
                    places = [m.span() for m in _WORD.finditer(text.as_py())]
                    row["spans"] = [{"first": a, "last": b, "start": places[a][0], "end": places[b][1]} for a, b in _united(row["spans"])]
                row["items"] = sorted(row["items"])
            found = pa.RecordBatch.from_pylist(rows, _FOUND)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(carry)], *found.columns], [*carry, *_FOUND.names])

    return docs.select(*carry, F.col(text_column).alias("_text")).mapInArrow(scan, schema)


def remove_passages(found: DataFrame, text_column: str = "text", most_share: float = 0.5) -> DataFrame:
    """Take the passages out of documents that ``find_passages`` has searched.

    All spans are cut out, with a line break in their place; one that is shorter than a window
    is a whole item.  Documents of whose words more than ``most_share`` lie in spans are dropped.  Other texts stay
    as they are, NULL included.  The columns that ``find_passages`` added are removed.
    """
    text = F.col(text_column)
    spans = F.col("spans")
    hit = F.aggregate(spans, F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cut = lambda kept, s: F.struct(s["end"].alias("at"), F.concat(kept["text"], F.substring(text, kept["at"] + 1, s["start"] - kept["at"]), F.lit("\n")).alias("text"))
    rest = F.aggregate(spans, start, cut, lambda kept: F.concat(kept["text"], F.substring(text, kept["at"] + 1, F.length(text))))
    clean = found.where(hit <= most_share * F.col("n_words"))
    return clean.withColumn(text_column, F.when(F.size(spans) > 0, rest).otherwise(text)).drop(*_FOUND.names)


def _united(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out
