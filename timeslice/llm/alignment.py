"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut the same bytes.  For each token start an as-of merge, keyed by document,
finds the token of the other side that covers it; both directions together hold every
overlap.  Where two overlapping tokens also end at the same byte, a group of tokens ends.
Tokens of one group are linked, each with each.  Links between the same two ids are counted
over all documents, which tells the usual counterpart of an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeslice.llm.pieces import SPACE, piece_encoder, read_model
from timeslice.operators.joins import sized_broadcast
from timeslice.sources.tables import materialize

# How byte-level tokenizers part words; no token spans two of them.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# In groups with more links than this, tokens of the same id are counted before they are linked.
WIDE_GROUP = 64
BATCH = 512

SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, a array<int>, b array<int>, n array<bigint>"


def byte_encoder(tokenizer_json: str):
    """An encoder with the vocabulary of a byte-level tokenizer, and the bytes that each id stands for.

    Special tokens are ordinary text for it.  The vocabulary must be numbered in order of its merges.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=False)
    # Printable characters stand for their own byte, the 68 characters from U+0100 for the other bytes in order.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    tokens = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}
    return Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={}), sorted(tokens, key=tokens.get)


class Aligner:
    """Both encoders and how many bytes each of their tokens stands for."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.a, tokens = byte_encoder(tokenizer_json)
        self.b = piece_encoder(model)
        library = self.b.library
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        plain = [bytes([int(p[1:-1], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.lengths = [np.array([len(token) for token in table]) for table in (tokens, plain)]

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """One row per text, see :func:`align_tokens`."""
        sides = [[np.array(self.a.encode_ordinary(" " + text), np.int32) for text in texts], self.b.encode(texts)]
        nothing = np.zeros(0, np.int32)
        for i, text in enumerate(texts):
            # Ids give the bytes of a text back, unless it holds the longer sign that pieces use for a space.
            if not text or any(length[side[i]].sum() != len(text.encode()) + 1 for length, side in zip(self.lengths, sides)):
                sides[0][i] = sides[1][i] = nothing

        counts = [np.array([len(ids) for ids in side]) for side in sides]
        ids = [np.concatenate(side) for side in sides]
        docs = [np.repeat(np.arange(len(texts)), count) for count in counts]
        ends = [length[x].cumsum() for length, x in zip(self.lengths, ids)]
        tokens = [pd.DataFrame({"start": end - length[x], "doc": doc, name: np.arange(len(x))}) for name, end, length, x, doc in zip("ab", ends, self.lengths, ids, docs)]
        overlaps = pd.concat([pd.merge_asof(one, other, on="start", by="doc")[["a", "b"]] for one, other in (tokens, tokens[::-1])]).to_numpy()
        closing = overlaps[ends[0][overlaps[:, 0]] == ends[1][overlaps[:, 1]]]

        groups, sizes = [], []
        for column, x in enumerate(ids):
            last = np.zeros(len(x), np.int64)
            last[closing[:, column]] = 1
            groups.append(last.cumsum() - last)
            sizes.append(np.bincount(groups[-1], minlength=last.sum()))
        group_doc = docs[0][np.cumsum(sizes[0]) - 1]
        n_groups = np.bincount(group_doc, minlength=len(texts))
        n_links = np.bincount(group_doc, sizes[0] * sizes[1], len(texts)).astype(np.int64)

        joined = [pc.binary_join(pa.ListArray.from_arrays(_offsets(size), pa.array(x).cast(pa.string())), ",") for size, x in zip(sizes, ids)]
        written = pc.binary_join(pa.ListArray.from_arrays(_offsets(n_groups), pc.binary_join_element_wise(*joined, "|")), ";")
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, (*counts, n_groups, n_links)), written, *self._links(ids, groups, sizes, group_doc, len(texts))],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "n"],
        )

    def _links(self, ids: list, groups: list, sizes: list, group_doc: np.ndarray, n_texts: int) -> list[pa.Array]:
        """Each text's linked pairs of ids and how often each occurs in it."""
        wide = sizes[0] * sizes[1] > WIDE_GROUP
        sides = [_counted(x, group, wide) for x, group in zip(ids, groups)]
        (a, group, times_a), (b, group_b, times_b) = sides
        size_b = np.bincount(group_b, minlength=len(wide))
        first_b = np.cumsum(size_b) - size_b
        repeat = size_b[group]
        at = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat) + np.repeat(first_b[group], repeat)
        span_a, span_b = map(len, self.lengths)
        key = (np.repeat(group_doc[group] * span_a + a, repeat)) * span_b + b[at]
        order = np.argsort(key)
        key, times = key[order], (np.repeat(times_a, repeat) * times_b[at])[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        key, times = key[first], np.add.reduceat(times, first) if len(first) else times
        offsets = _offsets(np.bincount(key // (span_a * span_b), minlength=n_texts))
        columns = (key // span_b % span_a).astype(np.int32), (key % span_b).astype(np.int32), times
        return [pa.ListArray.from_arrays(offsets, pa.array(column)) for column in columns]


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _counted(ids: np.ndarray, groups: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, their groups and how often they occur there, in order of groups."""
    many = wide[groups]
    if not many.any():
        return ids, groups, np.ones(len(ids), np.int64)
    key, times = np.unique(groups[many] << 32 | ids[many], return_counts=True)
    group = np.concatenate([groups[~many], key >> 32])
    order = np.argsort(group, kind="stable")
    return np.concatenate([ids[~many], key & 0xFFFFFFFF])[order], group[order], np.concatenate([np.ones((~many).sum(), np.int64), times])[order]


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    return Aligner(tokenizer_json, model)


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``id``, its numbers of tokens, groups and links, ``groups`` and the linked ids.

    The first tokenizer (a) is a byte-level one and reads a space and the text, the second
    (b) a SentencePiece model that puts this space itself.  ``groups`` lists the groups in
    order, as in ``5,7|3;9|4,4``.  ``a``, ``b`` and ``n`` are the distinct linked pairs of
    ids and how often each is linked in the text.  NULL and empty texts, and those whose
    tokens don't give the text's bytes back, have no tokens.  Rows that repeat an id or have
    none are aligned like any other; other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    model = read_model(model_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, model)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                aligned = aligner.align([text or "" for text in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([batch["id"], *aligned.columns], ["id", *aligned.schema.names])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(align, f"id {rows.schema['id'].dataType.simpleString()}, {SCHEMA}")


def score_links(aligned: DataFrame, broadcast_rows: int = 4_000_000) -> DataFrame:
    """The rows of ``aligned`` with ``n_best`` and ``count_sum`` in place of the linked ids.

    The count of a pair of ids is the number of rows that link them.  ``n_best`` counts a
    row's links whose pair has the highest count of all pairs with that ``a``, ties included;
    ``count_sum`` adds up the counts of all its links.  Counts are sent whole to every task
    only if they are at most ``broadcast_rows``; more are joined by a shuffle.
    """
    stored = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = stored.select("row", F.explode(F.arrays_zip("a", "b", "n")).alias("link")).select("row", "link.*")
    counts = materialize(links.groupBy("a", "b").agg(F.count("*").alias("count")), "link-counts")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    known = materialize(counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")), "link-counts")
    scored = links.join(sized_broadcast(known, broadcast_rows), ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    return stored.drop("a", "b", "n").join(scored, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
