"""SentencePiece ids for vocabularies that were built by merging, and the way back.

A text starts as single characters.  An agenda holds every pair of neighbouring symbols
that together form a piece, best score first and leftmost first among equals; the top pair
is merged and the pairs that it forms with its neighbours join the agenda, until none is
left.  Symbols that are no piece become their UTF-8 bytes.

No piece spans a place where letters meet other signs, but for a space before them, so
texts are cut there into words and runs of signs, and a worker remembers the ids of each.  The agendas of all words that are new in an Arrow
batch are worked off side by side, one merge a word and round; a very long word has an
agenda of its own.  New words are then checked against the sentencepiece library; should it
ever differ, its ids are used.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words whose ids a worker remembers; then it starts afresh.
KNOWN_WORDS = 700_000
# Words above this many characters have an agenda of their own.
LONG_WORD = 40
BATCH = 1024


def _without(table: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``table`` less one entry of each row."""
    stay = np.ones(table.shape, bool)
    stay[np.arange(len(table)), columns] = False
    return table[stay].reshape(len(table), table.shape[1] - 1)


class PieceEncoder:
    """Encodes texts with a merge-type SentencePiece model with byte fallback.

    The model must leave texts as they are but for a leading space, and must not hold
    pieces in which a space follows another character.
    """

    def __init__(self, model: bytes):
        self.library = library = piece_library(model)
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        plain = [i for i in range(len(pieces)) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.ids = ids = {pieces[i]: i for i in plain}
        self.ranks = {pieces[i]: -library.get_score(i) for i in plain}
        self.bytes = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.characters = {piece for piece in ids if len(piece) == 1}
        together = {piece[i : i + 2] for piece in ids for i in range(len(piece) - 1)}
        if any(right == SPACE != left or left != SPACE and left.isalpha() != right.isalpha() for left, right in together):
            raise ValueError("the vocabulary has pieces that go on after a word's end")
        # Digits and signs such as the raised two count as word characters, but are no letters.
        others = r"\d_" + "".join(filter(lambda c: c.isalnum() and not c.isalpha() and not c.isdecimal(), self.characters))
        self.words = re.compile(rf"{SPACE}*(?:[^\W{others}]+|(?:[^\w{SPACE}]|[{others}])+)|{SPACE}+")
        if library.decode(library.encode(probe := " Ａ  b \n ")) != probe:
            raise ValueError("the model changes texts before it encodes them")

        # Every way to put a piece together, by the ids of its halves; the last entry stands for "no piece".
        halves = sorted((ids[p[:i]] << 32 | ids[p[i:]], ids[p], self.ranks[p]) for p in ids for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids)
        self.pairs = np.array([pair for pair, _, _ in halves] + [2**63 - 1])
        self.merged = np.array([piece for _, piece, _ in halves] + [-1], np.int32)
        self.order = np.array([rank for _, _, rank in halves] + [np.inf])
        self.letters = np.zeros(0x110000, np.int32)
        for piece in self.characters:
            self.letters[ord(piece)] = ids[piece]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn([*set().union(*split).difference(self.known)])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def _learn(self, new: list[str]) -> None:
        known, by_length = self.known, defaultdict(list)
        for word in new:
            by_length[len(word)].append(word)
        for length, words in by_length.items():
            if length <= LONG_WORD:
                plain = [word for word in words if self.characters.issuperset(word)]
                if plain:
                    self._merge_all(plain)
                words = [] if len(plain) == len(words) else set(words).difference(plain)
            for word in words:
                known[word] = array("i", self.merge(word)).tobytes()
        # A line break before a word is a symbol of its own, and the library puts a space before that.
        theirs = self.library.encode(["\n" + word.replace(SPACE, " ") for word in new], num_threads=1)
        before = array("i", self.merge(SPACE) + self.merge("\n")).tobytes()
        if array("i", chain.from_iterable(theirs)).tobytes() != b"".join([before + known[word] for word in new]):
            known.update((word, array("i", ids).tobytes().removeprefix(before)) for word, ids in zip(new, theirs))

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where the pairs stand among all that form a piece."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, at, len(self.pairs) - 1)

    def _merge_all(self, words: list[str]) -> None:
        """Learn words of one length whose characters are all in the vocabulary.

        Every row is a word.  A round merges the best pair of each, so that all rows stay
        equally long; words without any pair left are done.
        """
        symbols = self.letters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].reshape(len(words), -1)
        none, words = len(self.pairs) - 1, np.array(words, object)
        agenda = np.full(symbols.shape, none)  # each symbol's pair with the next one; the last has none
        agenda[:, :-1] = self._pair(symbols[:, :-1], symbols[:, 1:])
        while len(words):
            rows = np.arange(len(words))
            best = self.order[agenda].argmin(1)
            pair = agenda[rows, best]
            live = pair < none
            ids, size = symbols[~live].tobytes(), 4 * symbols.shape[1]
            for i, word in enumerate(words[~live]):
                self.known[word] = ids[i * size : (i + 1) * size]
            words, symbols, agenda, best, rows = words[live], symbols[live], agenda[live], best[live], rows[: live.sum()]
            symbols[rows, best] = self.merged[pair[live]]
            symbols, agenda = _without(symbols, best + 1), _without(agenda, best)
            for side in (best - 1, best):  # the pairs with the symbols before and after
                there = (side >= 0) & (side < symbols.shape[1] - 1)
                row, side = rows[there], side[there]
                agenda[row, side] = self._pair(symbols[row, side], symbols[row, side + 1])

    def merge(self, text: str) -> list[int]:
        """The ids that the agenda of neighbouring pairs gives for ``text``."""
        rank, symbols, n = self.ranks.get, list(text), len(text)
        agenda = [(score, i, pair) for i, pair in enumerate(map(add, symbols, text[1:])) if (score := rank(pair)) is not None]
        heapify(agenda)
        # A symbol stands where it begins, with "" up to its end; this is where the one before an end begins.
        begins = list(range(-1, n))
        while agenda:
            _, i, piece = heappop(agenda)
            middle, end = i + len(symbols[i]), i + len(piece)
            if not symbols[i] or middle >= end or len(symbols[middle]) != end - middle:
                continue  # one of the two has merged with another neighbour
            symbols[i], symbols[middle], begins[end] = piece, "", i
            if end < n and (score := rank(pair := piece + symbols[end])) is not None:
                heappush(agenda, (score, i, pair))
            if i and (score := rank(pair := symbols[begins[i]] + piece)) is not None:
                heappush(agenda, (score, begins[i], pair))
        ids = []
        for symbol in filter(None, symbols):
            ids += [self.ids[symbol]] if symbol in self.ids else [self.bytes[byte] for byte in symbol.encode()]
        return ids


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this worker."""
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def piece_library(model: bytes):
    """The sentencepiece library with this model, of this worker."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``ids`` of every row, without begin or end ids.

    NULL and empty texts have no ids.  Rows that repeat an id or have none are encoded like
    any other; other columns are not read; an empty table gives an empty result.
    """
    model = read_model(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                ids = encoder.encode([text or "" for text in batch["text"].to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([batch["id"], lists], ["id", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>")


def decode_pieces(tokens: DataFrame, model_path: str) -> DataFrame:
    """``id``, ``ids`` and the ``text`` that the library makes of the ids; no ids, or NULL, give an empty text."""
    model = read_model(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_library(model)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                texts = library.decode([ids or [] for ids in batch["ids"].to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["ids"], pa.array(texts, pa.string())], ["id", "ids", "text"])

    rows = tokens.select("id", "ids")
    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, text string")
