"""Token-id files for training: flat unsigned integers with 64-bit document offsets.

A store is a folder.  Each part holds a range of document ids in ascending order, in
three flat little-endian files that can be memory-mapped:

* ``.ids``: all token ids of its documents, 16 bits each if the vocabulary allows it,
  else 32;
* ``.offsets``: where each document begins in ``.ids``, counted in ids, and where the
  last one ends, 64 bits each;
* ``.docs``: the document ids, 64 bits each.

``manifest.json`` lists the parts in order with their bases: how many ids stand before
each part in the whole store, a prefix sum over the parts' counts.  A retried task writes
new files; only the files of the task that succeeded are listed.
"""

from __future__ import annotations

import json
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.llm.files import open_store

# Words whose ids a worker remembers; then it starts afresh.
KNOWN_WORDS = 600_000
# Signs that may end a word.
SIGNS = ".,;:!?#$%&*|"
BATCH = 1024


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    Only for tokenizers that lower-case, drop white space and part letters from other signs,
    for which the ids of a text are those of its words in turn, and the ids of a word with
    signs after it are those of the word and of the signs.
    """

    def __init__(self, tokenizer_json: str, dtype: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.dtype = Tokenizer.from_str(tokenizer_json), np.dtype(dtype)
        self.model = self.tokenizer.model
        self.special = [token.content.encode().lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self._words(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn({word for words in split for word in words if word not in self.known})
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.dtype) for words in split]

    def _words(self, text: str) -> list[str]:
        # Of bytes, lower() changes A-Z only; other white space may stay inside a word.
        small = text.encode().lower().replace(b"\n", b" ")
        words = small.decode().split(" ")
        if any(token in small for token in self.special):
            # Special tokens are looked for as a text is written, so words that may hold one stay so.
            holds = lambda word: any(token in word.encode() for token in self.special)
            words = [written if holds(word) else word for word, written in zip(words, text.replace("\n", " ").split(" "))]
        return words

    def _learn(self, new: set[str]) -> None:
        parts = {}
        for word in new:
            stem = word.rstrip(SIGNS)
            # Some letters turn into a letter and a mark, and marks stay with the signs after them.
            letters = stem.isascii() or normalize("NFC", stem).lower().isalpha()
            parts[word] = (stem, word[len(stem) :]) if stem.isalpha() and letters else (word,)
        kind, rest = self.dtype.char, []
        for part in {part for pair in parts.values() for part in pair} - self.known.keys():
            if part.isascii() and part.isalpha():  # stands for itself in the model's alphabet
                self.known[part] = array(kind, [token.id for token in self.model.tokenize(part)]).tobytes()
            else:
                rest.append(part)
        for start in range(0, len(rest), 10_000):
            some = rest[start : start + 10_000]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[part] = array(kind, found.ids).tobytes()
        for word, pair in parts.items():
            self.known[word] = b"".join(map(self.known.__getitem__, pair))


_ENCODERS: dict[int, WordEncoder] = {}  # of this worker


def _encoder(tokenizer_json: str, dtype: str) -> WordEncoder:
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(tokenizer_json, dtype)
    return _ENCODERS[key]


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> list[dict]:
    """Encode all texts into a new store at ``folder``; returns the manifest.

    NULL and empty texts hold the end id only.  Rows that repeat an id stand next to each
    other.  Rows with a NULL id are left out.  An empty table gives a store without parts.
    The driver holds one small entry for each part.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    dtype = "<u2" if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 2**16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_json, dtype), np.array([end_id], dtype)
        store, path = open_store(folder)
        name, files, first, n_ids, n_docs = f"part-{uuid.uuid4().hex}", None, None, 0, 0
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                if files is None:
                    store.create_dir(path)
                    files = [store.open_output_stream(f"{path}/{name}.{kind}") for kind in ("ids", "offsets", "docs")]
                    first = batch["id"][0].as_py()
                ids = encoder.encode([text or "" for text in batch["text"].to_pylist()])
                starts = n_ids + np.cumsum([0, *(len(x) + 1 for x in ids)])
                files[0].write(np.concatenate([part for x in ids for part in (x, end)]).tobytes())
                files[1].write(starts[:-1].astype("<i8").tobytes())
                files[2].write(batch["id"].to_numpy().astype("<i8").tobytes())
                n_ids, n_docs = int(starts[-1]), n_docs + batch.num_rows
        if files:
            files[1].write(np.array([n_ids], "<i8").tobytes())
            for file in files:
                file.close()
            yield pa.RecordBatch.from_pylist([{"name": name, "first_doc": first, "n_docs": n_docs, "n_ids": n_ids}])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    parts = ordered.mapInArrow(write, "name string, first_doc bigint, n_docs bigint, n_ids bigint").collect()
    parts = [row.asDict() for row in sorted(parts, key=lambda row: row.first_doc)]
    for part, base in zip(parts, accumulate((part["n_ids"] for part in parts), initial=0)):
        part |= {"base": base, "dtype": dtype}
    store, path = open_store(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/manifest.json") as file:
        file.write(json.dumps(parts).encode())
    return parts


def read_manifest(folder: str) -> list[dict]:
    store, path = open_store(folder)
    with store.open_input_stream(f"{path}/manifest.json") as file:
        return json.loads(file.read())


def _documents(folder: str, part: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, their offsets in the part, and their token ids, for some documents at a time."""
    store, path = open_store(folder)
    size = np.dtype(part["dtype"]).itemsize
    with (
        store.open_input_file(f"{path}/{part['name']}.ids") as ids,
        store.open_input_file(f"{path}/{part['name']}.offsets") as offsets,
        store.open_input_file(f"{path}/{part['name']}.docs") as docs,
    ):
        for start in range(0, part["n_docs"], BATCH):
            n = min(BATCH, part["n_docs"] - start)
            at = np.frombuffer(offsets.read_at(8 * (n + 1), 8 * start), "<i8")
            flat = np.frombuffer(ids.read_at(int(at[-1] - at[0]) * size, int(at[0]) * size), part["dtype"])
            yield np.frombuffer(docs.read_at(8 * n, 8 * start), "<i8"), at, flat


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Per document of a store: ``id``, ``start`` (ids before it in the whole store),
    ``n_tokens``, ``ids_crc32`` (of its ids as 32-bit integers) and, if asked for, ``ids``."""
    parts = read_manifest(folder)
    schema = "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch["part"].to_pylist():
                for docs, at, flat in _documents(folder, parts[k]):
                    each = np.split(flat, (at[1:-1] - at[0]).astype(np.int64))
                    columns = [docs, at[:-1] + parts[k]["base"], np.diff(at), np.array([zlib.crc32(x.astype("<u4").tobytes()) for x in each], np.int64)]
                    arrays = [pa.array(x, pa.int64()) for x in columns]
                    yield pa.RecordBatch.from_arrays(arrays + [pa.array([x.astype(np.int64) for x in each], pa.list_(pa.int64()))] * with_ids, names)

    names = ["id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    return spark.range(0, len(parts), 1, max(1, len(parts))).withColumnRenamed("id", "part").mapInArrow(read, schema)
