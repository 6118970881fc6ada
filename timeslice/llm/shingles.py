"""Word shingles of text columns as arrays, for use inside Arrow functions.

Words are runs without ASCII white space, compared after lower-casing A-Z.  A text's
shingles are its distinct runs of five words; a shorter text has one shingle, the whole
sequence; a text without words has none.  Each shingle stands as a 64-bit hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values; each salt gives another one."""
    x = x + np.uint64(salt) * _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(texts: pa.Array) -> tuple[list[bytes], list[int]]:
    """All words of the texts in order, and where each text's words begin and end.  NULL has none."""
    flat: list[bytes] = []
    ends = [0]
    for text in texts.cast(pa.large_binary()).to_pylist():
        flat += (text or b"").lower().split()  # of bytes: A-Z and ASCII white space only
        ends.append(len(flat))
    return flat, ends


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    flat, ends = words(texts)
    coded = pa.array(flat, pa.large_binary()).dictionary_encode()
    distinct = np.array([*coded.dictionary.to_pylist(), None], object)[:-1]
    hashes = pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]
    runs = np.zeros(max(0, len(hashes) - WIDTH + 1), np.uint64)
    for i in range(WIDTH if len(runs) else 0):
        runs = runs * _STEP + hashes[i : i + len(runs)]
    runs = mix(runs)
    sets = []
    for start, end in zip(ends[:-1], ends[1:]):
        if end - start >= WIDTH:
            sets.append(np.unique(runs[start : end - WIDTH + 1]))
        elif end > start:  # a short text is one shingle of its own length
            whole = np.uint64(end - start)
            for h in hashes[start:end]:
                whole = mix(np.array([whole ^ h]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
