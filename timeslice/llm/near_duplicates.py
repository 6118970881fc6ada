"""Near-duplicate documents by banded MinHash, odd sketches and a check of the full sets.

Two documents are linked when their sets of five-word shingles overlap by at least three
quarters of their union.  The search has four steps:

1. One pass over the texts makes, per document, the set's size and digest, 36 band keys
   of five MinHash values each, and an odd sketch: the smallest shingle hash of each of
   2,048 bins flips one of 2,048 bits, so that the bits in which two sketches differ tell
   how many samples differ.  Equal sets are merged here and go on as one.
2. Documents that share a band key are candidates.  Each is paired with the smallest
   document of its bucket only, so a bucket of n copies gives n pairs and not n squared.
3. Buckets in which more than one component is left are searched fully, across
   components only; the odd sketches are compared inside the join, and only pairs that
   may reach the threshold come out of it.
4. Pairs that the sketches let through are checked on their full shingle sets.

A pair at the threshold shares no band key with probability 6e-5; more similar pairs are
missed less often.  Sketch bounds leave 3.5 standard deviations on either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeslice.llm.groups import components, label_groups
from timeslice.llm.shingles import mix, shingle_sets
from timeslice.operators.joins import sized_broadcast
from timeslice.sources.tables import materialize

BANDS, ROWS = 36, 5
BIN_BITS, SKETCH_BITS = 11, 2048
# Texts worked on at once inside a task, in bytes, and shingles hashed at once.
SLICE_BYTES, SLICE_SHINGLES = 8_000_000, 50_000

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts are small together; a longer text comes alone."""
    lengths = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in batch[column].cast(pa.large_string())])
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    yield batch.slice(start)


def odd_sketch(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """Parity bits of the samples, as 32 integers, and the number of samples."""
    spread = np.sort(mix(shingles, 1))
    bins = spread >> np.uint64(64 - BIN_BITS)
    samples = spread[np.concatenate([[True], bins[1:] != bins[:-1]])] if len(spread) else spread
    flips = np.bincount((samples & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64), len(samples)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """36 integers for each non-empty set; equal ones are a sign of similar sets."""
    keys = np.empty((len(sets), BANDS), np.uint64)
    start = 0
    while start < len(sets):
        end, held = start + 1, len(sets[start])
        while end < len(sets) and held + len(sets[end]) <= SLICE_SHINGLES:
            held += len(sets[end])
            end += 1
        flat = np.concatenate(sets[start:end])
        firsts = np.cumsum([0, *map(len, sets[start : end - 1])])
        for band in range(BANDS):
            key = np.full(end - start, band, np.uint64)
            for row in range(ROWS):
                least = np.minimum.reduceat((flat * _MULTIPLIERS[band * ROWS + row]) >> np.uint64(32), firsts)
                key = mix(key ^ least)
            keys[start:end, band] = key
        start = end
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = shingle_sets(batch["text"])
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = dict(zip(full, band_keys([sets[i] for i in full]))) if full else {}
                odd = [odd_sketch(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mix(s, 2).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array([keys.get(i, ()) for i in range(len(sets))], pa.list_(pa.int64())),
                        pa.array([n for _, n in odd], pa.int64()),
                        pa.array([bits for bits, _ in odd], pa.list_(pa.int64())),
                    ],
                    ["id", "n", "digest_a", "digest_b", "bands", "samples", "sketch"],
                )


def _may_link(a: str, b: str) -> F.Column:
    """False only for pairs whose sizes or sketches rule out an overlap of three quarters."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    bins, bits = float(2**BIN_BITS), float(SKETCH_BITS)
    union = (n + m) * (4 / 7)
    samples = F.col(f"{a}.samples") + F.col(f"{b}.samples")
    # Bins that a union at the threshold fills, corrected by how many the two sets fill.
    filled = (1 - F.exp(-union / bins)) * samples / (2 - F.exp(-n / bins) - F.exp(-m / bins))
    sampling = filled * 0.75 * F.greatest(F.lit(0.0), 1 - filled / union)  # variance of the samples that differ
    differ = F.greatest(F.lit(0.0), samples - 1.5 * filled)
    fade = F.exp(-2 * differ / bits)
    flips = bits / 2 * (1 - fade)
    noise = F.sqrt(1 + bits / 4 * (1 - fade * fade) + (sampling - differ) * fade * fade)
    xors = F.zip_with(f"{a}.sketch", f"{b}.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(xors, F.lit(0), lambda total, x: total + x)
    return (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & (apart <= flips + 3.5 * noise)


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets overlap by three quarters."""
    with np.errstate(over="ignore"):
        for whole in batches:
            for part in slices(whole, "text_a", SLICE_BYTES // 4):
                kept = []
                for x, y in zip(shingle_sets(part["text_a"]), shingle_sets(part["text_b"])):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    kept.append(100 * common >= 75 * (len(x) + len(y) - common) > 0)
                yield pa.RecordBatch.from_arrays([part["a"], part["b"]], ["a", "b"]).filter(pa.array(kept, pa.bool_()))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts overlap by three quarters of their shingles.

    Only texts that occur in a pair leave the scan, as long as their ids are few enough
    to be sent to it; they are written once and joined to both sides.
    """
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-ids")
    needed = materialize(texts.join(sized_broadcast(ids), "id", "left_semi"), "candidate-texts")
    both = pairs.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b")
    return both.mapInArrow(_overlaps, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per distinct id: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links; ``kept`` marks that document.
    NULL texts and texts without words have no shingles and are linked with nothing.  Rows
    that repeat an id count as one document with the largest of their shingle sets.  Rows
    with a NULL id are left out.  Other columns are not read.  An empty table gives an
    empty result.
    """
    source = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    schema = "id bigint, n bigint, digest_a bigint, digest_b bigint, bands array<bigint>, samples bigint, sketch array<bigint>"
    sketches = materialize(source.mapInArrow(_sketches, schema), "sketches")

    # Equal sets become one: their smallest document stands for them.
    sets = materialize(label_groups(sketches.where("n > 0").select("id", "n", "digest_a", "digest_b"), ["n", "digest_a", "digest_b"], "id"), "sets")
    standing = sketches.where("n > 0").join(sets.where("id = first").select("id").distinct(), "id", "left_semi")
    standing = materialize(standing.dropDuplicates(["id"]), "standing")

    rows = standing.select("id", F.explode("bands").alias("band"))
    shared = materialize(rows.groupBy("band").agg(F.min("id").alias("center"), F.count("*").alias("size")).where("size > 1").select("band", "center"), "shared-bands")
    buckets = materialize(rows.join(shared, "band"), "buckets")

    bits = standing.select("id", "n", "samples", "sketch")
    stars = buckets.where("id <> center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
    stars = stars.join(bits.alias("x"), F.col("a") == F.col("x.id")).join(bits.alias("y"), F.col("b") == F.col("y.id")).where(_may_link("x", "y")).select("a", "b")
    first = materialize(confirmed(materialize(stars, "star-pairs"), source), "star-links")

    found = components(first)
    placed = buckets.join(found, buckets.id == found.node, "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    placed = materialize(placed, "placed")
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    open_rows = materialize(placed.join(materialize(mixed, "mixed-bands"), "band"), "open-rows")
    shared = open_rows.groupBy("id").agg(F.sort_array(F.collect_set("band")).alias("bands"))  # 36 at most
    rest = materialize(open_rows.join(shared, "id").join(bits, "id"), "open-buckets")
    # A pair that shares several buckets comes out of the first one only.
    once = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")
    across = rest.alias("x").join(rest.alias("y"), (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component")) & _may_link("x", "y") & once)
    across = across.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    second = confirmed(materialize(across.join(stars, ["a", "b"], "left_anti"), "cross-pairs"), source)

    copies = sets.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    return _classes(sketches, copies, first.union(second))


def _classes(sketches: DataFrame, copies: DataFrame, links: DataFrame) -> DataFrame:
    """One row per document: its set's component over copies and links."""
    found = components(links)
    label = copies.join(found, copies.a == found.node, "left").select(F.col("b").alias("id"), F.coalesce("component", "a").alias("component_id"))
    label = label.union(found.toDF("id", "component_id")).groupBy("id").agg(F.min("component_id").alias("component_id"))
    sizes = sketches.groupBy("id").agg(F.max("n").alias("n_shingles"))
    return sizes.join(label, "id", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept")
    )
