"""Toxicity of documents and the sentences that cause it, learned from document labels.

Labels say that a document is toxic, not where.  Each document is a bag of sentences.  A
sentence is toxic with probability ``sigmoid(bias + weights of its words)``, and a document
is toxic if any of its sentences is: the noisy-or ``1 - product(1 - p)``.  Fitting that to
the document labels makes the offending sentences stand out by themselves.

Only sentences with words of the model count, and only by what these words add, so that a
text doesn't become toxic by its length.  Toxic labels that no word explains are left to one
chance for each document, which is fitted but not part of the scores.

The model is fitted on a bounded sample of labelled documents: the words come from a
distributed count over the sample, and only the positions of those words reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timeslice.llm.contamination import split_words
from timeslice.sources.tables import materialize

# Labelled documents to fit on, on average; words with a weight; documents a word must occur in.
SAMPLE_DOCS, MODEL_WORDS, LEAST_DOCS = 20_000, 1_000, 5
# Standard deviations by which a word's toxic documents must differ from chance; weights of other words are noise.
LEAST_SURPRISE = 3.0
_END = re.compile(r"(?<=[.!?])\s+|\n+")


def sentences(text: str | None) -> list[str]:
    return [s for s in _END.split(text or "") if s and not s.isspace()]


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[bytes, float]

    def sentence_scores(self, texts: list[str]) -> np.ndarray:
        sums = [sum(self.weights[word] for word in self.weights.keys() & split_words(s)) for s in texts]
        added = np.logaddexp(0, self.bias + np.array(sums, float)) - np.logaddexp(0, self.bias)
        return -np.expm1(-np.maximum(0, added))


def _bags(sample: DataFrame, words: dict[bytes, int]) -> list:
    """``toxic`` and the model words of each sentence that has any."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
                found = [[words[w] for w in words.keys() & split_words(s)] for s in sentences(text.as_py())]
                rows.append({"toxic": toxic, "found": [x for x in found if x]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("toxic", pa.int32()), ("found", pa.list_(pa.list_(pa.int32())))]))

    return sample.mapInArrow(find, "toxic int, found array<array<int>>").collect()


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit on about ``sample_docs`` labelled documents, chosen by a hash of their id.

    NULL labels are skipped.  Without a word that tells the labels apart, every score is
    close to zero.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
    share = min(1.0, sample_docs / max(1, known.count()))
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000))
    sample = materialize(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(chosen, "id").select("toxic", "text"), "toxicity-sample")

    totals = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    distinct = F.array_distinct(F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    counts = sample.select("toxic", F.explode(distinct).alias("word")).where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("docs"))
    prior = (totals[1] + 1) / (totals[0] + 2)
    surprise = (F.col("in_toxic") - F.col("docs") * prior) / F.sqrt(F.col("docs") * prior * (1 - prior))
    top = counts.where((F.col("docs") >= LEAST_DOCS) & (F.abs(surprise) >= LEAST_SURPRISE)).orderBy(F.abs(surprise).desc(), "word").limit(MODEL_WORDS).collect()
    words = [row.word.encode("utf-8", "surrogatepass") for row in top]
    # How much likelier a word is in toxic documents.  From zero, the fit would leave out words that are rare but sure.
    clean = totals[0] - totals[1]
    start = [max(0.0, float(np.log((r.in_toxic + 0.5) / (totals[1] + 1) * (clean + 1) / (r.docs - r.in_toxic + 0.5)))) for r in top]
    bias, weights = _fit_noisy_or(_bags(sample, {w: i for i, w in enumerate(words)}), start, prior)
    return ToxicityModel(bias, {w: float(x) for w, x in zip(words, weights) if abs(x) > 1e-3})


def _fit_noisy_or(bags: list, start: list[float], prior: float, steps: int = 400, rate: float = 0.1, penalty: float = 0.2) -> tuple[float, np.ndarray]:
    """Bias and word weights of least noisy-or loss plus ``penalty`` times the absolute weights, found from ``start``."""
    n_words = len(start)
    toxic = np.array([b.toxic for b in bags], float)
    doc = np.array([i for i, b in enumerate(bags) for _ in b.found], np.int64)  # of each sentence with words
    row = np.array([j for j, words in enumerate(w for b in bags for w in b.found) for _ in words], np.int64)
    word = np.array([w for b in bags for words in b.found for w in words], np.int64)
    x = np.array([np.log(prior / 20), *start, np.log(prior / 20)])  # the last is for labels that no word explains
    mean, spread = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1 if len(bags) else 1):
        z = x[0] + np.bincount(row, x[1:-1][word], len(doc))
        log_clean = -np.logaddexp(0, x[-1]) - np.bincount(doc, np.logaddexp(0, z), len(bags))
        clean = np.exp(np.minimum(log_clean, -1e-9))
        pull = np.where(toxic > 0, -clean / (1 - clean), 1.0)  # of each document on its sentences
        slope = pull[doc] / (1 + np.exp(-z))
        change = np.concatenate([[slope.sum()], np.bincount(word, slope[row], n_words), [pull.sum() / (1 + np.exp(-x[-1]))]])
        mean, spread = 0.9 * mean + 0.1 * change, 0.99 * spread + 0.01 * change**2
        scale = rate / (np.sqrt(spread / (1 - 0.99**step)) + 1)
        x -= scale * mean / (1 - 0.9**step)
        x[1:-1] = np.sign(x[1:-1]) * np.maximum(0, np.abs(x[1:-1]) - scale[1:-1] * penalty)
    return float(x[0]), x[1:-1]


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: list[str], text_column: str = "text", flag_at: float = 0.3) -> DataFrame:
    """The columns ``carry`` of every row with ``score`` from 0 to 1 and the ``offending``
    sentences, those that score at least ``flag_at`` alone.

    NULL and empty texts have no sentences and score 0.  Columns of ``docs`` that have the
    names of the new ones are left out.
    """
    carry = [c for c in carry if c not in ("score", "offending")]
    schema = StructType([*docs.select(*carry).schema, *StructType.fromDDL("score double, offending array<string>")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = [], []
            for text in batch[len(carry)]:
                parts = sentences(text.as_py())
                each = model.sentence_scores(parts)
                scores.append(float(1 - np.prod(1 - each)))
                offending.append([parts[i] for i in np.flatnonzero(each >= flag_at)])
            new = [pa.array(scores, pa.float64()), pa.array(offending, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(carry)], *new], [*carry, "score", "offending"])

    return docs.select(*carry, F.col(text_column).alias("_text")).mapInArrow(score, schema)
