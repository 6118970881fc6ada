"""From raw documents to sharded training text.

``run`` sends the table ``documents`` through all stages.  Each stage is a function of the
session, the documents that the stage before kept, and the folder with the tables; its
result is written as Parquet in the shared folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.llm.contamination import find_passages, remove_passages
from timeslice.llm.mixing import chosen, domain_posteriors, fit_rates
from timeslice.llm.near_duplicates import near_duplicates
from timeslice.llm.queries import AT_MOST, DOMAINS, SHARDS, TOXIC_FROM, held_out, quality_domains
from timeslice.llm.sharding import assign_shards
from timeslice.llm.toxicity import fit_toxicity, score_toxicity
from timeslice.operators.joins import sized_broadcast
from timeslice.sources.tables import materialize, read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those ``ids``; rows with a NULL id stay."""
    return docs.join(sized_broadcast(materialize(ids, "dropped")), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the limit; NULL and empty texts stay."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return score_toxicity(docs, fit_toxicity(docs, labels), docs.columns).where(F.col("score") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")).select(F.col("id").alias("doc_id")))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that they share with test items."""
    clean = remove_passages(find_passages(docs, read_table(spark, folder, "benchmark"), docs.columns))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents kept at the rates that leave junk no more than its share of tokens."""
    posteriors = domain_posteriors(docs, quality_domains(spark, folder), list(DOMAINS))
    rates = fit_rates(posteriors, list(DOMAINS.values()), AT_MOST)
    return _without(docs, rates.where(~chosen(F.col("rate"), F.col("id"))).select(F.col("id").alias("doc_id")))


def place_on_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("mixing", mix_domains),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "stage")
    return docs
