"""Jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder.

Each takes the session and the folder, runs one operator with its production parameters
over the whole table, and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.llm.alignment import align_tokens, score_links
from timeslice.llm.contamination import find_passages
from timeslice.llm.exact_duplicates import exact_duplicates
from timeslice.llm.licenses import find_licenses, known_notices
from timeslice.llm.main_text import extract_main_text, fit_weights
from timeslice.llm.mixing import domain_posteriors, fit_rates
from timeslice.llm.near_duplicates import near_duplicates
from timeslice.llm.pieces import decode_pieces, encode_pieces
from timeslice.llm.secrets import KINDS, find_secrets
from timeslice.llm.sharding import assign_shards
from timeslice.llm.token_files import read_tokens, write_tokens
from timeslice.llm.toxicity import fit_toxicity, score_toxicity
from timeslice.sources.tables import new_run_folder, read_table

END_ID = 2
TOXIC_FROM = 0.3
SHARDS = [f"shard-{i:03d}" for i in range(128)]
# Domains by the quality label, and the share of tokens that each should have.
DOMAINS = {"prose": 0.97, "junk": 0.03}
# Positions of the domains that may have less than their share: prose is never dropped for want of junk.
AT_MOST = frozenset({1})


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and report each document's place and checksum."""
    store = new_run_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), store, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return read_tokens(spark, store, with_ids=False).withColumnRenamed("id", "doc_id")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of the known forms, their digest, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts[:3], F.sha2(line(known), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"), counts[3])


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and whether it stays."""
    return near_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the shard that it is placed on."""
    return assign_shards(read_table(spark, folder, "documents"), SHARDS)


def held_out(id_column: str = "doc_id") -> F.Column:
    """A quarter of all documents, whose labels no model sees."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document with its offending sentences."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = score_toxicity(docs, model, ["doc_id"], flag_at=TOXIC_FROM)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to; its largest id stays."""
    return exact_duplicates(read_table(spark, folder, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence notices in documents, one row for each."""
    return find_licenses(read_table(spark, folder, "documents"), known_notices(spark)).withColumnRenamed("id", "doc_id")


def quality_domains(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``domain`` of the documents that have a quality label."""
    labels = read_table(spark, folder, "labels").where("quality is not null")
    return labels.select("doc_id", F.when(F.col("quality") == 1, "prose").otherwise("junk").alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate at which each document is kept so that domains reach their share of tokens."""
    posteriors = domain_posteriors(read_table(spark, folder, "documents"), quality_domains(spark, folder), list(DOMAINS))
    return fit_rates(posteriors, list(DOMAINS.values()), AT_MOST).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, fit_weights(pages)).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a benchmark item, and the items found."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans"
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a SentencePiece model, decode the ids again, and report digests of both."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_table(spark, folder, "documents"), model), model)
    return decoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in each document."""
    tokenizer, model = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(read_table(spark, folder, "documents"), tokenizer, model)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
