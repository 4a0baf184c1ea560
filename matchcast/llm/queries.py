"""Each operation over its whole table, as a query of (spark, folder).

The queries read `<folder>/<table>.parquet` and return narrow results:
digests, scores, places and ids in place of whole texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import (bpe, forest, infill, lattice, packing, passages, quality, resampling, sharding, simhash, token_files,
                           toxicity)
from matchcast.llm.labelled import held_out
from matchcast.workspace import work_path

SEQUENCE_IDS = 2048
#: Scores from which on a document counts as toxic, and as good.
TOXIC, GOOD = 0.5, 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every text and the text they decode to, as digests."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return bpe.round_trip_digests(documents, vocabulary("byte_bpe_50k.json"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """A shard and a slot for every document, in uniformly random order."""
    text = F.coalesce("text", F.lit(""))
    documents = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"))
    return (sharding.shuffle_into_shards(documents, shards)
            .withColumns({"slot": F.col("slot").cast("long"), "grown_shard": F.lit(None).cast("int")}))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(packing.cut_documents(documents, vocabulary("word_bpe_49k.json"), SEQUENCE_IDS), SEQUENCE_IDS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by SimHash fingerprints at most two bits apart."""
    linked = simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, radius=2)
    return linked.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its repeated runs of 35 words."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(documents, window=35, tidy=True).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def _scores(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; one in five is held out from the fit."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return _scores(toxicity.score_toxicity(documents, documents, read(spark, folder, "labels")), TOXIC)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good; one in five is held out from the fit."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return _scores(quality.score_quality(documents, documents, read(spark, folder, "labels")), GOOD)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings connected by a cosine of 0.95 or more."""
    return lattice.near_duplicate_vectors(read(spark, folder, "embeddings"), least=0.95)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return forest.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of all documents rearranged to fill in their middles, and what is restored from them."""
    documents = infill.fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return infill.restore_middle(documents).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2("restored", 256).alias("restored_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark by single words."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return resampling.resample(documents, read(spark, folder, "benchmark"), percent=10, longest=1).select(
        "doc_id", "n_features", "weight", "score", "rank")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the token files of all documents hold for each of them."""
    path = work_path(spark, folder, f"tokens-{uuid.uuid4().hex}")
    token_files.write_token_files(read(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"), SEQUENCE_IDS, end_id=1)
    found = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(found.checkpoint()).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")
