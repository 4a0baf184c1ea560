"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder), where `folder` holds the tables with
labels, and returns a table that is written before the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import packing, passages, quality, simhash, toxicity
from matchcast.llm.columns import free_name
from matchcast.llm.queries import GOOD, SEQUENCE_IDS, TOXIC, read, vocabulary
from matchcast.workspace import work_path


def set_aside(docs: DataFrame, *results: str) -> tuple[DataFrame, dict[str, str]]:
    """The table with other names for columns called like a stage's results, and how to give the old ones back."""
    back = {}
    for column in docs.columns:
        if column.lower() in results:
            back[free_name(docs, f"_own_{column}")] = column
    return docs.withColumnsRenamed({old: new for new, old in back.items()}), back


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents of poor quality. Null and empty texts are judged as texts without words."""
    own, back = set_aside(docs, "score")
    scored = quality.score_quality(own, docs, read(spark, folder, "labels"))
    return scored.where(F.col("score") >= GOOD).select(*own.columns).withColumnsRenamed(back)


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without toxic documents; labelled texts that an earlier stage took out still teach what is toxic.

    Null and empty texts are judged as texts without any telling letters.
    """
    own, back = set_aside(docs, "score")
    scored = toxicity.score_toxicity(own, read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.where(F.col("score") < TOXIC).select(*own.columns).withColumnsRenamed(back)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; all null and empty texts are one group."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that occur more than once; `n_chars` follows. Null texts stay null."""
    own, back = set_aside(docs, "n_words", "n_removed")
    left = passages.remove_repeated_passages(own, window=35).select(*own.columns).withColumnsRenamed(back)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences; a null or empty text is one id."""
    pieces = packing.cut_documents(docs.select("doc_id", "text"), vocabulary("word_bpe_49k.json"), SEQUENCE_IDS)
    return packing.pack(pieces, SEQUENCE_IDS)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_distinct),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; their tables stay under the checkpoint folder."""
    target = work_path(spark, sf_dir, f"corpus-{uuid.uuid4().hex}")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
