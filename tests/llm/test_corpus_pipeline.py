"""Every stage of the corpus pipeline on small made-up documents, with nulls, repeats and clashing column names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: The columns from `score` on bear the names of results that stages compute.
SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, score string, n_words string, n_removed string, "
          "fingerprint string, component_id string")
OWN = ("s", "w", "r", "f", "c")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents in four parts: good ones, bad ones, toxic ones, and copies of the good ones.

    Good ones 0 to 9 share a made-up passage of 60 words.
    """
    rng = random.Random(12)
    words = [f"{a}{b}" for a in "river stone cloud maple amber".split() for b in "side ful ing less top".split()]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = prose(60)
    rows = []
    for i in range(900):
        good = prose(60)
        text = good + (" " + shared if i < 10 else "")
        if 300 <= i < 600:
            text = " ".join(rng.choice(["$$$", "CLICK", "buy!!", "9999"]) for _ in range(60))
        elif 600 <= i < 800:
            text = good + " you zorkface, you rotten zorkface"
        elif i >= 800:
            text = rows[i - 800][1]
        rows.append((i, text, "en", "web", len(text), *OWN))
    rows += [(900, None, "en", "web", None, *OWN), (901, "", "en", "web", 0, *OWN)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not 300 <= i < 600), int(600 <= i < 800)) for i in range(800)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.read.parquet(f"{corpus}/documents.parquet")


def ids(df) -> set[int]:
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_filters_take_out_what_labels_teach(spark, corpus, documents):
    good = corpus_pipeline.keep_good(spark, documents, corpus)
    assert good.schema == documents.schema
    assert not ids(good) & set(range(300, 600)) and ids(good) >= set(range(300))
    civil = corpus_pipeline.keep_civil(spark, documents, corpus)
    assert civil.schema == documents.schema
    assert not ids(civil) & set(range(600, 800)) and ids(civil) >= set(range(300))
    for kept in (good, civil):  # every column as it was
        assert kept.exceptAll(documents).count() == 0


def test_one_of_each_group_stays(spark, corpus, documents):
    left = corpus_pipeline.keep_distinct(spark, documents, corpus)
    assert left.schema == documents.schema
    assert ids(left) >= set(range(300)) and not ids(left) & set(range(800, 900))
    assert len(ids(left) & {900, 901}) == 1 and left.exceptAll(documents).count() == 0


def test_shared_passages_are_cut(spark, corpus, documents):
    some = documents.where("doc_id < 100 or doc_id >= 900")
    left = corpus_pipeline.cut_repeats(spark, some, corpus)
    assert left.columns == documents.columns and left.count() == some.count()
    both = left.alias("l").join(some.alias("s"), "doc_id").select(
        "doc_id", F.size(F.split("l.text", " ")).alias("words"), "l.n_chars", F.length("l.text").alias("length"),
        F.array("l.score", "l.n_words", "l.n_removed").alias("own")).collect()
    for row in both:
        assert row["own"] == list(OWN[:3]) and row["n_chars"] == row["length"]
        if row["doc_id"] < 100:  # a word before the passage may happen to be shared too
            assert 57 <= row["words"] <= 60


def test_the_whole_pipeline(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "toxicity", "near duplicates", "repeated passages", "packing"]
    assert ids(packed) >= set(range(300)) and not ids(packed) & set(range(300, 900))
    for row in packed.groupBy("sequence_id").agg(F.sum("length").alias("total"), F.max(F.col("offset") + F.col("length")).alias("end")).collect():
        assert row["total"] == row["end"] <= 2048
