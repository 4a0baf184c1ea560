"""Operations on documents against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from matchcast.llm import bpe, labelled, packing, passages, quality, sharding, simhash, tokens, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id bigint, text string, _id string, score string, _block int"


def made_up(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("ab cde fgh. Ij kl, mno É pq 12 r's".split()) + str(rng.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Null, empty, blank, repeated and long texts, a repeated and a null id, and columns with clashing names."""
    rng = random.Random(4)
    shared = made_up(rng, 60)
    texts = [None, "", " \n", "one", "two words", shared, shared, made_up(rng, 9000), made_up(rng, 30) + " " + shared,
             shared + " " + made_up(rng, 5), *(made_up(rng, rng.randrange(1, 120)) for _ in range(60))]
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(texts)] + [(5, shared, "x", "y", 1), (None, "no id", "x", "y", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name, codec", [("byte_bpe_50k.json", bpe.BytePairCodec), ("word_bpe_49k.json", tokens.WordTokenizer)])
def test_ids_equal_the_tokenizers(name, codec):
    path = os.path.join(TOKENIZERS, name)
    with open(path, encoding="utf-8") as file:
        own, known = codec(file.read()), Tokenizer.from_file(path)
    rng = random.Random(1)
    marks = [*"aab the'sdL019 \n\t\x1c\x85\xa0\x00.,!?É", chr(0x3000), chr(0x301), chr(0x3A3), chr(0x1F642), chr(0x6F22),
             "<|endoftext|>", "aaaaaaaa", "ing", "   "]
    for _ in range(3000):
        text = "".join(rng.choices(marks, k=rng.randrange(30)))
        found = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == found, repr(text)
        if codec is bpe.BytePairCodec:
            assert own.decode(own.encode(text)) == known.decode(found, skip_special_tokens=False)


def test_round_trip(documents, nothing):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    back = bpe.decode_ids(bpe.encode_texts(documents, path).drop("text"), path)
    assert Counter(r["text"] for r in back.collect()) == Counter(r["text"] or "" for r in documents.collect())
    assert bpe.encode_texts(nothing, path).count() == 0


def test_shards_have_exact_sizes(documents, nothing):
    rows = sharding.shuffle_into_shards(documents, 7).collect()
    assert len(rows) == documents.count() and rows[0]["_block"] == 1
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.shuffle_into_shards(nothing, 7).count() == 0


def test_drawn_counts_follow_the_distribution():
    rng = random.Random(3)
    drawn = [sharding.draw_hypergeometric(rng, 300, 700, 50) for _ in range(4000)]
    assert abs(np.mean(drawn) - 15) < 0.2
    assert abs(np.var(drawn) - 50 * 0.3 * 0.7 * 950 / 999) < 0.8
    matrix = sharding.communication_matrix([5, 0, 100, 1], [53, 53], seed=1)
    assert [sum(line) for line in matrix] == [5, 0, 100, 1] and [sum(c) for c in zip(*matrix)] == [53, 53]


def test_packing_places_every_piece_once(documents, nothing):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.cut_documents(documents, path, 512)
    rows = packing.pack(pieces, 512).collect()
    known = Tokenizer.from_file(path)
    want = Counter()
    for r in documents.collect():
        ids = [*known.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        want.update((r["doc_id"], k // 512, k, zlib.crc32(np.array(ids[k:k + 512], "<u4").tobytes())) for k in range(0, len(ids), 512))
    assert Counter((r["doc_id"], r["piece"], r["start"], r["ids_crc32"]) for r in rows) == want
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 512
    assert len({r["sequence_id"] for r in rows}) <= -(-sum(r["length"] for r in rows) // 512) + 1
    assert packing.pack(packing.cut_documents(nothing, path, 512), 512).count() == 0


def test_packings_come_from_crossing(monkeypatch):
    """Even where putting the longest pieces first would do."""
    crossed, cross = [], packing.cross
    monkeypatch.setattr(packing, "cross", lambda *a: crossed.append(cross(*a)) or crossed[-1])
    rng = random.Random(7)
    lengths = [rng.randrange(1, 60) for _ in range(500)]
    found = packing.evolve(lengths, 100, [], seed=0)
    assert any(found is child for child in crossed) and len(found) == -(-sum(lengths) // 100)
    assert sorted(i for _, members in found for i in members) == list(range(500))
    assert packing.evolve([5], 100, [], seed=0) == [(95, [0])]


def brute_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_against_all_pairs(documents, nothing):
    rows = simhash.near_duplicates(documents, shingle=3, radius=2).collect()
    prints = {r["doc_id"]: brute_fingerprint(r["text"]) for r in documents.collect()}
    assert all(r["fingerprint"] % (1 << 64) == prints[r["doc_id"]] for r in rows)
    for r in rows:
        reached, new = set(), {r["doc_id"]}
        while new:
            reached |= new
            new = {b for b in prints if any((prints[a] ^ prints[b]).bit_count() <= 2 for a in new)} - reached
        assert r["component_id"] == min(reached - {None}, default=None)
    kept = simhash.drop_near_duplicates(documents, shingle=3, radius=2)
    assert kept.columns == documents.columns and kept.count() == len({r["component_id"] for r in rows})
    assert simhash.drop_near_duplicates(nothing, shingle=3, radius=2).count() == 0


def test_links_within_a_group():
    rng = random.Random(2)
    prints = list({rng.getrandbits(6) << 30 | rng.getrandbits(4) for _ in range(200)})
    links = simhash.linked_groups(prints, 1)
    assert all(a != b for a, b in links)
    assert len({a for a, _ in links}) == len(links) == len(prints) - len(set(prints) - {a for a, _ in links})


def test_repeated_passages_against_all_windows(documents, nothing):
    rows = passages.remove_repeated_passages(documents, window=20, tidy=True).collect()
    texts = [r["text"] for r in documents.collect()]
    windows = Counter(tuple(w[i:i + 20]) for w in ((t or "").split() for t in texts) for i in range(len(w) - 19))

    def left(text):
        words = (text or "").split()
        gone = {k for i in range(len(words) - 19) if windows[tuple(words[i:i + 20])] > 1 for k in range(i, i + 20)}
        return text and " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)

    assert Counter((r["text"], r["n_words"], r["n_removed"]) for r in rows) == Counter(map(left, texts))
    assert rows[0]["_id"] == "x"
    assert passages.remove_repeated_passages(nothing, window=20).count() == 0


def test_a_common_phrase_is_dealt_to_many_groups(spark, monkeypatch):
    """Made-up texts: a phrase with other words around it in each, and many copies of one text."""
    rng = random.Random(6)
    phrase, copied = made_up(rng, 19), made_up(rng, 40)
    texts = [f"{made_up(rng, 12)} {phrase} {made_up(rng, 12)}" for _ in range(400)] + [copied] * 400
    again = made_up(rng, 3) + f" {phrase} " + made_up(rng, 3)
    texts += [f"{made_up(rng, 9)} {again} {made_up(rng, 9)}" for _ in range(2)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4).checkpoint()
    monkeypatch.setattr(passages, "GROUP_WORDS", 1000)
    monkeypatch.setattr(passages, "COMMON", 100, raising=False)
    dealt, group_by = [], type(rows).groupBy
    monkeypatch.setattr(type(rows), "groupBy", lambda self, *by: dealt.append(self) or group_by(self, *by))
    removed = {r["doc_id"]: r["n_removed"] for r in passages.remove_repeated_passages(rows, window=25).collect()}
    assert removed == {i: 0 if i < 400 else 40 if i < 800 else 25 for i in range(len(texts))}
    monkeypatch.undo()
    for table, column in zip(dealt, ("hashes", "spans")):
        sizes = [r["size"] for r in table.groupBy("group").agg(F.sum(F.length(column)).alias("size")).collect()]
        assert len(sizes) > 20 and max(sizes) < 0.2 * sum(sizes)


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_classifiers_on_held_out_texts(spark, documents, nothing, score, label):
    """Made-up texts: those of label 1 hold a made-up insult and shouting."""
    rng = random.Random(8)
    rows = [(i, made_up(rng, 40) + (" YOU!! zorkface NOW!!" * 3 if i % 3 == 0 else ""), "x", "y", 1) for i in range(600)]
    texts = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], f"doc_id bigint, {label} int")
    scored = score(texts, texts, labels).where(labelled.held_out()).collect()
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored)
    assert right >= 0.97 * len(scored) > 50
    odd = score(documents, texts, labels).collect()
    assert len(odd) == documents.count() and all(0 <= r["score"] <= 1 for r in odd) and odd[0]["_id"] == "x"
    assert score(nothing, nothing, labels).count() == 0


def test_toxic_texts_taken_out_before_still_teach(spark, tmp_path):
    """Made-up texts: the labelled toxic ones are no longer among those to clean."""
    rng = random.Random(9)
    rows = [(i, made_up(rng, 40) + (" YOU!! zorkface NOW!!" * 3 if i % 3 == 0 else "")) for i in range(603)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    left = corpus_pipeline.keep_civil(spark, texts.where("doc_id % 3 > 0 or doc_id = 600"), str(tmp_path))
    ids = {r["doc_id"] for r in left.collect()}
    assert 600 not in ids and len(ids) > 390


def test_runs_of_long_texts_hash_like_short_ones(monkeypatch):
    """Piece by piece, and with a word as long as a text."""
    rng = random.Random(6)
    words = [str(rng.randrange(500)).encode() for _ in range(5000)] + [b"x" * 5000, b"x" * 5001, b"end"] * 2
    runs = [(1, 0), (18, 0), (35, 1)]
    whole = passages.RunHashes().of(words, runs)
    monkeypatch.setattr(passages, "PIECE_WORDS", 700)
    for a, b, (n, _) in zip(whole, passages.RunHashes().of(words, runs), runs, strict=True):
        assert len(a) == len(words) - n + 1 and (a == b).all()
    monkeypatch.setattr(passages, "LONG_WORD", 4000)
    short, = passages.RunHashes().of(words, [(1, 0)])
    assert short[5000] == short[5003] and len({*short[5000:5003].tolist()}) == 3


def test_both_permutations_draw_their_own_numbers(spark):
    """Random numbers of neighbouring partitions may not come back in the second draw."""
    draws = spark.range(0, 4000, 1, 8).select(F.rand(0).alias("a"), F.rand(sharding.APART).alias("b")).collect()
    assert not {r["a"] for r in draws} & {r["b"] for r in draws}


def test_shards_are_uniform(spark):
    """Where a row lands must not depend on where it came from: counts of made-up rows by partition and shard."""
    rows = spark.range(0, 6000, 1, 6).withColumn("home", F.spark_partition_id())
    counts = np.zeros((6, 5))
    for r in sharding.shuffle_into_shards(rows, 5, seed=3).groupBy("home", "shard").count().collect():
        counts[r["home"], r["shard"]] = r["count"]
    assert (counts.sum(axis=0) == 1200).all() and (counts.sum(axis=1) == 1000).all()
    assert ((counts - 200) ** 2 / 200).sum() < 45  # chi-square, 20 degrees of freedom
