"""Fill-in-middle, importance resampling and token files against plain versions, on small made-up texts with odd rows."""

from __future__ import annotations

import glob
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchcast.llm import infill, queries, resampling, token_files
from matchcast.workspace import work_path
from tests.conftest import folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Extra columns with the names of results and of inner columns.
SCHEMA = "doc_id bigint, text string, form string, rank string, `key` int, _pair int, part int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = "the Cat sat, on 2 mats and Éİ 漢字 x<y 😀 b-c".split(" ")

    def text(n):
        return "".join(rng.choice(["", " ", "  ", "\n\t", "\x0b"]) + rng.choice(words) for _ in range(n)) + rng.choice(["", " ", "\n "])

    texts = [None, "", " ", "\n \t", "word", "a <P> b", "<M>", "x<S", "<", "\x00 a\x00b", text(30_000), *(text(rng.randrange(1, 90)) for _ in range(300))]
    texts += [texts[20]] * 5
    made = [(i, t, "f", "r", 1, 2, 3) for i, t in enumerate(texts)]
    return made + [(7, texts[30], "f", "r", 1, 2, 3), (7, texts[30], "f", "r", 1, 2, 3), (None, texts[31], "f", "r", 1, 2, 3)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(key, text):
    """The rule, word for word, on one text."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha(f"42:{'' if key is None else key}")
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    form = "spm" if h4 % 100 < 80 else "psm"
    made = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), made


def test_fill_in_middle_equals_the_plain_rule(documents, rows, nothing, monkeypatch):
    monkeypatch.setattr(infill, "TOGETHER", 500)
    made = infill.fill_in_middle(documents)
    found = made.select("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output").collect()
    expected = [(key, *rearranged(key, text)) for key, text, *_ in rows]
    assert Counter(map(tuple, found)) == Counter(expected)
    assert {"psm", "spm", "plain"} == {r["form"] for r in found}
    assert made.where("output_sha256 != sha2(output, 256)").count() == 0
    assert made.where("rank != 'r' or _pair != 2").count() == 0
    restored = infill.restore_middle(made)
    assert restored.where("restored != coalesce(text, '')").count() == 0
    assert infill.restore_middle(infill.fill_in_middle(nothing)).count() == 0


def test_a_text_without_its_sentinels_is_an_error(spark):
    broken = spark.createDataFrame([("<P>a<M>b", "psm")], "output string, form string")
    with pytest.raises(Exception, match="lacks the sentinels"):
        infill.restore_middle(broken).collect()


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_the_plain_rule(spark, documents, rows, longest, monkeypatch):
    monkeypatch.setattr(resampling, "TOGETHER", 3000)
    target = spark.createDataFrame([("the cat, the cat sat",), (None,), ("漢字 mats",)], "text string")
    buckets = 500
    count = lambda texts: Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, longest)[1])
    corpus, wanted = count(r[1] for r in rows), count(["the cat, the cat sat", "漢字 mats"])
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))))
            for b in range(buckets)}
    expected = []
    for key, text, *_ in rows:
        words, runs = features(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in runs)
        h = int(sha(f"2024:{'' if key is None else key}")[:8], 16)
        expected.append((key, len(words), len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    enough = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    drawn = enough[:len(enough) * 30 // 100]

    found = resampling.resample(documents, target, percent=30, longest=longest, buckets=buckets)
    assert found.where("form != 'f' or part != 3").count() == 0
    table = [tuple(r) for r in found.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()]
    assert Counter(r[:5] for r in table) == Counter(expected)
    assert [r[:5] for r in sorted((r for r in table if r[5]), key=lambda r: r[5])] == drawn
    assert sorted(r[5] for r in table if r[5]) == list(range(1, len(drawn) + 1))


def test_resampling_without_rows(spark, documents, nothing):
    assert resampling.resample(nothing, documents, percent=10).count() == 0
    assert resampling.resample(documents, nothing, percent=10).count() == documents.count()


@pytest.mark.parametrize("length, file_bytes", [(64, 1 << 30), (64, 20_000), (2048, 3000)])
def test_token_files_hold_every_document(spark, documents, rows, length, file_bytes, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", file_bytes)
    monkeypatch.setattr(token_files, "BATCH_IDS", 1000)
    path = work_path(spark, "made-up", f"tokens-{length}-{file_bytes}-{os.getpid()}")
    token_files.write_token_files(documents, path, VOCABULARY, length)
    found = token_files.with_starts(token_files.read_token_files(spark, path).checkpoint())

    tokenizer, start, expected = Tokenizer.from_file(VOCABULARY), 0, []
    for key, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((key, start, len(ids), ids))
        start += len(ids)
    table = [(r["key"], r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found.orderBy("start").collect()]
    assert table == expected

    # Any reader of Arrow streams opens the files, and sequences are views of equal length.
    ids = []
    for name in sorted(glob.glob(f"{path.removeprefix('file:')}/part-*")):
        file = token_files.TokenFile(name)
        assert pa.ipc.open_stream(pa.memory_map(name)).schema.field("ids").type.list_size == length
        for k in range(len(file)):
            sequence, mask = file[k]
            assert len(sequence) == len(mask) == length and not sequence.flags.owndata
            real = mask.to_numpy(zero_copy_only=False)
            assert k + 1 == len(file) or real.all()
            ids += sequence[real].tolist()
        with pytest.raises(IndexError):
            file[len(file)]
    assert ids == [i for r in expected for i in r[3]]


def test_token_files_of_an_empty_table(spark, nothing):
    path = work_path(spark, "made-up", f"tokens-none-{os.getpid()}")
    token_files.write_token_files(nothing, path, VOCABULARY)
    assert token_files.with_starts(token_files.read_token_files(spark, path)).count() == 0


def test_queries_give_the_digests(spark):
    """The three ready-made queries on a whole table with nulls and repeats."""
    path = folder("odd")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()}
    for row in queries.infilled_documents(spark, path).collect():
        n, form, prefix, middle, made = rearranged(row["doc_id"], texts[row["doc_id"]])
        assert tuple(row)[1:] == (n, form, prefix, middle, sha(made), sha(texts[row["doc_id"]] or ""))
    drawn = queries.resampled_documents(spark, path)
    enough = sum(len(features(t, 1)[0]) >= 20 for t in texts.values())
    assert drawn.count() == len(texts) and drawn.where("rank is not null").count() == enough // 10
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    for row in queries.token_file_documents(spark, path).orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
