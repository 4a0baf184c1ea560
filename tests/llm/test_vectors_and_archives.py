"""Embedding operations against brute force, and archive conversion, on small made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchcast.llm import archives, forest, lattice

SCHEMA = "vec_id bigint, embedding array<float>, rows string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16))
    near = base[:40] + rng.normal(size=(40, 16)) * 0.05
    good = np.concatenate((base, near, base[:3], 2 * base[:2])).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] * 16, [1.0, 2.0]]
    return good.astype(float), odd


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v if v is None or isinstance(v, list) else v.tolist(), "x") for i, v in enumerate([*vectors[0], *vectors[1]])]
    return spark.createDataFrame(rows, SCHEMA)


def cosines(good):
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    return unit @ unit.T


def test_links_against_all_pairs(spark, table, vectors):
    near = cosines(vectors[0]) >= 0.95
    found = {r["vec_id"]: r for r in lattice.near_duplicate_vectors(table, 0.95).collect()}
    assert len(found) == table.count()
    assert sum(r["n_links"] for r in found.values()) == near.sum() - len(near)
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    assert all(found[i]["component_id"] == reach[i].argmax() for i in range(len(near)))
    assert all(found[i]["kept"] and not found[i]["n_links"] for i in range(len(near), len(found)))
    assert lattice.near_duplicate_vectors(spark.createDataFrame([], SCHEMA), 0.95).count() == 0


@pytest.mark.parametrize("blocks", [(0, 0), (0, 1)])
@pytest.mark.parametrize("orders", [([0, 1], [1, 0]), ([1, 0], [0, 1]), ([0, 1], [0, 1])])
def test_a_pair_that_shares_two_cells_counts_once(orders, blocks):
    """Each vector's own cell is the other's neighbouring one; rows come in any order."""
    keys, links = [[1, 2], [2, 1]], Counter()
    for cell, order in zip((1, 2), orders):
        batch = pa.RecordBatch.from_pydict({
            "uid": order, "cell": [cell] * 2, "low": [blocks[0]] * 2, "high": [blocks[1]] * 2,
            "block": [blocks[k] for k in range(2)], "rows": [1, 1], "vector": [[1.0, 0.0]] * 2, "keys": [keys[i] for i in order]})
        for found in lattice._compare(iter([batch]), 0.9):
            links.update(dict(zip(found["uid"].to_pylist(), found["links"].to_pylist())))
    assert links == {0: 1, 1: 1}


def test_links_of_crowded_cells_in_any_order(spark, monkeypatch):
    """Many close vectors, so that their cells are compared in several blocks."""
    rng = np.random.default_rng(5)
    good = np.repeat(rng.normal(size=(20, 16)), 40, axis=0) + rng.normal(size=(800, 16)) * 0.04
    order = rng.permutation(len(good)).tolist()
    monkeypatch.setattr(lattice, "BLOCK", 3)
    rows = spark.createDataFrame([(i, good[i].tolist(), "x") for i in order], "vec_id bigint, embedding array<double>, rows string")
    near = cosines(good) >= 0.95
    found = {r["vec_id"]: r["n_links"] for r in lattice.near_duplicate_vectors(rows, 0.95).collect()}
    assert [found[i] for i in range(len(good))] == (near.sum(axis=1) - 1).tolist()


def test_lattice_points_are_nearest():
    y = np.random.default_rng(2).normal(size=(200, 8))
    near, other, gap = lattice.lattice_points(y)
    for points in (near, other):
        assert (points.sum(axis=1) % 2 == 0).all() and (2 * points % 1 == 0).all()
    assert (((y - near) ** 2).sum(axis=1) <= 1 + 1e-9).all() and (gap >= 0).all()


def test_neighbours_against_brute_force(spark, table, vectors):
    scores = cosines(vectors[0])
    rows = forest.nearest(table, F.col("vec_id") % 10 == 0, k=5).collect()
    hits = 0
    for i in range(0, len(scores), 10):
        mine = sorted((r for r in rows if r["query_id"] == i), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5] and all(abs(r["score"] - scores[i, r["vec_id"]]) < 1e-12 for r in mine)
        best = [j for j in np.argsort(-scores[i], kind="stable") if j != i][:5]
        hits += len({r["vec_id"] for r in mine} & set(best))
    assert hits >= 0.9 * 5 * len(range(0, len(scores), 10))
    few = forest.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0, k=5)
    assert few.count() == 2
    assert forest.nearest(spark.createDataFrame([], SCHEMA), F.lit(True), k=5).count() == 0


#: Made-up archives of both versions.
PAGE = b"<p>" + b"made up " * 20 + b"</p>"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + PAGE


def arc(version: bytes, more: bytes, records: list[tuple[bytes, bytes, bytes]]) -> bytes:
    block = version + b" 0 Made-up\nURL fields\n"
    lines = [b"filedesc://a.arc 0.0.0.0 20000101000000 text/plain %d\n" % len(block) + block]
    lines += [b"%s 1.2.3.4 %s text/html; charset=x%s %d\n" % (url, date, more, len(body)) + body for url, date, body in records]
    return b"\n".join(lines) + b"\n"


def test_arc_to_warc(spark, tmp_path):
    source = tmp_path / "arc"
    source.mkdir()
    (source / "part-1").write_bytes(arc(b"1", b"", [(b"http://a/", b"20010101000000", HTTP), (b"http://b/", b"20000101", b"")]))
    (source / "part-2").write_bytes(arc(b"2", b" 200 - - 0 a.arc", [
        (b"http://c/", b"20020101000000", HTTP), (b"http://d/", b"20030101000000", b"plain\r\n\r\nWARC/1.1")]))
    archives.convert_arc(spark, str(source), str(tmp_path / "warc"))
    rows = {r["headers"]["warc-target-uri"]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: r["type"] for u, r in rows.items()} == {
        "http://a/": "response", "http://b/": "resource", "http://c/": "revisit", "http://d/": "resource"}
    assert rows["http://a/"]["payload"] == PAGE and rows["http://d/"]["payload"] == b"plain\r\n\r\nWARC/1.1"
    assert rows["http://c/"]["headers"]["warc-refers-to"] == rows["http://a/"]["record_id"]
    assert rows["http://b/"]["headers"]["warc-date"] == "2000-01-01T00:00:00Z"


@pytest.mark.parametrize("content", [b"no archive\n", arc(b"3", b"", []), arc(b"1", b"", [])[:-1] + b"\nhttp://a/ 1\n",
                                     arc(b"1", b"", [(b"http://a/", b"20010101", HTTP)])[:-9]])
def test_broken_archives_are_refused(content):
    with pytest.raises(ValueError):
        list(archives.arc_records(content))
