import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlframe.llm import top_k as search
from crawlframe.llm.decontaminate import leaked_items, string_tiles
from crawlframe.llm.packing import pack_sequences
from crawlframe.llm.words import _Powers, shingle_sets

from .helpers import invented_words


@pytest.mark.parametrize("share", [0.0, 0.05, 0.9])
def test_top_k_equals_full_ranking(spark, monkeypatch, share):
    monkeypatch.setattr(search, "INDEX_ROWS", 90)
    monkeypatch.setattr(search, "QUERY_ROWS", 7)
    monkeypatch.setattr(search, "RESCORE_SHARE", share)
    rng = random.Random(4)
    vectors = {i: [rng.gauss(0, 0.2) for _ in range(12)] for i in range(400)}
    vectors |= {i: vectors[0] for i in range(400, 430)}
    odd = [(1000, None), (1001, []), (1002, [0.1, None]), (1003, [float("nan")] * 12), (1004, [float("inf")] * 12), (None, [0.5] * 12)]
    rows = spark.createDataFrame([*vectors.items(), (0, vectors[0]), *odd], "vec_id long, embedding array<double>")
    found = {}
    for row in search.top_k(rows, F.col("vec_id") % 20 == 0, k=9).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    expected = {}
    for query in (i for i in whole if i % 20 == 0):
        scores = [(sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query]
        expected[query] = [(i, s) for s, i in sorted(scores, key=lambda x: (-x[0], x[1]))[:9]]
    assert found == expected


def test_top_k_of_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in search.top_k(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 8192)]
    assert search.top_k(rows.where("false"), F.col("vec_id") == 0).collect() == []


def test_leaks_in_any_order(spark):
    item = invented_words(40, 1)
    other = invented_words(200, 2)
    short = ["lonely", "pair"]
    texts = {
        1: " ".join(other[:50] + item + other[50:]),
        2: " ".join([*other[:20], *item[20:], *other[20:60], *item[:20]]).upper(),
        3: " ".join(other[:90] + item[:15]),
        4: "a " + ", ".join(short) + "!",
        5: None,
        6: "",
        7: " ".join(item * 500),
    }
    docs = spark.createDataFrame([*texts.items(), (None, " ".join(item))], "doc_id long, text string")
    items = [(10, " ".join(item)), (10, " ".join(item)), (11, "Lonely pair."), (12, None), (13, ""), (14, " ".join(invented_words(9, 3)))]
    found = leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (2, 10), (4, 11), (7, 10), (None, 10)}
    assert {r.doc_id: r.tiles for r in found}[2] == 2
    assert all(r.covered_words <= r.item_words for r in found)
    assert leaked_items(docs, spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_short_items_must_occur_as_a_whole(spark):
    texts = [(1, "So what is the capital of Germany?"), (2, "Now: what is the capital of France?"), (3, "France")]
    items = [(10, "What is the capital of France"), (11, "France")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 10), (2, 11), (3, 11)}


def test_hashing_many_texts_takes_little_memory(monkeypatch):
    for name in ("up", "down"):
        monkeypatch.setattr(_Powers, name, np.ones(1, dtype=np.uint64))
    texts = pa.array([" ".join(invented_words(500, seed)) for seed in range(1000)])
    assert texts.nbytes > 2_000_000
    tracemalloc.start()
    try:
        assert sum(1 for _ in shingle_sets(texts, 3)) == 1000
        assert tracemalloc.get_traced_memory()[1] < 16_000_000
    finally:
        tracemalloc.stop()


def test_tiles_do_not_overlap():
    # Text words 0-9 equal item words 0-9, and text words 20-27 equal item words 5-12.
    starts = [*range(8), *range(20, 26)]
    places = [*range(8), *range(5, 11)]
    assert string_tiles(np.array(starts), np.array(places), 3) == [(0, 0, 10), (25, 10, 3)]


def test_packing_keeps_every_byte_once(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    rows = pack_sequences(docs, capacities=(512, 2048, 8192)).toPandas()
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n")).toPandas()
    assert rows["length"].sum() == sizes["n"].sum()
    assert (rows["bin_id"].isna() == (rows["length"] == 0)).all()
    packed = rows.dropna(subset=["bin_id"]).sort_values(["bin_id", "position"])
    bins = packed.groupby("bin_id").agg(used=("length", "sum"), capacity=("capacity", "first"))
    smaller = bins["capacity"].map({512: 0, 2048: 512, 8192: 2048})
    assert ((bins["used"] <= bins["capacity"]) & (bins["used"] > smaller)).all()
    assert bins["used"].sum() / bins["capacity"].sum() > 0.97
    ends = packed["position"] + packed["length"]
    follows = packed["bin_id"].eq(packed["bin_id"].shift(-1))
    assert (ends[follows] == packed["position"].shift(-1)[follows]).all()
    assert pack_sequences(docs.where("false")).collect() == []
