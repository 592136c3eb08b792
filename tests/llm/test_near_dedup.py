import random

import numpy as np
import pytest

from crawlframe.llm import near_dedup
from crawlframe.llm.components import connected_components
from crawlframe.llm.near_dedup import near_duplicates

from .helpers import edited, invented_words, near_groups

SCHEMA = "source string, doc_id long, kept string, text string"


def groups_of(result):
    return {row.doc_id: row.component_id for row in result}


@pytest.fixture(scope="module")
def corpus():
    texts, number = {}, 0
    for family in range(12):
        base = invented_words(80 + 10 * family, family)
        for copy in range(9):
            texts[number] = " ".join(edited(base, copy // 2, number))
            number += 1
    for single in range(30):
        texts[number] = " ".join(invented_words(3 + 5 * single, 1000 + single))
        number += 1
    return texts


def test_equals_comparison_of_all_pairs(spark, corpus):
    docs = spark.createDataFrame([("s", i, "x", text) for i, text in corpus.items()], SCHEMA)
    rows = near_duplicates(docs, 3, 85).collect()
    assert len(rows) == len(corpus)
    assert groups_of(rows) == near_groups(corpus, 3, 85)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_crowded_nodes_and_large_families_give_the_same_groups(spark, corpus, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_ROWS", 4)
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 3)
    docs = spark.createDataFrame([("s", i, "x", text) for i, text in corpus.items()], SCHEMA)
    assert groups_of(near_duplicates(docs, 3, 85).collect()) == near_groups(corpus, 3, 85)


def test_large_families_of_drifting_copies(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_ROWS", 8)
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 5)
    monkeypatch.setattr(near_dedup, "HUBS", 1)
    texts = {}
    for family, count in ((1, 60), (2, 25)):
        words = invented_words(120, family)
        for step in range(count):
            # Each copy differs a little from the one before, so that only neighbours are linked.
            words = edited(words, 2 if step % 20 else 9, 100 * family + step)
            texts[1000 * family + step] = " ".join(words)
    docs = spark.createDataFrame([("s", i, "x", text) for i, text in texts.items()], SCHEMA)
    expected = near_groups(texts, 3, 85)
    assert 2 < len(set(expected.values())) < 40
    assert groups_of(near_duplicates(docs, 3, 85).collect()) == expected


def test_work_grows_with_the_documents_where_pages_share_passages(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_ROWS", 10)
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 10)
    compared = spark.sparkContext.accumulator(0)
    compare = near_dedup._links_on_sets

    def counted(rows, width, percent):
        compared.add(len(rows))
        return compare(rows, width, percent)

    monkeypatch.setattr(near_dedup, "_links_on_sets", counted)
    frame, texts = invented_words(150, 1), {}
    for page in range(2000):
        texts[page] = frame + invented_words(50, 10 + page)
    for page in range(0, 200, 10):
        texts[2000 + page] = edited(texts[page], 4, page)
    docs = spark.createDataFrame([("s", i, "x", " ".join(words)) for i, words in texts.items()], SCHEMA)
    found = groups_of(near_duplicates(docs, 3, 80).collect())
    assert found == {i: i - 2000 if i >= 2000 else i for i in texts}
    assert compared.value < 50 * len(texts)


def test_an_id_with_several_texts_links_them_all(spark):
    rows = [("s", i, "x", text) for i, text in ((3, "a b c d"), (5, "a b c d"), (5, "k l m n"), (4, "k l m n"), (6, "q r s"))]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85).collect()
    assert sorted((row.doc_id, row.component_id) for row in found) == [(3, 3), (4, 3), (5, 3), (5, 3), (6, 6)]


def test_many_repeated_rows(spark):
    base = invented_words(100, 3)
    first, second = " ".join(base), " ".join(edited(base, 1, 4))
    docs = spark.createDataFrame([("s", 1, "x", first)] * 500 + [("s", 2, "x", second)] * 500, SCHEMA)
    found = near_duplicates(docs, 3, 85).collect()
    assert len(found) == 1000 and groups_of(found) == {1: 1, 2: 1}


def test_odd_rows(spark):
    long_text = " ".join(invented_words(60_000, 5))
    rows = [
        ("a", 1, "", None), ("a", 2, "", ""), ("a", 3, "", " \t\n"), ("a", 4, "", "one two"), ("a", 5, "", "ONE  two"),
        ("a", 6, "", "two one"), ("a", 7, "", long_text), ("a", 8, "", long_text + " end"), (None, 9, None, "x y z w"),
        ("a", 9, "", "x y z w"), ("a", None, "", "x y z w"),
    ]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85).collect()
    assert len(found) == len(rows)
    by_id = {row.doc_id: row for row in found}
    assert [by_id[i].n_shingles for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    expected = {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 9, None: None}
    assert groups_of(found) == expected
    assert by_id[None].kept
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_intersections_and_roots():
    sets = [np.array(x, dtype=np.uint64) for x in ([1, 2, 3], [2, 3, 4], [9], [3])]
    assert near_dedup.intersection_sizes(sets).tolist() == [[3, 2, 0, 1], [2, 3, 0, 1], [0, 0, 1, 0], [1, 1, 0, 1]]
    links = np.zeros((5, 5), dtype=bool)
    for a, b in ((4, 2), (2, 1)):
        links[a, b] = links[b, a] = True
    assert near_dedup.group_roots(links).tolist() == [0, 1, 1, 3, 1]


def test_components_of_chains_stars_and_loops(spark):
    order = list(range(100, 160))
    random.Random(3).shuffle(order)
    edges = list(zip(order[:-1], order[1:], strict=True)) + [(5, i) for i in range(6, 40)] + [(7, 7), (None, 3), (1, 2), (2, 1)]
    found = {row.id: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(order, 100), **dict.fromkeys(range(5, 40), 5), 1: 1, 2: 1}
