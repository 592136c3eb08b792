"""Exact duplicates, hard negatives and manifests against plain sequential versions."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlframe.llm import exact_dedup, hard_negatives, manifest


def expected_groups(rows):
    """(keep_id, group_size) by normalised text."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join((text or "").split())].append((-len(text or ""), doc_id is None, doc_id))
    return {content: (min(members, key=lambda m: m[:2] + (m[2] or 0,))[2], len(members)) for content, members in groups.items()}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda content: (F.crc32(content) % 2).cast("string")])
@pytest.mark.parametrize("hot_share", [3, 1_000_000])
def test_exact_duplicates(spark, monkeypatch, digest, hot_share):
    # With the short digest, different texts meet under one value.
    monkeypatch.setattr(exact_dedup, "HOT_SHARE", hot_share)
    texts = ["a b c", "abc", "a\tb\n c ", "é", "é", "ABC", "", " \r\n", None, "x" * 200_000]
    rows = [(i, texts[i % 10]) for i in range(100)] + [(i, "popular text") for i in range(100, 200)] + [(None, "popular  text")]
    rows += [(None, "only here"), (None, "only here"), (300, "again"), (300, "again"), (300, "a gain")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("clash")).repartition(7)
    found = exact_dedup.exact_duplicates(frame, digest=digest).collect()
    expected = expected_groups(rows)
    want = sorted(((i, *expected["".join((t or "").split())]) for i, t in rows), key=str)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=str) == want
    assert sum(r.kept for r in found) == len(expected)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_duplicates_of_nothing(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("size", [3, 700, 2**20, 2**31, 2**40])
def test_residue_products_are_exact(size):
    rng = random.Random(size)
    left, right = ([[rng.randint(-size, size) for _ in range(600)] for _ in range(rows)] for rows in (9, 4))
    left[0] = right[0] = [-size] * 600
    exact = [[sum(a * b for a, b in zip(x, y, strict=True)) for x in left] for y in right]
    wrapped = [[(score + 2**63) % 2**64 - 2**63 for score in row] for row in exact]
    product = hard_negatives.ResidueProduct(np.array(left), np.array(right))
    assert product.with_rows(slice(0, 2)).tolist() + product.with_rows(slice(2, 4)).tolist() == wrapped


def mined(rows, anchors, positives, negatives):
    whole = {i: ([math.floor(256 * x) for x in vector], label) for i, vector, label in rows}
    out = set()
    for anchor in anchors:
        own, label = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, (v, _) in whole.items() if i != anchor)
        for positive_score, positive in [(-s, i) for s, i in scores if whole[i][1] == label][:positives]:
            others = [(-s, i) for s, i in scores if whole[i][1] != label]
            inside = [(s, i) for s, i in others if 30 * positive_score <= 100 * s <= 90 * positive_score]
            out |= {(anchor, positive, rank, i, positive_score, s) for rank, (s, i) in enumerate(inside[:negatives], 1)}
    return out


def test_hard_negatives_equal_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 500)
    monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", 100)
    monkeypatch.setattr(hard_negatives, "TILE_SCORES", 150)
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0.05, 0.2) for _ in range(10)], i % 3) for i in range(300)]
    rows += [(i, rows[i % 5][1], i % 4) for i in range(300, 360)]
    odd = [(900, None, 1), (901, [0.1, None], 1), (902, [float("nan")], 1), (903, [float("-inf")], 1), (904, [0.5] * 10, None), (None, [0.5] * 10, 1)]
    frame = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(frame.withColumn("rank", F.lit("clash")), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert {tuple(row) for row in found.collect()} == mined(rows, range(0, 360, 10), 3, 4)


def test_hard_negatives_of_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0], 1), (1, [1.0, 2.0], 1), (2, [0.5], 2), (3, [], 2)], "vec_id long, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") == 0)
    assert [tuple(row) for row in found.collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.hard_negatives(rows.where("false"), F.col("vec_id") == 0).collect() == []


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_levels(level):
    levels = [level]
    while len(level) > 1:
        level = [sha("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
        levels.append(level)
    return levels


def siblings(levels, place):
    for level in levels[:-1]:
        first = place // 16 * 16
        yield "".join(level[first:place]), "".join(level[place + 1 : first + 16])
        place //= 16


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_sequential_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    # Trees of one leaf, of whole and of broken runs, without a name and with an empty one.
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 600, "=": 33} | {f"tree {i}": 2 for i in range(20)}
    leaves = [(tree, i, sha(f"{tree} {i}"), sha(f"{tree} {i % 5 and i}")) for tree, size in sizes.items() for i in range(size)]
    leaves += [("b", None, sha("no id"), sha("no id")), ("b", 3, sha("again"), sha("again"))]
    frame = spark.createDataFrame(leaves, "tree string, id long, leaf string, current string").repartition(5)
    found = manifest.merkle_manifest(frame).collect()

    members = defaultdict(list)
    for tree, i, leaf, current in leaves:
        members[tree].append((i is not None, i or 0, leaf, current))
    names = sorted(members, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree_levels([leaf[2] for leaf in sorted(members[name])]) for name in names}
    last = tree_levels([trees[name][-1][0] for name in names])
    expected = set()
    for nth, name in enumerate(names):
        for place, (has_id, i, leaf, current) in enumerate(sorted(members[name])):
            way = [*siblings(trees[name], place), *siblings(last, nth)]
            folded = current
            for before, after in way:
                folded = sha(before + folded + after)
            proof = sha("".join(before + after for before, after in way))
            root = last[-1][0]
            expected.add((name, i if has_id else None, leaf, current, trees[name][-1][0], proof, folded, root, folded == root))
    assert len(found) == len(leaves)
    assert {tuple(row) for row in found} == expected


def test_manifest_of_one_leaf_and_of_none(spark):
    frame = spark.createDataFrame([("a", 1, sha("x"), sha("y"))], "tree string, id long, leaf string, current string")
    row = manifest.merkle_manifest(frame).first()
    assert row.subroot == row.root == sha("x") and row.proof == sha("") and row.folded_root == sha("y") and not row.verified
    assert manifest.merkle_manifest(frame.where("false")).collect() == []


def test_leaf_digest_keeps_nulls_and_values_apart(spark):
    rows = spark.createDataFrame([("é", 12), (None, None), ("-", 0), ("", 0)], "a string, b long")
    digests = [row[0] for row in rows.select(manifest.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert digests == [sha("2:é2:12"), sha("--"), sha("1:-1:0"), sha("0:1:0")]
