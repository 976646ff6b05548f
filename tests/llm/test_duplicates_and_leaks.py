"""Near-duplicates against all pairs, components, tiling and the pipeline's filters."""

import random

import numpy as np
from pyspark.sql import functions as F

from starloom.llm.decontaminate import BenchmarkBlock, _words, drop_leaks, leaked_items
from starloom.llm.near_dedup import (drop_near_duplicates, likely_families, likely_forest, likely_similar, linked_forest,
                                     near_duplicates, set_sketch)
from starloom.operators.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (101, 102), (102, 101)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 120), 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**64, 3000, np.uint64)
    a, b, far = pool[:2000], pool[200:2200], pool[1000:]
    assert (np.maximum(set_sketch(a), set_sketch(b)) == set_sketch(np.union1d(a, b))).all()
    pairs = [np.array([set_sketch(x)]) for x in (a, b, far)]
    size = np.array([2000])
    assert likely_similar(pairs[0], pairs[1], size, size, 0.6).all()
    assert not likely_similar(pairs[0], pairs[2], size, size, 0.6).any()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 40, 90]))]
        for _ in range(rng.choice([1, 4, 9])):
            copy = [w if rng.random() > 0.04 else "x" + w for w in base]
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[5], texts[5], "one", "ONE", "", " \t", None]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = {r["doc_id"]: r for r in near_duplicates(docs, shingle_words=2).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == root
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(found[i]["kept"] == (root[i] == i) for i in found)


def test_every_likely_pair_of_a_crowded_bucket_joins(spark):
    rng = np.random.default_rng(4)
    sketches = [set_sketch(rng.integers(0, 2**64, 300, np.uint64)).tobytes() for _ in range(30)]
    rows = [(i, 300, sketches[i % 30], [5]) for i in range(60)]
    classes = spark.createDataFrame(rows, "doc long, n long, sketch binary, bands array<long>")
    assert {tuple(r) for r in likely_families(classes, 0.6).collect()} == {(i, i % 30) for i in range(60)}


def test_likely_forest_stays_within_groups_and_joins_trees_once():
    rng = np.random.default_rng(8)
    near, far = (set_sketch(rng.integers(0, 2**64, 500, np.uint64)) for _ in range(2))
    sketches, sizes = np.array([near, far, near, near, near, near]), np.full(6, 500)
    assert likely_forest(np.array([0, 0, 0, 0, 1, 1]), np.array([1, 2, 3, 3, 4, 5]), sketches, sizes, 0.6) == [(4, 5), (0, 2)]
    assert likely_forest(np.arange(6), np.arange(6), sketches, sizes, 0.6) == []


def test_forest_joins_only_through_real_links():
    base = np.arange(100, dtype=np.uint64)
    sets = [base, np.sort(np.r_[base[10:], base[:10] + 500]), np.sort(np.r_[base[:90], base[90:] + 700]), base + 9000]
    links = linked_forest(sets, 80)
    assert len(links) == 2 and {i for pair in links for i in pair} == {0, 1, 2}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(4, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"), (9, None, "c"), (8, "", "d"), (7, "other words", "e")],
                                 "doc_id long, text string, kept string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 7, 8, 9]
    assert drop_near_duplicates(docs.where("false")).count() == 0


ITEM = "the quick brown fox jumps over the lazy dog while seven grey wolves watch from a distant snowy hill"


def test_tiling_finds_reordered_passages():
    block = BenchmarkBlock([3], [_words(ITEM)], 5, 0.5)
    words = ITEM.split()
    assert block.leaks("start " + ITEM.upper() + " end") == [(3, 1.0)]
    moved = " ".join([*words[9:], "and then", *words[:9]])
    assert block.leaks(moved) == [(3, 1.0)]
    assert block.leaks(" ".join(words[:7])) == [] and block.leaks("") == [] and block.leaks(None) == []
    assert block.leaks(" ".join(w + " gap" for w in words)) == []  # the words alone, none in a run


def test_leaking_documents_go(spark):
    docs = spark.createDataFrame([(1, "a " + ITEM, 0), (1, "a " + ITEM, 0), (2, "harmless text", 0), (3, None, 0), (4, "", 0)], "doc_id long, text string, leak int")
    items = spark.createDataFrame([(7, ITEM), (7, ITEM), (8, None), (9, "too short"), (None, "x")], "item_id long, text string")
    assert [tuple(r) for r in leaked_items(docs, items).collect()] == [(1, 7, 1.0)] * 2
    assert sorted(r["doc_id"] for r in drop_leaks(docs, items).collect()) == [2, 3, 4]
    assert leaked_items(docs, items.where("false")).count() == 0 and drop_leaks(docs, items.where("false")).count() == 5
    assert leaked_items(docs.where(F.lit(False)), items).count() == 0
