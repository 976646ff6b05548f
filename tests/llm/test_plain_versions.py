"""Operators against plain versions of the same method, on small made-up rows."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import merkle_audit, topk_search, toxicity, url_filter
from starloom.llm.decontaminate import BenchmarkBlock, _words, tiled_words
from starloom.llm.language_id import LanguageProfiles, ngrams
from starloom.llm.token_files import token_file_digest
from starloom.llm.tokens import vocabulary_path
from starloom.llm.toxicity import DIMENSIONS, FILTERS, WIDTHS, ConvolutionalClassifier, word_features


def _precise_net() -> ConvolutionalClassifier:
    net = ConvolutionalClassifier()
    rng = np.random.default_rng(1)
    net.tables = {k: v.astype(float) + rng.normal(0, 0.1, v.shape) for k, v in net.tables.items()}
    return net


TEXT = "The walking walker walked, and the dog barked at it all night"


def test_classifier_output_equals_a_plain_forward_pass(monkeypatch):
    net, rows = _precise_net(), word_features(TEXT)
    t = net.tables
    words = [sum(t["words"][r] for r in row) for row in rows]
    want = t["bias"][0]
    for i, w in enumerate(WIDTHS):
        for f in range(FILTERS):
            outputs = [sum(words[at + k][d] * t[f"filter{w}"][k * DIMENSIONS + d, f] for k in range(w) for d in range(DIMENSIONS))
                       for at in range(len(words) - w + 1)]
            want += max(0, max(outputs) + t[f"shift{w}"][f]) * t["out"][i * FILTERS + f]
    assert net.logit(rows) == pytest.approx(want, abs=1e-5)
    monkeypatch.setattr(toxicity, "_CHUNK", 4)  # the text in overlapping pieces
    assert net.logit(rows) == pytest.approx(want, abs=1e-5)


@pytest.mark.parametrize("label", [0, 1])
def test_gradients_equal_numeric_ones(label):
    net, rows = _precise_net(), word_features(TEXT)
    grads, touched = {k: np.zeros_like(v) for k, v in net.tables.items()}, []
    net._gradients(rows, label, grads, touched)
    for at, g in touched:
        for column in at.T:
            np.add.at(grads["words"], column, g)

    def loss() -> float:
        words, active = net.tables["words"][rows].sum(1), []
        for w in WIDTHS:
            active.append(np.maximum(net._windows(words, w).max(0) + net.tables[f"shift{w}"], 0))
        x = np.concatenate(active) @ net.tables["out"] + net.tables["bias"][0]
        return np.logaddexp(0, x) - label * x

    rng = np.random.default_rng(2)
    for name, table in net.tables.items():
        flat, step = table.reshape(-1), 1e-6
        places = rng.integers(0, len(flat), 20) if name != "words" else rows[:6].ravel() * DIMENSIONS + rng.integers(0, DIMENSIONS, rows[:6].size)
        for i in places:
            kept = flat[i]
            flat[i] = kept + step
            more = loss()
            flat[i] = kept - step
            less = loss()
            flat[i] = kept
            assert grads[name].reshape(-1)[i] == pytest.approx((more - less) / (2 * step), abs=1e-6), (name, i)


def test_language_distance_equals_a_plain_count():
    rng, size = random.Random(3), 30
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(1, 40)))

    def top(t: str) -> list[int]:
        counts = Counter(ngrams(t).tolist())
        return sorted(counts, key=lambda g: (-counts[g], g))[:size]

    profiles = {"aa": top(text("abcde")), "bb": top(text("cdefg")), "cc": top(text("efghi"))}
    grams = np.array(sorted(set().union(*profiles.values())))
    ranks = np.array([[p.index(g) if g in p else size for p in profiles.values()] for g in grams.tolist()])
    model = LanguageProfiles(list(profiles), grams, ranks, size)
    for _ in range(50):
        t = text("abcdefghi")
        distance = {x: sum(abs(p.index(g) - i) if g in p else size for i, g in enumerate(top(t))) for x, p in profiles.items()}
        best, second = sorted(distance, key=lambda x: (distance[x], x))[:2]
        assert model.predict(t) == (best, pytest.approx(distance[second] / (distance[second] + distance[best])))


def _plain_tiles(item, text, positions, least) -> int:
    """Greedy tiling by trying every pair of starts."""
    free_a, free_b, covered = [True] * len(item), [True] * len(text), 0
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free_a[i + n] and free_b[j + n]
                       and positions[j + n] == positions[j] + n):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return covered
        free_a[i : i + n] = free_b[j : j + n] = [False] * n
        covered += n


def test_tiling_equals_trying_all_pairs():
    rng = np.random.default_rng(4)
    results = set()
    for _ in range(150):
        item, text = (rng.integers(1, 4, rng.integers(1, 25)).astype(np.uint64) for _ in range(2))
        positions = np.cumsum(rng.choice([1, 1, 1, 1, 3], len(text)))
        got = tiled_words(item, text, positions, 3)
        assert got == _plain_tiles(item.tolist(), text.tolist(), positions.tolist(), 3)
        results.add(got)
    assert len(results) > 8


def test_leaks_in_scripts_without_blanks():
    item = "\u4e2d\u56fd\u7684\u9996\u90fd\u662f\u54ea\u4e00\u5ea7\u57ce\u5e02\uff1f"
    block = BenchmarkBlock([1], [_words(item)], 5, 0.5)
    assert block.leaks("\u8bf7\u95ee" + item + " abc") == [(1, 1.0)]
    assert block.leaks("\u4e2d\u56fd\u5f88\u5927") == []


def test_token_checksums_equal_those_of_whole_texts(spark, tmp_path):
    texts = {5: "It's  a\n test", 2: None, 9: "word " * 300, 7: "\u00e9 x <|endoftext|>", 3: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    whole, start, want = Tokenizer.from_file(vocabulary_path()), 0, []
    for doc in sorted(texts):
        ids = [*whole.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_file_digest(spark, str(tmp_path)).collect())) == want


def test_exact_join_removes_false_hits_of_the_filter(spark, monkeypatch):
    # a filter with every bit set passes all addresses on
    full = lambda values, column, blocks: values.sparkSession.range(blocks).select(F.col("id").alias("_block"), F.lit(-1).cast("long").alias("_bits"))
    monkeypatch.setattr(url_filter, "bloom_blocks", full)
    pages = spark.createDataFrame([(i, f"http://www.site.org/{i}.html") for i in range(40)], "page_id long, url string")
    listed = spark.createDataFrame([(f"site.org/{i}",) for i in range(0, 40, 7)], "listed string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == {i: "allow" if i % 7 else "block" for i in range(40)}


def test_audit_descends_through_many_levels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merkle_audit, "FAN_OUT", 3)
    a, b = tmp_path / "a", tmp_path / "b"
    a.mkdir(), b.mkdir()
    records = [f"record {i:03}".encode() for i in range(200)]
    damaged = {0, 77, 78, 199}  # made-up damage
    for file in ("x", "y"):
        (a / file).write_bytes(b"".join(records))
        (b / file).write_bytes(b"".join(r.upper() if file == "y" and i in damaged else r for i, r in enumerate(records)))
    index = spark.createDataFrame([(f, i, i, 10 * i, 10) for f in ("x", "y") for i in range(200)],
                                  "file string, record long, page_id long, offset long, size long")
    got = merkle_audit.audit_replicas(index, str(a), str(b)).collect()
    assert {(r["file"], r["record"], r["state"]) for r in got} == {("y", i, "altered") for i in damaged} and len(got) == 4


def test_search_in_several_passes_gives_the_same(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = spark.createDataFrame([(i, rng.normal(size=5).tolist()) for i in range(200)], "vec_id long, embedding array<double>")
    find = lambda: sorted(map(tuple, topk_search.top_products(vectors, F.col("id") % 4 == 0).collect()))
    once = find()
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 12)
    assert find() == once and len(once) == 250
