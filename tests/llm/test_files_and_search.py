"""Packing, token files, WARC audit, page text, URL rules and vector search on small rows."""

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import simple8b
from starloom.llm.html_extract import extract_pages, host_wrappers, main_text
from starloom.llm.merkle_audit import audit_replicas
from starloom.llm.packing import bucket_lengths, pack
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.tokens import PieceEncoder, vocabulary_path
from starloom.llm.topk_search import top_products
from starloom.llm.url_filter import judge_urls
from starloom.llm.warc_files import read_record, write_warc

# spaces of all kinds, contractions and a marker that looks like a special token
TEXTS = ["It's  a\n test", " lead", "trail ", None, "", "é ü\u00a0x <|endoftext|> y", "a \t b", "word " * 300]


def test_a_word_is_encoded_once_whatever_marks_follow_it(monkeypatch):
    text = "tree tree, tree. tree!?) 12 12; (tree tree's tree', tree<|endoftext|>. \ntree... ... \n, x_ \u00e9t\u00e9: \u00bd% a"
    encoder, sent = PieceEncoder(vocabulary_path()), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts, *how: sent.extend(texts) or encode(texts, *how))
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(vocabulary_path()).encode(text, add_special_tokens=False).ids
    assert [w for t in sent for w in t.split(" ") if w.strip("\u0120,.!?)") == "tree"] == ["\u0120tree"]


def test_bucket_lengths_are_optimal():
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = np.sort(rng.choice(np.arange(1, 60), 8, False))
        counts = rng.integers(1, 50, 8)
        padded = lambda chosen: sum(n * min(c for c in chosen if c >= x) for x, n in zip(lengths, counts))
        best = min(padded([*some, lengths[-1]]) for some in itertools.combinations(lengths[:-1], 2))
        assert padded(bucket_lengths(lengths, counts, 3)) == best


def test_every_sequence_gets_one_slot(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 700).alias("n_tokens"), F.lit("x").alias("batch"))
    rows = rows.union(spark.sql("select 9001L, 50000L, 'x' union all select 9002L, null, 'x'"))
    got = pack(rows, budget=4096).toPandas()
    assert len(got) == 3002 and not got.duplicated(["batch", "slot"]).any() and (got["n_tokens"] <= got["padded_length"]).all()
    size = got.groupby("batch").agg(n=("slot", "size"), length=("padded_length", "max"))
    assert ((size["n"] * size["length"] <= 4096) | (size["n"] == 1)).all()
    assert pack(rows.where("false")).count() == 0


def test_simple8b_round_trip():
    rng = np.random.default_rng(2)
    for n in (0, 1, 59, 60, 61, 5000):
        for shift in (0, 3, 30, 50, 63):
            values = rng.integers(0, 2**64, n, np.uint64) >> np.uint64(shift)
            assert (simple8b.unpack(simple8b.pack(values), n) == values).all()
    assert len(simple8b.pack(np.zeros(60, np.uint64))) == 1


def test_pieces_encode_like_whole_texts():
    whole = Tokenizer.from_file(vocabulary_path())
    got = PieceEncoder(vocabulary_path()).encode(TEXTS)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [whole.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_the_tokenizer_gets_a_few_texts_at_a_time(monkeypatch):
    class Recorder:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **how):
            sizes.append(len(texts))
            return self.tokenizer.encode_batch_fast(texts, **how)

    encoder, whole, sizes = PieceEncoder(vocabulary_path()), Tokenizer.from_file(vocabulary_path()), []
    monkeypatch.setattr(encoder, "tokenizer", Recorder(encoder.tokenizer))
    monkeypatch.setattr(encoder, "letters", Recorder(encoder.letters))
    text = " ".join(f"x{i} {'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(5000))
    assert list(encoder.count([text])) == [len(whole.encode(text, add_special_tokens=False).ids)]
    assert len(sizes) > 4 and max(sizes) <= 64


def test_token_files_keep_order_and_lengths(spark, tmp_path):
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(TEXTS)] + [(-5, "x"), (-5, "x"), (None, "lost")], "doc_id long, text string")
    got = read_token_files(write_token_files(docs, str(tmp_path), vocabulary_path()), str(tmp_path)).toPandas().sort_values(["doc_id", "start"])
    assert got["doc_id"].tolist() == [-5, -5, *range(93, 101)]
    assert got["start"].tolist() == [0, *got["n_tokens"].cumsum()[:-1]]
    assert got.set_index("doc_id").loc[96, "n_tokens"] == 1
    empty = tmp_path / "empty"
    assert read_token_files(write_token_files(docs.where("false"), str(empty), vocabulary_path()), str(empty)).count() == 0


def test_audit_finds_altered_and_missing_records(spark, tmp_path):
    a, b = tmp_path / "a", tmp_path / "b"
    pages = spark.range(100).select(F.col("id").alias("page_id"), F.lit("http://x.org/\n1").alias("url"),
                                    F.when(F.col("id") % 9 != 0, F.concat(F.lit("<p>"), "id")).alias("html")).coalesce(1)
    index = write_warc(pages, str(a))
    rows = sorted(index.collect(), key=lambda r: r["record"])
    data = (a / rows[0]["file"]).read_bytes()
    fields, body = read_record(data[rows[10]["offset"] : rows[10]["offset"] + rows[10]["size"]])
    assert fields["WARC-Target-URI"] == "http://x.org/%0A1" and body == b"<p>10"
    b.mkdir()
    (b / rows[0]["file"]).write_bytes(data)
    assert audit_replicas(index, str(a), str(b)).count() == 0
    damaged = bytearray(data[: rows[97]["offset"] + 3])  # made-up damage: one flipped byte and a cut-off end
    damaged[rows[40]["offset"] + 20] ^= 4
    (b / rows[0]["file"]).write_bytes(damaged)
    found = {(r["page_id"], r["state"]) for r in audit_replicas(index, str(a), str(b)).collect()}
    assert found == {(40, "altered"), (97, "missing"), (98, "missing"), (99, "missing")}
    assert audit_replicas(index.where("false"), str(a), str(b)).count() == 0


def test_main_text_of_a_page():
    page = """<html><head><title>T</title></head><body><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">Accept</div>
    <article><h1>A &amp; B</h1><p>One<br>two <b>th</b>ree<p>Fo&#117;r<script>var x = "</p>";</script><div id='comments'><p>First!</p></div></article>
    <footer>End"""
    assert main_text(page, None) == "A & B\n\nOne two three\n\nFour"
    assert main_text(None, None) == main_text("", None) == main_text("<div><form>x</form></div>", None) == ""
    assert main_text("plain < text", None) == "plain < text"
    assert main_text("<div>" * 3000 + "deep", None) == "deep"


def test_layout_classes_keep_the_article():
    for page in ('<body class="no-sidebar search-results"><article>Story</article></body>',
                 '<body class="search"><div class="post with-comments"><p>Story</p></div><div class="site-footer">Imprint</div></body>',
                 '<form id="search"><main class="comments">Story</main></form>',
                 '<div class="sidebar"><article class="related">Story</article></div>',
                 '<article>Story<div id="comments"><article>Nice</article></div></article><div class="related"><article>More</article></div>'):
        assert main_text(page, None) == "Story"


def test_skipped_elements_without_end_tag_keep_the_page():
    assert main_text('<p>a <svg class="icon"/>b</p><p>c <svg><path/></svg>d</p>', None) == "a b\n\nc d"
    for tag in ("button", "select", "object", "noscript"):
        assert main_text(f"<p>a</p><{tag}><p>b</p>", None) == "a\n\nb"
    assert main_text("<p>a <button></p><p>b <button>Send</button></p>", None) == "a\n\nb"
    assert main_text("<p>a</p><script>let b = 1", None) == "a"


def test_wrappers_take_out_constant_text(spark):
    page = "<body><div class=top>Daily News</div><div class=story>Story {0}</div></body>"
    six = spark.createDataFrame([("n.org", page.format(i), str(i), i) for i in range(6)], "host string, html string, url string, page_id int")
    assert [len(r["template"]) for r in host_wrappers(six).collect()] == [1]
    rows = [(i, "http://n.org/" + str(i), page.format(i), 1) for i in range(20)] + [(50, None, None, 1), (51, "http://alone.org", page.format(1), 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = {r["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    assert got == {**{i: f"Story {i}" for i in range(20)}, 50: "", 51: "Daily News\n\nStory 1"}
    assert extract_pages(pages.where("false")).count() == 0


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("http://WWW.Example.com/en/1?q", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://a.net/fr/x#y", "a.net", "/fr/x", "net/fr/", "block"),
    ("http://a.com", "a.com", "", None, "allow"),
    ("x://listed.org/a/", "listed.org", "/a/", None, "block"),
    ("http://listed.org/b", "listed.org", "/b", None, "allow"),
    ("no address", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, 0), (1, url, 0)], "page_id long, url string, verdict int")
    listed = spark.createDataFrame([("listed.org/a",), ("listed.org/a",), (None,)], "listed string")
    assert [tuple(r) for r in judge_urls(pages, listed).collect()] == [(1, host, path, rule, verdict)] * 2


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.integers(-2, 3, 6) / 4).tolist(), 0) for i in range(300)]  # many equal scores
    rows += [(1000, None, 0), (1001, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (1002, [math.inf] * 6, 0), (1003, [math.nan] * 6, 0), (1010, [0.5, 0.5], 0), (1020, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    whole = {i: [math.floor(x * 256) for x in v] for i, v, _ in rows[:300]}
    want = set()
    for q in range(0, 300, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in top_products(vectors, F.col("id") % 10 == 0).collect()} == want
    assert top_products(vectors.where("false"), F.col("id") % 10 == 0).count() == 0


def test_vocabulary_folder_comes_from_the_environment():
    assert vocabulary_path().startswith(os.environ["TOKENIZER_DIR"]) and vocabulary_path("/x").startswith("/x/")
