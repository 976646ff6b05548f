"""Page templates, tree matching, token pieces and the corpus stages' rows, on small inputs made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
from tokenizers import Tokenizer

from starloom.llm.html_extract import extract_pages, matched_nodes
from starloom.llm.html_tree import Node
from starloom.llm.language_id import drop_undetermined
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.tokens import PieceEncoder, vocabulary_path
from starloom.llm.toxicity import drop_toxic


def _extract(spark, bodies: list[str]) -> list[str]:
    rows = [(i, f"https://news.example/{i}", f"<html><body>{b}</body></html>") for i, b in enumerate(bodies)]
    return [r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_shared_article_stays_and_constant_menu_goes(spark):
    shared = "<div class=x1>Home and more</div><div class=story><p>{}</p></div>"
    copies = _extract(spark, [f"<div class=z9>ad {i}</div><div class=story><p>One long article in eight copies.</p></div>" for i in range(8)])
    assert all("One long article in eight copies." in t for t in copies)
    articles = [f"Article number {i} tells its own long story." for i in range(8)]
    assert _extract(spark, [shared.format(a) for a in articles]) == articles


def _most_pairs(a: Node, b: Node) -> int:
    """Size of the largest matching, over every way to pair the children in order."""
    if a.label != b.label:
        return 0
    left, right, best = list(a.children.values()), list(b.children.values()), 0
    for k in range(min(len(left), len(right)) + 1):
        for x in itertools.combinations(left, k):
            for y in itertools.combinations(right, k):
                best = max(best, sum(_most_pairs(p, q) for p, q in zip(x, y)))
    return 1 + best


def test_tree_matching_finds_the_largest_matching():
    draw = random.Random(3)

    def tree(depth: int, label: str = "a") -> Node:
        names = draw.sample("abcd", draw.randint(0, 3)) if depth else []
        return Node(label, children={n: tree(depth - 1, n) for n in names})

    for _ in range(200):
        a, b = tree(3), tree(3)
        size, pairs = matched_nodes(a, b)
        assert size == len(pairs) == _most_pairs(a, b)


def test_pieces_encode_as_whole_texts():
    encoder, plain, draw = PieceEncoder(vocabulary_path()), Tokenizer.from_file(vocabulary_path()), random.Random(4)
    texts = [None, "", " ", "\n", "a\n", "\na", "don't you", "x  y", " a  b", "日本 語\nテスト", "a <|endoftext|> b"]
    texts += ["".join(draw.choices(" \n\tab.é1Ġ　", k=draw.randint(1, 25))) for _ in range(500)]
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want
    assert list(encoder.count(texts)) == list(map(len, want))


def test_stages_keep_documents_without_ids_labels_or_languages(spark):
    rows = [(None, "alpha beta gamma delta epsilon zeta"), (1, "some quite different words stand here today"), (1, "a third text about nothing at all"),
            (5, "one two three four five six seven eight"), (3, "one two three four five six seven  eight"), (9, None)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(docs).collect()) == ["1", "1", "3", "9", "None"]
    assert drop_undetermined(docs).count() == 5
    assert drop_toxic(docs, spark.createDataFrame([], "doc_id long, toxic int")).count() == 6
