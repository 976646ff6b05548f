"""Word runs, SimHash components and the prefix trie, against brute force on small texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from starloom.llm.prefix_trie import conversation_paths, distinct_paths, prefix_trie
from starloom.llm.simhash import near_links, simhash_components
from starloom.llm.word_runs import find_runs, find_word_runs, lyndon_lengths


def _longest_lyndon(word: list[int]) -> list[int]:
    """A suffix's longest Lyndon prefix ends where the next smaller suffix starts."""
    return [next((j for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word)) - i for i in range(len(word))]


def _all_runs(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    for start in range(n):
        for end in range(start + 6, n + 1):
            part = words[start:end]
            period = next(q for q in range(1, len(part) + 1) if part[q:] == part[: len(part) - q])
            longer = start and words[start - 1] == words[start - 1 + period] or end < n and words[end] == words[end - period]
            if len(part) >= 4 * period and not longer:
                found.append((start, len(part), period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_and_runs_of_random_words():
    draw = random.Random(5)
    for _ in range(400):
        letters = [draw.randrange(3) for _ in range(draw.randint(0, 20))]
        letters = np.unique(letters, return_inverse=True)[1].tolist() if letters else []
        assert lyndon_lengths(letters) == _longest_lyndon(letters)
        words = sum(([draw.choice("abc") for _ in range(draw.randint(1, 4))] * draw.randint(1, 7) for _ in range(3)), [])[:45]
        assert find_runs(words) == _all_runs(words)


def test_collapsed_texts_keep_one_period(spark):
    rows = [(1, "say no no no no no no more", 7), (2, None, 7), (None, "", 7), (4, "a b a b a b a b", 7), (4, "plain  words", 7), (5, "x " * 5, 7)]
    got = find_word_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [
        (1, 8, [(1, 6, 1)], "say no more"), (2, 0, [], ""), (None, 0, [], ""), (4, 8, [(0, 8, 2)], "a b"), (4, 2, [], "plain words"),
        (5, 5, [], "x x x x x")]
    assert find_word_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(bits: list[int]) -> list[int]:
    label = list(range(len(bits)))
    while True:
        new = [min(label[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 4) for a in bits]
        if new == label:
            return label
        label = new


def test_simhash_components_match_all_pairs(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choices("one two three four five six É".split(), k=60)) for _ in range(12)]
    texts = texts + [t + " Seven" for t in texts[:6]] + [t.upper() for t in texts[:4]] + [None, " \n", "Short text"]
    rows = [(i if i % 7 else None, t, i) for i, t in enumerate(texts)] + [(1, texts[3], 99)]  # null ids and a repeated one
    got = simhash_components(spark.createDataFrame(rows, "doc_id long, text string, bits int")).collect()
    bits = [_simhash(t) for _, t, _ in rows]
    label = _components(bits)
    least = {c: min((r[0] for r, x in zip(rows, label) if x == c and r[0] is not None), default=None) for c in label}
    assert Counter(map(tuple, got)) == Counter((r[0], f"{b:016x}", least[c]) for r, b, c in zip(rows, bits, label))


def test_small_tiles_lose_no_link(spark):
    draw = random.Random(2)
    seeds = [draw.getrandbits(64) for _ in range(40)]
    bits = sorted({s ^ sum(1 << b for b in draw.sample(range(64), k)) for s in seeds for k in (0, 2, 3, 6)})
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    links = near_links(spark.createDataFrame([(b,) for b in signed], "bits long"), tile=3).collect()
    label, at = list(range(len(bits))), {b: i for i, b in enumerate(signed)}
    for a, b in ((at[r.a], at[r.b]) for r in links):
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    assert label == _components(bits)


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        children[node[:-1]] += bool(node)
    below = lambda top: [n for n in members if n[: len(top)] == top]
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], sum(not children[x] for x in below(n)),
             sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(n) if x)) for n, m in members.items()}


@pytest.mark.parametrize("rows_in_a_block", [3, 10_000])
def test_trie_matches_brute_force_over_any_blocks(spark, rows_in_a_block):
    draw = random.Random(rows_in_a_block)
    turns = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "hi")]
    conversations = {c: draw.choices(turns, k=draw.choice([0, 1, 2, 3, 5, 9])) if c % 3 else turns[:3] * (c % 4) for c in range(60)}
    rows = [(c, i if i else None, role or None, text or None, 0) for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_in_a_block))
    try:
        data = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
        every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        got = prefix_trie(distinct_paths(conversation_paths(data, every))).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _trie(conversations)


def test_trie_of_no_conversations_has_no_node(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(distinct_paths(conversation_paths(nothing))).count() == 0
