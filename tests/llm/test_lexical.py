"""Ranked search against plain scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from marklake.llm import lexical
from marklake.llm.words import PLAIN, find_words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, queries, most):
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    filled, words = sum(n > 0 for *_, n in held), sum(n for *_, n in held)
    holding = Counter(t for _, c, _ in held for t in c)
    out = []
    for query, text in queries:
        scores = []
        for i, c, n in held:
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * n * filled // words))) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(query, k, i, -s) for k, (s, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:most], 1)]
    return sorted(out, key=repr)


def test_best_documents_equal_plain_scoring(spark):
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abéÉ7", k=draw.randint(1, 4))) for _ in range(300)]
    weights = [1 / k for k in range(1, 301)]
    texts = [" ".join(draw.choices(vocabulary, weights, k=draw.randint(1, 80))) for _ in range(700)]
    texts += [None, "", " .;", texts[0], texts[0], "a" * 30_000, "b a " * 20_000]
    docs = [*enumerate(texts), (5, texts[5]), (None, texts[6]), *((1000 + i, texts[7]) for i in range(60))]
    queries = [(q, " ".join(draw.choices(vocabulary, weights, k=12)).upper().replace("É", "é")) for q in range(15)]
    queries += [(20, texts[7]), (21, None), (22, ""), (23, "nowhere"), (3, "a a b"), (None, texts[0])]
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, score string, rank int").repartition(3)
    asked = spark.createDataFrame([(i, t, 9) for i, t in queries], "item_id int, text string, doc_id int")
    for block_bytes in (1 << 20, 200):
        got = lexical.rank_documents(table, asked, most=7, block_bytes=block_bytes)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=repr) == ranked(docs, queries, 7)
    assert lexical.rank_documents(table, asked.limit(0)).count() == lexical.rank_documents(table.limit(0), asked).count() == 0


def test_reading_stops_once_no_document_can_reach_the_floor():
    impact = np.arange(5000, 0, -1)
    lists = lexical.ImpactLists(np.arange(5000), np.zeros(5000, np.int64), impact, 5000, 1)
    rows, scores = lists.best(np.array([0]), np.array([2]), 3, 0)
    assert rows.tolist() == [0, 1, 2] and scores.tolist() == [10000, 9998, 9996]
    assert lists.best(np.array([0]), np.array([2]), 3, 10001)[0].tolist() == []


def test_words_of_a_repetitive_pattern_have_their_own_hashes():
    a, b = "a", "b"
    for _ in range(11):
        a, b = a + b, b + a
    data = np.frombuffer(f"{a} {b} {a}".encode(), np.uint8)
    one, other, again = find_words(data, np.array([0, len(data)]), PLAIN).hashes()
    assert one == again != other
