"""Ranked search against scores worked out for every document.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from wattline.llm import impact_tree, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> set:
    held = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    known = [terms for _, terms in held if terms]
    n_docs, length = len(known), sum(t.total() for t in known)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, terms in held:
            score = 0
            for term in terms_of(text):
                if terms[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in t for t in known) + 1)))
                    m = 100 - 25 + 25 * terms.total() * n_docs // length
                    score += weight * (1_000_000_000 * terms[term] // (1000 * terms[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(200)] + ["É1", "日本", "über"]
    docs = [(i * 7 % 1009, " ".join(rng.choices(words[:rng.choice([5, 50, 203])], k=rng.choice([1, 3, 30, 200]))))
            for i in range(400)]
    docs += [(2000 + i, docs[0][1]) for i in range(30)]                       # equal scores
    docs += [(3000, None), (3001, ""), (3002, "-- !?"), (3003, "w1 " * 20000), (3004, "W1,w2;W3_w4")]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 40])))) for i in range(25)]
    items += [(100, docs[0][1]), (101, None), (102, "?!"), (103, "unheard of"), (104, "W1 w1 w1 É1")]
    return docs, items


@pytest.mark.parametrize("block_terms", [1 << 20, 60])
def test_equals_a_plain_search(spark, corpus, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    docs, items = corpus
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(5)
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id long, text string"), 20)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == plain_search(docs, items, 20) and len(rows) == len(set(rows))


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string")
    items = spark.createDataFrame(corpus[1], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).isEmpty()
    assert ranked_search.search(docs, items.limit(0)).isEmpty()


@pytest.mark.parametrize("seed", range(6))
def test_tree_finds_the_highest_sums(seed, monkeypatch):
    monkeypatch.setattr(impact_tree, "_AT_ONCE", 64)
    rng = np.random.default_rng(seed)
    shape = rng.integers(1, 300, 2)
    grid = np.where(rng.random(shape) < 0.1, rng.integers(1, 50, shape), 0)
    grid[0, 0] = 1
    tree = impact_tree.build(*np.nonzero(grid), grid[np.nonzero(grid)])
    rows = np.unique(rng.integers(0, shape[0], 12))
    times = rng.integers(1, 4, len(rows))
    sums = (grid[rows] * times[:, None]).sum(0)
    least = max(1, np.sort(sums)[-min(5, len(sums))])
    columns, found = impact_tree.best_columns(tree, rows, times, 5)
    assert dict(zip(columns.tolist(), found.tolist(), strict=True)) == {i: s for i, s in enumerate(sums.tolist()) if s >= least}
