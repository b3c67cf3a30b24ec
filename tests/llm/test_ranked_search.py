"""Ranked documents, against scores computed one document at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from sensorframe.llm import ranked_search
from sensorframe.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def plain_ranks(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            rarity = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in set(terms(text)) if c[t]}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in rarity.items()), doc))
        found += [(item, i, d, -s) for i, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(found)


def check(spark, docs, items, k=10):
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string, score int, rank int"),
                           spark.createDataFrame(items, "item_id long, text string"), k).collect()
    assert sorted(map(tuple, found)) == plain_ranks([d[:2] for d in docs], items, k)


@pytest.mark.parametrize("block", [4096, 70])
def test_ranks_equal_scores_of_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    draw = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(draw.choices(words, [1 / (i + 1) for i in range(400)], k=n))
    items = [(i, prose(12)) for i in range(20)] + [(30, None), (31, "?!"), (32, "Näh-ÉÉ 7_x"), (33, "unknown")]
    texts = [prose(draw.randrange(1, 150)) for _ in range(500)] + [t for _, t in items] * 2 + ["", None, "näh éé ÉÉ 7 x", prose(30000)]
    texts += [texts[3]] * 30  # ties, more than are returned
    check(spark, [(i * 3 % 1009, t, 1, 2) for i, t in enumerate(texts)], items)


def test_empty_tables_and_rows_without_an_id(spark):
    check(spark, [], [(1, "a b")])
    check(spark, [(1, "a b", 0, 0)], [])
    docs = spark.createDataFrame([(None, "a b"), (2, "a c"), (2, "a c"), (4, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in rank_documents(docs, items).collect()] == [(1, 1, 2), (1, 2, 2)]
