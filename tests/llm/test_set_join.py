"""Documents linked by their shared word shingles, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorframe.llm.set_join import shingle_set, signatures, similar_documents


def plain_groups(rows: list[tuple], percent: int = 80) -> dict[int, tuple[int, int]]:
    """doc_id to (distinct shingles, smallest doc_id that links lead to), comparing all pairs of texts."""
    sets = []
    for doc_id, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()
        sets.append((doc_id, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    root = {d: d for d, _ in sets}
    for a, left in sets:
        for b, right in sets:
            if left and right and 100 * len(left & right) >= percent * len(left | right) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(s), root[d]) for d, s in sets}


def edited(draw: random.Random, words: list[str], changes: int) -> list[str]:
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    prose = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    passage, rows = prose(70), []
    for size in (4, 5, 6, 9, 12, 30, 90, 400):
        base = prose(size)
        for changes in (0, 0, 1, 1, 2, 3, size // 60, size // 40, size // 20):
            rows.append(edited(draw, base, changes))
    for _ in range(60):  # texts that hold the same long passage and little or much of their own
        rows.append(prose(draw.randrange(40)) + passage + prose(draw.randrange(8)))
    texts = [" ".join(r) for r in rows] + [None, "", " \t\n", "One", "one", "ONE  TWO", "one two", "é É", "É É", "word " * 5000, "word " * 6000]
    docs = list(zip(draw.sample(range(-50, 1000), len(texts)), texts))
    found = similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(docs)
    assert len(found) == len(docs)


def test_repeated_rows_null_ids_and_other_columns_stay(spark):
    rows = [(3, "a b c d e f", 1), (3, "a b c d e f", 2), (5, "a b c d e f", 3), (5, "p q r s t u", 4), (9, "p q r s t u", 5), (None, "p q r s t u", 6), (None, None, 7)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string, component_id int")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 0, 0), (0, 2, 0), (3, 2, 3), (3, 2, 3), (5, 2, 3), (5, 2, 3), (9, 2, 3)]


def test_an_empty_table_gives_no_rows(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 700), st.integers(80, 99), st.integers(0, 2**32))
def test_sets_at_the_least_similarity_share_a_signature(size, percent, seed):
    """The hardest pairs: as many differences as the similarity allows, on one side or spread over both."""
    draw = np.random.default_rng(seed)
    shared = np.unique(draw.integers(0, 2**64, size, np.uint64))
    most = len(shared) * 100 // percent - len(shared)
    left = draw.integers(0, most + 1)
    one = np.unique(np.concatenate([shared, draw.integers(0, 2**64, left, np.uint64)]))
    two = np.unique(np.concatenate([shared, draw.integers(0, 2**64, most - left, np.uint64)]))
    if most:
        assert np.intersect1d(signatures(one, percent), signatures(two, percent)).size


def test_shingles_tell_the_order_of_words():
    assert len(np.intersect1d(shingle_set(b"a b c d e"), shingle_set(b"b a c d e"))) == 0
    assert list(shingle_set(b"A b\x0bC")) == list(shingle_set(b"a  b c"))
