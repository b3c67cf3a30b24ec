"""Tokens of two vocabularies aligned, against a byte-by-byte comparison with the libraries' own tokens."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sensorframe.llm.alignment import Incidence, align_tokens
from sensorframe.llm.tokens import byte_letters, vocabulary

LEFT, RIGHT = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made-up texts with odd spacing, scripts, bytes and strings that look like special tokens.
TEXTS = ["One fine day", "one  two   three ", " leading", "a\n\n b \n c\n \nd", "tab\tand\rline\x0bfeeds\x00 end", "naïve café — œuvre", "日本語 の 文章。 漢字", "👩‍🚀 rocket 🚀🚀",
         "<|endoftext|> <s> </s> <unk> <0x41>", "it's we'll 'tis I'M", "nbsp  here   there", "▁ odd", "x▁y", "é é", "  ", " ", "", None, "1234567 3.14159", "word " * 2000]


def plain(texts: list[str | None]) -> list[tuple]:
    left, right = Tokenizer.from_file(vocabulary(name=LEFT)), SentencePieceProcessor(model_file=vocabulary(name=RIGHT))
    left.encode_special_tokens = True
    byte = {c: b for b, c in byte_letters().items()}
    rows, corpus = [], Counter()
    for text in texts:
        a = [(i, bytes(byte[c] for c in left.id_to_token(i))) for i in left.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()) for i in right.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            rows.append(None)
            continue
        owner_a, owner_b = ([k for k, (_, x) in enumerate(side) for _ in x] for side in (a, b))
        links = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        ends = [k for k in range(len(whole)) if k + 1 == len(whole) or (owner_a[k] != owner_a[k + 1] and owner_b[k] != owner_b[k + 1])]
        groups, start = [], 0
        for end in ends:
            groups.append([list(dict.fromkeys(owner[start : end + 1])) for owner in (owner_a, owner_b)])
            start = end + 1
        corpus.update(links)
        rows.append((len(a), len(b), groups, links, ";".join("|".join(",".join(str(side[k][0]) for k in ks) for side, ks in zip((a, b), g)) for g in groups)))
    most = Counter()
    for (_, j), n in corpus.items():
        most[j] = max(most[j], n)
    return [(0, 0, 0, 0, 0, 0, 0, "") if r is None else
            (r[0], r[1], len(r[2]), len(r[3]), sum(len(x) * len(y) for x, y in r[2]), sum(corpus[p] == most[p[1]] for p in r[3]), sum(corpus[p] for p in r[3]),
             hashlib.sha256(r[4].encode()).hexdigest()) for r in rows]


@pytest.mark.parametrize("most_pairs", [10**6, 0])
def test_alignment_equals_a_comparison_byte_by_byte(spark, most_pairs):
    draw = random.Random(8)
    texts = TEXTS + ["".join(draw.choices("ab é\n 'sX1,.  \t漢", k=draw.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, pair int, links int")
    found = align_tokens(docs, vocabulary(name=LEFT), vocabulary(name=RIGHT), most_pairs).collect()
    expected = plain(texts)
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:] == expected[r.doc_id], texts[r.doc_id]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id long, text string")
    found = align_tokens(docs, vocabulary(name=LEFT), vocabulary(name=RIGHT)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in found) == [(0, 2, 6), (1, 2, 6), (1, 2, 6), (2, 0, 0)]
    assert align_tokens(docs.where("doc_id = 5"), vocabulary(name=LEFT), vocabulary(name=RIGHT)).collect() == []


def test_each_text_is_read_and_aligned_once(spark):
    read = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.range(30).selectExpr("id AS doc_id", "concat('text ', id) AS text").mapInArrow(passed, "doc_id long, text string")
    assert align_tokens(docs, vocabulary(name=LEFT), vocabulary(name=RIGHT)).count() == 30
    assert read.value == 30


@settings(max_examples=50, deadline=None)
@given(st.integers(0, 6), st.integers(1, 6), st.integers(1, 6), st.integers(0, 2**32))
def test_products_equal_dense_ones(rows, inner, columns, seed):
    draw = np.random.default_rng(seed)
    one, two = draw.integers(0, 2, (rows, inner)), draw.integers(0, 2, (inner, columns))
    sparse = [Incidence(np.concatenate([[0], np.cumsum(m.sum(1))]).astype(int), np.nonzero(m)[1], m.shape[1]) for m in (one, two.T)]
    row, column = sparse[0].times(sparse[1].transposed())
    assert list(zip(row, column)) == list(zip(*np.nonzero(one @ two)))
