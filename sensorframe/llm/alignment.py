"""Which tokens of two tokenizers stand for the same bytes of a text, and how often they do so in the whole corpus.

Each tokenizer gives a matrix of tokens by bytes. The product of one with the other's transpose holds a number wherever two
tokens overlap: the links. Where tokens of both end at the same byte, a group ends; the product of the matrices of tokens
by groups links all that share a group. Both tokenizers break before a space that follows other text, so a text is
aligned word by word, and each distinct word once.

Texts are aligned once. What a run of them holds is kept until the whole corpus is counted: its distinct pairs of ids, the
pairs that each of its distinct words links, and the words of each text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sensorframe.llm.common import runs, unique_name, utf8
from sensorframe.llm.hashes import find
from sensorframe.llm.id_runs import restore, squeeze
from sensorframe.llm.tokens import encoder

#: Pairs of ids whose counts are sent to every task (16 bytes each); more are joined by a shuffle.
PAIRS = 4_000_000
WORDS, LETTERS = 600_000, 30_000_000  # distinct words and their characters a worker remembers; beyond that it starts afresh
TOGETHER = 1 << 20  # bytes of text aligned at a time
#: Text before a space may not end in white space if the space is to start a word.
APART, UNCLEAR = re.compile(r"(?<=\S) "), re.compile(r"\s \s")
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
KIND = "doc_id long, " + "".join(f"{c} long, " for c in COUNTS) + "n_best long, count_sum long, groups_sha256 string"
KEPT = "doc_id array<long>, " + "".join(f"{c} array<long>, " for c in COUNTS) + "groups_sha256 array<string>, n_words array<long>, pairs binary, times binary, links binary, n_links_each binary, words binary"


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The different numbers, ascending; quick where they nearly ascend already."""
    numbers = np.sort(numbers, kind="stable")
    return numbers[np.diff(numbers, prepend=numbers[:1] - 1) != 0]


class Incidence:
    """A sparse matrix of ones by rows: the columns of row i are ``columns[starts[i]:starts[i + 1]]``."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, width: int) -> None:
        self.starts, self.columns, self.width = starts, columns, width

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Incidence:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Incidence(starts, self.rows()[order], len(self.starts) - 1)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of every entry of the product: each row adds up the other's rows that its columns name."""
        first = other.starts[self.columns]
        reach = other.starts[self.columns + 1] - first
        place = np.arange(reach.sum()) + np.repeat(first - (np.cumsum(reach) - reach), reach)
        entries = distinct(np.repeat(self.rows(), reach) * other.width + other.columns[place])
        return entries // max(other.width, 1), entries % max(other.width, 1)


def by_byte(lengths: np.ndarray) -> Incidence:
    """Tokens by the bytes they stand for, one after the other."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return Incidence(ends, np.arange(ends[-1]), int(ends[-1]))


def by_group(lengths: np.ndarray, group_ends: np.ndarray) -> Incidence:
    """Tokens by the group they lie in."""
    return Incidence(np.arange(len(lengths) + 1), np.searchsorted(group_ends, np.cumsum(lengths)), len(group_ends))


class Aligner:
    """Aligns texts and remembers each distinct word: its counts, its groups as text, and its linked pairs of ids."""

    def __init__(self, left: str, right: str) -> None:
        self.left, self.right = encoder(left), SentencePieceProcessor(model_file=right)
        self.left_bytes = np.zeros(self.left.whole.get_vocab_size(), np.int64)
        for token, i in self.left.whole.get_vocab().items():
            self.left_bytes[i] = len(token)  # one printable character for each byte
        pieces = [(self.right.id_to_piece(i), self.right.is_byte(i)) for i in range(self.right.get_piece_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.right_bytes = np.array([len(p) for p in self.pieces])
        self.marked = [f"{i}{mark}".encode() for i in range(max(len(self.left_bytes), len(self.right_bytes))) for mark in ",|;"]
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.size = 0
        self.groups: list[bytes] = []
        self.sound = np.zeros(0, bool)
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.pairs, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def words(self, text: str) -> list[str]:
        found = text.split(" ")
        return APART.split(text) if "" in found or UNCLEAR.search(text) else found

    def align(self, texts: list[str]) -> list[np.ndarray]:
        """The place of each word of each text among the words remembered."""
        if len(self.places) > WORDS or self.size > LETTERS:
            self.forget()
        split = [self.words(t) if t else [] for t in texts]
        known = self.places
        fresh = [w for w in dict.fromkeys(w for words in split for w in words) if w not in known]
        for w in fresh:
            known[w] = len(known)
            self.size += len(w)
        if fresh:
            self.learn(fresh)
        return [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in split]

    def left_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each after a space, and how many each has. Words without white space at an end are encoded in one text."""
        plain = np.array([bool(w) and not w[0].isspace() and not w[-1].isspace() for w in words])
        together = np.frombuffer(self.left.encode("".join([" " + w for w, p in zip(words, plain) if p])), "<u4").astype(np.int64)
        sizes = np.array([len(w.encode()) + 1 for w, p in zip(words, plain) if p], np.int64)
        ends = np.searchsorted(np.cumsum(self.left_bytes[together]), np.cumsum(sizes)) + 1
        counts = np.zeros(len(words), np.int64)
        counts[plain] = np.diff(ends, prepend=0)
        if plain.all():
            return together, counts
        apart = {i: np.frombuffer(self.left.encode(" " + words[i]), "<u4").astype(np.int64) for i in np.flatnonzero(~plain).tolist()}
        parts, at = [], 0
        for i in range(len(words)):
            parts.append(apart[i] if i in apart else together[at : at + counts[i]])
            at, counts[i] = (at, len(apart[i])) if i in apart else (at + counts[i], counts[i])
        return np.concatenate(parts), counts

    def learn(self, words: list[str]) -> None:
        a, n_a = self.left_ids(words)
        b = self.right.encode(words, num_threads=1)  # which adds the space itself, but not to an empty word
        b = [ids or self.right.encode("x ")[1:] for ids in b]
        n_b = np.array([len(x) for x in b])
        b = np.array([i for x in b for i in x], np.int64)
        sizes = np.add.reduceat(self.right_bytes[b], np.cumsum(n_b) - n_b)
        spelled, at, sound = b"".join([self.pieces[i] for i in b.tolist()]), 0, []
        for word, size in zip(words, sizes.tolist()):
            sound.append(spelled[at : at + size] == b" " + word.encode())
            at += size
        sound = np.array(sound)
        if not sound.all():
            a, b = a[np.repeat(sound, n_a)], b[np.repeat(sound, n_b)]
            n_a, n_b = n_a * sound, n_b * sound
        of_a = np.repeat(np.arange(len(words)), n_a)
        long_a, long_b = self.left_bytes[a], self.right_bytes[b]
        ends = np.intersect1d(distinct(np.cumsum(long_a)), distinct(np.cumsum(long_b)), assume_unique=True)
        groups_a, groups_b = by_group(long_a, ends), by_group(long_b, ends)
        row, column = by_byte(long_a).times(by_byte(long_b).transposed())
        shared, _ = groups_a.times(groups_b.transposed())
        last_a, last_b = (np.diff(g.columns, append=len(ends)) > 0 for g in (groups_a, groups_b))

        def per_word(of: np.ndarray) -> np.ndarray:
            return np.bincount(of, minlength=len(words))

        n_links = per_word(of_a[row])
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, per_word(of_a[last_a]), n_links, per_word(of_a[shared])], 1)])
        self.sound = np.concatenate([self.sound, sound])
        self.pairs = np.concatenate([self.pairs, a[row] << 32 | b[column]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(n_links)])
        # The ids of each group, those of the left before those of the right, each with the mark that follows it.
        before_a, before_b = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (last_a, last_b))
        marked = np.zeros(len(a) + len(b), np.int64)
        marked[np.arange(len(a)) + before_b[groups_a.columns]] = a * 3 + last_a
        marked[np.arange(len(b)) + before_a[groups_b.columns + 1]] = b * 3 + 2 * last_b
        texts = list(map(self.marked.__getitem__, marked.tolist()))
        ends = np.cumsum(n_a + n_b).tolist()
        self.groups += [b"".join(texts[start:end]) for start, end in zip([0, *ends], ends)]


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def aligned(batch: pa.RecordBatch, left: str, right: str) -> Iterator[tuple[int, list[np.ndarray], Aligner]]:
    """For runs of the batch's rows: the first row, the places of each text's words (none if it can't be aligned), and the aligner."""
    if (left, right) not in _ALIGNERS:
        _ALIGNERS[left, right] = Aligner(left, right)
    aligner = _ALIGNERS[left, right]
    texts = batch.column("text")
    for a, b in runs(utf8(texts)[1], TOGETHER):
        places = aligner.align(texts[a:b].to_pylist())
        yield a, [p if aligner.sound[p].all() else p[:0] for p in places], aligner


def pair_sums(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and the sum of their times."""
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)])
    return pairs[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def align_runs(docs: DataFrame, left: str, right: str) -> DataFrame:
    """A row for each run of texts, with the columns of ``KEPT``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, places, words in aligned(batch, left, right):
                every = np.concatenate(places)
                seen = np.bincount(every, minlength=len(words.sound))
                here = np.flatnonzero(seen)
                reach = words.starts[here + 1] - words.starts[here]
                at = np.arange(reach.sum()) + np.repeat(words.starts[here] - (np.cumsum(reach) - reach), reach)
                pairs, links = np.unique(words.pairs[at], return_inverse=True)
                times = np.bincount(links, np.repeat(seen[here], reach), len(pairs))
                counts = np.array([words.counts[p].sum(0) for p in places])
                digests = [hashlib.sha256(b"".join([words.groups[i] for i in p.tolist()])[:-1]).hexdigest() if len(p) else "" for p in places]
                texts = {"doc_id": batch.column("doc_id")[first : first + len(places)]} | {c: pa.array(counts[:, i]) for i, c in enumerate(COUNTS)}
                texts |= {"groups_sha256": pa.array(digests), "n_words": pa.array([len(p) for p in places], pa.int64())}
                kept = {"pairs": np.diff(pairs, prepend=0), "times": times.astype("<i8"), "links": links.astype("<u4"), "n_links_each": reach.astype("<u4"),
                        "words": (np.cumsum(seen > 0) - 1)[every].astype("<u4")}
                yield pa.RecordBatch.from_pydict({c: pa.ListArray.from_arrays([0, len(places)], x) for c, x in texts.items()} | {c: pa.array([squeeze(x)], pa.binary()) for c, x in kept.items()})

    return docs.mapInArrow(align, KEPT)


def pairs_of(row: pa.RecordBatch) -> np.ndarray:
    return np.cumsum(restore(row["pairs"][0].as_py(), "<i8"))


def count_pairs(texts: DataFrame) -> DataFrame:
    """pair (left id in the upper half, right id in the lower), how many links of all texts hold it, and whether no pair of the right id has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(pairs_of(row), restore(row["times"][0].as_py(), "<i8")) for row in single_rows(batch)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in pair_sums(*map(np.concatenate, zip(*found)))], ["pair", "links"])

    counts = texts.select("pairs", "times").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links")).checkpoint()
    most = counts.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("right_id")).agg(F.max("links").alias("most"))
    return (counts.join(most, F.col("pair").bitwiseAND(0xFFFFFFFF) == F.col("right_id"))
            .select("pair", "links", (F.col("links") == F.col("most")).alias("best")))


def single_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for i in range(batch.num_rows))


def described(row: pa.RecordBatch, links: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
    """The rows of a run's texts, given how many links of the corpus hold each of its pairs and which are their right ids' most frequent."""
    link, reach, words = (restore(row[c][0].as_py(), "<u4").astype(np.int64) for c in ("links", "n_links_each", "words"))
    texts = {c: row[c].flatten() for c in ("doc_id", *COUNTS, "groups_sha256", "n_words")}
    ends = np.cumsum(texts.pop("n_words").to_numpy())
    for name, values in (("n_best", best), ("count_sum", links)):
        each = np.add.reduceat(values[link].astype(np.int64), np.cumsum(reach) - reach) if len(reach) else reach
        texts[name] = pa.array(np.diff(np.concatenate([[0], np.cumsum(each[words])])[ends], prepend=0))
    return pa.RecordBatch.from_pydict({c: texts[c] for c in ("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")})


def align_tokens(docs: DataFrame, left: str, right: str, most_pairs: int = PAIRS) -> DataFrame:
    """How the tokens of two vocabularies line up in every row of ``docs``, whatever else it holds.

    ``left`` is a byte-level file of the tokenizers library and ``right`` a sentencepiece model; both encode the text after
    a space. Returned are doc_id, n_a and n_b (tokens), n_groups (stretches that end where tokens of both end), n_links
    (pairs of tokens that overlap), n_shared (pairs that share a group), n_best (links whose pair of ids is the most
    frequent one of its right id in the whole corpus, ties included), count_sum (how many links of the corpus hold the same
    pair, summed over links) and groups_sha256 (of the ids, groups apart by ``;``, the two sides by ``|``). Null and empty
    texts, and those that a vocabulary can't give back byte for byte, have no tokens: zeros and an empty string.
    Repeated rows and rows with a null doc_id count and stay.
    """
    texts = align_runs(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), left, right).checkpoint()
    pairs = count_pairs(texts).checkpoint()
    if pairs.count() > most_pairs:
        return join_counts(texts, pairs)
    table = pairs.toArrow().sort_by("pair")
    sent = docs.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "links", "best")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = sent.value
        for batch in batches:
            for row in single_rows(batch):
                place, _ = find(known, pairs_of(row))
                yield described(row, links[place], best[place])

    return texts.mapInArrow(describe, KIND)


def join_counts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """As ``align_tokens`` returns, with the corpus counts joined to the distinct pairs of each run of texts by a shuffle."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in single_rows(batch):
                held = pairs_of(row)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), row["run"][0].as_py())), pa.array(held)], ["run", "pair"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in single_rows(batch):
                known = row["known"].flatten()  # in the order of the run's pairs
                yield described(row, *(known.field(c).to_numpy(zero_copy_only=False) for c in ("links", "best")))

    texts = texts.withColumn("run", F.monotonically_increasing_id()).checkpoint()
    known = (texts.select("run", "pairs").mapInArrow(spread, "run long, pair long").join(pairs, "pair")
             .groupBy("run").agg(F.sort_array(F.collect_list(F.struct("pair", "links", "best"))).alias("known")))
    return texts.join(known, "run", "left").mapInArrow(describe, KIND)
