"""Packing of tokenised documents into few sequences of bounded length.

Which pieces go together is settled on the histogram of lengths, which has at most ``capacity`` entries however many
documents there are. From the longest length down, the gap it leaves is looked up among single lengths, sums of two and
sums of three that are still available, and as many sequences as the counts allow are filled exactly. What then remains
is placed by best fit. Spark then numbers the pieces of each length, and a piece's number gives its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.tokens import encoder


def complement(free: np.ndarray, gap: int, longest: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, none above ``longest``, long ones first."""
    if free[gap] and gap <= longest:
        return (gap,)
    for rest in (None, *np.flatnonzero(free[: min(gap, longest) + 1])[::-1].tolist()):
        left = gap if rest is None else gap - rest
        if left < 2:
            continue
        first = np.arange(1, left // 2 + 1)
        second = left - first
        fits = (free[first] > 0) & (free[second] > 0) & (second <= longest) & (free[first] > (first == second))
        if rest is not None:
            fits &= (free[first] > (first == rest)) & (free[second] > (second == rest)) & (free[first] > (first == second).astype(int) + (first == rest))
        if fits.any():
            at = int(np.flatnonzero(fits)[0])
            pair = (int(second[at]), int(first[at]))
            return pair if rest is None else (rest, *pair)
    return None


def times(free: np.ndarray, lengths: tuple[int, ...]) -> int:
    """How often this combination can be taken from what is available."""
    return min(int(free[x]) // lengths.count(x) for x in set(lengths))


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(how many, lengths) of alike sequences that together use up ``counts``, indexed by length."""
    free, plan, left = counts.astype(np.int64).copy(), [], []
    free[0] = 0

    def take(lengths: tuple[int, ...]) -> None:
        n = times(free, lengths)
        plan.append((n, lengths))
        for x in lengths:
            free[x] -= n

    for length in range(capacity, 0, -1):
        while free[length]:
            gap = capacity - length
            if not gap:
                take((length,))
                continue
            free[length] -= 1
            found = complement(free, gap, length)
            free[length] += 1
            if found is None:
                left.append((length, int(free[length])))
                free[length] = 0
            else:
                take((length, *found))
    for length, n in left:
        free[length] = n
    while free.any():
        lengths, room = [], capacity
        while True:
            held = np.array([lengths.count(x) for x in range(room + 1)]) if lengths else 0
            fitting = np.flatnonzero(free[: room + 1] > held)
            if not len(fitting):
                break
            lengths.append(int(fitting[-1]))
            room -= lengths[-1]
        take(tuple(lengths))
    return plan


@dataclass
class Places:
    """For each length the runs of piece numbers that go to alike sequences, sorted by (length, first number)."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray  # the sequence of the run's first piece; the others follow
    offset: np.ndarray

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
        for x in np.unique(length):
            a, b = np.searchsorted(self.length, [x, x + 1])
            own = np.flatnonzero(length == x)
            at = a + np.searchsorted(self.first[a:b], number[own], side="right") - 1
            sequence[own], offset[own] = self.sequence[at] + number[own] - self.first[at], self.offset[at]
        return sequence, offset


def places(plan: list[tuple[int, tuple[int, ...]]], capacity: int) -> Places:
    used, sequence, rows = np.zeros(capacity + 1, np.int64), 0, []
    for n, lengths in plan:
        offset = 0
        for x in lengths:
            rows.append((x, int(used[x]), sequence, offset))
            used[x] += n
            offset += x
        sequence += n
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document's ids with the end id, cut into pieces of ``capacity``; only the first piece may be shorter.

    One row per piece: doc_id, piece, start, length, ids_crc32, and its number among the task's pieces of that length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, task = encoder(vocabulary).encode, np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                start = 0
                for piece in range(-(-n // capacity)):
                    length = (n - 1) % capacity + 1 if not piece else capacity
                    rows.append((doc, piece, start, length, crc32(ids[4 * start : 4 * (start + length)]), task, int(seen[length])))
                    seen[length] += 1
                    start += length
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, kinds)], names=NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long")


NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset of every piece of every row of ``docs``.

    Null and empty texts are a single end id. Repeated rows are packed once each; no rows give no pieces. Sequences are
    numbered from 0 without a gap, and so are the places in each.
    """
    pieces = token_pieces(docs, vocabulary, capacity, end_id).checkpoint()
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    at = places(plan_sequences(counts, capacity), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = at.find(batch["length"].to_numpy(), batch["number"].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=[*NAMES[:5], "sequence_id", "offset"])

    return (pieces.join(bases, ["length", "task"]).select(*NAMES[:5], (F.col("base") + F.col("nth")).alias("number"))
            .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
