"""Subword ids of a corpus in packs, and how often each of their pairs and triples occurs in all training texts.

A pack holds the ids of neighbouring documents. It asks for each of its distinct pairs and triples once, and says how often
its own training texts hold them. Requests are dealt to shards by hash; a shard adds up the counts of all packs and answers
each with the sums, in the order asked. So no task ever needs the whole table, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.hashes import MIX
from sensorframe.llm.tokens import encoder

PACK = 1 << 20  # ids
SHARD = 1 << 21  # ids of the corpus for each shard of its counts
PAIR = 1 << 62  # tells pairs from triples
COLUMNS = "pack long, doc_id array<long>, mark array<long>, held array<boolean>, length array<long>, ids binary"


def squeeze(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(numbers.tobytes())


def restore(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


@dataclass
class Pack:
    """Ids of several texts, each between two ends."""

    number: int
    ids: np.ndarray
    held: np.ndarray  # for each text
    length: np.ndarray  # for each text, with its ends

    @classmethod
    def read(cls, row: dict) -> Pack:
        return cls(row["pack"], restore(row["ids"], "<u4").astype(np.int64), np.array(row["held"], bool), np.array(row["length"], np.int64))

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.length) - self.length

    def follows(self) -> np.ndarray:
        """False for the end before each text, which nothing predicts."""
        out = np.ones(len(self.ids), bool)
        out[self.starts] = False
        return out

    def trains(self) -> np.ndarray:
        return np.repeat(~self.held, self.length)

    def training(self) -> Pack:
        """The training texts alone."""
        return Pack(self.number, self.ids[self.trains()], self.held[~self.held], self.length[~self.held])

    def runs(self) -> np.ndarray:
        """The pair of each id that follows another, then the triple of each."""
        x, end = self.ids, self.ids[:1]
        one, two = np.concatenate([end, x[:-1]]), np.concatenate([end, end, x])[: len(x)]  # a text begins as if after two ends
        follows = self.follows()
        return np.concatenate([(PAIR | one << 20 | x)[follows], (two << 40 | one << 20 | x)[follows]])

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs and triples, ascending, and how often the pack's training texts hold each."""
        held = np.tile(np.repeat(self.held, self.length - 1), 2)
        runs = np.sort(self.runs().astype(np.uint64) << np.uint64(1) | held)
        keys = (runs >> np.uint64(1)).astype(np.int64)
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[first], np.add.reduceat(1 - (runs & np.uint64(1)).astype(np.int64), first)


def packs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Pack]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield Pack.read(batch.slice(i, 1).to_pylist()[0])


def encode_packs(docs: DataFrame, vocabulary: str, end: int, size: int = PACK) -> DataFrame:
    """Packs of the rows (doc_id, mark, held, text)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, edge = encoder(vocabulary).encode, np.array([end], "<u4")
        number, rows, parts, total = TaskContext.get().partitionId() << 32, [], [], 0

        def pack() -> pa.RecordBatch:
            columns = [[number], *([list(c)] for c in zip(*rows)), [squeeze(np.concatenate(parts))]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["pack", "doc_id", "mark", "held", "length", "ids"])

        for batch in batches:
            for doc, mark, held, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "mark", "held", "text"))):
                own = np.frombuffer(ids_of(text), "<u4")
                rows.append((doc, mark, held, len(own) + 2))
                parts += [edge, own, edge]
                total += len(own) + 2
                if total >= size:
                    yield pack()
                    number, rows, parts, total = number + 1, [], [], 0
        if rows:
            yield pack()

    return docs.select("doc_id", "mark", "held", "text").mapInArrow(encode, COLUMNS)


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by shard, ascending in each, and where each shard begins."""
    shard = ((keys.astype(np.uint64) * MIX) >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))


def count_runs(packs: DataFrame, shards: int) -> DataFrame:
    """pack, shard and totals: how often all training texts hold the pack's runs that fall into the shard."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in packs_of(batches):
            keys, count = p.counted()
            order, cut = by_shard(keys, shards)
            spans = [(s, order[cut[s] : cut[s + 1]]) for s in range(shards) if cut[s + 1] > cut[s]]
            yield pa.RecordBatch.from_pydict({"shard": pa.array([s for s, _ in spans], pa.int32()), "pack": pa.array([p.number] * len(spans), pa.int64()),
                                              "runs": pa.array([squeeze(np.diff(keys[o], prepend=0)) for _, o in spans], pa.binary()), "counts": pa.array([squeeze(count[o].astype("<u4")) for _, o in spans], pa.binary())})

    def add(own: pa.Table) -> pa.Table:
        keys = [np.cumsum(restore(k, "<i8")) for k in own["runs"].to_pylist()]
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, np.concatenate([restore(c, "<u4") for c in own["counts"].to_pylist()]), len(every)).astype("<i8")[at]
        answers = np.split(total, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"pack": own["pack"], "shard": own["shard"], "totals": pa.array([squeeze(a) for a in answers], pa.binary())})

    asked = packs.mapInArrow(ask, "shard int, pack long, runs binary, counts binary")
    return asked.groupBy("shard").applyInArrow(add, "pack long, shard int, totals binary")


def totals_of(pack: Pack, answers: pa.Table, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each id that follows another: how often its pair and its triple occur in all training texts.

    Last come numbers that tell the pack's runs apart, for all pairs and then all triples.
    """
    keys, at = np.unique(pack.runs(), return_inverse=True)
    total = np.empty(len(keys), np.int64)
    total[by_shard(keys, shards)[0]] = np.concatenate([restore(t, "<i8") for t in answers.sort_by("shard")["totals"].to_pylist()])
    return *np.split(total[at], 2), at


def tally(packs: DataFrame, kinds: int, pick) -> np.ndarray:
    """How often each of ``kinds`` numbers occurs in what ``pick`` gives for the packs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(kinds, np.int64)
        for p in packs_of(batches):
            found += np.bincount(pick(p), minlength=kinds)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["kind", "n"])

    rows = packs.mapInArrow(count, "kind long, n long").groupBy("kind").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(kinds, np.int64)
    out[rows["kind"].to_numpy()] = rows["n"].to_numpy()
    return out
