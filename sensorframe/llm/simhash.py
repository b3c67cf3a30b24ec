"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

The 64 bits are cut into six blocks. Two fingerprints that differ in at most two bits agree on at least four whole
blocks, so each fingerprint is filed under all fifteen choices of four, and close ones meet under one of them. A choice
leaves at most 22 bits free: whatever the corpus, no more than 4 million fingerprints (32 MB) can meet under one key.
Those who meet are not compared pair by pair. For each pair of free bits the fingerprints are sorted with these two
bits cleared: neighbours that are then equal differ in at most two bits, and each points to the smallest of its run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorframe.llm.common import unique_name, utf8
from sensorframe.llm.components import components

BLOCKS = ((0, 11), (11, 22), (22, 33), (33, 44), (44, 54), (54, 64))
FREE = list(combinations(range(len(BLOCKS)), 2))  # the two blocks that a key leaves out
MOST_BITS = 2
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42


def fingerprint(text: bytes, words: int = 3) -> int:
    """64 bits, each set if more than half the hashes of the text's word shingles have it; 0 for a text without words."""
    found = text.translate(LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        hashes = [xxh64_intdigest(joined, SEED)]
    else:
        ends = list(accumulate(len(w) + 1 for w in found))
        starts = [0, *ends]
        hashes = [xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[words - 1 :])]
    every, ones = np.array(hashes, "<u8"), np.zeros(64, np.int64)
    for a in range(0, len(every), 1 << 14):
        ones += np.unpackbits(every[a : a + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(every), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, words: int = 3) -> Column:
    """A column with the fingerprint of each text, as a signed long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        data, at = utf8(texts)
        return pa.array(np.array([fingerprint(data[a:b].tobytes(), words) for a, b in zip(at[:-1], at[1:])], np.uint64).view(np.int64))

    return simhash.asNondeterministic()(text)


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def mask(bits: range | tuple[int, ...]) -> int:
    return sum(1 << b for b in bits)


def bit_pairs(choice: int) -> list[int]:
    """Masks of the pairs of free bits that this choice of blocks looks after, so that all choices cover each pair once."""
    a, b = FREE[choice]
    left, right = range(*BLOCKS[a]), range(*BLOCKS[b])
    pairs = [(i, j) for i in left for j in right]
    if b == a + 1:  # pairs within one block go with its neighbour
        pairs += combinations(left, 2)
        pairs += combinations(right, 2) if b == len(BLOCKS) - 1 else ()
    return [mask(p) for p in pairs]


def link_run(choice: int, prints: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smaller node) that join all of these fingerprints that lie within two of the choice's free bits."""
    varies = np.bitwise_or.reduce(prints ^ prints[0])
    low = nodes.copy()  # the smallest node each one is known to be joined with
    left, right = [], []
    seen = set()
    for m in bit_pairs(choice):
        m = np.uint64(m) & varies
        if not m or int(m) in seen:
            continue
        seen.add(int(m))
        rest = prints & ~m
        order = np.argsort(rest, kind="stable")
        rest = rest[order]
        first = np.concatenate([[True], rest[1:] != rest[:-1]])
        if first.all():
            continue
        heads = np.minimum.reduceat(low[order], np.flatnonzero(first))[np.cumsum(first) - 1]
        moved = heads < low[order]
        left.append(low[order][moved]), right.append(heads[moved])
        low[order] = heads
    own = low < nodes
    left.append(nodes[own]), right.append(low[own])
    return np.concatenate(left), np.concatenate(right)


def close_links(prints: DataFrame) -> DataFrame:
    """Links between the nodes of distinct fingerprints (fingerprint, node) such that close ones are connected."""
    every = (1 << 64) - 1
    signed = [v - (1 << 64) if v >> 63 else v for v in (every ^ mask(range(*BLOCKS[a])) ^ mask(range(*BLOCKS[b])) for a, b in FREE)]
    keys = F.array(*[F.struct(F.lit(i).cast("short").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(v)).alias("block")) for i, v in enumerate(signed)])
    filed = (prints.select("node", "fingerprint", F.explode(keys).alias("key")).select("key.choice", "key.block", "node", "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # rows of the key that may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            choice, block = table["choice"].to_numpy(), table["block"].to_numpy()
            change = np.flatnonzero((choice[1:] != choice[:-1]) | (block[1:] != block[:-1])) + 1
            if not len(change):
                held = table
                continue
            held = table.slice(int(change[-1]))
            yield from linked(table.slice(0, int(change[-1])), change[:-1])
        if held is not None:
            yield from linked(held, np.zeros(0, np.int64))

    def linked(table: pa.Table, change: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.concatenate([[0], change, [table.num_rows]]).astype(np.int64)
        choice, nodes = table["choice"].to_numpy(), table["node"].to_numpy()
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        found = [link_run(int(choice[a]), prints[a:b], nodes[a:b]) for a, b in zip(starts[:-1], starts[1:]) if b > a + 1]
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (filed.repartition("choice", "block").sortWithinPartitions("choice", "block")
            .mapInArrow(link, "a long, b long").where("a != b").distinct())


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    Documents belong together if a chain of fingerprints leads from one to the other in steps of at most two bits;
    component_id is the smallest doc_id among them. Texts without words, null ones included, have fingerprint 0 and are
    linked like any other. Repeated rows stay; rows with a null doc_id take part with an id of their own: null.
    """
    prints = docs.select("doc_id", fingerprints(F.col("text"), words).alias("fingerprint")).checkpoint()
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    roots = components(close_links(distinct))
    owner = (distinct.join(roots, "node", "left")
             .select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return (prints.join(owner, "fingerprint", "left")
            .select("doc_id", as_hex(F.col("fingerprint")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_one_each(docs: DataFrame, words: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: one with its smallest doc_id.

    Of repeated rows one stays. Where rows with one doc_id hold different texts, each counts with the group of its own
    text. Rows with a null doc_id can't be told apart and all stay.
    """
    name, mark, own = unique_name("doc"), unique_name("fingerprint"), unique_name("own")
    found = near_duplicates(docs, words).where("doc_id is not null").checkpoint()
    first = F.col("doc_id") == F.col("component_id")
    ids = found.groupBy(F.col("doc_id").alias(name)).agg(F.count("*").alias("rows"), F.bool_or(first).alias("first")).where("first")
    of = lambda chosen: docs.join(chosen.select(name), F.col("doc_id") == F.col(name), "left_semi")
    kept = of(ids.where("rows = 1")).unionByName(docs.where("doc_id is null"))
    repeated = ids.where("rows > 1")
    if repeated.isEmpty():
        return kept
    firsts = found.where(first).select(F.col("doc_id").alias(name), F.col("fingerprint").alias(own)).distinct()
    rows = of(repeated).withColumn(mark, as_hex(fingerprints(F.col("text"), words)))
    rows = rows.join(firsts, (F.col("doc_id") == F.col(name)) & (F.col(mark) == F.col(own)), "left_semi")
    return kept.unionByName(rows.drop(mark).dropDuplicates(["doc_id"]))
