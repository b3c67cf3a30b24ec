"""Documents whose sets of word shingles overlap almost whole, found by signatures of parts of the shingle domain.

Two sets with a Jaccard similarity of p % differ in few shingles for their size. Sets are filed by size bands; a band's
largest size bounds the differences k of any similar pair in it. The domain of shingle hashes is cut into more than k / 2
parts, so at least one part holds one difference at most, and each part into halves, one of which is then free of
differences. A signature stands for the content of a part without one of its halves; similar sets share one.

A few parts more than needed make several signatures agree, so each set may leave out as many as there are to spare: those
of the fewest shingles, empty ones first. A set with more empty ones than that is filed by a second division too.

Those who share a signature are not compared pair by pair. Each is compared with the smallest doc_id among them, which joins
nearly all that belong together. Those who then share a signature without being in one group are compared by how many
shingles lie in each of 256 cells of the domain, which rules most pairs out, and last shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorframe.llm.common import sized_broadcast, utf8
from sensorframe.llm.components import components
from sensorframe.llm.simhash import LOWER

CELLS = 256  # one for each value of a hash's top eight bits
SPARE = 0.35  # parts beyond those needed, as a share of the differences to allow for
MEMO = 1_000_000  # words whose hash a worker remembers; beyond that it starts afresh
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, keeping different ones different."""
    h = (h ^ (h >> np.uint64(32))) * ODD[3]
    return h ^ (h >> np.uint64(29))


class WordHashes(dict):
    """Hash of each word seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


HASHES = WordHashes()


def shingle_set(text: bytes, words: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; fewer words are one shingle, none give an empty set."""
    found = text.translate(LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, found), np.uint64, len(found))
    size = min(words, len(found))
    n = len(found) - size + 1
    joined = np.full(n, size, np.uint64)
    for i in range(size):  # the order of words counts
        joined = mix(joined + hashes[i : i + n]) * ODD[0]
    joined.sort()
    return joined[np.concatenate([[True], joined[1:] != joined[:-1]])]


def bands(percent: int, size: int) -> list[int]:
    """Largest sizes of the bands that hold sets of this size and larger ones similar to it."""
    top, found = 1, []
    while top < size * 100 // percent:
        if top >= size:
            found.append(top)
        top = max(top + 1, top * 100 // percent)
    return [*found, top]


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set, one of which at least it shares with any other set of that similarity."""
    found = []
    for top in bands(percent, len(shingles)):
        differences = 2 * top * (100 - percent) // (100 + percent)
        if not differences:  # only equal sets are that similar
            continue
        parts = differences // 2 + 1 + int(np.ceil(SPARE * (differences // 2)))
        spare = parts - differences // 2 - 1
        edges = (np.arange(1, 2 * parts, dtype=np.float64) * (2.0**64 / (2 * parts))).astype(np.uint64)
        for division in count():
            values = shingles if not division else np.sort(mix(shingles + np.uint64(division)))
            at = np.concatenate([[0], np.searchsorted(values, edges), [len(values)]])
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[at]
            held = np.diff(at)
            place = np.arange(2 * parts, dtype=np.uint64) + np.uint64(xxh64_intdigest(f"{top} {division}"))
            keys = mix(mix(total[1:] - total[:-1]) + place * ODD[1])
            empty = np.count_nonzero(held == 0)
            order = (np.minimum(held, 255).astype(np.uint64) << np.uint64(56)) | (keys >> np.uint64(8))
            kept = np.argpartition(order, spare)[spare:] if spare else slice(None)
            found.append(keys[kept][held[kept] > 0])
            if empty <= spare:
                break
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def profile_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, and the shingles in each cell of the domain (255 for more)."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column("text"))
            n, sums, cells = np.zeros(batch.num_rows, np.int64), np.zeros((2, batch.num_rows), np.uint64), []
            for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
                shingles = shingle_set(data[a:b].tobytes(), words)
                n[i] = len(shingles)
                sums[:, i] = shingles.sum(dtype=np.uint64), mix(shingles + ODD[2]).sum(dtype=np.uint64)
                held = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=CELLS)
                cells.append(np.minimum(held, 255).astype(np.uint8).tobytes())
            columns = [batch.column("doc_id"), pa.array(n), *map(pa.array, sums.view(np.int64)), pa.array(cells, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "one", "two", "cells"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(profile, "doc_id long, n_shingles long, one long, two long, cells binary"))


def texts_of(docs: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """doc_id and text of the documents whose id is in ``ids`` (node), which has that many rows."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(sized_broadcast(ids.select(F.col("node").alias("doc_id")), rows), "doc_id", "left_semi"))


def shared_signatures(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """signature, node and first for documents that share a signature: first is a smaller node that has it, or the node itself.

    What a task finds itself is joined before the shuffle, so even a signature that very many documents share reaches
    the task that looks after it once for each batch only.
    """

    columns = ["signature", "node", "first"]
    kind = "signature long, node long, first long"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column("text"))
            found = [signatures(shingle_set(data[a:b].tobytes(), words), percent) for a, b in zip(at[:-1], at[1:])]
            keys = np.concatenate(found) if found else np.zeros(0, np.uint64)
            nodes = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(f) for f in found])
            order = np.lexsort((nodes, keys))
            keys, nodes = keys[order], nodes[order]
            new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
            first = nodes[np.flatnonzero(new)][np.cumsum(new) - 1]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(nodes), pa.array(first, mask=new)], columns)

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (None, 0)  # the signature that the next batch may go on with, and its first node
        for batch in batches:
            known = batch.filter(batch.column("first").is_valid())
            batch = batch.filter(batch.column("first").is_null())
            yield known
            if not batch.num_rows:
                continue
            keys, nodes = batch.column("signature").to_numpy(), batch.column("node").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            first = nodes[starts]
            if keys[0] == last[0]:
                first[0] = last[1]
            last = (keys[-1], first[-1])
            first = np.repeat(first, np.diff(np.append(starts, len(keys))))
            follows = first != nodes
            yield pa.RecordBatch.from_arrays([pa.array(x[follows]) for x in (keys, nodes, first)], columns)

    return (texts.mapInArrow(sign, kind).repartition("signature", "first").sortWithinPartitions("signature", "node")
            .mapInArrow(share, kind).where("node != first"))


def verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are that similar. Cell counts rule out most others before any shingle is compared."""

    @F.arrow_udf("long")
    def apart(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (utf8(x)[0][utf8(x)[1][0] :][: len(x) * CELLS].reshape(-1, CELLS).astype(np.int16) for x in (left, right))
        return pa.array(np.abs(a - b).sum(1, dtype=np.int64))

    a, b = (sets.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("cells").alias(f"cells_{x}")) for x in "ab")
    near = (pairs.join(a, "a").join(b, "b")
            .where((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
                   & (apart("cells_a", "cells_b") * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))
            .select("a", "b").distinct().checkpoint())
    wanted = near.select(F.col("a").alias("node")).union(near.select("b")).distinct().checkpoint()

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column("text"))
            for i, (start, end) in enumerate(zip(at[:-1], at[1:])):
                shingles = shingle_set(data[start:end].tobytes(), words).view(np.int64)
                row = [batch.column("doc_id")[i : i + 1], pa.array([shingles], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(row, ["node", "shingles"])

    spelled = texts_of(docs, wanted, wanted.count()).mapInArrow(spell, "node long, shingles array<long>")
    both = F.size(F.array_intersect("left", "right"))
    return (near.join(spelled.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(spelled.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .where(both * 100 >= (F.size("left") + F.size("right") - both) * percent).select("a", "b").distinct())


def split_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that share a signature and that sizes and cell counts do not rule out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the signature that may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            keys = table["signature"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held = table.slice(last)
            yield from compared(table.slice(0, last))
        if held is not None:
            yield from compared(held)

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, nodes, roots, sizes = (table[c].to_numpy() for c in ("signature", "node", "root", "n_shingles"))
        cells = np.frombuffer(b"".join(table["cells"].to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16)
        at = np.arange(len(keys))
        for back in count(1):  # rows of a signature come by size: once a row before is too small, so are those before it
            at = at[at >= back]
            at = at[(keys[at - back] == keys[at]) & (sizes[at - back] * 100 >= sizes[at] * percent)]
            if not len(at):
                break
            near = at[roots[at - back] != roots[at]]
            gap = np.abs(cells[near - back] - cells[near]).sum(1, dtype=np.int64)
            near = near[gap * (100 + percent) <= (sizes[near - back] + sizes[near]) * (100 - percent)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[near - back]), pa.array(nodes[near])], ["a", "b"])

    return (members.repartition("signature").sortWithinPartitions("signature", "n_shingles")
            .mapInArrow(compare, "a long, b long").distinct())


def still_split(members: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``members`` (signature, node) whose signature is shared by several groups, with the root of each group.

    Of signatures that the same documents share, one is kept: near copies have many in common.
    """
    rooted = members.select("signature", "node").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    held = [F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"held_{i}") for i in range(2)]]
    split = rooted.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"), *held).where("low < high")
    kept = split.groupBy("n", "held_0", "held_1").agg(F.min("signature").alias("signature"))
    return rooted.join(kept.select("signature"), "signature").checkpoint()


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles (distinct word shingles) and component_id for every row of ``docs``.

    Two documents are linked if the shingles they share are at least ``percent`` % (80 to 100) of all shingles of both; component_id
    is the smallest doc_id that links lead to, the document's own included. A text with fewer words than a shingle is one
    shingle; a null text or one without words has none and is linked with nothing. Rows that repeat a doc_id are one
    document with the links of all their texts. Rows with a null doc_id stay and have no component.
    """
    if not 80 <= percent <= 100:  # sets of less similar sizes would leave too many parts empty
        raise ValueError("percent must lie between 80 and 100")
    found = profile_sets(docs, words).checkpoint()
    whole = ["n_shingles", "one", "two"]
    owners = (found.where("doc_id is not null and n_shingles > 0").groupBy(whole)
              .agg(F.min("doc_id").alias("node"), F.first("cells").alias("cells")).checkpoint())
    equal = found.drop("cells").join(owners, whole).where("doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))

    shared = shared_signatures(texts_of(docs, owners.select("node").distinct(), owners.count()), words, percent).checkpoint()
    links = verified(docs, owners, shared.select(F.col("node").alias("a"), F.col("first").alias("b")).distinct(), words, percent).checkpoint()
    members = still_split(shared.select("signature", "node").union(shared.select("signature", "first")).distinct(), links)
    rest = split_pairs(members.join(owners.select("node", "n_shingles", "cells"), "node"), percent)
    links = links.union(verified(docs, owners, rest, words, percent)).union(equal)
    return (found.select("doc_id", "n_shingles").join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))
