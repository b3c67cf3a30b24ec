"""Compressed files of token ids, coded in checksummed blocks by mixed predictions of three orders.

Order 0 gives each id its share of the file. Order 1 and order 2 give shares by what followed the last id, or the last two,
so far: each context keeps ``ROW`` ids, drawn evenly from all its sorted followers. The shares are mixed with weights that
depend on how often both contexts were seen, and a range coder of the asymmetric kind (rANS) writes the id by the mixed share.
Both sides learn again whenever a block has become eight times as long. A block's ids are dealt to lanes that are coded side
by side, one numpy step for an id of each. Every block begins with empty contexts, so it can be read alone.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.files import create, read
from sensorframe.llm.tokens import encoder

MAGIC = b"IDS2"
LANES, STEPS = 1 << 12, 1 << 10
BLOCK = LANES * STEPS  # ids of a block
FILE_IDS = 2 * BLOCK  # a file ends with the document that reaches this
LEARN = (16, 128)  # steps after which the contexts are learned again
KINDS = 1 << 16  # ids that are told apart; the last stands for all rarer ones, which are kept beside the blocks
ROW = 8
BITS, ROW_BITS, UNITS = 18, 3, 64  # order 0 divides 2 ** BITS slots; the mixture has UNITS times as many
TOTAL_BITS = 24
SLOT_BITS = np.array([ROW_BITS, ROW_BITS, BITS])
SURE = 8  # levels of how often a context was seen


class Contexts:
    """What followed each context, a number below 2 ** 16."""

    def __init__(self, size: int, context: np.ndarray, after: np.ndarray) -> None:
        runs = np.sort(context.astype(np.uint32) << np.uint32(16) | after)
        seen = np.bincount(runs >> np.uint32(16), minlength=size)
        at = (np.cumsum(seen) - seen)[:, None] + (seen[:, None] * np.arange(1, 2 * ROW, 2) >> (ROW_BITS + 1))
        self.rows = runs.astype(np.uint16)[np.minimum(at, len(runs) - 1)]
        self.packed = self.rows.view(np.complex128).ravel()  # a row is read at once
        self.sure = np.minimum(np.frexp(seen)[1], SURE - 1).astype(np.uint8)


def pair_of(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return (one * 40503 + two * 30011 ^ one >> 3) & 0xFFFF


def how_many(found: np.ndarray) -> np.ndarray:
    """Of the ROW truth values of each lane."""
    return np.bitwise_count(found.view(np.uint64)).ravel().astype(np.int64)


class Mixture:
    """Shares of ids after what the lanes of a block hold so far, as slots: first those of order 2, then of 1, then of 0."""

    def __init__(self, share: np.ndarray, x: np.ndarray, steps: int) -> None:
        lanes = x.shape[1]
        known = x[2 : steps + 2].astype(np.uint16) if steps else np.zeros((1, lanes), np.uint16)
        context = np.concatenate([np.zeros((2, lanes), np.uint16), known]).astype(np.int64)
        one, two = context[1:-1].ravel(), context[:-2].ravel()
        self.orders = [Contexts(1 << 16, pair_of(one, two), known.ravel()), Contexts(len(share), one, known.ravel())]
        self.ids = np.concatenate([*(o.rows.ravel() for o in self.orders), np.repeat(np.arange(len(share), dtype=np.uint16), share)])
        self.share, self.start, self.lane = share, np.cumsum(share) - share, np.arange(lanes)
        self.weigh(np.zeros((SURE * SURE, 3), np.int64))
        # For each order and lane: where its slots begin, how many of its entries are the id, the first of these, and the id's slots before them.
        self.begin, self.count, self.first, self.before = (np.zeros((3, lanes), np.int64) for _ in range(4))

    def weigh(self, weights: np.ndarray) -> None:
        """Sets where the slots of order 2 and of order 1 end in each state."""
        self.edges = weights[:, 0] << BITS, weights[:, 0] + weights[:, 1] << BITS

    def look(self, one: np.ndarray, two: np.ndarray) -> None:
        """Turns to the ids that come after ``two`` and ``one``."""
        self.at = pair_of(one, two), one
        self.rows = [o.packed.take(a).view(np.uint16).reshape(-1, ROW) for o, a in zip(self.orders, self.at)]
        self.state = self.orders[0].sure.take(self.at[0]) * SURE + self.orders[1].sure.take(one)
        self.begin[1], self.begin[2] = self.edges[0].take(self.state), self.edges[1].take(self.state)

    def find(self, x: np.ndarray) -> np.ndarray:
        """How many slots each lane's id has; sets where they are."""
        wide = np.repeat(x.astype(np.uint16), ROW).reshape(-1, ROW)
        for i, row in enumerate(self.rows):
            self.count[i], self.first[i] = how_many(row == wide), how_many(row < wide)
        self.count[2], self.first[2] = self.share.take(x), self.start.take(x)
        self.before[1] = self.count[0] * (self.begin[1] >> ROW_BITS)
        self.before[2] = self.before[1] + self.count[1] * (self.begin[2] - self.begin[1] >> ROW_BITS)
        return self.before[2] + self.count[2] * (UNITS - (self.begin[2] >> BITS))

    def slot_of(self, place: np.ndarray) -> np.ndarray:
        """The slot at a place among those of the ids last found."""
        order = (place >= self.before[1]).astype(np.int64) + (place >= self.before[2])
        at, bits = order * len(place) + self.lane, SLOT_BITS.take(order)
        place = place - self.before.take(at)
        count = self.count.take(at)
        turn = divide(place, count)
        return self.begin.take(at) + (turn << bits) + self.first.take(at) + place - turn * count

    def id_at(self, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The id that a slot belongs to, how many it has, and the slot's place among them."""
        order = (slot >= self.begin[1]).astype(np.int64) + (slot >= self.begin[2])
        at, bits = order * len(slot) + self.lane, SLOT_BITS.take(order)
        slot = slot - self.begin.take(at)
        entry = slot & (1 << bits) - 1
        tables = np.concatenate([self.at[0] * ROW, self.at[1] * ROW + (ROW << 16), np.full(len(slot), len(self.ids) - (1 << BITS))])
        x = self.ids.take(tables.take(at) + entry).astype(np.int64)
        size = self.find(x)
        return x, size, self.before.take(at) + (slot >> bits) * self.count.take(at) + entry - self.first.take(at)


def divide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.view(np.uint64) // b.view(np.uint64)).view(np.int64)


def stages(steps: int) -> list[tuple[int, int]]:
    edges = [0, *(n for n in LEARN if n < steps), steps]
    return list(zip(edges, edges[1:]))


def fit_weights(model: Mixture, x: np.ndarray, begin: int) -> np.ndarray:
    """Weights of orders 2, 1 and 0 for each state, by expectation maximisation over some steps from ``begin`` on.

    Any weights give the ids back; these only make files small.
    """
    weights, state, chance = np.zeros((SURE * SURE, 3), np.int64), [], []
    for step in range(begin, len(x) - 2, 61):
        model.look(x[step + 1], x[step])
        model.find(x[step + 2])
        state.append(model.state), chance.append(model.count / np.array([[ROW], [ROW], [1 << BITS]]))
    state, chance, mix = np.concatenate(state), np.concatenate(chance, axis=1), np.full((3, SURE * SURE), 1 / 3)
    for _ in range(8):
        part = mix[:, state] * chance
        part /= part.sum(axis=0)
        mix = np.stack([np.bincount(state, p, SURE * SURE) for p in part]) + np.array([[0], [0], [0.1]])
        mix /= mix.sum(axis=0)
    weights[:, :2] = (mix[:2] * (UNITS - 1)).T
    weights[:, 2] = UNITS - weights[:, 0] - weights[:, 1]
    return weights


def encode_block(ids: np.ndarray, share: np.ndarray) -> bytes:
    """Weights, the lanes' last states and 32-bit words of up to BLOCK ids, each below ``len(share)``."""
    lanes = -(-len(ids) // STEPS)
    steps = -(-len(ids) // lanes)
    x = np.zeros((steps + 2, lanes), np.int64)  # two steps of id 0 come first
    x[2:] = np.resize(np.append(ids, np.zeros(lanes * steps - len(ids), ids.dtype)), (lanes, steps)).T
    coder, words, weights = np.full(lanes, 1 << 31), [], None
    for begin, end in reversed(stages(steps)):  # such a coder writes from the end
        model = Mixture(share, x, begin)
        if weights is None:
            weights = fit_weights(model, x, begin)
        model.weigh(weights)
        for step in range(end - 1, begin - 1, -1):
            model.look(x[step + 1], x[step])
            size = model.find(x[step + 2])
            full = np.flatnonzero(coder >> 63 - TOTAL_BITS >= size)
            words.append(coder[full].astype("<u4"))
            coder[full] >>= 32
            turn = divide(coder, size)
            coder = (turn << TOTAL_BITS) + model.slot_of(coder - turn * size)
    return weights.astype(np.uint8).tobytes() + coder.astype("<i8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, n: int, share: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block."""
    lanes = -(-n // STEPS)
    steps, edge = -(-n // lanes), 3 * SURE * SURE
    weights = np.frombuffer(data, np.uint8, edge).reshape(-1, 3).astype(np.int64)
    coder, words, done = np.frombuffer(data, "<i8", lanes, edge).astype(np.int64), np.frombuffer(data, "<u4", offset=edge + 8 * lanes), 0
    x = np.zeros((steps + 2, lanes), np.int64)
    for begin, end in stages(steps):
        model = Mixture(share, x, begin)
        model.weigh(weights)
        for step in range(begin, end):
            model.look(x[step + 1], x[step])
            x[step + 2], size, place = model.id_at(coder & (1 << TOTAL_BITS) - 1)
            coder = (coder >> TOTAL_BITS) * size + place
            low = np.flatnonzero(coder < 1 << 31)
            if done + len(low) > len(words):
                raise ValueError("a block is cut short")
            coder[low] = coder[low] << 32 | words[done : done + len(low)]
            done += len(low)
    return x[2:].T.ravel()[:n]


def shares_of(counts: np.ndarray) -> np.ndarray:
    """2 ** BITS slots dealt to ids by their counts, at least one to each."""
    share = 1 + counts * ((1 << BITS) - len(counts)) // counts.sum()
    share[0] += (1 << BITS) - share.sum()
    return share


def pack_file(docs: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A file: sizes; the documents' ids and lengths; distinct ids, common ones first, and their slots; rare ids; each block's
    ids, bytes and checksum; then the blocks."""
    counts = np.bincount(ids)
    kinds = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    number = np.zeros(len(counts), np.int64)
    number[kinds] = np.minimum(np.arange(len(kinds)), KINDS - 1)
    counts = np.bincount(number[kinds], counts[kinds]).astype(np.int64)
    share, rare = shares_of(counts), ids[number[ids] == KINDS - 1] if len(kinds) >= KINDS else ids[:0]
    blocks = [ids[i : i + BLOCK] for i in range(0, len(ids), BLOCK)]
    coded = [encode_block(number[b], share) for b in blocks]
    table = np.array([(len(b), len(c), crc32(b.astype("<u4").tobytes())) for b, c in zip(blocks, coded)], "<u4")
    parts = [docs.astype("<i8"), lengths.astype("<i8"), kinds[:KINDS].astype("<u4"), share.astype("<u4"), rare.astype("<u4"), table]
    return MAGIC + struct.pack("<4Q", len(docs), len(share), len(rare), len(blocks)) + b"".join([*(p.tobytes() for p in parts), *coded])


def unpack_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, lengths and all token ids (unsigned 32-bit) of a file; a damaged block is an error."""
    if data[:4] != MAGIC:
        raise ValueError("not a token file")
    n, kinds, rare, blocks = struct.unpack_from("<4Q", data, 4)
    at, parts = 36, []
    for kind, size in (("<i8", n), ("<i8", n), ("<u4", kinds), ("<u4", kinds), ("<u4", rare), ("<u4", 3 * blocks)):
        parts.append(np.frombuffer(data, kind, size, at))
        at += parts[-1].nbytes
    docs, lengths, ids, share, rest, table = parts
    share, found, used = share.astype(np.int64), [], 0
    for i, (size, length, check) in enumerate(table.reshape(-1, 3).tolist()):
        number = decode_block(data[at : at + length], size, share)
        own = ids[number]
        if rare:
            other = np.flatnonzero(number == KINDS - 1)
            own[other] = rest[used : used + len(other)]
            used += len(other)
        if crc32(own.tobytes()) != check:
            raise ValueError(f"block {i} is damaged")
        found.append(own)
        at += length
    return docs, lengths, np.concatenate(found)


def write_tokens(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0) -> DataFrame:
    """Writes the ids of every document with the end id, in ascending doc_id order, and returns the manifest of files.

    Null texts count as empty. Rows with a null doc_id are left out; repeated rows are written once each.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], "<u4").tobytes()
        part, number, names, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/tokens-{part:06d}-{number:04d}-{uuid.uuid4().hex}.ids"
            with create(path) as out:
                out.write(pack_file(np.array(names), np.array([len(p) // 4 for p in parts]), np.frombuffer(b"".join(parts), "<u4")))
            return pa.RecordBatch.from_pydict({"file": [path], "part": [part], "number": [number], "documents": [len(names)], "ids": [size]}, schema=WRITTEN)

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                names.append(doc), parts.append(encode(text.as_py() or "") + end)
                size += len(parts[-1]) // 4
                if size >= FILE_IDS:
                    yield close()
                    number, names, parts, size = number + 1, [], [], 0
        if names:
            yield close()

    (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "file string, part int, number int, documents long, ids long").write.parquet(f"{folder}/_manifest"))
    return docs.sparkSession.read.parquet(f"{folder}/_manifest")


WRITTEN = pa.schema([("file", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("documents", pa.int64()), ("ids", pa.int64())])


def read_tokens(manifest: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every document in the manifest's files."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = manifest.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, base in zip(batch["file"].to_pylist(), batch["base"].to_pylist()):
                with read(file) as stream:
                    docs, lengths, ids = unpack_file(stream.read())
                ends = np.cumsum(lengths)
                sums = [crc32(ids[b - n : b].tobytes()) for b, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(base + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(1, manifest.count())).mapInArrow(scan, "doc_id long, start long, n_tokens long, ids_crc32 long")
