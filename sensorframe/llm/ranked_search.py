"""The best documents for each of a set of short texts, ranked by the rare terms they share.

Documents are vectors of term weights, queries vectors of term rarities, and a score is their inner product. Each task
builds ball trees over blocks of its documents: a node keeps the mean of its vectors and the distance of the farthest one.
No document of a node can score more than the query's product with the mean plus the query's length times that distance, nor
more than with the node's largest weight of each term, so a search opens the most promising node first and ends once no other can reach the tenth best score found so far.
Bounds are rounded up; scores are whole numbers, added up exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.common import utf8

#: Terms are runs of ASCII letters and digits and of all other characters; A-Z are lower-cased, the rest separates.
TERMS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
QUERIES = 2_000  # queries searched for at a time; documents are read anew for each such block
BLOCK = 4_096  # documents in a tree
LEAF = 32
SAFE = 1e-9  # by how much bounds are rounded up; far more than doubles lose


def term_ids(text: bytes, ids: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """Ids of the text's known terms, repeats included, and the number of all its terms."""
    terms = text.translate(TERMS).split()
    return np.fromiter(filter(None, map(ids.get, terms)), np.int64), len(terms)


def count_terms(docs: DataFrame, ids: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and how many documents hold each known term (by id)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(ids) + 2, np.int64)
        for batch in batches:
            data, at = utf8(batch.column("text"))
            for a, b in zip(at[:-1], at[1:]):
                found, n = term_ids(data[a:b].tobytes(), ids)
                held[np.unique(found)] += 1
                held[0] += n > 0
                held[-1] += n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["term", "held"])

    counted = docs.select("text").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held")).collect()
    held = np.zeros(len(ids) + 2, np.int64)
    for term, n in counted:
        held[term] = n
    return int(held[0]), int(held[-1]), held[:-1]


class Rows:
    """Sparse vectors of whole numbers: places and values of all rows in a line, and where each row starts."""

    def __init__(self, places: np.ndarray, values: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> None:
        self.places, self.values, self.sizes, self.docs = places, values, sizes, docs
        self.starts = np.cumsum(sizes) - sizes

    def pick(self, chosen: np.ndarray) -> Rows:
        inner = np.repeat(chosen, self.sizes)
        return Rows(self.places[inner], self.values[inner], self.sizes[chosen], self.docs[chosen])

    def times(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.places], self.starts)


class BallTree:
    """Nodes with the mean and radius of their rows, measured with each term weighed by ``scale``; a leaf holds its rows.

    A node also keeps the largest value of each term: no row can score more than with all of these.
    """

    def __init__(self, rows: Rows, scale: np.ndarray) -> None:
        self.scale = scale
        self.means: list[np.ndarray] = []
        self.tops: list[np.ndarray] = []
        self.radii: list[float] = []
        self.below: list[tuple[int, int] | Rows] = []
        self.grow(rows)

    def mean(self, rows: Rows) -> np.ndarray:
        return np.bincount(rows.places, rows.values, len(self.scale)) * self.scale / len(rows.docs)

    def distances(self, rows: Rows, centre: np.ndarray) -> np.ndarray:
        """Squared distance of each row from a point, rounded up."""
        own, other = np.add.reduceat((rows.values * self.scale[rows.places]) ** 2, rows.starts), centre @ centre
        return np.maximum(own - 2 * rows.times(centre * self.scale) + other, 0) + SAFE * (own + other)

    def grow(self, rows: Rows) -> int:
        """Adds a node for these rows, split between two that lie far apart, and returns its number."""
        node, n = len(self.means), len(rows.docs)
        far = self.distances(rows, mean := self.mean(rows))
        self.tops.append(np.zeros(len(self.scale))), self.means.append(mean), self.radii.append(math.sqrt(far.max())), self.below.append(rows)
        if n > LEAF:
            one = self.distances(rows, self.mean(rows.pick(np.arange(n) == far.argmax())))
            two = self.distances(rows, self.mean(rows.pick(np.arange(n) == one.argmax())))
            size = min(max(np.count_nonzero(one < two), n // 8), n - n // 8)  # no side gets less than an eighth
            left = np.argsort(np.argsort(one - two, kind="stable")) < size
            self.below[node] = one, two = self.grow(rows.pick(left)), self.grow(rows.pick(~left))
            self.tops[node] = np.maximum(self.tops[one], self.tops[two])
        else:
            np.maximum.at(self.tops[node], rows.places, rows.values)
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that any row of each node (column) can score for each query (row), rounded up."""
        scaled = queries / self.scale
        ball = scaled @ np.array(self.means).T + np.sqrt((scaled**2).sum(1))[:, None] * np.array(self.radii)
        return np.minimum(ball, queries.astype(float) @ np.array(self.tops).T) * (1 + SAFE) + 1

    def search(self, bounds: list[float], weights: np.ndarray, best: list[tuple], k: int) -> None:
        """Adds the rows that belong to the k best to ``best``, a heap of (score, -doc_id)."""
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if len(best) == k and -bound < best[0][0]:
                return
            below = self.below[node]
            if isinstance(below, tuple):
                for child in below:
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            scores = below.times(weights)
            for i in np.flatnonzero(scores >= max(1, best[0][0] if len(best) == k else 1)).tolist():
                found = (int(scores[i]), -int(below.docs[i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)


def best_of_block(docs: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """item_id, doc_id and score of each task's k best documents for each item."""
    ids = {t: i for i, t in enumerate(sorted(set().union(*items.values())), 1)}
    n_docs, n_terms, held = count_terms(docs, ids)
    rarity = np.array([0, *[math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held[1:]]], np.int64)
    scale = np.sqrt(np.maximum(rarity, 1))  # rare terms decide scores, so they count for more in distances
    terms = {item: np.array(sorted(ids[t] for t in found), np.int64) for item, found in items.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = np.zeros((len(terms), len(rarity)), np.int64)
        for row, found in zip(queries, terms.values()):
            row[found] = rarity[found]
        best: list[list[tuple]] = [[] for _ in terms]

        def search_tree(vectors: list[tuple]) -> None:
            places, values, docs = zip(*vectors)
            tree = BallTree(Rows(np.concatenate(places), np.concatenate(values), np.array([len(p) for p in places]), np.array(docs)), scale)
            for i, row in enumerate(tree.bounds(queries)):
                tree.search(row.tolist(), queries[i], best[i], k)

        held: list[tuple] = []
        for batch in batches:
            data, at = utf8(batch.column("text"))
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), at[:-1], at[1:]):
                found, n = term_ids(data[a:b].tobytes(), ids)
                if len(found):
                    places, tf = np.unique(found, return_counts=True)
                    held.append((places, 1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms)), doc))
                if len(held) == BLOCK:
                    search_tree(held)
                    held = []
        if held:
            search_tree(held)
        found = [(item, -doc, score) for item, heap in zip(terms, best) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], ["item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k documents that score highest for each item (item_id, text).

    A term's rarity falls with the number of documents that hold it; its weight in a document grows with its
    occurrences, ever more slowly, and falls with the document's length. Equal scores rank by ascending doc_id. Documents
    without a term of the item are not returned; null and empty texts have no terms. Rows that repeat an item_id are one
    item with the terms of all; rows that repeat a doc_id rank each by itself. Rows without an id count towards rarities
    and lengths but are not returned.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
    blocks = max(1, -(-items.count() // QUERIES))
    found = None
    for block in range(blocks):
        terms: dict[int, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(item, set()).update((text or "").encode().translate(TERMS).split())
        part = best_of_block(docs, terms, k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
