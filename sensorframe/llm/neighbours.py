"""Approximate nearest neighbours from a navigable small-world graph for each shard of the vectors.

Equal vectors are one node with the smallest ids of its rows. Nodes are dealt to shards by hash. In a shard each vector draws a top level; every level links its members to near ones
in a flat array with a fixed number of places. Vectors enter in batches that search the graph built so far, side by side:
from the top level down, each search keeps its best finds and follows the links of the nearest one not yet followed.
Queries search every shard in blocks, and the shards' nearest are merged by exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINKS = 16  # places for links on the upper levels; the lowest has twice as many
BUILD = 64  # finds kept while building
SEARCH = 96  # finds kept while searching
BATCH = 512


@dataclass
class Level:
    members: np.ndarray  # places in the shard, ascending
    links: np.ndarray  # (vectors of the shard, places); -1 is free


def gaps(x: np.ndarray, at: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own row of places; free places are infinitely far."""
    d = x[at] - queries[:, None]
    return np.where(at < 0, np.inf, np.einsum("qkd,qkd->qk", d, d))


def search(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` nearest places found from ``entry`` (a row of places for each query), nearest first, with distances."""
    n = len(queries)
    at = np.full((n, keep), -1)
    at[:, : entry.shape[1]] = entry[:, :keep]
    far = gaps(x, at, queries)
    followed = at < 0
    met = np.zeros((n, len(x) + 1), bool)  # the last column stands for free places
    met[np.arange(n)[:, None], at] = True
    live = np.arange(n)
    while len(live):
        open_far = np.where(followed[live], np.inf, far[live])
        pick = open_far.argmin(axis=1)
        going = np.isfinite(open_far[np.arange(len(live)), pick])
        live, pick = live[going], pick[going]
        if not len(live):
            break
        followed[live, pick] = True
        near = links[at[live, pick]]
        near = np.where(met[live[:, None], near], -1, near)
        met[live[:, None], near] = True
        every = np.concatenate([at[live], near], axis=1)
        distance = np.concatenate([far[live], gaps(x, near, queries[live])], axis=1)
        order = np.argsort(distance, axis=1, kind="stable")[:, :keep]
        at[live] = np.take_along_axis(every, order, 1)
        far[live] = np.take_along_axis(distance, order, 1)
        followed[live] = np.take_along_axis(np.concatenate([followed[live], near < 0], axis=1), order, 1)
    return at, far


def choose(x: np.ndarray, own: np.ndarray, at: np.ndarray, far: np.ndarray, places: int) -> np.ndarray:
    """Up to ``places`` links for each vector: near ones that aren't nearer to a link already chosen, then the nearest left."""
    at = np.where(at == own[:, None], -1, at)
    far = np.where(at < 0, np.inf, far)
    order = np.argsort(far, axis=1, kind="stable")
    at, far = np.take_along_axis(at, order, 1), np.take_along_axis(far, order, 1)
    between = x[at]
    square = np.einsum("qkd,qkd->qk", between, between)
    mutual = square[:, :, None] + square[:, None] - 2 * between @ between.transpose(0, 2, 1)
    taken = np.zeros(at.shape, bool)
    for k in range(at.shape[1]):
        hidden = (taken & (mutual[:, k] < far[:, k, None])).any(axis=1)
        taken[:, k] = (at[:, k] >= 0) & ~hidden & (taken.sum(axis=1) < places)
    rank = np.argsort(~taken, axis=1, kind="stable")[:, :places]
    out = np.take_along_axis(at, rank, 1)
    return np.pad(out, ((0, 0), (0, places - out.shape[1])), constant_values=-1)


def add_links(x: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Enters the links of new vectors and links back to them; a full vector keeps the best of old and new."""
    places = links.shape[1]
    links[new] = chosen
    to, back = chosen.ravel(), np.repeat(new, places)
    to, back = to[to >= 0], back[to >= 0]
    order = np.argsort(to, kind="stable")
    to, back = to[order], back[order]
    owners, first, count = np.unique(to, return_index=True, return_counts=True)
    for a in range(0, len(owners), BATCH):
        own, begin, many = owners[a : a + BATCH], first[a : a + BATCH], count[a : a + BATCH]
        extra = np.full((len(own), many.max()), -1)
        inside = np.arange(many.max()) < many[:, None]
        extra[inside] = back[(begin[:, None] + np.arange(many.max()))[inside]]
        every = np.concatenate([links[own], extra], axis=1)
        links[own] = choose(x, own, every, gaps(x, every, x[own]), places)


def build(x: np.ndarray, seed: int = 5) -> list[Level]:
    """The levels of a shard's graph, the topmost first."""
    top = np.minimum(np.random.default_rng(seed).exponential(1 / np.log(LINKS), len(x)).astype(int), 6)
    levels: list[Level] = []
    for height in range(top.max(initial=0), -1, -1):
        members = np.flatnonzero(top >= height)
        level = Level(members, np.full((len(x) + 1, LINKS * (1 if height else 2)), -1))
        order = np.random.default_rng(height).permutation(members)
        done = min(len(order), BATCH)  # the first ones are linked by comparing all of them
        own = order[:done]
        every = np.broadcast_to(own, (done, done))
        if done > BUILD:
            d = ((x[own] ** 2).sum(1) + (x[own] ** 2).sum(1)[:, None] - 2 * x[own] @ x[own].T)
            every = own[np.argpartition(d, BUILD, axis=1)[:, :BUILD]]
        level.links[own] = choose(x, own, every, gaps(x, every, x[own]), level.links.shape[1])
        while done < len(order):
            new = order[done : done + min(BATCH, done)]
            entry = np.repeat(order[:1][None], len(new), 0) if not levels else descend(x, levels, x[new])
            entry = np.where(np.isin(entry, order[:done]), entry, order[0])
            at, far = search(x, level.links, x[new], entry, BUILD)
            add_links(x, level.links, new, choose(x, new, at, far, level.links.shape[1]))
            done += len(new)
        levels.append(level)
    return levels


def descend(x: np.ndarray, levels: list[Level], queries: np.ndarray) -> np.ndarray:
    """A near member of the lowest of these levels for each query."""
    entry = np.full((len(queries), 1), levels[0].members[0])
    for level in levels:
        entry = search(x, level.links, queries, entry, 4)[0][:, :1]
    return entry


def nearest(x: np.ndarray, levels: list[Level], queries: np.ndarray, keep: int) -> np.ndarray:
    """Places of at least the ``keep`` nearest found for each query; -1 where there are fewer."""
    entry = np.full((len(queries), 1), levels[0].members[0])
    if len(levels) > 1:
        entry = descend(x, levels[:-1], queries)
    return search(x, levels[-1].links, queries, entry, max(SEARCH, 2 * keep))[0]


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10, shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the ``k`` nearest found for each query.

    Queries are the vectors whose vec_id is divisible by ``every``; all others of the same length and, but for itself, the
    queries too are candidates. Null and zero vectors and those with null or non-finite components take no part. Equal
    distances are ranked by vec_id. A vec_id that occurs more than once counts with its smallest vector.
    """
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
              .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(fine & F.exists("embedding", lambda v: v != 0))
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("size", F.size("embedding")).checkpoint())
    place = F.row_number().over(Window.partitionBy("size", "embedding").orderBy("vec_id"))
    distinct = (usable.withColumn("place", place).where(F.col("place") <= k + 1)  # all that can be among the k nearest of any query
                .groupBy("size", "embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("vec_id", F.col("ids")[0]).checkpoint())
    shards = -(-distinct.count() // shard_rows)
    blocks = max(1, -(-usable.where(F.col("vec_id") % every == 0).count() // block_rows))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(max(shards, 1))).cast("int").alias("shard")
    asked = usable.where(F.col("vec_id") % every == 0).select(
        "size", "vec_id", "embedding", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int").alias("block"))

    def graph(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("vec_id").reset_index(drop=True)
        x = np.stack(own["embedding"]).astype(np.float32)
        levels = build(x)
        own["links"] = [[level.links[i] if height == len(levels) - 1 or (level.links[i] >= 0).any() or i in level.members else None for height, level in enumerate(levels)] for i in range(len(x))]
        return own[["size", "shard", "vec_id", "ids", "embedding", "links"]]

    def ask(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = index.sort_values("vec_id")
        exact, wanted = np.stack(index["embedding"]), np.stack(queries["embedding"])
        ids, levels = np.full((len(index), k + 1), -1), []  # of the rows with each vector
        for i, own in enumerate(index["ids"]):
            ids[i, : len(own)] = own
        filled = np.arange(k + 1) < index["ids"].str.len().to_numpy()[:, None]
        for height in range(len(index["links"].iloc[0])):
            rows = [r[height] for r in index["links"]]
            members = np.array([i for i, r in enumerate(rows) if r is not None])
            links = np.full((len(index) + 1, len(rows[members[0]])), -1)
            links[members] = np.stack([rows[i] for i in members])
            levels.append(Level(members, links))
        x, out = exact.astype(np.float32), []
        for a in range(0, len(wanted), BATCH):
            q, q_id = wanted[a : a + BATCH], queries["vec_id"].to_numpy()[a : a + BATCH]
            at = nearest(x, levels, q.astype(np.float32), k + 1)
            score = np.sqrt(((exact[at] - q[:, None]) ** 2).sum(axis=2))
            score[at < 0] = np.inf
            near, score = ids[at].reshape(len(q), -1), np.repeat(score, k + 1, axis=1)
            score[(near == q_id[:, None]) | ~filled[at].reshape(len(q), -1)] = np.inf
            best = np.lexsort((near, score), axis=1)[:, :k]
            found = pd.DataFrame({"query_id": np.repeat(q_id, best.shape[1]), "vec_id": np.take_along_axis(near, best, 1).ravel(), "score": np.take_along_axis(score, best, 1).ravel()})
            out.append(found[np.isfinite(found["score"])])
        return pd.concat(out)

    index = (distinct.withColumn("shard", shard).groupBy("size", "shard").applyInPandas(
        graph, "size int, shard int, vec_id long, ids array<long>, embedding array<double>, links array<array<int>>")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(shards, 1) - 1))))
    found = index.groupBy("size", "shard", "block").cogroup(asked.groupBy("size", "shard", "block")).applyInPandas(
        ask, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
