"""Text quality from a byte-level convolutional network, written in numpy and trained on labelled documents.

Every document is cut into overlapping chunks that cover all its bytes. Learned filters slide over the bytes, each
chunk keeps a filter's strongest answer, and the chunks' answers are averaged and combined into one probability.
Beside its value, a byte carries one bit: whether the four bytes that start there also start a little earlier. Filters
can thus see text that repeats itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.common import fold, runs, sample_by_hash, unique_name, utf8, windows_of

CHUNK = 256  # bytes of a chunk
WIDTH = 6  # bytes that a filter sees
FILTERS = 24
HIDDEN = 16
PAD = 512  # stands behind the last byte of a text; codes 256 to 511 are repeated bytes
LAGS = range(2, 25)
STEP = CHUNK - WIDTH + 1  # so every run of WIDTH bytes lies whole in one chunk


@dataclass
class QualityNet:
    """Filters as one row of answers for each (offset, code), then a small dense layer and the output weights."""

    filters: np.ndarray  # (WIDTH, 513, FILTERS)
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    out: np.ndarray
    out_bias: float


def codes(chunks: np.ndarray) -> np.ndarray:
    """Byte codes of (n, CHUNK) chunks, where a negative value means no byte."""
    x = np.where(chunks < 0, 0, chunks).astype(np.uint32)
    four = x[:, :-3] | x[:, 1:-2] << 8 | x[:, 2:-1] << 16 | x[:, 3:] << 24
    again = np.zeros(four.shape, bool)
    for lag in LAGS:
        again[:, lag:] |= four[:, lag:] == four[:, :-lag]
    out = chunks.astype(np.int16)
    out[:, :-3] += again.astype(np.int16) << 8
    out[chunks < 0] = PAD
    return out


def answers(net: QualityNet, code: np.ndarray) -> np.ndarray:
    """(n, positions, FILTERS): each filter's answer at each position of each chunk."""
    span = code.shape[1] - WIDTH + 1
    total = np.take(net.filters[0], code[:, :span], axis=0)
    for k in range(1, WIDTH):
        total += np.take(net.filters[k], code[:, k : k + span], axis=0)
    return total


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunk starts for every document and the document of each chunk; an empty text has one chunk of padding."""
    size = np.diff(offsets)
    count = np.maximum(1, -(-(size - WIDTH + 1) // STEP))
    doc = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    return offsets[doc] + nth * STEP, doc


def combine(net: QualityNet, pooled: np.ndarray) -> np.ndarray:
    hidden = np.maximum(pooled @ net.dense + net.dense_bias, 0)
    return 1 / (1 + np.exp(-np.clip(hidden @ net.out + net.out_bias, -30, 30)))


def score_texts(net: QualityNet, texts: pa.Array) -> np.ndarray:
    """One probability for each text; nulls count as empty texts. Chunks pass through in small blocks."""
    data, offsets = utf8(texts)
    out = np.empty(len(offsets) - 1)
    for a, b in runs(offsets, 1 << 22):
        starts, doc = cut(data, offsets[a : b + 1])
        pooled = np.zeros((b - a, FILTERS))
        ends = offsets[a + 1 : b + 1][doc]
        for i in range(0, len(starts), 64):
            at = starts[i : i + 64, None] + np.arange(CHUNK)
            inside = at < ends[i : i + 64, None]
            chunk = np.where(inside, data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else 0, -1)
            best = np.maximum(answers(net, codes(chunk)).max(axis=1) + net.bias, 0)
            np.add.at(pooled, doc[i : i + 64], best)
        out[a:b] = combine(net, (pooled / np.bincount(doc, minlength=b - a)[:, None]).astype(np.float32))
    return out


def train(windows: list[list[bytes]], labels: np.ndarray, epochs: int = 10, seed: int = 7) -> QualityNet:
    """Fit the network by Adam on documents that are each given as a few windows of text.

    Without both labels among the rows the network can't tell them apart and scores every text near their mean.
    """
    rng = np.random.default_rng(seed)
    doc = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
    raw = np.full((len(doc), CHUNK), -1, np.int16)
    for i, w in enumerate(w for own in windows for w in own):
        part = np.frombuffer(w[:CHUNK], np.uint8)
        raw[i, : len(part)] = part
    code = codes(raw)
    share = 1 / np.bincount(doc, minlength=len(windows))
    rows_of = np.split(np.arange(len(doc)), np.cumsum([len(w) for w in windows])[:-1]) if windows else []
    mean = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    p = {
        "byte": rng.normal(0, 0.15, (WIDTH, 257, FILTERS)), "again": rng.normal(0, 0.15, (WIDTH, FILTERS)),
        "bias": np.zeros(FILTERS), "dense": rng.normal(0, 0.3, (FILTERS, HIDDEN)), "dense_bias": np.zeros(HIDDEN),
        "out": rng.normal(0, 0.3, HIDDEN), "out_bias": np.array(np.log(mean / (1 - mean))),
    }
    first, second, step = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}, 0

    def network() -> QualityNet:
        table = np.concatenate([p["byte"][:, :256], p["byte"][:, :256] + p["again"][:, None], p["byte"][:, 256:]], 1)
        return QualityNet(table.astype(np.float32), p["bias"].astype(np.float32), p["dense"].astype(np.float32),
                          p["dense_bias"].astype(np.float32), p["out"].astype(np.float32), float(p["out_bias"]))

    if len(set(labels.tolist())) < 2:
        net = network()
        net.out[:] = 0
        return net
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        order = rng.permutation(len(windows))
        for i in range(0, len(order), 64):
            batch = order[i : i + 64]
            rows = np.concatenate([rows_of[d] for d in batch])
            local = np.repeat(np.arange(len(batch)), [len(rows_of[d]) for d in batch])
            weight = share[doc[rows]][:, None]
            x = code[rows]
            full = answers(network(), x)
            where = full.argmax(axis=1)
            top = np.take_along_axis(full, where[:, None], 1)[:, 0] + p["bias"]
            pooled = np.zeros((len(batch), FILTERS))
            np.add.at(pooled, local, np.maximum(top, 0) * weight)
            hidden = np.maximum(pooled @ p["dense"] + p["dense_bias"], 0)
            guess = 1 / (1 + np.exp(-np.clip(hidden @ p["out"] + p["out_bias"], -30, 30)))
            slope = (guess - labels[batch]) / len(batch)
            g = {"out": hidden.T @ slope, "out_bias": slope.sum()}
            back = np.outer(slope, p["out"]) * (hidden > 0)
            g |= {"dense": pooled.T @ back, "dense_bias": back.sum(0)}
            back = (back @ p["dense"].T)[local] * weight * (top > 0)
            g |= {"bias": back.sum(0), "byte": np.zeros_like(p["byte"]), "again": np.zeros_like(p["again"])}
            column = np.broadcast_to(np.arange(FILTERS), where.shape)
            for k in range(WIDTH):
                hit = np.take_along_axis(x, where + k, 1).astype(np.int64)
                byte = np.where(hit == PAD, 256, hit & 255)
                g["byte"][k] = np.bincount((byte * FILTERS + column).ravel(), back.ravel(), 257 * FILTERS).reshape(257, -1)
                g["again"][k] = (back * ((hit >= 256) & (hit < PAD))).sum(0)
            step += 1
            for name, slope_of in g.items():
                first[name] = 0.9 * first[name] + 0.1 * slope_of
                second[name] = 0.99 * second[name] + 0.01 * slope_of**2
                p[name] = p[name] - rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return network()


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 1500, windows: int = 6, folds: int = 5) -> QualityNet:
    """Train on at most ``sample`` labelled documents of each label, taken by hash; fold 0 never takes part.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (1 good, 0 poor; nulls are left out).
    """
    known = labels.select("doc_id", "quality").where(F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != 0))
    chosen = sample_by_hash(known.where("quality = 1"), "doc_id", sample).unionByName(
        sample_by_hash(known.where("quality = 0"), "doc_id", sample))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", windows_of(F.col("text"), windows, CHUNK, CHUNK).alias("windows")).toArrow().sort_by("doc_id"))
    texts, good = [[w.encode() for w in x] for x in rows["windows"].to_pylist()], rows["quality"].to_numpy().astype(float)
    return train(texts + short_pieces(texts, 7) + short_pieces(texts, 8), np.tile(good, 3))


def short_pieces(texts: list[list[bytes]], seed: int) -> list[list[bytes]]:
    """A piece of 1 to 200 bytes from the middle of each text, so that the network learns to judge short texts too."""
    rng = np.random.default_rng(seed)
    return [[x[len(x) // 2][-int(200 ** rng.random()) - 1 :]] for x in texts]


def quality_score(net: QualityNet, text: Column) -> Column:
    """A column with the probability that ``text`` is good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(net, texts))

    return score.asNondeterministic()(text)  # so that a filter on the score doesn't compute it again


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``, repeated rows included.

    A null or empty text gets the network's score for no bytes. Other columns are ignored; no rows give no rows.
    """
    net = fit_quality(docs, labels, folds=folds)
    return (docs.select("doc_id", (fold(F.col("doc_id"), folds) == 0).alias("held_out"),
                        quality_score(net, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    name = unique_name("quality")
    score = quality_score(fit_quality(docs, labels), F.col("text"))
    return docs.withColumn(name, score).where(F.col(name) >= threshold).drop(name)
