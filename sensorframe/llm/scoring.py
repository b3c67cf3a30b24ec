"""Log probabilities of whole texts under a self-attention model and under word frequencies of the corpus.

Word counts cover all training documents. A word that makes up at least one in ``COMMON`` of all tokens is common; there
can't be more than ``COMMON`` such words, so their counts go to every task. All other words are joined with their counts
by hash, and none of these is frequent enough to overload a task.

The attention model's ids, pairs and triples are counted over the same documents, and it is trained on every id of them:
in a few rounds, tasks train on their packs of documents side by side, and their weights are averaged after each. How the model and
the counts are mixed is fitted on all of these documents too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sensorframe.llm import attention
from sensorframe.llm.attention import BATCH, CLASSES, ROWS, WINDOW, AttentionModel
from sensorframe.llm.common import brief_shuffles, fold, unique_name, utf8
from sensorframe.llm.id_runs import SHARD, Pack, count_runs, encode_packs, packs_of, tally, totals_of
from sensorframe.llm.simhash import LOWER
from sensorframe.llm.tokens import encoder

COMMON = 50_000
KINDS = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()))
ROUNDS = 4
STEPS = 100  # in each round, for packs of fewer windows
SLICES = 16
LEVELS = 32  # of a share's ratio to attention's, in powers of two; 0 is no share


def training_windows(x: np.ndarray, seed: int, n: int) -> np.ndarray:
    """Rows of WINDOW + 1 of the classes ``x`` for the ``n``-th round; all rounds together predict each class but the first."""
    if len(x) < 2:
        return np.zeros((0, WINDOW + 1), np.uint8)
    x = np.resize(x, max(len(x), WINDOW + 1))  # few classes are repeated to fill a window
    starts = np.minimum(np.arange(0, len(x) - 1, WINDOW), len(x) - WINDOW - 1)
    return x[np.random.default_rng(seed).permutation(starts)[n::ROUNDS, None] + np.arange(WINDOW + 1)]


def train_round(packs: DataFrame, class_of: np.ndarray, weights: dict[str, np.ndarray], n: int) -> dict[str, np.ndarray]:
    """Weights after the ``n``-th round: the average of what the tasks make of them, by their numbers of windows."""
    known = packs.sparkSession.sparkContext.broadcast((class_of.astype(np.uint8), weights))

    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (classes, p), seen = known.value, 0
        for pack in packs_of(batches):
            x = training_windows(classes[pack.ids[pack.trains()]], pack.number, n)
            if len(x):
                p = attention.improve(p, x, max(-(-len(x) // BATCH), min(STEPS, len(x))), n / ROUNDS, (n + 1) / ROUNDS)
                seen += len(x)
        if seen:
            flat = np.array_split(np.concatenate([v.ravel() for v in p.values()]), SLICES)
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "task": pa.array([TaskContext.get().partitionId()] * SLICES, pa.int32()),
                                              "windows": pa.array([seen] * SLICES, pa.int64()), "weights": pa.array([f.tobytes() for f in flat], pa.binary())})

    def average(own: pa.Table) -> pa.Table:
        own = own.sort_by("task")
        mean = np.average([np.frombuffer(w, np.float32) for w in own["weights"].to_pylist()], axis=0, weights=own["windows"].to_numpy())
        return pa.table({"slice": own["slice"][:1], "weights": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})

    improved = packs.mapInArrow(improve, "slice int, task int, windows long, weights binary")
    rows = improved.groupBy("slice").applyInArrow(average, "slice int, weights binary").toArrow().sort_by("slice")
    if not rows.num_rows:  # nothing to learn from
        return weights
    flat = np.frombuffer(b"".join(rows["weights"].to_pylist()), np.float32)
    return {k: f.reshape(weights[k].shape) for k, f in zip(weights, np.split(flat, np.cumsum([v.size for v in weights.values()])[:-1]))}


def fit_attention(packs: DataFrame, size: int) -> tuple[AttentionModel, np.ndarray]:
    """The model for ``size`` ids and how often the training texts hold each."""
    counts = tally(packs, size, lambda p: p.ids[p.follows() & p.trains()])
    class_of, log_share = attention.classes_of(counts.astype(float))

    def class_pairs(p: Pack) -> np.ndarray:
        x, chosen = class_of[p.ids], p.follows() & p.trains()
        return np.concatenate([x[:1], x[:-1]])[chosen] * CLASSES + x[chosen]

    model = attention.new_model(counts, class_of, log_share, tally(packs, CLASSES**2, class_pairs).reshape(CLASSES, CLASSES))
    for n in range(ROUNDS):
        model.weights = train_round(packs, class_of, model.weights, n)
    return model, counts


def shares_of(pair: np.ndarray, triple: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
    """Shares after one and two ids, from the counts of runs and of what they begin with, and the rows of the mixture.

    A triple counts if it was seen twice at least.
    """
    return pair / np.maximum(one, 1), np.where(triple > 1, triple / np.maximum(two, 1), 0), attention.context_row(one), attention.context_row(two)


def contexts(p: Pack, pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often what comes before each id that follows another was seen: one id, and two; a text begins as if after two ends."""
    two = np.concatenate([pairs[:1], pairs[:-1]])
    two[p.starts - np.arange(len(p.length))] = counts[p.ids[0]]
    return counts[p.ids[np.flatnonzero(p.follows()) - 1]], two


def within(text: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How often its own text holds each of the numbers ``x``."""
    _, at, n = np.unique(x * (text[-1] + 1) + text, return_inverse=True, return_counts=True)
    return n[at]


def fit_mixture(packs: DataFrame, runs: DataFrame, shards: int, model, counts) -> np.ndarray:
    """Mixing weights from every training text, as if the corpus didn't hold that text."""

    def compare(own: pa.Table, answers: pa.Table) -> pa.Table:
        whole = next(packs_of(own.to_batches()))
        pairs, triples, places = totals_of(whole, answers, shards)
        learns, p = np.repeat(~whole.held, whole.length - 1), whole.training()
        if not len(p.ids):
            return pa.table({"cell": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        pairs, triples, text = pairs[learns], triples[learns], np.repeat(np.arange(len(p.length)), p.length - 1)
        pair, triple = (within(text, x[learns]) for x in np.split(places, 2))
        one, two = contexts(p, pairs, counts.value)
        own_two = np.concatenate([pair[:1], pair[:-1]])
        own_two[p.starts - np.arange(len(p.length))] = 1  # a text has one end
        one, two = one - within(text, p.ids[np.flatnonzero(p.follows()) - 1]), two - own_two
        *both, row_one, row_two = shares_of(pairs - pair, triples - triple, one, two)
        base = attention.probabilities(model.value, p.ids, p.length)
        level = [np.where(x > 0, np.clip(np.round(np.log2(np.maximum(x, 1e-30) / base)) + LEVELS // 2, 1, LEVELS - 1), 0).astype(np.int64) for x in both]
        n = np.bincount(((row_one * ROWS + row_two) * LEVELS + level[0]) * LEVELS + level[1])
        return pa.table({"cell": np.flatnonzero(n), "n": n[n > 0]})

    rows = packs.groupBy("pack").cogroup(runs.groupBy("pack")).applyInArrow(compare, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow().sort_by("cell")
    cell, ratio = rows["cell"].to_numpy(), lambda x: np.where(x > 0, 2.0 ** (x - LEVELS // 2), 0)
    return attention.fit_mix(ratio(cell // LEVELS % LEVELS), ratio(cell % LEVELS), cell // LEVELS**2 // ROWS, cell // LEVELS**2 % ROWS, rows["n"].to_numpy())


def attention_scores(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, mark and score of each row of ``docs`` (doc_id, mark, held, text); rows that aren't held out are learned from."""
    end = encoder(vocabulary).whole.get_vocab_size()  # an id of its own
    packs, cores = encode_packs(docs, vocabulary, end), docs.sparkSession.sparkContext.defaultParallelism
    if packs.rdd.getNumPartitions() < cores:  # a few large files; the model's work on them is spread
        packs = packs.repartition(cores)
    packs = packs.checkpoint()
    total = packs.agg(F.sum(F.aggregate("length", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    shards = max(1, -(-total // SHARD))
    runs = count_runs(packs, shards).checkpoint()
    spark = docs.sparkSession.sparkContext
    model, counts = map(spark.broadcast, fit_attention(packs, end + 1))
    mix = fit_mixture(packs, runs, shards, model, counts)

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        p = next(packs_of(own.to_batches()))
        pairs, triples, _ = totals_of(p, answers, shards)
        base = attention.probabilities(model.value, p.ids, p.length)
        log = np.log10(attention.mixed(mix, base, *shares_of(pairs, triples, *contexts(p, pairs, counts.value))))
        return pa.table({"doc_id": own["doc_id"].combine_chunks().flatten(), "mark": own["mark"].combine_chunks().flatten(),
                         "score": np.add.reduceat(log, p.starts - np.arange(len(p.length)))})

    return packs.groupBy("pack").cogroup(runs.groupBy("pack")).applyInArrow(score, "doc_id long, mark long, score double")


def word_counts(docs: DataFrame) -> DataFrame:
    """word (a 64-bit hash) and count over whole texts; a task counts its words before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows() -> pa.RecordBatch:
            names = np.array([xxh3_64_intdigest(w) for w in found], np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.fromiter(found.values(), np.int64, len(found)))], names=["word", "count"])

        for batch in batches:
            data, at = utf8(batch["text"])
            for a, b in zip(at[:-1], at[1:]):
                found.update(data[a:b].tobytes().translate(LOWER).split())
                if len(found) > 500_000:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def score_documents(docs: DataFrame, vocabulary: str, folds: int = 10) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score for every row of ``docs``.

    Tokens are lower-case words and one end for each text, so null and empty texts have one token. Repeated rows are
    scored once each. A null doc_id counts as held out.
    """
    with brief_shuffles(docs.sparkSession):
        docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
        held = F.coalesce(fold(F.col("doc_id"), folds) == 0, F.lit(True))
        counts = word_counts(docs.where(~held)).checkpoint()
        total, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        ends = docs.where(~held).count()
        total, kinds = total + ends, kinds + (ends > 0)
        often = max(1, -(-total // COMMON))
        common = counts.where(F.col("count") >= often).toArrow()  # at most COMMON rows
        spark = docs.sparkSession.sparkContext
        known = spark.broadcast(dict(zip(common["word"].to_pylist(), common["count"].to_pylist())))
        end_log, unit = float(np.log10(ends + 0.1)), float(np.log10(total + 0.1 * (kinds + 1)))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            memo: dict = {}
            for batch in batches:
                rows = []
                for doc, mark, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "mark", "text"))):
                    words = text.encode().translate(LOWER).split()
                    base, seen, rare = end_log, int(ends > 0), []
                    for w in words:
                        found = memo.get(w)
                        if found is None:
                            name = xxh3_64_intdigest(w)
                            name -= (name >> 63) << 64
                            n = known.value.get(name)
                            found = (0, float(np.log10(n + 0.1))) if n else (name, 0.0)
                            if len(memo) > 300_000:
                                memo.clear()
                            memo[w] = found
                        if found[1]:
                            base += found[1]
                            seen += 1
                        else:
                            rare.append(found[0])
                    rows.append((doc, mark, len(words) + 1, seen, base, rare))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, KINDS)], names=["doc_id", "mark", "n_tokens", "seen", "base", "rare"])

        scored = docs.mapInArrow(score, "doc_id long, mark long, n_tokens long, seen long, base double, rare array<long>")
        # A row for each rare word; the first row of a text carries its numbers.
        each = scored.withColumn("row", F.monotonically_increasing_id()).select(
            "row", F.struct("doc_id", "mark", "n_tokens", "seen", "base").alias("own"), F.posexplode_outer("rare").alias("nth", "word")).select(
            "row", F.when(F.coalesce("nth", F.lit(0)) == 0, F.col("own")).alias("own"), "word")
        rest = counts.where(F.col("count") < often)
        joined = each.join(rest, "word", "left").groupBy("row").agg(
            F.max("own").alias("own"), F.count("count").alias("known"), F.sum(F.when(F.col("word").isNotNull(), F.log10(F.coalesce("count", F.lit(0)) + 0.1))).alias("log"))
        joined = joined.checkpoint()
        # Rows with equal id and text have equal scores.
        doc, mark = unique_name("doc"), unique_name("mark")
        scores = attention_scores(docs.withColumn("held", held), vocabulary).groupBy(F.col("doc_id").alias(doc), F.col("mark").alias(mark)).agg(F.min("score").alias("score"))
    own = F.col("own")
    return joined.join(scores, own["doc_id"].eqNullSafe(F.col(doc)) & (own["mark"] == F.col(mark)), "left").select(
        own["doc_id"].alias("doc_id"), F.coalesce(fold(own["doc_id"], folds) == 0, F.lit(True)).alias("held_out"), own["n_tokens"].alias("n_tokens"),
        (own["seen"] + F.col("known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (own["base"] + F.coalesce("log", F.lit(0.0)) - own["n_tokens"] * unit).alias("base_score"), "score")
