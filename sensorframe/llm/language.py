"""Language identification with interpolated Kneser-Ney character models, one for each language.

A model's n-grams are stored as sorted arrays of 64-bit hashes. All languages share the arrays: an n-gram that any of
them knows has its log probability under each. A text goes to the language with the lowest cross-entropy per character;
it is rejected if even that is higher than almost every known text of the language would have, given its length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.common import fold, unique_name, utf8
from sensorframe.llm.hashes import MIX, find, find_from, first_places

ORDER = 4  # characters of the longest n-gram
DISCOUNT = 0.75
ALPHABET = 2000  # the share of an unseen character is 1 / ALPHABET of what the single characters leave over
PIECE = 1 << 15  # characters scored at once; each piece begins with the last ORDER - 1 of the one before
SPACE = 32
STEADY = 1000  # beyond so many characters the entropy varies with what a text is about, no longer with its length
SLACK = 2.0  # times the highest excess seen among known texts


def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a space for all that isn't a letter."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for c in range(len(table)):
        x = chr(c)
        if x.isalpha():
            table[c] = ord(x.lower()) if len(x.lower()) == 1 else c
    return table


_LETTERS: list[np.ndarray] = []


def letters(text: bytes) -> np.ndarray:
    """Lower-case letters with one space between words and at both ends."""
    if not _LETTERS:
        _LETTERS.append(letter_table())
    low = _LETTERS[0][np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    low = np.concatenate([[SPACE], low, [SPACE]]).astype(np.uint32)
    return low[np.concatenate([[True], (low[1:] != SPACE) | (low[:-1] != SPACE)])]


def grams(x: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n characters that end at each position from n - 1 on."""
    h = np.zeros(len(x) - n + 1, np.uint64)
    x = x.astype(np.uint64) + np.uint64(1)
    for k in range(n):
        h += x[k : len(x) - n + 1 + k]
        h *= MIX
        h ^= h >> np.uint64(29)
    return h


@dataclass
class LanguageModels:
    """For n = 1 to ORDER: sorted n-gram hashes with log probabilities, sorted context hashes with log back-off weights."""

    names: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    starts: list[np.ndarray]  # first_places of the keys
    limits: np.ndarray  # (languages, 3): usual entropy, its spread for one character, most spreads allowed


def lookup(m: LanguageModels, x: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """(positions, languages): log probability of the character at each position after the n - 1 before it."""
    if n == 0:
        return np.full((len(at), len(m.names)), -np.log(ALPHABET), np.float32)
    ends = np.minimum(np.arange(n), n - 1)
    h = np.zeros(len(at), np.uint64)
    before = h
    for k in ends:
        before = h
        h = (h + x[at - (n - 1) + k].astype(np.uint64) + np.uint64(1)) * MIX
        h ^= h >> np.uint64(29)
    place, known = find_from(m.keys[n - 1], m.starts[n - 1], h)
    out = np.empty((len(at), len(m.names)), np.float32)
    out[known] = m.logs[n - 1][place[known]]
    rest = ~known
    if rest.any():
        lower = lookup(m, x, at[rest], n - 1)
        place, there = find(m.contexts[n - 1], before[rest])
        lower[there] += m.weights[n - 1][place[there]]
        out[rest] = lower
    return out


def entropies(m: LanguageModels, text: bytes) -> tuple[np.ndarray, int]:
    """Cross-entropy per character under each language, and the number of characters scored (0: no letter)."""
    x = letters(text)
    if len(x) < 3:
        return np.zeros(len(m.names)), 0
    x = np.concatenate([np.full(ORDER - 2, SPACE, np.uint32), x])
    total = np.zeros(len(m.names))
    for a in range(ORDER - 1, len(x), PIECE):
        place, known = find_from(m.keys[-1], m.starts[-1], grams(x[a - ORDER + 1 : a + PIECE], ORDER))
        rare = np.flatnonzero(~known)
        seen = np.take(m.logs[-1], place if not len(rare) else place[known], axis=0)
        total -= np.ones(len(seen), np.float32) @ seen
        if len(rare):
            total -= lookup(m, x, rare + a, ORDER).sum(axis=0)
    return total / (len(x) - ORDER + 1), len(x) - ORDER + 1


def count_grams(texts: list[bytes]) -> list[dict[str, np.ndarray]]:
    """For n = 1 to ORDER the n-grams of one language: hash, hash without the first character, context hash, count."""
    pad = np.full(ORDER - 2, SPACE, np.uint32)
    texts = [np.concatenate([pad, letters(t)]) for t in texts]
    x = np.concatenate(texts or [np.zeros(0, np.uint32)])
    left = np.repeat(np.cumsum([len(t) for t in texts]), [len(t) for t in texts]) - np.arange(len(x)) if texts else x  # characters to the text's end
    out = []
    for n in range(1, ORDER + 1):
        if len(x) < ORDER:
            out.append({k: np.zeros(0, np.uint64) for k in ("key", "tail", "context")} | {"count": np.zeros(0, np.int64)})
            continue
        whole = np.flatnonzero(left >= n)
        key, first, count = np.unique(grams(x, n)[whole], return_index=True, return_counts=True)
        first = whole[first]
        tail = grams(x[1:], n - 1)[first] if n > 1 else np.zeros(len(key), np.uint64)
        context = grams(x[:-1], n - 1)[first] if n > 1 else np.zeros(len(key), np.uint64)
        out.append({"key": key, "tail": tail, "context": context, "count": count})
    return out


def smooth(counted: list[dict[str, np.ndarray]]) -> list[dict[str, np.ndarray]]:
    """Interpolated Kneser-Ney: below the top order an n-gram counts once for each character seen before it."""
    out = []
    for n, g in enumerate(counted, 1):
        count = g["count"].astype(float)
        if n < len(counted):
            above, kinds = np.unique(counted[n]["tail"], return_counts=True)
            at, known = find(above, g["key"])
            count = np.where(known, kinds[at] if len(kinds) else 0, 1).astype(float)
        contexts, owner, kinds = np.unique(g["context"], return_inverse=True, return_counts=True)
        total = np.bincount(owner, count, len(contexts))
        weight = DISCOUNT * kinds / np.maximum(total, 1)
        if n == 1:
            lower = np.full(len(count), 1 / ALPHABET)
        else:
            at, _ = find(out[-1]["key"], g["tail"])
            lower = np.exp(out[-1]["log"][at]) if len(at) else np.zeros(0)
        share = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[owner] + weight[owner] * lower
        out.append({"key": g["key"], "log": np.log(share), "tail": g["tail"], "context": g["context"], "contexts": contexts, "weights": np.log(weight)})
    return out


def join_languages(names: list[str], models: list[list[dict[str, np.ndarray]]]) -> LanguageModels:
    """Shared sorted arrays: what a language hasn't seen gets the value that its back-off gives."""
    m = LanguageModels(names, [], [], [], [], [], np.zeros((len(names), 3)))
    for n in range(ORDER):
        every = {k: np.concatenate([g[n][k] for g in models]) for k in ("key", "tail", "context")}
        keys, first = np.unique(every["key"], return_index=True)
        tail, context = every["tail"][first], every["context"][first]
        contexts = np.unique(np.concatenate([g[n]["contexts"] for g in models]))
        weights, logs = np.zeros((len(contexts), len(names)), np.float32), np.zeros((len(keys), len(names)), np.float32)
        for i, g in enumerate(models):
            weights[np.searchsorted(contexts, g[n]["contexts"]), i] = g[n]["weights"]
        if n:
            at, _ = find(m.keys[-1], tail)
            logs += m.logs[-1][at] + weights[np.searchsorted(contexts, context)]
        else:
            logs += (weights[0] if len(weights) else 0) - np.log(ALPHABET)
        for i, g in enumerate(models):
            logs[np.searchsorted(keys, g[n]["key"]), i] = g[n]["log"]
        m.keys.append(keys), m.logs.append(logs), m.contexts.append(contexts), m.weights.append(weights)
        m.starts.append(first_places(keys))
    return m


def calibrate(m: LanguageModels, found: dict[str, list[tuple[float, int]]]) -> None:
    """Set each language's limits from the entropies and lengths of known texts that its counts don't hold."""
    for i, name in enumerate(m.names):
        if not found.get(name):
            m.limits[i] = (0, 1, np.inf)
            continue
        e, n = np.array(found[name]).T
        usual = np.average(e, weights=n)
        off = (e - usual) * np.sqrt(np.minimum(n, STEADY))
        spread = max(float(np.sqrt(np.mean(off**2))), 1e-6)
        m.limits[i] = (usual, spread, SLACK * max(4.0, off.max() / spread))


PARTS = ("key", "tail", "context")


def counted_grams(rows: DataFrame) -> DataFrame:
    """lang, n, key, tail, context and count of every n-gram in the whole texts of ``rows`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch.filter(pc.equal(batch["lang"], lang))["text"].to_pylist()
                for n, own in enumerate(count_grams([t.encode() for t in texts]), 1):
                    size = len(own["key"])
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * size, pa.string()), "n": np.full(size, n, np.int32), "count": own["count"]}
                                                     | {k: own[k].view(np.int64) for k in PARTS})

    found = rows.select("lang", "text").mapInArrow(count, "lang string, n int, count long, key long, tail long, context long")
    return found.groupBy("lang", "n", "key").agg(F.sum("count").alias("count"), F.min("tail").alias("tail"), F.min("context").alias("context"))


def fit_languages(docs: DataFrame, sample: int = 1200, folds: int = 5) -> LanguageModels:
    """Learn one model for each non-null ``lang`` from about ``sample`` of its documents, taken by hash; never from fold 0.

    A fifth of them, and as many further documents as there are, set the rejection limits instead; of a language with few
    documents, all serve both ends. Texts are read whole.
    """
    known = docs.select("doc_id", "lang", "text").where(
        "lang is not null and text is not null and doc_id is not null").where(fold(F.col("doc_id"), folds) != 0)
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    nothing = join_languages(["und"], [smooth(count_grams([]))])
    if not sizes:
        return nothing
    draw = lambda seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0
    per_language = lambda value: F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, value(n))])[F.col("lang")]
    share = per_language(lambda n: min(1.0, sample / n))
    few, held = per_language(lambda n: n < 50), (draw(0) >= share) | (draw(1) < 0.2)
    rows = known.where(draw(0) < 2 * share)

    def learn(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["n", "key"])
        counted = [{k: g[k].to_numpy().view(np.uint64) for k in PARTS} | {"count": g["count"].to_numpy()}
                   for g in (own[own["n"] == n] for n in range(1, ORDER + 1))]
        order = [np.argsort(g["key"]) for g in counted]
        model = smooth([{k: v[at] for k, v in g.items()} for g, at in zip(counted, order)])
        return pd.DataFrame({"lang": own["lang"].iloc[:1], "model": [[{k: v.tobytes() for k, v in g.items()} for g in model]]})

    part = ", ".join(f"{k}: binary" for k in ("key", "log", "tail", "context", "contexts", "weights"))
    found = counted_grams(rows.where(few | ~held)).groupBy("lang").applyInPandas(learn, f"lang string, model array<struct<{part}>>").collect()
    found = sorted(found, key=lambda r: r["lang"])  # a language whose texts have no letter isn't among them
    if not found:
        return nothing
    kinds = {"log": np.float64, "weights": np.float64}
    m = join_languages([r["lang"] for r in found], [[{k: np.frombuffer(g[k], kinds.get(k, np.uint64)) for k in g.asDict()} for g in r["model"]] for r in found])
    shared = docs.sparkSession.sparkContext.broadcast(m)

    @F.arrow_udf("struct<entropy: double, size: long>")
    def own_entropy(langs: pa.Array, texts: pa.Array) -> pa.Array:
        m, rows = shared.value, []
        for lang, text in zip(langs.to_pylist(), texts.to_pylist()):
            e, n = entropies(m, text.encode())
            best = int(np.argmin(e))  # texts with a wrong label would widen the limits
            rows.append({"entropy": float(e[best]), "size": n} if n and m.names[best] == lang else None)
        return pa.array(rows, pa.struct([("entropy", pa.float64()), ("size", pa.int64())]))

    limits: dict[str, list[tuple[float, int]]] = {}
    for r in rows.where(few | held).select("lang", own_entropy("lang", "text").alias("own")).where("own is not null").collect():  # a bounded sample
        limits.setdefault(r["lang"], []).append((r["own"]["entropy"], r["own"]["size"]))
    calibrate(m, limits)
    return m


RESULT = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("entropy", pa.float64()), ("accepted", pa.bool_())])


def identify(m: LanguageModels, texts: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    rows = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        e, n = entropies(m, data[a:b].tobytes())
        if not n:
            rows.append(("und", 0.0, None, False))
            continue
        best = int(np.argmin(e))
        usual, spread, most = m.limits[best]
        share = 1 / np.exp(-(e - e[best]) * np.sqrt(n)).sum()
        rows.append((m.names[best], float(share), float(e[best]), bool((e[best] - usual) * np.sqrt(min(n, STEADY)) <= most * spread)))
    return pa.StructArray.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows) if rows else [[]] * 4, RESULT)], fields=list(RESULT))


def language_column(docs: DataFrame, m: LanguageModels, text: Column) -> Column:
    """A struct column: language, its share among the languages, entropy per character, and whether it is accepted."""
    shared = docs.sparkSession.sparkContext.broadcast(m)

    @F.arrow_udf("struct<lang_pred: string, score: double, entropy: double, accepted: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        return identify(shared.value, texts)

    return predict.asNondeterministic()(text)


def predict_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """doc_id, held_out, lang_pred, score, entropy and accepted for every row of ``docs``, repeated rows included.

    Null texts and texts without a letter are ``und`` with score 0 and not accepted. Equal entropies go to the language
    that sorts first. Without any known language every text is ``und``.
    """
    found = docs.select("doc_id", (fold(F.col("doc_id"), folds) == 0).alias("held_out"),
                        language_column(docs, fit_languages(docs, folds=folds), F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is accepted, with all their columns."""
    name = unique_name("language")
    return (docs.withColumn(name, language_column(docs, fit_languages(docs), F.col("text")))
            .where(F.col(name)["accepted"]).drop(name))
