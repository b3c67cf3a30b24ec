"""Model-based jobs over the stored hourly series: isolation forest, window reconstruction,
feature pruning and ranking, and forest regression.

Spark computes what aggregates well (correlations, binned mutual information,
scaling statistics) and groups rows per series or station; each group's small
numeric fit runs in ``applyInPandas`` on one executor. A group is one hourly
series, whose length grows with its time span, not with message volume.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..columns import HOURLY_METRICS, q
from ..operators import profile
from ..operators.series import block_frames, top_k
from ..session import job, scratch_path, shared_dir
from ..sources.sinks import write_report
from . import trees
from .stored import complete_rows, hourly_weather, with_last_rows_split

TARGET = "air_temperature"
FEATURES = [m for m in HOURLY_METRICS if m != TARGET]
EULER = 0.5772156649015329


# ---------------------------------------------------------------- isolation forest

def _c(n: float) -> float:
    """Average path length of an unsuccessful binary-search-tree lookup among ``n`` points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def _isolation_tree(sample: np.ndarray, rng: np.random.Generator, limit: int):
    """A one-dimensional isolation tree as a step function: (right edges, path length per interval)."""
    edges, lengths = [], []

    def grow(vals: np.ndarray, depth: int) -> None:
        lo, hi = (vals.min(), vals.max()) if vals.size else (0.0, 0.0)
        if depth >= limit or vals.size <= 1 or lo == hi:
            lengths.append(depth + _c(vals.size))
            return
        split = rng.uniform(lo, hi)
        grow(vals[vals < split], depth + 1)
        edges.append(split)
        grow(vals[vals >= split], depth + 1)

    grow(sample, 0)
    return np.asarray(edges), np.asarray(lengths)


def isolation_forest(values: np.ndarray, n_trees: int = 100, max_samples: int = 256, seed: int = 42):
    """Fit on ``values``; returns ``score(x) = 0.5 - 2 ** (-E[h(x)] / c(psi))`` as (edges, the score from each edge on).

    The first score holds below the first edge.
    """
    rng = np.random.default_rng(seed)
    values = np.sort(values)  # the sample must not depend on the order in which rows arrive
    psi = min(max_samples, values.size)
    limit = int(math.ceil(math.log2(max(psi, 2))))
    forest = [_isolation_tree(rng.choice(values, psi, replace=False), rng, limit) for _ in range(n_trees)]
    edges = np.unique(np.concatenate([e for e, _ in forest]))
    points = np.concatenate([[-np.inf], edges])
    depth = sum(lengths[np.searchsorted(e, points, side="right")] for e, lengths in forest) / n_trees
    return edges, 0.5 - np.power(2.0, -depth / (_c(psi) if psi > 1 else 1.0))


def isolation_forests(long: DataFrame, n_trees: int = 100, max_samples: int = 256, seed: int = 42) -> DataFrame:
    """The forest of each (device, metric) as ``edges`` and ``scores``.

    The trees draw their samples from the ``n_trees * max_samples`` readings with the smallest hash of their time, which
    is every reading of a shorter series. So a series of any length is fitted in bounded memory, and alike on every run.
    """
    by_hash = Window.partitionBy("device", "metric").orderBy(F.xxhash64("timestamp", F.lit(seed)), "timestamp")
    drawn = long.withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= n_trees * max_samples)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        edges, scores = isolation_forest(pdf["value"].to_numpy(dtype=float), n_trees, max_samples, seed)
        return pdf.iloc[:1][["device", "metric"]].assign(edges=[edges], scores=[scores])

    schema = "device string, metric string, edges array<double>, scores array<double>"
    return drawn.select("device", "metric", "value").groupBy("device", "metric").applyInPandas(fit, schema)


def _complete_long(spark: SparkSession, base: str) -> DataFrame:
    hw = complete_rows(hourly_weather(spark, base))
    return profile.long_form(hw, ["device", "timestamp"], HOURLY_METRICS)


@job
def isolation_anomaly_report(spark: SparkSession, base: str, n_trees: int = 100, max_samples: int = 256,
                             seed: int = 42) -> DataFrame:
    """Every kept reading scored by its series' isolation forest; ``outlier`` when the score is negative."""
    return score_readings(_complete_long(spark, base), n_trees, max_samples, seed)


def score_readings(long: DataFrame, n_trees: int = 100, max_samples: int = 256, seed: int = 42) -> DataFrame:
    """Readings with their scores. A task scores one year of a series, so long series spread over many tasks."""
    year = F.year("timestamp").alias("year")
    readings = long.select("device", "metric", "timestamp", "value", year)
    years = long.select("device", "metric", year).distinct()
    forests = isolation_forests(long, n_trees, max_samples, seed).join(years, ["device", "metric"])

    def score(rows: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
        at = np.searchsorted(forest["edges"].iloc[0], rows["value"].to_numpy(dtype=float), side="right")
        scores = np.asarray(forest["scores"].iloc[0])[at]
        return rows.drop(columns="year").assign(score=scores, outlier=scores < 0)

    keys = ["device", "metric", "year"]
    schema = "device string, metric string, timestamp timestamp, value double, score double, outlier boolean"
    return readings.groupBy(*keys).cogroup(forests.groupBy(*keys)).applyInPandas(score, schema)


@job
def isolation_outlier_ranges(spark: SparkSession, base: str, grid: int = 1000, n_trees: int = 100,
                             max_samples: int = 256, seed: int = 42) -> DataFrame:
    """Value ranges each series' isolation forest calls outlying, from an even grid between its min and max."""
    long = _complete_long(spark, base)
    extent = long.groupBy("device", "metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for series in batch.itertuples():
                xs = np.linspace(series.lo, series.hi, grid)
                out = np.asarray(series.scores)[np.searchsorted(series.edges, xs, side="right")] < 0
                turns = np.flatnonzero(np.diff(out, prepend=False, append=False))  # first of a range, first after it
                yield pd.DataFrame({"device": series.device, "metric": series.metric,
                                    "lower": xs[turns[::2]], "upper": xs[turns[1::2] - 1]})

    schema = "device string, metric string, lower double, upper double"
    return isolation_forests(long, n_trees, max_samples, seed).join(extent, ["device", "metric"]).mapInPandas(ranges, schema)


def write_isolation_reports(spark: SparkSession, base: str, out_dir: str) -> None:
    """Outlying value ranges and a 10-bin histogram per series, beside the scored readings."""
    isolation_outlier_ranges(spark, base).write.mode("overwrite").parquet(os.path.join(out_dir, "outlier_ranges"))
    hist = profile.histogram(_complete_long(spark, base), ["device", "metric"])
    hist.write.mode("overwrite").parquet(os.path.join(out_dir, "histograms"))


# ---------------------------------------------------------------- window reconstruction

def _home_windows(pdf: pd.DataFrame, steps: int) -> np.ndarray:
    """(windows, metrics, steps): the windows that end at the block's own rows."""
    pdf = pdf.sort_values("__i", ignore_index=True)
    ends = np.flatnonzero(pdf["__home"] & (pdf["__i"] >= steps))
    values = pdf[[f"z_{m}" for m in HOURLY_METRICS]].to_numpy(dtype=float)
    if not len(ends):
        return np.empty((0, len(HOURLY_METRICS), steps))
    return np.lib.stride_tricks.sliding_window_view(values, steps, axis=0)[ends - steps + 1]


def _loss(windows: np.ndarray, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Mean absolute error of each window's reconstruction."""
    return np.abs((windows - mean) @ basis.T @ basis + mean - windows).mean(axis=1)


@job
def fit_reconstructors(spark: SparkSession, base: str, steps: int = 24, test_rows: int = 24, components: int = 4,
                       block: int = 8192) -> DataFrame:
    """Per series: min-max scaling on training rows and a linear autoencoder (PCA) of 24-row windows.

    The parameter table (one row per series) is the stored model; ``threshold``
    is the largest reconstruction loss over training windows. The principal
    components need only the sums and products of the windows, which add up over
    blocks of rows, so a long series spreads over many tasks. Series with fewer
    than ``steps`` training rows have no model.
    """
    rows = with_last_rows_split(complete_rows(hourly_weather(spark, base)), test_rows).where(F.col("split") == "train")
    extent = rows.groupBy("device").agg(*[F.min(q(m)).alias(f"lo_{m}") for m in HOURLY_METRICS],
                                        *[F.max(q(m)).alias(f"hi_{m}") for m in HOURLY_METRICS])
    width = {m: F.when(F.col(f"hi_{m}") > F.col(f"lo_{m}"), F.col(f"hi_{m}") - F.col(f"lo_{m}")).otherwise(1.0) for m in HOURLY_METRICS}
    scaled = rows.join(extent, "device").select("device", F.col("row_number").alias("__i"), *[((F.col(q(m)) - F.col(f"lo_{m}")) / width[m]).alias(f"z_{m}") for m in HOURLY_METRICS])
    blocks = block_frames(scaled, ["device"], "__i", steps - 1, block=block)

    def sums(pdf: pd.DataFrame) -> pd.DataFrame:
        """Of each metric's windows: the number, the sum and the sum of products, in one array."""
        found = _home_windows(pdf, steps)
        parts = [np.concatenate([[len(w)], w.sum(axis=0), (w.T @ w).ravel()]) for w in found.transpose(1, 0, 2)] if len(found) else []
        return pd.DataFrame({"device": pdf["device"].iloc[0], "metric": HOURLY_METRICS[: len(parts)], "sums": parts})

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.array(pdf["sums"].iloc[0])
        n, mean = total[0], total[1 : steps + 1] / total[0]
        _, vectors = np.linalg.eigh(total[steps + 1 :].reshape(steps, steps) / n - np.outer(mean, mean))
        basis = vectors[:, ::-1].T[: min(components, int(n))]
        return pdf[["device", "metric"]].assign(mean=[mean.tolist()], basis=[basis.tolist()])

    def largest_loss(pdf: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        found = _home_windows(pdf, steps) if len(pdf) else []
        if not len(found) or models.empty:
            return pd.DataFrame(columns=["device", "metric", "loss"])
        losses = [_loss(found[:, HOURLY_METRICS.index(m.metric)], np.array(m.mean), np.array(m.basis.tolist())).max()
                  for m in models.itertuples()]
        return pd.DataFrame({"device": models["station"], "metric": models["metric"], "loss": losses})

    added = (blocks.groupBy("device", "__block").applyInPandas(sums, "device string, metric string, sums array<double>")
             .select("device", "metric", F.posexplode("sums").alias("at", "part"))
             .groupBy("device", "metric", "at").agg(F.sum("part").alias("total"))
             .groupBy("device", "metric").agg(F.array_sort(F.collect_list(F.struct("at", "total")))["total"].alias("sums")))
    shared_dir(spark)
    models = (added.groupBy("device", "metric")
              .applyInPandas(solve, "device string, metric string, mean array<double>, basis array<array<double>>").checkpoint())
    sent = blocks.select(F.col("device").alias("station"), F.col("__block").alias("part")).distinct().join(
        models.withColumnRenamed("device", "station"), "station")
    thresholds = (blocks.groupBy("device", "__block").cogroup(sent.groupBy("station", "part"))
                  .applyInPandas(largest_loss, "device string, metric string, loss double")
                  .groupBy("device", "metric").agg(F.max("loss").alias("threshold")))
    scales = extent.select("device", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"lo_{m}").alias("lo"), width[m].alias("range")) for m in HOURLY_METRICS])).alias("s"))
    return (scales.select("device", "s.*").join(models, ["device", "metric"]).join(thresholds, ["device", "metric"])
            .select("device", "metric", "lo", "range", "mean", "basis", "threshold"))


@job
def reconstruction_anomaly_report(spark: SparkSession, base: str, steps: int = 24, test_rows: int = 24,
                                  model_path: str | None = None, train_model: bool = True) -> DataFrame:
    """Test hours whose preceding 24-hour window reconstructs worse than any training window.

    With ``train_model`` the fitted parameters are written to ``model_path``
    (default: a new folder below the shared folder); otherwise they are read
    from it and only scoring runs.
    """
    path = model_path or scratch_path(spark, "reconstruction-model")
    if train_model:
        fit_reconstructors(spark, base, steps, test_rows).write.mode("overwrite").parquet(path)
    params = spark.read.parquet(path)
    # Only the test hours and the window before the first of them take part.
    recent = top_k(complete_rows(hourly_weather(spark, base)), ["device"], "timestamp", test_rows + steps)
    recent = recent.withColumn("split", F.when(F.col("rank") <= test_rows, "test").otherwise("train"))
    long = profile.long_form(recent, ["device", "timestamp", "split"], HOURLY_METRICS)

    def score(data: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        cols = ["device", "metric", "timestamp", "value", "loss", "threshold", "anomaly"]
        if data.empty or p.empty:
            return pd.DataFrame(columns=cols)
        data = data.sort_values("timestamp").reset_index(drop=True)
        lo, rng, thr = float(p["lo"].iloc[0]), float(p["range"].iloc[0]), float(p["threshold"].iloc[0])
        mu, basis = np.asarray(p["mean"].iloc[0]), np.asarray(p["basis"].iloc[0].tolist())
        x = (data["value"].to_numpy(dtype=float) - lo) / rng
        test = np.nonzero((data["split"] == "test").to_numpy() & (np.arange(len(data)) >= steps))[0]
        if test.size == 0:
            return pd.DataFrame(columns=cols)
        W = np.stack([x[i - steps:i] for i in test])
        loss = _loss(W, mu, basis)
        out = data.iloc[test][["device", "metric", "timestamp", "value"]].copy()
        out["loss"], out["threshold"], out["anomaly"] = loss, thr, loss > thr
        return out[cols]

    schema = "device string, metric string, timestamp timestamp, value double, loss double, threshold double, anomaly boolean"
    return long.groupBy("device", "metric").cogroup(params.groupBy("device", "metric")).applyInPandas(score, schema)


def write_reconstruction_reports(report: DataFrame, out_path: str) -> bool:
    """Flagged rows, one CSV report per (device, metric)."""
    return write_report(report.where("anomaly"), out_path, ("device", "metric"))


# ---------------------------------------------------------------- feature selection

def _mutual_info(complete: DataFrame, bins: int = 10) -> DataFrame:
    """Mutual information of each feature with the target from equal-width bins, per device."""
    cols = [TARGET, *FEATURES]
    rng = complete.groupBy("device").agg(*[F.min(q(c)).alias(f"lo_{c}") for c in cols],
                                         *[F.max(q(c)).alias(f"hi_{c}") for c in cols])
    j = complete.join(rng, "device")

    def b(c: str):
        w = (F.col(f"hi_{c}") - F.col(f"lo_{c}")) / bins
        return F.when(w == 0, F.lit(1)).otherwise(F.least(F.floor((F.col(q(c)) - F.col(f"lo_{c}")) / w).cast("int") + 1, F.lit(bins)))

    long = j.select("device", b(TARGET).alias("tb"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), b(c).alias("fb")) for c in FEATURES])).alias("__f"))
    joint = long.groupBy("device", "__f.feature", "__f.fb", "tb").agg(F.count(F.lit(1)).alias("nxy"))
    n = joint.groupBy("device", "feature").agg(F.sum("nxy").alias("n"))
    nx = joint.groupBy("device", "feature", "fb").agg(F.sum("nxy").alias("nx"))
    ny = joint.groupBy("device", "feature", "tb").agg(F.sum("nxy").alias("ny"))
    t = joint.join(n, ["device", "feature"]).join(nx, ["device", "feature", "fb"]).join(ny, ["device", "feature", "tb"])
    term = (F.col("nxy") / F.col("n")) * F.log((F.col("nxy") * F.col("n")) / (F.col("nx") * F.col("ny")))
    return t.groupBy("device", "feature").agg(F.sum(term).alias("mutual_info"))


def _correlations(complete: DataFrame) -> DataFrame:
    """Pearson correlation of every feature pair and of each feature with the target, per device, in one pass."""
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:]]
    # NULL for a constant column, which corr() would divide by zero for.
    corr = lambda a, b: F.try_divide(F.covar_pop(q(a), q(b)), F.stddev_pop(q(a)) * F.stddev_pop(q(b)))
    aggs = [corr(a, TARGET).alias(f"t|{a}") for a in FEATURES] + [corr(a, b).alias(f"{a}|{b}") for a, b in pairs]
    return complete.groupBy("device").agg(*aggs)


def prune_table(complete: DataFrame, threshold: float = 0.7) -> DataFrame:
    mi = _mutual_info(complete)
    corr = _correlations(complete)
    stats = mi.groupBy("device").agg(F.map_from_entries(F.collect_list(F.struct("feature", "mutual_info"))).alias("mi"))
    table = stats.join(corr, "device")

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        mi_of = dict(row["mi"])
        corr_of = {}
        for c in pdf.columns:
            if "|" in c:
                a, b = c.split("|")
                corr_of[(a, b)] = corr_of[(b, a)] = None if pd.isna(row[c]) else row[c]
        order = sorted(FEATURES, key=lambda f: (-(mi_of.get(f) or 0.0), f))
        kept = []
        for f in order:
            if all(abs(corr_of.get((f, k)) or 0.0) <= threshold for k in kept):
                kept.append(f)
        return pd.DataFrame({"device": row["device"], "feature": FEATURES,
                             "corr_target": [corr_of.get(("t", f)) for f in FEATURES],
                             "mutual_info": [mi_of.get(f) for f in FEATURES],
                             "kept": [f in kept for f in FEATURES]})

    schema = "device string, feature string, corr_target double, mutual_info double, kept boolean"
    return table.groupBy("device").applyInPandas(choose, schema)


@job
def prune_correlated_features(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """Among features correlated above 0.7, keep the one with more mutual information with air temperature."""
    return prune_table(complete_rows(hourly_weather(spark, base)), threshold)


def _training(spark: SparkSession, base: str, fraction: float = 0.2) -> DataFrame:
    """Complete rows per station with ``split``: the last ``ceil(fraction*n)`` rows by time are hold-out."""
    from ..operators.series import ordinal, series_size

    hw = complete_rows(hourly_weather(spark, base))
    numbered = ordinal(hw, ["device"], "timestamp").join(series_size(hw, ["device"]), "device")
    test = F.col("row_number") > F.col("__size") - F.ceil(F.col("__size") * F.lit(fraction))
    return numbered.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("__size")


@job
def rank_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Features ranked by boosted-tree importance for air temperature, per station, on training rows."""
    rows = _training(spark, base).where(F.col("split") == "train").select("device", TARGET, *FEATURES)

    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        imp = trees.boosted_importance(pdf[FEATURES].to_numpy(float), pdf[TARGET].to_numpy(float))
        order = sorted(range(len(FEATURES)), key=lambda i: (-imp[i], FEATURES[i]))
        ranks = {FEATURES[i]: r + 1 for r, i in enumerate(order)}
        return pd.DataFrame({"device": pdf["device"].iloc[0], "feature": FEATURES, "importance": imp,
                             "rank": [ranks[f] for f in FEATURES]})

    return rows.groupBy("device").applyInPandas(rank, "device string, feature string, importance double, rank int")


@job
def feature_selection_regression(spark: SparkSession, base: str, threshold: float = 0.7,
                                 selected_path: str | None = None) -> DataFrame:
    """Select features on training rows, standardise, fit a 100-tree forest and predict the hold-out rows.

    Selection keeps the survivors of correlation pruning (more mutual
    information wins) and ranks them by boosted-tree importance. The selection
    (device, feature, importance, rank) is recorded at ``selected_path``, by
    default in a fresh folder below the shared one.
    """
    rows = _training(spark, base)
    training = rows.where(F.col("split") == "train").drop("split", "row_number")
    kept = prune_table(training, threshold).where("kept").groupBy("device").agg(F.sort_array(F.collect_list("feature")).alias("features"))

    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        feats = list(pdf["features"].iloc[0])
        pdf = pdf.sort_values("timestamp")
        found = pd.DataFrame({"device": pdf["device"].iloc[0], "feature": feats,
                              "importance": trees.boosted_importance(pdf[feats].to_numpy(float), pdf[TARGET].to_numpy(float))})
        found = found.sort_values(["importance", "feature"], ascending=[False, True])
        return found.assign(rank=range(1, len(feats) + 1))

    path = selected_path or scratch_path(spark, "selected-features")
    (training.join(kept, "device").groupBy("device").applyInPandas(rank, "device string, feature string, importance double, rank int")
     .write.mode("overwrite").parquet(path))
    chosen = spark.read.parquet(path).groupBy("device").agg(F.collect_list("feature").alias("features"))
    data = rows.join(chosen, "device")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        feats = [f for f in FEATURES if f in set(pdf["features"].iloc[0])]
        pdf = pdf.sort_values("timestamp")
        tr, te = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
        if tr.empty or te.empty or not feats:
            return pd.DataFrame(columns=["device", "timestamp", "truth", "prediction"])
        X, Xt = tr[feats].to_numpy(float), te[feats].to_numpy(float)
        mu, sd = X.mean(axis=0), X.std(axis=0)
        sd[sd == 0] = 1.0
        pred = trees.forest_predict((X - mu) / sd, tr[TARGET].to_numpy(float), (Xt - mu) / sd)
        return pd.DataFrame({"device": te["device"], "timestamp": te["timestamp"], "truth": te[TARGET], "prediction": pred})

    return data.groupBy("device").applyInPandas(fit, "device string, timestamp timestamp, truth double, prediction double")


def last_holdout_rows(predictions: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` hold-out rows of each station."""
    from ..operators.series import top_k

    return top_k(predictions, ["device"], "timestamp", n).drop("rank")
