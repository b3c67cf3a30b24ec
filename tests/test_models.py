"""Model jobs on built hourly tables: planted spikes, planted copies, a daily-periodic signal.

All rows are made up for the tests; they are written as a small hourly_weather table.
"""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorframe.columns import HOURLY_METRICS
from sensorframe.plans import forecaster, models


def build_hourly(spark, folder, n=1500, spikes=(), copy_target_into=None, seed=7):
    rng = np.random.default_rng(seed)
    t0 = dt.datetime(2024, 1, 1)
    hours = np.arange(n)
    temp = 15 + 8 * np.sin(2 * np.pi * hours / 24) + rng.normal(0, 0.5, n)
    data = {
        "device": ["st"] * n,
        "timestamp": [t0 + dt.timedelta(hours=int(i)) for i in hours],
        "air_temperature": temp,
        "gust_windspeed": rng.gamma(2, 2, n),
        "precipitation": rng.exponential(0.2, n),
        "relative_humidity": 60 - 2 * (temp - 15) + rng.normal(0, 3, n),
        "solar_radiation": np.clip(500 * np.sin(2 * np.pi * (hours - 6) / 24), 0, None) + rng.normal(0, 5, n),
        "wind_direction": rng.uniform(0, 359, n),
        "windspeed": rng.gamma(2, 1, n),
        "atmospheric_pressure": 101 + 0.3 * np.sin(2 * np.pi * hours / 240) + rng.normal(0, 0.05, n),
    }
    pdf = pd.DataFrame(data)
    for i in spikes:
        pdf.loc[i, "windspeed"] = 500.0
    if copy_target_into:
        pdf[copy_target_into] = pdf["air_temperature"]
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(pdf[["device", "timestamp", *HOURLY_METRICS]]).write.mode("overwrite").parquet(
        os.path.join(folder, "hourly_weather.parquet"))
    return folder


def test_isolation_flags_planted_spikes(spark, workdir):
    base = build_hourly(spark, os.path.join(workdir, "iso"), n=600, spikes=(100, 400))
    scored = models.isolation_anomaly_report(spark, base).where("metric = 'windspeed'").toPandas()
    spikes = scored[scored["value"] == 500.0]
    assert len(spikes) == 2 and spikes["outlier"].all()
    assert scored["score"].between(-0.5, 0.5).all()
    bulk = scored[(scored["value"] - scored["value"].median()).abs() < 0.5]
    assert bulk["score"].min() > spikes["score"].max()
    ranges = models.isolation_outlier_ranges(spark, base).where("metric = 'windspeed'").toPandas()
    assert (ranges["upper"] >= ranges["lower"]).all()
    assert not ((ranges["lower"] <= scored["value"].median()) & (ranges["upper"] >= scored["value"].median())).any()


def test_isolation_scores_ignore_row_order_and_series_length(spark):
    """Made-up series of 5,000 hours; 10 trees of 32 readings draw from 320 of them."""
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"device": "st", "metric": "m", "timestamp": pd.date_range("2022-01-01", periods=5000, freq="h"),
                         "value": np.append(rng.normal(0, 1, 4999), 60.0)})
    found = []
    for order in (rows, rows.sample(frac=1, random_state=1)):
        df = spark.createDataFrame(order).repartition(7)
        found.append(models.score_readings(df, n_trees=10, max_samples=32).toPandas().sort_values("timestamp", ignore_index=True))
    pd.testing.assert_frame_equal(*found)
    assert len(found[0]) == 5000 and found[0]["outlier"].iloc[-1]
    # The spike is not among the drawn readings, so it scores as the largest of these does.
    assert not found[0]["outlier"][rows["value"].abs() < 0.5].any()


def test_planted_copy_is_kept_ranked_first_and_predicts(spark, workdir):
    base = build_hourly(spark, os.path.join(workdir, "copy"), n=800, copy_target_into="solar_radiation")
    kept = {r.feature: r.kept for r in models.prune_correlated_features(spark, base).collect()}
    assert kept["solar_radiation"]
    ranks = {r.feature: r.rank for r in models.rank_feature_importance(spark, base).collect()}
    assert ranks["solar_radiation"] == 1
    imps = [r.importance for r in models.rank_feature_importance(spark, base).collect()]
    assert math.isclose(sum(imps), 1.0, rel_tol=1e-9) and min(imps) >= 0
    pred = models.feature_selection_regression(spark, base).toPandas()
    assert len(pred) == math.ceil(0.2 * 800)
    assert (pred["truth"] - pred["prediction"]).abs().mean() < 0.3


def test_forecaster_beats_last_value_on_daily_signal(spark, workdir):
    base = build_hourly(spark, os.path.join(workdir, "fc"), n=4000)
    fc = forecaster.temperature_forecast_model(spark, base).toPandas()
    assert not fc.empty and set(fc["step"]) == set(range(1, 73))
    hw = spark.read.parquet(os.path.join(base, "hourly_weather.parquet")).toPandas().sort_values("timestamp")
    last = dict(zip(hw["timestamp"].shift(-1), hw["air_temperature"]))
    fc["last"] = fc["origin"].map(last)
    assert (fc["truth"] - fc["prediction"]).abs().mean() < (fc["truth"] - fc["last"]).abs().mean()


def test_forecasts_by_blocks_equal_a_fit_on_the_whole_series(spark, workdir):
    base = build_hourly(spark, os.path.join(workdir, "fc"), n=900)
    size = {"history": 50, "step": 7, "horizon": 5}
    found = forecaster.temperature_forecast_model(spark, base, block=1, **size)  # blocks take twice a sample's rows at least
    mae = forecaster.forecast_mae(found).first()["mae"]
    found = found.toPandas().sort_values(["origin", "step"])
    hw = spark.read.parquet(os.path.join(base, "hourly_weather.parquet")).toPandas().sort_values("timestamp").dropna(subset=forecaster.INPUTS)
    raw, split = hw[forecaster.INPUTS].to_numpy(), int(len(hw) * 0.7)
    z = (raw - raw[:split].mean(0)) / raw[:split].std(0)
    pick = lambda low, high: range(low + 50, high - 5 + 1)
    inputs = lambda rows: np.array([[*z[i - 50 : i : 7].ravel(), 1.0] for i in rows])
    labels = lambda rows: np.array([raw[i : i + 5, 1] for i in rows])
    x, y = inputs(pick(0, split)), labels(pick(0, split))
    weights = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ y)
    rows = pick(split, len(hw))
    np.testing.assert_allclose(found["prediction"], (inputs(rows) @ weights).ravel(), atol=1e-8)
    np.testing.assert_array_equal(found["truth"], labels(rows).ravel())
    assert list(found["origin"][::5]) == list(hw["timestamp"].iloc[rows.start : rows.stop])
    assert math.isclose(mae, np.abs(inputs(rows) @ weights - labels(rows)).mean())


def test_reconstruction_scores_only_test_rows_and_reloads(spark, workdir):
    base = build_hourly(spark, os.path.join(workdir, "rec"), n=400, spikes=(390,))
    path = os.path.join(workdir, "model")
    first = models.reconstruction_anomaly_report(spark, base, model_path=path)
    rows = first.toPandas()
    assert len(rows) == 24 * len(HOURLY_METRICS)
    later = rows[(rows["metric"] == "windspeed") & (rows["timestamp"] > pd.Timestamp("2024-01-17 06:00"))]
    assert later["anomaly"].any()
    again = models.reconstruction_anomaly_report(spark, base, model_path=path, train_model=False).toPandas()
    assert sorted(again["loss"].round(9)) == sorted(rows["loss"].round(9))


def test_reconstruction_by_blocks_equals_a_fit_on_the_whole_series(spark, workdir):
    base = build_hourly(spark, os.path.join(workdir, "rec"), n=400)
    found = {r.metric: r for r in models.fit_reconstructors(spark, base, block=1).collect()}  # blocks take twice a window's rows at least
    hw = spark.read.parquet(os.path.join(base, "hourly_weather.parquet")).toPandas().sort_values("timestamp")
    assert found.keys() == set(HOURLY_METRICS)
    for metric, model in found.items():
        x = hw[metric].to_numpy()[:-24]
        w = np.lib.stride_tricks.sliding_window_view((x - x.min()) / (x.max() - x.min()), 24)
        _, _, basis = np.linalg.svd(w - w.mean(0), full_matrices=False)
        errors = np.abs((w - w.mean(0)) @ basis[:4].T @ basis[:4] + w.mean(0) - w).mean(1)
        assert model.threshold == pytest.approx(errors.max(), rel=1e-6)
        assert (model.lo, model.range) == (x.min(), x.max() - x.min())
