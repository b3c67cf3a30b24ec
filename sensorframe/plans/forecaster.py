"""Multi-step air temperature forecasts per station, fitted and applied in blocks of rows.

A ridge regression needs only the products of its samples, and these add up over blocks. So no task holds a whole series:
each sums the products of one block, the sums are added in two steps, and the solved weights go back to every block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.series import block_frames, ordinal
from ..session import job
from .stored import hourly_weather

TARGET = "air_temperature"
INPUTS = ["atmospheric_pressure", TARGET, "relative_humidity"]
MERGED = 64  # blocks whose sums are added in one task before the rest


def scaled_blocks(rows: DataFrame, train_fraction: float, before: int, after: int, block: int) -> DataFrame:
    """Rows in overlapping blocks with their number ``__i``, the series' ``size`` and ``split``, and scaled inputs ``z_*``."""
    numbered = ordinal(rows, ["device"], "timestamp", out="__i")
    sizes = (numbered.groupBy("device").agg(F.count("*").alias("size"))
             .withColumn("split", F.floor(F.col("size") * F.lit(float(train_fraction)))))
    numbered = numbered.join(sizes, "device")
    scale = numbered.where(F.col("__i") <= F.col("split")).groupBy("device").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in INPUTS], *[F.stddev_pop(c).alias(f"sd_{c}") for c in INPUTS])
    scaled = [((F.col(c) - F.col(f"mean_{c}")) / F.when(F.col(f"sd_{c}") > 0, F.col(f"sd_{c}")).otherwise(1.0)).alias(f"z_{c}") for c in INPUTS]
    return block_frames(numbered.join(scale, "device").select("device", "timestamp", "__i", "size", "split", TARGET, *scaled), ["device"], "__i", before, after, block)


@job
def temperature_forecast_model(spark: SparkSession, base: str, history: int = 720, step: int = 6, horizon: int = 72,
                               train_fraction: float = 0.7, ridge: float = 1.0, block: int = 8192) -> DataFrame:
    """72-hour air temperature forecasts from 720 hours of three standardised features, per station.

    A direct multi-output ridge regression is fitted on training samples and evaluated on validation origins; samples whose
    rows cross the split are dropped. Stations too short for a sample on either side have no forecasts.
    """
    rows = hourly_weather(spark, base).dropna(how="any", subset=INPUTS).select("device", "timestamp", *INPUTS)
    blocks = scaled_blocks(rows, train_fraction, history, horizon - 1, block)
    width = 3 * -(-history // step) + 1

    def samples(pdf: pd.DataFrame, train: bool) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        """The block's rows that forecasts start at, their inputs and the temperatures from there on."""
        pdf = pdf.sort_values("__i").reset_index(drop=True)
        low, high = (0, pdf["split"]) if train else (pdf["split"], pdf["size"])
        starts = pdf[pdf["__home"] & (pdf["__i"] - 1 - history >= low) & (pdf["__i"] - 1 + horizon <= high)]
        at = starts.index.to_numpy()[:, None]
        inputs = pdf[[f"z_{c}" for c in INPUTS]].to_numpy()[at + np.arange(-history, 0, step)].reshape(len(at), width - 1)
        return starts, np.hstack([inputs, np.ones((len(at), 1))]), pdf[TARGET].to_numpy()[at + np.arange(horizon)]

    def products(pdf: pd.DataFrame) -> pd.DataFrame:
        _, x, y = samples(pdf, train=True)
        found = [(pdf["device"].iloc[0], pdf["__block"].iloc[0] // MERGED, (x.T @ np.hstack([x, y])).tobytes())] if len(x) else []
        return pd.DataFrame(found, columns=["device", "merged", "sums"])

    def added(pdf: pd.DataFrame) -> np.ndarray:
        total = np.zeros((width, width + horizon))
        for part in pdf["sums"]:
            total += np.frombuffer(part).reshape(total.shape)
        return total

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"device": pdf["device"].iloc[:1], "sums": [added(pdf).tobytes()]})

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        total = added(pdf)
        weights = np.linalg.solve(total[:, :width] + ridge * np.eye(width), total[:, width:])
        return pd.DataFrame({"device": pdf["device"].iloc[:1], "weights": [weights.tobytes()]})

    def forecast(pdf: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        columns = ["device", "origin", "step", "truth", "prediction"]
        if pdf.empty or weights.empty:
            return pd.DataFrame(columns=columns)
        starts, x, y = samples(pdf, train=False)
        found = x @ np.frombuffer(weights["weights"].iloc[0]).reshape(width, horizon)
        return pd.DataFrame({"device": pdf["device"].iloc[0], "origin": np.repeat(starts["timestamp"].to_numpy(), horizon),
                             "step": np.tile(np.arange(1, horizon + 1), len(x)), "truth": y.ravel(), "prediction": found.ravel()})

    weights = (blocks.groupBy("device", "__block").applyInPandas(products, "device string, merged long, sums binary")
               .groupBy("device", "merged").applyInPandas(merge, "device string, sums binary")
               .groupBy("device").applyInPandas(solve, "device string, weights binary"))
    sent = (blocks.select(F.col("device").alias("station"), F.col("__block").alias("part")).distinct()
            .join(weights.withColumnRenamed("device", "station"), "station"))
    return (blocks.groupBy("device", "__block").cogroup(sent.groupBy("station", "part"))
            .applyInPandas(forecast, "device string, origin timestamp, step int, truth double, prediction double"))


def forecast_mae(forecasts: DataFrame) -> DataFrame:
    """Validation mean absolute error per station."""
    return forecasts.groupBy("device").agg(F.avg(F.abs(F.col("truth") - F.col("prediction"))).alias("mae"))
