"""Least-squares fit of the one-step climate model.

The fit needs only the Gram matrix ``X'X`` and ``X'y`` of each model: a handful
of sums over the rows, aggregated in one distributed pass (combined map-side).
The small normal equations are then solved on the driver with the
pseudo-inverse, which gives the minimum-norm solution when the coefficients
are not unique (for instance when a level never varies).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph import session
from thermograph.sinks.tables import stored

# Terms of each model, in coefficient order.
TEMPERATURE_TERMS = ["prev", "outdoor", "heating", "cooling", "intercept"]
HUMIDITY_TERMS = ["prev", "outdoor", "ventilation", "intercept"]

# The fixed formula the sensor uses, for comparison.
SENSOR_FORMULA = {
    "temperature": {"prev": 0.5, "outdoor": 0.5, "heating": 1.0, "cooling": -1.0, "intercept": 0.0},
    "humidity": {"prev": 0.5, "outdoor": 0.5, "ventilation": -1.0, "intercept": 0.0},
}


def least_squares(rows: DataFrame, features: list[Column], target: Column) -> tuple[np.ndarray, int]:
    """Coefficients (minimum norm) and the number of rows; no rows give NaN.

    Columns are scaled to equal length before the system is solved, so one with
    huge values does not hide what the others explain.
    """
    x, k = [f.cast("double") for f in features], len(features)
    y = target.cast("double")
    upper = [(i, j) for i in range(k) for j in range(i, k)]
    n, *sums = rows.agg(F.count(F.lit(1)), *(F.sum(x[i] * x[j]) for i, j in upper), *(F.sum(f * y) for f in x)).first()
    if not n:
        return np.full(k, np.nan), 0
    xtx, xty = np.zeros((k, k)), np.array(sums[len(upper):], float)
    for (i, j), value in zip(upper, sums):
        xtx[i, j] = xtx[j, i] = value
    length = np.sqrt(np.diag(xtx))
    length[length == 0] = 1.0
    return np.linalg.pinv(xtx / length[:, None] / length, rcond=1e-12, hermitian=True) @ (xty / length) / length, n


def fit(spark: SparkSession, expected_df: DataFrame) -> DataFrame:
    """Coefficients of both models: ``metric, term, coefficient, rows``.

    ``expected_df`` is the expected-readings table with ``prev_h``/``prev_t``
    (null when the sensor had no earlier value) and ``weather_seq``. Rows need
    the observed metric, an earlier value of it, and a weather message in force.
    """
    base = expected_df.where(F.col("weather_seq").isNotNull()).select(
        "temperature", "humidity", "prev_t", "prev_h", "out_tempc", "out_humidity", "heating", "cooling", "ventilation")
    base = stored(base, session.scratch_path(spark, "model-rows"))  # both models read them
    t_rows = base.where(F.col("temperature").isNotNull() & F.col("prev_t").isNotNull())
    h_rows = base.where(F.col("humidity").isNotNull() & F.col("prev_h").isNotNull())
    one = F.lit(1.0)
    out = []
    for metric, terms, rows, features in (
            ("temperature", TEMPERATURE_TERMS, t_rows, ["prev_t", "out_tempc", "heating", "cooling"]),
            ("humidity", HUMIDITY_TERMS, h_rows, ["prev_h", "out_humidity", "ventilation"])):
        coef, n = least_squares(rows, [*map(F.col, features), one], F.col(metric))
        out += [(metric, term, None if np.isnan(c) else float(c), n) for term, c in zip(terms, coef)]
    return spark.createDataFrame(out, "metric string, term string, coefficient double, rows long")
