"""How much each signal foretells the next fault: a logistic model fitted by Newton's method, with the sums taken by Spark."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch import store
from tidewatch.functions.dates import utc_month
from tidewatch.functions.scoring import COMPOSITE_WEIGHTS
from tidewatch.operators.assessments import cable_risk_by_month
from tidewatch.operators.latest import is_active
from tidewatch.session import new_run_dir

SIGNALS = ["incident_score", "weather_score", "news_score"]


def fault_examples(
    cables: DataFrame, incidents: DataFrame, weather: DataFrame, news: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Each cable's signals in a month, and whether a fault was detected on it in the next one (``fault``, 0 or 1).

    Equal examples are one row with their number in ``examples``. Signals are weights of
    statuses and levels and one number per zone and month, so there are few of
    them at any number of cables.
    """
    signals = cable_risk_by_month(cables, incidents, weather, news, first_month, last_month)
    faults = incidents.where(is_active(F.col("status"))).select(
        "cable_id", F.add_months(utc_month(F.col("detected_at")), -1).alias("month"), F.lit(1).alias("fault")
    ).distinct()
    return signals.join(faults, ["cable_id", "month"], "left").groupBy(*SIGNALS, F.coalesce("fault", F.lit(0)).alias("fault")).agg(
        F.count("*").alias("examples")
    )


def _sums(examples: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and curvature of the mean log loss at ``weights`` (intercept first)."""
    x = [F.lit(1.0), *(F.col(c) for c in SIGNALS)]
    margin = sum((F.lit(float(w)) * c for w, c in zip(weights, x, strict=True)), F.lit(0.0))
    chance = 1 / (1 + F.exp(-F.col("margin")))
    loss = F.greatest("margin", F.lit(0.0)) + F.log1p(F.exp(-F.abs("margin"))) - F.col("fault") * F.col("margin")
    total = lambda c: F.sum(F.col("examples") * c)
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    row = examples.withColumn("margin", margin).agg(
        total(F.lit(1.0)), total(loss), *(total((chance - F.col("fault")) * c) for c in x), *(total(chance * (1 - chance) * x[i] * x[j]) for i, j in pairs)
    ).first()
    n, loss_sum, *rest = row
    curve = np.zeros((len(x), len(x)))
    for (i, j), value in zip(pairs, rest[len(x) :], strict=True):
        curve[i, j] = curve[j, i] = value / n
    return loss_sum / n, np.array(rest[: len(x)]) / n, curve


def fitted_weights(examples: DataFrame, penalty: float = 0.005, most_steps: int = 100) -> np.ndarray | None:
    """Intercept and weights that minimise the mean log loss plus ``penalty`` times the squared weights.

    None if all examples have the same outcome, since the intercept would then grow without end.
    A step that does not lower the loss is halved.
    """
    if examples.select("fault").distinct().count() < 2:
        return None
    held = 2 * penalty * np.array([0.0] + [1.0] * len(SIGNALS))
    at = lambda w: (lambda loss, slope, curve: (loss + held @ w**2 / 2, slope + held * w, curve + np.diag(held)))(*_sums(examples, w))
    weights = np.zeros(len(SIGNALS) + 1)
    loss, slope, curve = at(weights)
    for _ in range(most_steps):
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-9:
            break
        following = at(weights - step)
        while following[0] > loss + 1e-12 and np.abs(step).max() >= 1e-9:
            step /= 2
            following = at(weights - step)
        weights, (loss, slope, curve) = weights - step, following
    return weights


def score_weight_fit(
    cables: DataFrame, incidents: DataFrame, weather: DataFrame, news: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """The fitted weight of each signal next to the one that the composite score uses; no rows if all outcomes are equal."""
    spark = cables.sparkSession
    examples = store.write(fault_examples(cables, incidents, weather, news, first_month, last_month), new_run_dir(spark, "fault_examples"))
    weights = fitted_weights(examples)
    used = [None, *(COMPOSITE_WEIGHTS[c.removesuffix("_score")] for c in SIGNALS)]
    terms = ["intercept", *COMPOSITE_WEIGHTS]
    rows = [] if weights is None else list(zip(terms, weights.tolist(), used, strict=True))
    return spark.createDataFrame(rows, "term string, fitted_weight double, used_weight double")
