"""Estimate the probability that an order will be cancelled.

The baseline odds are multiplied by one factor for the customer and one for the order amount.
Each group's factor comes from its cancellation rate, shrunk towards the global rate (empirical
Bayes). Shrinkage is stronger for small groups and when between-group variance is low. Fitting
therefore takes one aggregation per factor, regardless of table size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log2,
    rint,
    zeroifnull,
)

from martworks.operators.skew import skew_join
from martworks.scratch import materialize
from martworks.session import map_in_parallel

FACTORS = (("customer_id",), ("currency", "_amount_band"))
# Bounds on the estimated intraclass correlation.
MIN_CORRELATION = 1e-6
MAX_CORRELATION = 0.5


@dataclass(frozen=True)
class CancellationModel:
    """Baseline log odds of cancellation, plus an additive effect per factor."""

    log_odds: float
    # Maps each factor's columns to a materialized table of their values and log-odds ``_effect``.
    effects: Mapping[tuple[str, ...], DataFrame]

    @classmethod
    def fit(cls, orders: DataFrame) -> CancellationModel:
        """Fit the model on the cancelled and completed rows of ``orders``."""
        status = col("status")
        closed_orders = _with_amount_band(
            orders.filter(status.isin("cancelled", "completed"))
        )

        def fit_factor(factor: tuple[str, ...]) -> tuple[float, DataFrame]:
            group_counts = closed_orders.groupBy(*factor).agg(
                count("*").alias("n"),
                count_if(status == "cancelled").alias("cancelled"),
            )
            return _estimate_effects(materialize(group_counts), factor)

        log_odds, effects = zip(
            *map_in_parallel(orders.sparkSession, fit_factor, FACTORS)
        )
        return cls(log_odds[0], dict(zip(FACTORS, effects)))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a ``risk`` column. Unseen customers and amount bands contribute no effect."""
        scored = _with_amount_band(orders).withColumn("_log_odds", lit(self.log_odds))
        for factor, effects in self.effects.items():
            scored = skew_join(scored, effects, factor, null_safe=True)
            scored = scored.withColumn(
                "_log_odds", col("_log_odds") + zeroifnull("_effect")
            )
            scored = scored.drop("_effect")
        return scored.select(
            *orders.columns, (1 / (1 + exp(-col("_log_odds")))).alias("risk")
        )


def _with_amount_band(orders: DataFrame) -> DataFrame:
    """Bucket positive amounts into log2 bands; all other amounts get a null band."""
    return orders.withColumn("_amount_band", rint(log2("amount")))


def _estimate_effects(
    counts: DataFrame, factor: tuple[str, ...]
) -> tuple[float, DataFrame]:
    """Return the baseline log odds and each group's offset from the baseline."""
    n = col("n").cast("double")
    cancelled = col("cancelled").cast("double")
    moments = {
        "groups": lit(1),
        "orders": n,
        "cancelled": cancelled,
        "squared_sizes": n * n,
        "squared_rates": cancelled * cancelled / n,
    }
    (sums,) = counts.agg(
        *(zeroifnull(F.sum(v)).alias(k) for k, v in moments.items())
    ).collect()
    base_rate = (sums.cancelled + 0.5) / (sums.orders + 1)
    prior_weight = 1 / _estimate_correlation(sums, base_rate) - 1
    log_odds = math.log(base_rate / (1 - base_rate))
    effect = (
        _logit((cancelled + prior_weight * base_rate) / (n + prior_weight)) - log_odds
    )
    return log_odds, counts.select(*factor, effect.alias("_effect"))


def _estimate_correlation(sums: Row, rate: float) -> float:
    """Estimate the intraclass correlation (overdispersion) by the method of moments."""
    if not 1 < sums.groups < sums.orders:
        return MIN_CORRELATION
    chi_square = (sums.squared_rates - sums.cancelled**2 / sums.orders) / (
        rate * (1 - rate)
    )
    dof = sums.groups - 1
    denominator = sums.orders - sums.squared_sizes / sums.orders - dof
    return min(MAX_CORRELATION, max(MIN_CORRELATION, (chi_square - dof) / denominator))


def _logit(rate: Column) -> Column:
    return log(rate / (1 - rate))
