"""Impute utilization for billed days that have no valid reading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, day, isnull, log, tanh, when

from spendloom.functions.columns import clamp, or_zero, all_not_null
from spendloom.functions.dates import is_weekend, month_start
from spendloom.functions.money import cents_as_double
from spendloom.functions.utilization import valid_utilization
from spendloom.scaling.groups import apply_with_single_shuffle
from spendloom.scaling.scratch import checkpoint
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY

# Ridge penalties that shrink each effect towards zero when a resource has few readings.
COST_PENALTY = 0.1
WEEKEND_PENALTY = 1.0
MONTH_PENALTY = 2.0

DEFAULT_UTILIZATION = 50.0


def estimate_utilization(
    costs: DataFrame, held_out_days: Sequence[int] = (7, 17, 27)
) -> DataFrame:
    """Return an ``estimate`` for each resource and day that is unmeasured or held out for model evaluation.

    Fits a ridge regression per resource on the day's cost relative to its month and a weekend indicator,
    plus a monthly effect. Readings on the ``held_out_days`` of each month are excluded from all
    fitting. ``naive``, the resource's mean reading, is the baseline for evaluating the model.
    """
    is_held_out = day("date").isin(list(held_out_days))
    daily_estimates = apply_with_single_shuffle(
        costs.filter(all_not_null(*CHARGE_KEY)),
        RESOURCE_KEY,
        lambda charges: _compute_daily_estimates(charges, is_held_out),
    )

    # The global mean is only needed for resources without any reading, so observe it during the same pass.
    observation = Observation()
    global_mean = avg(col("known").cast("decimal(18,14)")).cast("double")
    days_to_impute = daily_estimates.observe(
        observation, global_mean.alias("mean")
    ).filter(isnull("known"))
    estimates = checkpoint(
        days_to_impute.select(*CHARGE_KEY, "measured", "naive", "estimate")
    )
    fallback = (
        DEFAULT_UTILIZATION
        if observation.get["mean"] is None
        else observation.get["mean"]
    )
    return estimates.fillna(fallback, ["naive", "estimate"])


def _compute_daily_estimates(charges: DataFrame, is_held_out: Column) -> DataFrame:
    """Return one row per resource and day. ``naive`` and ``estimate`` are null if the resource has no ``known`` reading."""
    positive_cents = when(cents_as_double() > 0, cents_as_double())
    daily_readings = (
        charges.groupBy(*CHARGE_KEY)
        .agg(
            avg(valid_utilization()).alias("measured"),
            log(avg(positive_cents)).alias("log_cost"),
        )
        .withColumns(
            {"known": when(~is_held_out, col("measured")), "month": month_start()}
        )
    )

    # Each window has one row per day. The fixed ordering makes floating-point sums deterministic.
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    resource_window = (
        Window.partitionBy(*RESOURCE_KEY)
        .orderBy("month", "date")
        .rowsBetween(*unbounded_frame)
    )
    month_window = (
        Window.partitionBy(*RESOURCE_KEY, "month")
        .orderBy("date")
        .rowsBetween(*unbounded_frame)
    )

    residual = col("known") - col("predicted")
    month_effect = or_zero(F.sum(residual).over(month_window)) / (
        count("known").over(month_window) + MONTH_PENALTY
    )
    return (
        daily_readings.withColumn("naive", avg("known").over(resource_window))
        .withColumns(
            {
                "excess": col("known") - col("naive"),
                "dearness": or_zero(
                    tanh(col("log_cost") - avg("log_cost").over(month_window))
                ),
                "weekend": is_weekend().cast("double") - 2 / 7,
            }
        )
        .withColumn("predicted", col("naive") + _ridge_prediction(resource_window))
        .withColumn(
            "estimate",
            when(
                all_not_null("naive"),
                clamp(col("predicted") + month_effect, 0.0, 100.0),
            ),
        )
        .select(*CHARGE_KEY, "measured", "known", "naive", "estimate")
    )


def _ridge_prediction(resource_window: WindowSpec) -> Column:
    """Predict ``excess`` from ``dearness`` (relative cost) and ``weekend``, using Cramer's rule on the normal equations."""

    def dot(left: str, right: str) -> Column:
        return or_zero(
            F.sum(when(all_not_null("known"), col(left) * col(right))).over(
                resource_window
            )
        )

    xtx_cost = dot("dearness", "dearness") + COST_PENALTY
    xtx_weekend = dot("weekend", "weekend") + WEEKEND_PENALTY
    xtx_cross = dot("dearness", "weekend")
    xty_cost = dot("dearness", "excess")
    xty_weekend = dot("weekend", "excess")
    return (
        (xty_cost * xtx_weekend - xty_weekend * xtx_cross) * col("dearness")
        + (xty_weekend * xtx_cost - xty_cost * xtx_cross) * col("weekend")
    ) / (xtx_cost * xtx_weekend - xtx_cross * xtx_cross)
