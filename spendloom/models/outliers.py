"""Multivariate outlier scores for charges, based on cost, utilization and calendar position.

The features are a charge's *price* (its log cost) and its *load* (a valid utilization reading).
A *cell* groups either the weekdays or the weekend days of one resource in one month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    covar_pop,
    exp,
    expm1,
    greatest,
    hypot,
    least,
    lit,
    log,
    median,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from spendloom.functions.columns import clamp, or_zero
from spendloom.functions.dates import is_weekend, month_start
from spendloom.functions.utilization import valid_utilization
from spendloom.operators.events import with_event_multiplier
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY

# Prior standard deviations for each resource, and the prior's weight as an equivalent number of charges.
PRIOR_DEVIATIONS = {"price": 0.1, "load": 5.0}
PRIOR_CHARGES = 5

# Lower bound on a resource's price standard deviation. Without it, any change in a flat fee would
# outrank charges that are many times too high.
MIN_PRICE_DEVIATION = 0.1

# Prior weight, in charges, of the global rate of credits, zero costs or invalid readings when smoothing a resource's rate.
PRIOR_RATE_CHARGES = 100

# A charge is a "combination" outlier if its joint distance exceeds this threshold but neither z-score does alone.
NOTABLE_SCORE = 3.0

_CELL_KEY = (*RESOURCE_KEY, "month_start", "on_weekend")
_EPSILON = 1e-9


def score_outliers(costs: DataFrame, events: DataFrame) -> DataFrame:
    """Return every charge with its expected values, its ``outlier_score`` and the ``main_factor`` driving the score.

    For each resource, the model estimates the baseline price and load per cell, whether cost follows planned
    events, and the price-load correlation. The score is the Mahalanobis distance from the expected values and
    rarely exceeds 4 by chance. It detects anomalies that a cost threshold misses: weekday-level cost on a
    Sunday, an idle resource billed at full price, or cost that is inconsistent with load.

    The distance is undefined for credits, zero costs and invalid readings. Each instead contributes a distance
    whose tail probability equals its rate for the resource, so a monthly refund scores lower than a one-off.
    """
    costs_with_cell_key = costs.withColumns(
        {"month_start": month_start(), "on_weekend": is_weekend()}
    )
    charges = with_event_multiplier(costs_with_cell_key, events)
    expected_price = col("usual_price") + when(
        col("follows_events"), log("event_multiplier")
    ).otherwise(0.0)
    cells = checkpoint(_summarize_cells(charges))
    log_residual = log("cost") - expected_price
    # Use relative change for decreases, which is bounded at -100%. In log space, one cent would outrank any overcharge.
    price_residual = when(log_residual < 0, expm1(log_residual)).otherwise(log_residual)
    standardized = (
        LookupTable(_estimate_cell_baselines(cells))
        .join(charges, _CELL_KEY, null_safe=True)
        .select(
            *CHARGE_KEY,
            "cost",
            "utilization",
            exp(expected_price).alias("expected_cost"),
            col("usual_load").alias("expected_utilization"),
            (price_residual / col("price_deviation")).alias("cost_z"),
            ((valid_utilization() - col("usual_load")) / col("load_deviation")).alias(
                "utilization_z"
            ),
            "correlation",
            *(
                when(condition, col(f"{name}_z")).alias(f"{name}_z")
                for name, condition in _anomaly_conditions().items()
            ),
        )
    )

    price_z = col("cost_z")
    load_z = col("utilization_z")
    correlation = col("correlation")
    mahalanobis = hypot(
        price_z, (load_z - correlation * price_z) / sqrt(1 - correlation * correlation)
    )
    max_abs_z = greatest(F.abs(price_z), F.abs(load_z))
    distance = coalesce(mahalanobis, max_abs_z)
    factor = (
        when(
            (mahalanobis > NOTABLE_SCORE) & (max_abs_z <= NOTABLE_SCORE), "combination"
        )
        .when(F.abs(price_z) == max_abs_z, "cost")
        .when(F.abs(load_z) == max_abs_z, "utilization")
    )
    anomaly_scores = {name: col(f"{name}_z") for name in _anomaly_conditions()}
    max_score = greatest(distance, *anomaly_scores.values())
    score_columns = {
        "outlier_score": sqrt(
            sum(
                or_zero(score * score) for score in (distance, *anomaly_scores.values())
            )
        ),
        "main_factor": coalesce(
            *(when(score == max_score, name) for name, score in anomaly_scores.items()),
            factor,
        ),
    }
    return standardized.withColumns(score_columns).drop(
        "correlation", *(f"{name}_z" for name in anomaly_scores)
    )


def _anomaly_conditions() -> dict[str, Column]:
    return {
        "credit": col("cost") < 0,
        "zero_cost": col("cost") == 0,
        "invalid_reading": ~col("utilization").between(0, 100),
    }


def _summarize_cells(charges: DataFrame) -> DataFrame:
    """Compute ``price`` and ``load`` statistics per cell. Price statistics exclude credits and zero costs.

    Prices are adjusted for planned events unless that increases the resource's variance, as it does for flat fees.
    """
    gross_price = log("cost")
    load = valid_utilization().cast("double")
    cells = charges.groupBy(*_CELL_KEY).agg(
        F.count("*").alias("charges"),
        *(
            count_if(condition).alias(name)
            for name, condition in _anomaly_conditions().items()
        ),
        _summary(gross_price, load).alias("gross"),
        _summary(gross_price - log("event_multiplier"), load).alias("net"),
        _summary(load).alias("load"),
    )
    variance_reduction = col("gross.count") * (
        col("gross.variance") - col("net.variance")
    )
    return cells.withColumn(
        "follows_events",
        or_zero(F.sum(variance_reduction).over(Window.partitionBy(*RESOURCE_KEY)))
        > -_EPSILON,
    ).withColumn(
        "price", when(col("follows_events"), col("net")).otherwise(col("gross"))
    )


def _summary(value: Column, covariate: Column | None = None) -> Column:
    """Aggregate the count, trimmed mean (excluding min and max), variance and optional correlation with ``covariate``."""
    count = F.count(value)
    trimmed_mean = (F.sum(value) - F.min(value) - F.max(value)) / (count - 2)
    stats = {
        "count": count,
        "mean": when(count > 2, trimmed_mean).otherwise(
            try_divide(F.sum(value), count)
        ),
        "variance": when(count > 1, var_pop(value) * count / (count - 1)),
    }
    if covariate is not None:
        stddev_product = sqrt(var_pop(value) * var_pop(covariate))
        is_estimable = (count >= PRIOR_CHARGES) & (stddev_product > _EPSILON)
        stats["correlation"] = when(
            is_estimable, covar_pop(value, covariate) / stddev_product
        )
    return struct(*(stat.alias(name) for name, stat in stats.items()))


def _estimate_cell_baselines(cells: DataFrame) -> DataFrame:
    """Estimate each cell's baseline price and load, and its resource's standard deviations and correlation.

    Resource-level statistics are medians over cells (two per month), so they are robust to a few cells with spikes.
    """
    resource_window = Window.partitionBy(*RESOURCE_KEY)
    day_type_window = Window.partitionBy(*RESOURCE_KEY, "on_weekend")

    def estimate_baseline(name: str) -> Column:
        """Return the cell's mean, shrinking sparse cells towards the resource's mean for that day type across months."""
        count = col(f"{name}.count")
        mean = col(f"{name}.mean")
        pooled_mean = try_divide(
            F.sum(count * mean).over(day_type_window),
            F.sum(count).over(day_type_window),
        )
        return pooled_mean + or_zero(mean - pooled_mean) * least(
            count / PRIOR_CHARGES, lit(1.0)
        )

    def shrink_to_prior(name: str, stat: str, prior: float) -> Column:
        degrees_of_freedom = F.sum(greatest(col(f"{name}.count") - 1, lit(0))).over(
            resource_window
        )
        resource_median = median(f"{name}.{stat}").over(resource_window)
        return prior + or_zero(resource_median - prior) * degrees_of_freedom / (
            degrees_of_freedom + PRIOR_CHARGES
        )

    global_rates = cells.agg(
        *(
            or_zero(F.sum(name) / F.sum("charges")).alias(name)
            for name in _anomaly_conditions()
        )
    ).first()

    def score_rarity(name: str) -> Column:
        """Return the distance whose tail probability among normal charges equals this anomaly's smoothed rate."""
        smoothed_count = (
            F.sum(name).over(resource_window) + PRIOR_RATE_CHARGES * global_rates[name]
        )
        return sqrt(
            F.abs(
                2
                * log(
                    smoothed_count
                    / (F.sum("charges").over(resource_window) + PRIOR_RATE_CHARGES)
                )
            )
        )

    price_stddev, load_stddev = (
        sqrt(shrink_to_prior(name, "variance", prior**2))
        for name, prior in PRIOR_DEVIATIONS.items()
    )
    floored_price_stddev = greatest(price_stddev, lit(MIN_PRICE_DEVIATION))
    return cells.select(
        *_CELL_KEY,
        *(score_rarity(name).alias(f"{name}_z") for name in _anomaly_conditions()),
        "follows_events",
        *(estimate_baseline(name).alias(f"usual_{name}") for name in PRIOR_DEVIATIONS),
        floored_price_stddev.alias("price_deviation"),
        load_stddev.alias("load_deviation"),
        clamp(
            shrink_to_prior("price", "correlation", 0.0)
            * price_stddev
            / floored_price_stddev,
            -0.99,
            0.99,
        ).alias("correlation"),
    )
