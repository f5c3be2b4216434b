"""Anomaly detectors that each address one limitation of the all-time mean and standard deviation baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from spendloom.functions import moments
from spendloom.functions.columns import or_zero, all_not_null
from spendloom.functions.money import (
    cents_as_double,
    cents_to_dollars,
    mean_dollars,
    total_cents,
)
from spendloom.operators.baselines import CRITICAL, AlertThresholds
from spendloom.operators.events import with_event_multiplier
from spendloom.operators.spending_plan import CalendarFactors
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.medians import compute_medians_and_mad
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY, SERIES_KEY

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
MAD_PER_DEVIATION = 0.6745

# Robust z-scores above this threshold trigger an alert.
ROBUST_LIMIT = 3.5

# Relative tolerance below which variation in adjusted costs is treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-13


def trailing_anomalies(
    costs: DataFrame,
    lookback_days: int = 30,
    min_days: int = 7,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Detect daily totals that are anomalous against the preceding ``lookback_days``. Later dates never affect a result."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")

    def trailing_sum(value: Column) -> Column:
        """Subtract two cumulative sums, because Spark would recompute a sliding frame for every row."""
        sum_to_previous_day, sum_before_window = (
            or_zero(
                F.sum(value).over(
                    series_window.rangeBetween(Window.unboundedPreceding, -offset)
                )
            )
            for offset in (1, lookback_days + 1)
        )
        return sum_to_previous_day - sum_before_window

    daily_totals = (
        costs.filter(all_not_null("date", *SERIES_KEY, "cost"))
        .groupBy("date", *SERIES_KEY)
        .agg(total_cents().alias("cents"))
        .withColumns({"day": unix_date("date"), "count": lit(1), "total": col("cents")})
        .withColumns(moments.square_parts("cents"))
    )
    scored = (
        daily_totals.withColumns(
            {name: trailing_sum(col(name)) for name in moments.MOMENT_COLUMNS}
        )
        .filter(
            (col("count") >= min_days) & (col("cents") * col("count") > col("total"))
        )
        .withColumn("deviation", moments.sample_stddev(*moments.MOMENT_COLUMNS))
        .withColumn("z_score", moments.z_score("cents", "count", "total", "deviation"))
    )
    zero_variance_score = lit(float("inf"))
    return scored.filter(
        thresholds.is_anomaly(coalesce("z_score", zero_variance_score))
    ).select(
        "date",
        *SERIES_KEY,
        cents_to_dollars("cents").alias("daily_cost"),
        col("count").cast("int").alias("baseline_days"),
        mean_dollars("total", "count").alias("baseline_mean"),
        "z_score",
        coalesce(thresholds.severity("z_score"), lit(CRITICAL)).alias("severity"),
    )


def compute_robust_baselines(charges: DataFrame) -> LookupTable:
    """Compute each resource's ``median`` cost and median absolute ``deviation``, in cents."""
    return LookupTable(
        compute_medians_and_mad(charges, RESOURCE_KEY, cents_as_double())
    )


def robust_score() -> Column:
    """Return a charge's robust z-score against its :func:`compute_robust_baselines` row, or null if the MAD is zero."""
    return try_divide(
        MAD_PER_DEVIATION * (cents_as_double() - col("median")), "deviation"
    )


def robust_anomalies(costs: DataFrame, threshold: float = ROBUST_LIMIT) -> DataFrame:
    """Detect charges far above their resource's median. Using the median keeps large spikes from masking small ones."""
    charges = costs.filter(all_not_null(*RESOURCE_KEY, "cost"))
    baselines = compute_robust_baselines(charges)
    robust_z = robust_score()
    return (
        baselines.join(charges, RESOURCE_KEY)
        .filter(moments.exceeds(robust_z, threshold))
        .select(
            *CHARGE_KEY,
            "cost",
            cents_to_dollars("median").alias("median_cost"),
            cents_to_dollars("deviation").alias("median_deviation"),
            robust_z.alias("robust_z"),
        )
    )


def adjusted_anomalies(
    costs: DataFrame,
    factors: CalendarFactors,
    events: DataFrame,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Detect anomalies after adjusting costs for planned seasonal, weekday and event effects."""
    return (
        with_adjusted_scores(costs, factors, events)
        .filter(thresholds.is_anomaly("z_score"))
        .select(
            *CHARGE_KEY,
            "cost",
            "adjusted_cost",
            "z_score",
            thresholds.severity("z_score").alias("severity"),
        )
    )


def with_adjusted_scores(
    costs: DataFrame, factors: CalendarFactors, events: DataFrame
) -> DataFrame:
    """Add ``adjusted_cost`` and its ``z_score``, dropping charges with a null date, series key or cost."""
    charges = costs.filter(all_not_null("date", *SERIES_KEY, "cost"))
    adjusted = with_event_multiplier(charges, events).withColumn(
        "adjusted_cost", col("cost") / (factors.of_day() * col("event_multiplier"))
    )
    mean = avg("adjusted_cost")
    stddev = stddev_samp("adjusted_cost")
    baselines = adjusted.groupBy(*SERIES_KEY).agg(
        mean.alias("mean"),
        when(stddev > F.abs(mean) * _ROUNDING_TOLERANCE, stddev).alias("deviation"),
    )
    return (
        LookupTable(baselines)
        .join(adjusted, SERIES_KEY)
        .withColumn("z_score", (col("adjusted_cost") - col("mean")) / col("deviation"))
        .drop("mean", "deviation")
    )
