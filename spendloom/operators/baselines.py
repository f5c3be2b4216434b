"""Cost baselines per team and category, and z-score anomaly detection against them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from spendloom.functions import moments
from spendloom.functions.columns import ColumnOrName, all_not_null
from spendloom.functions.money import (
    cents_as_double,
    mean_dollars,
    rounded_quotient,
    total_cents,
)
from spendloom.operators.totals import Totals
from spendloom.scaling.lookup import LookupTable
from spendloom.schema import SERIES_KEY

WARNING = "WARNING"
CRITICAL = "CRITICAL"


@dataclass(frozen=True)
class AlertThresholds:
    """Warning and critical alert thresholds, in standard deviations above the mean."""

    warning: float = 2
    critical: float = 3

    def is_anomaly(self, z_score: ColumnOrName) -> Column:
        """Return whether the z-score exceeds the warning threshold."""
        return moments.exceeds(z_score, self.warning)

    def severity(self, z_score: ColumnOrName) -> Column:
        """Return ``CRITICAL``, ``WARNING``, or null if the z-score exceeds neither threshold."""
        return when(moments.exceeds(z_score, self.critical), CRITICAL).when(
            self.is_anomaly(z_score), WARNING
        )


def compute_series_sums(costs: DataFrame) -> DataFrame:
    """Compute the exact :data:`moments.MOMENT_COLUMNS` of the costs in cents, per team and category."""
    square_sums = (
        F.sum(part).alias(name)
        for name, part in moments.square_parts(cents_as_double()).items()
    )
    return (
        costs.filter(all_not_null(*SERIES_KEY, "cost"))
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("count"), total_cents().alias("total"), *square_sums)
    )


def compute_series_baselines(costs: DataFrame | Totals) -> DataFrame:
    """Compute the count, total, standard deviation and rounded mean of the costs in cents, per team and category."""
    exact_stddev, approx_stddev = (
        moments.sample_stddev("priced", "cents", name)
        for name in ("squares", "rough_squares")
    )
    return (
        Totals.of(costs)
        .by(*SERIES_KEY, spread=True)
        .filter(all_not_null(*SERIES_KEY, "cents"))
        .select(
            *SERIES_KEY,
            col("priced").alias("baseline_count"),
            col("cents").cast("double").alias("baseline_total"),
            when(col("rough_squares") < moments.EXACT_SQUARES_LIMIT, exact_stddev)
            .otherwise(approx_stddev)
            .alias("baseline_deviation"),
            rounded_quotient("cents", "priced")
            .cast("double")
            .alias("baseline_rounded_mean"),
        )
    )


def build_baseline_lookup(costs: DataFrame | Totals) -> LookupTable:
    """Build a lookup table of series baselines to join back to the same costs."""
    return LookupTable(compute_series_baselines(costs))


def baseline_mean() -> Column:
    """Return the row's baseline mean in dollars."""
    return mean_dollars("baseline_total", "baseline_count")


def baseline_threshold(num_stddevs: float) -> Column:
    """Return the row's baseline mean plus ``num_stddevs`` standard deviations, in dollars."""
    return baseline_mean() + col("baseline_deviation") * num_stddevs / 100


def baseline_z_score(amount_in_cents: ColumnOrName) -> Column:
    """Return an amount's z-score against the row's baseline, or null if the baseline has no variance."""
    return moments.z_score(
        amount_in_cents, "baseline_count", "baseline_total", "baseline_deviation"
    )


def score_charges(
    charges: DataFrame,
    baselines: LookupTable,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Add the baseline columns, ``z_score`` and ``severity`` to every charge, with nulls where not applicable."""
    return (
        baselines.join(charges, SERIES_KEY, "left")
        .withColumn("z_score", baseline_z_score(cents_as_double()))
        .withColumn("severity", thresholds.severity("z_score"))
    )


def detect_anomalous_charges(
    charges: DataFrame,
    thresholds: AlertThresholds = AlertThresholds(),
    baselines: LookupTable | None = None,
) -> DataFrame:
    """Return the scored charges that trigger an alert. By default, baselines are computed from ``charges``."""
    baselines = baselines or build_baseline_lookup(charges)
    scored = score_charges(
        charges.filter(all_not_null(*SERIES_KEY, "cost")), baselines, thresholds
    )
    return scored.filter(thresholds.is_anomaly("z_score"))
