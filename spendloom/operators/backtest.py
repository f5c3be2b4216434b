"""Backtest anomaly detectors by injecting known spikes into real charges and counting the detections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    pmod,
    struct,
    unix_date,
    when,
)

from spendloom.functions import moments
from spendloom.functions.columns import all_not_null, union_by_name
from spendloom.functions.money import cents_as_double, cents_to_dollars, percent
from spendloom.operators import detectors
from spendloom.operators.baselines import (
    AlertThresholds,
    build_baseline_lookup,
    score_charges,
)
from spendloom.operators.spending_plan import CalendarFactors
from spendloom.scaling.scratch import checkpoint_to_parquet
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY, SERIES_KEY

SPIKE_FACTORS = (2.5, 5.0, 7.0)
SPIKE_PERIOD = 200

_CHARGE_COLUMNS = (*CHARGE_KEY, "cost")
_SERIES_DAY_KEY = ("date", *SERIES_KEY)
_CHARGE_DETECTORS = ("cost_anomalies", "robust_anomalies", "adjusted_anomalies")
_DAY_DETECTOR = "trailing_anomalies"


def inject_spikes(
    costs: DataFrame,
    spike_factors: Sequence[float] = SPIKE_FACTORS,
    period: int = SPIKE_PERIOD,
) -> DataFrame:
    """Multiply a sample of charges by ``spike_factors`` and label them as ``planted``.

    Charges with a null key column or cost are dropped. Each factor applies to about one in ``period`` positive
    charges, selected deterministically by amount and date so that runs are reproducible. Spiked costs are
    rounded half up to the cent.
    """
    bucket = pmod(cents_as_double() % period + unix_date("date"), lit(period)).cast(
        "int"
    )
    factor = when(col("cost") > 0, get(lit(list(spike_factors)), bucket))
    spiked_cents = cents_as_double() * factor + 0.5
    spike_columns = {
        "cost": coalesce(cents_to_dollars(spiked_cents - spiked_cents % 1), "cost"),
        "planted": factor.isNotNull(),
    }
    return costs.filter(all_not_null(*_CHARGE_COLUMNS)).withColumns(spike_columns)


def backtest_detectors(
    labeled_charges: DataFrame, factors: CalendarFactors, events: DataFrame
) -> DataFrame:
    """Count ``planted``, ``flagged`` and true positive cases per detector and category, with recall and precision.

    ``labeled_charges`` is the output of :func:`inject_spikes`. The detectors also fit their baselines on it,
    but never use the labels. A case is one charge, or one day of a series for the trailing detector. Spikes
    already in the data count as false positives, so precision is understated and only useful for comparing
    detectors.
    """
    charge_counts = checkpoint_to_parquet(
        _count_charge_detections(labeled_charges, factors, events)
    )
    alerts = detectors.trailing_anomalies(labeled_charges).select(
        *_SERIES_DAY_KEY, "severity"
    )
    day_counts = (
        union_by_name([charge_counts.select(*_SERIES_DAY_KEY, "planted"), alerts])
        .groupBy(*_SERIES_DAY_KEY)
        .agg(
            count_if(col("planted") > 0).alias("planted"),
            count("severity").alias(_DAY_DETECTOR),
        )
    )
    metrics = {
        "recall_pct": percent("caught", "planted"),
        "precision_pct": percent("caught", "flagged"),
    }
    return union_by_name(
        [
            _aggregate_detector_counts(charge_counts, _CHARGE_DETECTORS),
            _aggregate_detector_counts(day_counts, [_DAY_DETECTOR]),
        ]
    ).withColumns(metrics)


def _count_charge_detections(
    labeled_charges: DataFrame, factors: CalendarFactors, events: DataFrame
) -> DataFrame:
    """Count the injected spikes per series and day, and how many of them each detector flags.

    All other charges are aggregated into one row per category. The detectors are evaluated in the same scan.
    """
    overall_col, robust_col, adjusted_col = _CHARGE_DETECTORS
    is_anomaly = AlertThresholds().is_anomaly("z_score")
    scored = detectors.with_adjusted_scores(
        labeled_charges, factors, events
    ).withColumn(adjusted_col, is_anomaly)
    scored = score_charges(scored, build_baseline_lookup(labeled_charges)).withColumn(
        overall_col, is_anomaly
    )
    spike_keys = (
        when(col("planted"), col(name)).alias(name) for name in ("date", "team")
    )
    return (
        detectors.compute_robust_baselines(labeled_charges)
        .join(scored, RESOURCE_KEY, "left")
        .withColumn(
            robust_col,
            moments.exceeds(detectors.robust_score(), detectors.ROBUST_LIMIT),
        )
        .groupBy("resource_category", *spike_keys)
        .agg(*(count_if(name).alias(name) for name in ("planted", *_CHARGE_DETECTORS)))
    )


def _aggregate_detector_counts(
    counts: DataFrame, detector_names: Sequence[str]
) -> DataFrame:
    """Sum the counts per category and detector. An input row must not mix injected and non-injected cases."""

    def build_totals_struct(detector: str) -> Column:
        return struct(
            lit(detector).alias("detector"),
            "resource_category",
            F.sum("planted").alias("planted"),
            F.sum(detector).alias("flagged"),
            F.sum(least("planted", detector)).alias("caught"),
        )

    by_category = counts.groupBy("resource_category").agg(
        array(*map(build_totals_struct, detector_names)).alias("totals")
    )
    return by_category.select(inline("totals"))
