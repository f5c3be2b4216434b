"""Billing feed health metrics for late-arriving records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from spendloom.functions.dates import hour_start
from spendloom.functions.money import cents_to_dollars_or_zero, total_cents


def hourly_lateness(records: DataFrame, allowed_days: int = 1) -> DataFrame:
    """Aggregate record counts and lateness per arrival hour and category. ``records`` must be deduplicated."""
    lag_days = datediff(col("received_at").cast("date"), "date")
    is_late = lag_days > allowed_days
    return records.groupBy(
        hour_start("received_at").alias("hour_start"), "resource_category"
    ).agg(
        count("*").alias("records"),
        count_if(is_late).alias("late_records"),
        cents_to_dollars_or_zero(total_cents(when(is_late, col("cost")))).alias(
            "late_cost"
        ),
        F.max(lag_days).alias("max_lag_days"),
    )
