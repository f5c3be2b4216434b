"""Approximate aggregations and sampling, for queries where an exact result is not worth a full shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    unix_date,
    xxhash64,
)

from spendloom.functions.columns import all_not_null
from spendloom.functions.dates import month_start, year_month
from spendloom.functions.money import cents_as_double, total_cents
from spendloom.scaling.lookup import LookupTable
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY

_BUCKETS_PER_DRAW = 16
_UNIFORM_STEPS = 2**53


def approx_cost_percentiles(costs: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate the p50, p95 and p99 charge per month and category, with a relative rank error of ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        costs.filter(all_not_null("date", "cost"))
        .groupBy(month_start().alias("month_start"), "resource_category")
        .agg(
            count("*").alias("charges"),
            percentile_approx("cost", list(quantiles.values()), accuracy).alias(
                "found"
            ),
        )
        .select(
            year_month("month_start").alias("year_month"),
            "resource_category",
            "charges",
            *(col("found")[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_active_resources(
    costs: DataFrame, days: int = 30, precision_bits: int = 14
) -> DataFrame:
    """Estimate the distinct resources billed per category, daily and over a trailing window of ``days`` days.

    Builds one HyperLogLog sketch per category and day, then unions the sketches over the window.
    With the default precision the standard error is 0.8%.
    """
    trailing_window = (
        Window.partitionBy("resource_category")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    return (
        costs.filter(all_not_null(*CHARGE_KEY))
        .select("date", "resource_category", xxhash64(*RESOURCE_KEY).alias("resource"))
        .groupBy("date", "resource_category")
        .agg(
            count("*").alias("record_count"),
            hll_sketch_agg("resource", precision_bits).alias("sketch"),
        )
        .select(
            "date",
            "resource_category",
            "record_count",
            hll_sketch_estimate("sketch").alias("active_1d"),
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
                f"active_{days}d"
            ),
        )
    )


def sample_weighted_by_cost(
    costs: DataFrame, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample about ``size`` positive charges per category, with probability proportional to cost.

    The random draw is a hash of the charge, so it is independent of row order and partitioning. Identical
    charges share that hash: of ``n`` copies with probability ``p``, ``ceil(n * p - draw)`` are sampled.
    Counting copies requires a shuffle, so rows are prefiltered: a charge can only be sampled if its draw is below
    the total probability of its hash bucket. This prunes 15/16 of the rows, and a second hash 15/16 of the rest.
    """
    charge_columns = (*CHARGE_KEY, "cost")
    fingerprint = xxhash64(*charge_columns, lit(seed))
    draw = pmod(xxhash64(fingerprint), lit(_UNIFORM_STEPS)) / _UNIFORM_STEPS

    def with_bucket_totals(df: DataFrame, salt: int) -> tuple[DataFrame, DataFrame]:
        bucket = pmod(xxhash64(fingerprint, lit(salt)), size * _BUCKETS_PER_DRAW)
        df = df.drop("bucket_cents").withColumn("bucket", bucket)
        keys = ["resource_category", "bucket"]
        totals = LookupTable(df.groupBy(*keys).agg(total_cents().alias("bucket_cents")))
        return totals.join(df, keys, null_safe=True), totals.table

    charges, bucket_totals = with_bucket_totals(
        costs.filter(col("cost") > 0).select(*charge_columns, draw.alias("draw")), 0
    )
    category_totals = LookupTable(
        bucket_totals.groupBy("resource_category").agg(
            F.sum("bucket_cents").alias("category_cents")
        )
    )
    is_candidate = col("draw") <= col("bucket_cents") * float(size) / col(
        "category_cents"
    )
    candidates = category_totals.join(
        charges, ["resource_category"], null_safe=True
    ).filter(is_candidate)
    charges, _ = with_bucket_totals(candidates, 1)

    probability = least(
        lit(1.0), cents_as_double() * float(size) / col("category_cents")
    )
    sample_count = ceil(col("count") * col("probability") - col("draw")).cast("int")
    return (
        charges.filter(is_candidate)
        .groupBy(*charge_columns, "draw", probability.alias("probability"))
        .count()
        .select(
            *charge_columns,
            explode(array_repeat("probability", sample_count)).alias("probability"),
        )
    )
