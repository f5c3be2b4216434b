"""Cluster resources by weekly cost profile to find candidates for shutdown schedules."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    weekday,
    when,
)

from spendloom.functions.columns import all_not_null
from spendloom.functions.dates import SATURDAY
from spendloom.functions.money import total_cents
from spendloom.operators.spending_plan import WEEKDAYS
from spendloom.scaling.scratch import checkpoint
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY

_MIN_TASKS = 8
_PROFILES_PER_TASK = 500_000


def build_weekly_profiles(costs: DataFrame, min_rows: int = 8) -> DataFrame:
    """Return each resource's ``profile``: its mean positive charge per weekday, normalized to a mean of 1.

    Resources with fewer than ``min_rows`` charges on any weekday are excluded.
    """
    weekday_means = [
        F.max(when(col("weekday") == day, col("mean"))) for day in WEEKDAYS
    ]
    overall_mean = sum(weekday_means[1:], weekday_means[0]) / len(weekday_means)
    return (
        costs.filter(all_not_null(*CHARGE_KEY) & (col("cost") > 0))
        .groupBy(*RESOURCE_KEY, weekday("date").alias("weekday"))
        .agg(
            when(
                count("*") >= min_rows, total_cents().cast("double") / count("*")
            ).alias("mean")
        )
        .groupBy(*RESOURCE_KEY)
        .agg(
            when(
                overall_mean.isNotNull(),
                array(*(mean / overall_mean for mean in weekday_means)),
            ).alias("profile")
        )
        .filter(all_not_null("profile"))
    )


def cluster_weekly_profiles(
    costs: DataFrame, num_clusters: int = 4, min_rows: int = 8, seed: int = 0
) -> DataFrame:
    """Return each resource's ``weekend_level`` and k-means ``cluster``. Cluster 0 has the lowest weekend level."""
    profiles = checkpoint(build_weekly_profiles(costs, min_rows))
    weekend_level = (col("profile")[SATURDAY] + col("profile")[SATURDAY + 1]) / 2
    cluster = _nearest_centroid_index(_fit_centroids(profiles, num_clusters, seed))
    return profiles.select(
        *RESOURCE_KEY, weekend_level.alias("weekend_level"), cluster.alias("cluster")
    )


def _fit_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Fit k-means and return the centroids, sorted by ascending weekend level.

    Seeded initialization depends on partitioning and row order, so repartition and sort to make it deterministic.
    """
    num_resources = profiles.count()
    if not num_resources:
        return [[1.0] * len(WEEKDAYS)]
    num_partitions = max(_MIN_TASKS, num_resources // _PROFILES_PER_TASK)
    repartitioned = profiles.repartition(
        num_partitions, *RESOURCE_KEY
    ).sortWithinPartitions(*RESOURCE_KEY)
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(k=num_clusters, seed=seed, solver="row")
    model = k_means.fit(
        repartitioned.select(array_to_vector("profile").alias("features"))
    )
    return sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: sum(centroid[SATURDAY:]),
    )


def _nearest_centroid_index(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to the row's profile."""
    distances = array(
        *(
            sum(F.pow(col("profile")[day] - centroid[day], 2) for day in WEEKDAYS)
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
