"""Iterative sigma clipping to keep outliers from inflating baselines.

Clipping only removes a series' highest charges, so the retained set is always every charge up to some
cutoff, and its mean and standard deviation can be derived from running totals. An amount is *stable* if it
is not an outlier among the charges at or below it. Removing outliers lowers both the mean and the standard
deviation, so clipping never removes a stable amount and converges to the highest one. Any number of
iterations therefore needs only two scans:

1. Build a coarse histogram to find a stable amount near the top of each series.
2. Compute running totals for the distinct amounts at or above it, and run the iterations on those.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    get,
    lit,
    log2,
    max_by,
    signum,
    sort_array,
    struct,
    when,
)

from spendloom import settings
from spendloom.functions import moments
from spendloom.functions.columns import all_not_null
from spendloom.functions.money import (
    cents_as_double,
    mean_dollars,
    total_cents,
    to_wide_integer,
)
from spendloom.operators.baselines import AlertThresholds
from spendloom.scaling.groups import OrderedGroups, running_total_window
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint
from spendloom.schema import SERIES_KEY

_SERIES_SUMS = tuple(f"all_{name}" for name in moments.MOMENT_COLUMNS)
_BANDS_PER_DOUBLING = 4


def compute_clipped_baselines(
    costs: DataFrame, levels: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Compute the mean and alert threshold per team and category after iteratively removing all critical outliers."""
    charges = costs.filter(all_not_null(*SERIES_KEY, "cost")).select(
        *SERIES_KEY, "cost", cents_as_double().alias("amount")
    )
    lower_bounds = LookupTable(_find_stable_lower_bounds(charges, levels))
    candidates = lower_bounds.join(charges, SERIES_KEY).filter(
        col("amount") >= col("floor")
    )
    final_states = _run_sigma_clipping(
        _rank_with_cumulative_stats(candidates), levels
    ).select(*SERIES_KEY, "all_count", "state.*")
    mean = mean_dollars("kept.total", "kept.count")
    return final_states.select(
        *SERIES_KEY,
        col("steps").alias("rounds"),
        col("kept.count").alias("kept_rows"),
        (col("all_count") - col("kept.count")).alias("removed_rows"),
        mean.alias("baseline_mean"),
        (mean + col("kept.deviation") * levels.warning / 100).alias(
            "anomaly_threshold"
        ),
    )


def _cumulative_stats() -> Column:
    """Build a struct of statistics for the charges at or below the row's amount, from its cumulative sums."""
    return struct(
        "amount",
        "count",
        "total",
        moments.sample_stddev(*moments.MOMENT_COLUMNS).alias("deviation"),
    )


def _is_outlier(amount: Column, remainder: Column, levels: AlertThresholds) -> Column:
    z_score = moments.z_score(
        amount, remainder["count"], remainder["total"], remainder["deviation"]
    )
    return coalesce(moments.exceeds(z_score, levels.critical), lit(False))


def _find_stable_lower_bounds(charges: DataFrame, levels: AlertThresholds) -> DataFrame:
    """Return each series' ``all_`` sums and a stable lower bound, ``floor``. Log-scale buckets limit the window size."""
    amount = col("amount")
    bucket = floor(signum(amount) * log2(F.abs(amount) + 1) * _BANDS_PER_DOUBLING)
    histogram = charges.groupBy(*SERIES_KEY, bucket.alias("band")).agg(
        count("*").alias("count"),
        total_cents().alias("total"),
        *(
            F.sum(part).alias(name)
            for name, part in moments.square_parts(amount).items()
        ),
        F.min(amount).alias("lowest"),
        F.max(amount).alias("amount"),
    )
    max_stable_amount = F.max(
        when(~_is_outlier(amount, _cumulative_stats(), levels), amount)
    )
    return (
        histogram.withColumns(
            {
                name: F.sum(name).over(running_total_window(SERIES_KEY, "band"))
                for name in moments.MOMENT_COLUMNS
            }
        )
        .groupBy(*SERIES_KEY)
        .agg(
            coalesce(max_stable_amount, F.min("lowest")).alias("floor"),
            *(
                max_by(name, "band").alias(total_col)
                for name, total_col in zip(moments.MOMENT_COLUMNS, _SERIES_SUMS)
            ),
        )
    )


def _rank_with_cumulative_stats(candidates: DataFrame) -> DataFrame:
    """Rank each series' distinct amounts in descending order, with statistics up to each amount in ``remainder``."""
    amount_counts = checkpoint(
        candidates.groupBy(*SERIES_KEY, "amount", *_SERIES_SUMS).agg(
            count("*").alias("copies")
        )
    )
    moment_terms = {
        "count": lit(1),
        "total": to_wide_integer("amount"),
        **moments.square_parts("amount"),
    }
    weighted_terms = {
        name: col("copies") * value for name, value in moment_terms.items()
    }
    ranking = OrderedGroups(SERIES_KEY, [desc("amount")])
    return (
        ranking.with_running_sums(
            ranking.slice_large(amount_counts), rank=lit(1), **weighted_terms
        )
        .withColumns(
            {
                name: col(total_col) - col(name) + weighted_terms[name]
                for name, total_col in zip(moments.MOMENT_COLUMNS, _SERIES_SUMS)
            }
        )
        .select(
            *SERIES_KEY, "all_count", "rank", _cumulative_stats().alias("remainder")
        )
    )


def _run_sigma_clipping(ranked_stats: DataFrame, levels: AlertThresholds) -> DataFrame:
    """Fold over each series' amounts in descending order to compute its final clipping ``state``.

    The state holds the iteration count (``steps``) and the statistics of the retained charges (``kept``).
    Amounts are processed in batches of bounded size; only a very large series needs more than one batch.
    """
    batch_id = floor(
        (col("rank") - 1) / settings.get_max_group_rows(ranked_stats.sparkSession)
    )
    sorted_stats = sort_array(collect_list("remainder"), asc=False)
    batches = checkpoint(
        ranked_stats.groupBy(*SERIES_KEY, "all_count", batch_id.alias("leg")).agg(
            sorted_stats.alias("remainders")
        )
    )
    max_batch_id = batches.agg(F.max("leg")).first()[0] or 0

    def process_batch(batch: DataFrame, start_state: Column) -> DataFrame:
        state = coalesce(
            aggregate(
                "remainders", start_state, partial(_update_clipping_state, levels)
            ),
            start_state,
        )
        return batch.select(*SERIES_KEY, "all_count", state.alias("state"))

    initial_state = struct(lit(0).alias("steps"), get("remainders", 0).alias("kept"))
    states = process_batch(batches.filter(col("leg") == 0), initial_state)
    for next_batch_id in range(1, max_batch_id + 1):
        next_batch = batches.filter(col("leg") == next_batch_id).select(
            *SERIES_KEY, "remainders"
        )
        states = checkpoint(
            process_batch(
                states.join(next_batch, list(SERIES_KEY), "left"), col("state")
            )
        )
    return states


def _update_clipping_state(
    levels: AlertThresholds, state: Column, remainder: Column
) -> Column:
    """Advance one iteration if the largest retained amount is an outlier and the amount in ``remainder`` is not."""
    retained = state["kept"]
    ends_iteration = _is_outlier(retained["amount"], retained, levels) & ~_is_outlier(
        remainder["amount"], retained, levels
    )
    return when(
        ends_iteration,
        struct((state["steps"] + 1).alias("steps"), remainder.alias("kept")),
    ).otherwise(state)
