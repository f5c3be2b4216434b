"""Planned events: periods in which a team, a category or the whole company is expected to spend more.

Matching charges to periods is an interval join with wildcards, which Spark could only run as a nested loop join.
Instead, each period is binned by the months of the year it overlaps, at most twelve regardless of its length.
Rows are equi-joined on team and month, then filtered by date range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_sub,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    year,
)

from spendloom.functions.columns import or_zero, all_not_null
from spendloom.functions.money import (
    cents_to_dollars_or_zero,
    mean_dollars,
    total_cents,
)
from spendloom.scaling.lookup import LookupTable, equi_join
from spendloom.schema import SERIES_KEY

_PERIOD_COLUMNS = ("start_date", "end_date")
_MONTH_COLUMN = "_month"


def with_event_multiplier(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``event_multiplier``: the highest multiplier among the events matching each row, with a minimum of 1.

    Event start and end dates are inclusive, and a null team or category on an event is a wildcard.
    """
    interval_start = col("_first")
    interval_end = col("_last")
    intervals = LookupTable(
        _build_disjoint_intervals(events).withColumn(
            _MONTH_COLUMN, _explode_months(interval_start, interval_end)
        )
    )
    company_intervals = LookupTable(intervals.table.filter(isnull("team")).drop("team"))

    max_multiplier = greatest(
        "event_multiplier",
        "_any_category",
        try_element_at("_by_category", "resource_category"),
    )
    enriched = df.withColumns(
        {"event_multiplier": lit(1.0), _MONTH_COLUMN: F.month("date")}
    )
    for lookup, join_keys in (
        (intervals, ["team", _MONTH_COLUMN]),
        (company_intervals, [_MONTH_COLUMN]),
    ):
        enriched = lookup.join(
            enriched,
            join_keys,
            "left",
            also=col("date").between(interval_start, interval_end),
        )
        enriched = enriched.withColumn("event_multiplier", max_multiplier).drop(
            "_first", "_last", "_any_category", "_by_category"
        )
    return enriched.drop(_MONTH_COLUMN)


def planned_event_impact(
    costs: DataFrame, events: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Compare the mean charge in each event's scope with that of the preceding ``baseline_days`` days.

    Before the join, charges are aggregated per team, day and category, with company-wide totals under a null
    team. Events with the same scope and period are measured once.
    """
    first_day = date_sub("start_date", baseline_days)
    last_day = greatest(date_sub("start_date", 1), "end_date")
    periods = LookupTable(
        events.select(*SERIES_KEY, *_PERIOD_COLUMNS)
        .distinct()
        .withColumn(_MONTH_COLUMN, _explode_months(first_day, last_day))
    )
    rollup_teams = when(all_not_null("team"), array(lit(None), "team")).otherwise(
        array("team")
    )
    daily_totals = (
        costs.filter(all_not_null("date", "cost"))
        .select(
            explode(rollup_teams).alias("team"),
            "date",
            col("resource_category").alias("category"),
            "cost",
        )
        .groupBy("team", "date", "category")
        .agg(count("*").alias("rows"), total_cents().alias("cents"))
        .withColumn(_MONTH_COLUMN, F.month("date"))
    )

    in_scope = isnull("resource_category") | (
        col("resource_category") == col("category")
    )
    is_baseline = col("date") < col("start_date")
    period_totals = (
        periods.join(daily_totals, ["team", _MONTH_COLUMN], null_safe=True)
        .filter(in_scope & col("date").between(first_day, last_day))
        .groupBy(*SERIES_KEY, *_PERIOD_COLUMNS)
        .agg(
            F.sum(when(~is_baseline, col("rows"))).alias("event_rows"),
            F.sum(when(~is_baseline, col("cents"))).alias("event_cents"),
            F.sum(when(is_baseline, col("rows"))).alias("baseline_rows"),
            F.sum(when(is_baseline, col("cents"))).alias("baseline_cents"),
        )
    )
    event_mean, baseline_mean = (
        mean_dollars(f"{prefix}_cents", f"{prefix}_rows")
        for prefix in ("event", "baseline")
    )
    return equi_join(
        events, period_totals, [*SERIES_KEY, *_PERIOD_COLUMNS], "left", null_safe=True
    ).select(
        "event_id",
        "multiplier",
        or_zero("event_rows").alias("event_rows"),
        cents_to_dollars_or_zero("event_cents").alias("event_cost"),
        or_zero("baseline_rows").alias("baseline_rows"),
        cents_to_dollars_or_zero("baseline_cents").alias("baseline_cost"),
        when(baseline_mean > 0, event_mean / baseline_mean).alias(
            "observed_multiplier"
        ),
    )


def _build_disjoint_intervals(events: DataFrame) -> DataFrame:
    """Split each team's events at every event boundary into ``_first`` to ``_last`` intervals with their multipliers.

    A team's intervals do not overlap, so joining to them never duplicates rows. There are at most two per event,
    and at most one per day regardless of how many events a team has.
    """
    uplift_events = events.filter(
        (col("multiplier") > 1) & (col("start_date") <= col("end_date"))
    )
    team_boundaries = LookupTable(
        uplift_events.select(
            "team", explode(array("start_date", date_add("end_date", 1))).alias("day")
        )
        .groupBy("team")
        .agg(sort_array(collect_set("day")).alias("turns"))
    )
    event_boundaries = F.filter(
        "turns", lambda day: day.between(col("start_date"), date_add("end_date", 1))
    )
    intervals = transform(
        "own",
        lambda day, index: struct(
            day.alias("_first"), date_sub(get("own", index + 1), 1).alias("_last")
        ),
    )
    category_entry = when(
        all_not_null("resource_category"), struct("resource_category", "multiplier")
    )
    return (
        team_boundaries.join(uplift_events, ["team"], null_safe=True)
        .withColumn("own", event_boundaries)
        .select(*SERIES_KEY, "multiplier", inline(intervals))
        .filter(all_not_null("_last"))
        .groupBy(*SERIES_KEY, "_first", "_last")
        .agg(F.max("multiplier").alias("multiplier"))
        .groupBy("team", "_first", "_last")
        .agg(
            F.max(when(isnull("resource_category"), col("multiplier"))).alias(
                "_any_category"
            ),
            map_from_entries(collect_list(category_entry)).alias("_by_category"),
        )
    )


def _explode_months(start_date: Column, end_date: Column) -> Column:
    """Explode a date range into the months of the year (1 to 12) that it overlaps."""
    start_month, end_month = (
        year(day) * 12 + F.month(day) - 1 for day in (start_date, end_date)
    )
    return explode(
        transform(
            sequence(start_month, least(end_month, start_month + 11)),
            lambda month: pmod(month, 12) + 1,
        )
    )
