"""DuckDB SQL equivalents of the queries in :mod:`spendloom.queries.waste`."""

from spendloom.queries.common_sql import (
    CENTS,
    CHARGE_KEY,
    EFFICIENCY_LABEL,
    MONTH,
    RESOURCE,
    SERIES,
    TOTAL,
    WEEKDAY,
    all_not_null,
)
from spendloom.queries.views_sql import UTILIZATION_EFFICIENCY

_LATEST_DATE = "(SELECT max(date) FROM cost_data)"

RIGHTSIZING_SAVINGS = f"""
SELECT {RESOURCE}, readings[(len(readings) * 95 + 99) // 100] AS peak_utilization, recent_cost,
       if(peak_utilization >= 80 OR recent_cost < 0, 0, recent_cost * (1 - peak_utilization / 80)) AS saving
FROM (
    SELECT {RESOURCE}, list_sort(list(utilization) FILTER (utilization BETWEEN 0 AND 100)) AS readings,
           coalesce({TOTAL}, 0) AS recent_cost
    FROM cost_data WHERE date > {_LATEST_DATE} - 30 GROUP BY ALL
) JOIN ({UTILIZATION_EFFICIENCY}) USING ({RESOURCE})
WHERE efficiency_label = 'Overprovisioned' AND len(readings) > 0
"""

IDLE_STREAKS = f"""
SELECT {RESOURCE}, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       coalesce(sum(cents), 0) / 100 AS idle_cost, max(date) = {_LATEST_DATE} AS ongoing
FROM (
    SELECT {CHARGE_KEY}, sum({CENTS}) AS cents,
           date - (row_number() OVER (PARTITION BY {RESOURCE} ORDER BY date))::INT AS run
    FROM cost_data WHERE {all_not_null(CHARGE_KEY)} GROUP BY {CHARGE_KEY}
    HAVING avg(utilization) FILTER (utilization BETWEEN 0 AND 100) < 40
) GROUP BY {RESOURCE}, run HAVING count(*) >= 7
"""

WEEKEND_SAVINGS = f"""
SELECT * EXCLUDE (ratio), (weekend_mean - weekday_mean * ratio) * weekend_rows AS saving
FROM (
    SELECT {RESOURCE}, avg({CENTS}) FILTER ({WEEKDAY} < 5) / 100 AS weekday_mean,
           avg({CENTS}) FILTER ({WEEKDAY} >= 5) / 100 AS weekend_mean,
           count(*) FILTER ({WEEKDAY} >= 5) AS weekend_rows,
           (SELECT avg(factor) FILTER (weekday >= 5) / avg(factor) FILTER (weekday < 5)
            FROM weekday_factors) AS ratio
    FROM cost_data WHERE {all_not_null(f"{CHARGE_KEY}, cost")} GROUP BY {RESOURCE}
) WHERE weekday_mean > 0 AND weekend_mean > weekday_mean * ratio
"""

# Evaluate every daily total as a candidate commitment and pick the smallest one that maximizes savings.
COMMITMENT_SAVINGS = f"""
WITH days AS (
    SELECT {SERIES}, date, sum({CENTS}) AS cents FROM cost_data
    WHERE {all_not_null(SERIES)} AND date > {_LATEST_DATE} - 90 GROUP BY ALL HAVING cents > 0
)
SELECT {SERIES}, commitment / 100 AS daily_commitment, total / 100 AS recent_cost, covered / 100 AS covered_cost,
       gain / 10000 AS saving
FROM (
    SELECT {SERIES}, commitment, sum(cents) AS total, sum(least(cents, commitment)) AS covered,
           covered * 100 - commitment * 90 * 70 AS gain
    FROM days JOIN (SELECT DISTINCT {SERIES}, cents AS commitment FROM days) USING ({SERIES})
    GROUP BY {SERIES}, commitment
) WHERE gain > 0
QUALIFY row_number() OVER (PARTITION BY {SERIES} ORDER BY gain DESC, commitment) = 1
"""

EFFICIENCY_LABEL_CHANGES = f"""
SELECT *, lag(year_month) OVER months AS prev_year_month, lag(efficiency_label) OVER months AS prev_label
FROM (
    SELECT {RESOURCE}, {MONTH} AS year_month, {EFFICIENCY_LABEL} AS efficiency_label
    FROM cost_data WHERE {all_not_null(CHARGE_KEY)} GROUP BY ALL
)
WINDOW months AS (PARTITION BY {RESOURCE} ORDER BY year_month) QUALIFY efficiency_label <> prev_label
"""

COST_UTILIZATION_HEATMAP = f"""
SELECT resource_category,
       least(greatest(floor(avg_utilization / 10) * 10, 0), 90)::INT AS utilization_from,
       least(greatest(floor(avg_daily_cost / 100) * 100, 0), 2000)::INT AS cost_from,
       count(*) AS resources, {TOTAL} AS total_cost
FROM (SELECT * RENAME (total_cost AS cost) FROM ({UTILIZATION_EFFICIENCY}))
WHERE {all_not_null("avg_utilization, avg_daily_cost")} GROUP BY ALL
"""

COST_UTILIZATION_CORRELATION = f"""
SELECT {RESOURCE}, readings, if(both_vary, r, NULL) AS correlation, if(both_vary, slope, NULL) AS cost_per_point
FROM (
    SELECT {RESOURCE}, count(*) AS readings, corr(cost, utilization) AS r, regr_slope(cost, utilization) AS slope,
           count(DISTINCT cost) > 1 AND count(DISTINCT utilization) > 1 AS both_vary
    FROM cost_data WHERE {all_not_null(f"{RESOURCE}, cost")} AND utilization BETWEEN 0 AND 100 GROUP BY ALL
) WHERE readings >= 30
"""
