"""DuckDB SQL equivalents of the final output of the jobs in :mod:`spendloom.queries.streams`."""

from spendloom.queries.common_sql import (
    CENTS,
    CHARGE_KEY,
    MONTH,
    RESOURCE,
    SERIES,
    TOTAL,
    all_not_null,
    scored_charges_sql,
)
from spendloom.queries.updates_sql import CURRENT_CHARGES

_DISTINCT_UPDATES = "(SELECT DISTINCT * FROM cost_updates)"

STREAM_UPSERT_COSTS = CURRENT_CHARGES

STREAM_DAILY_SPEND = f"""
SELECT date, {SERIES}, count(*) AS resources, {TOTAL} AS total_cost, avg(utilization) AS avg_utilization
FROM ({CURRENT_CHARGES}) GROUP BY ALL
"""

STREAM_BUDGET_ALERTS = f"""
SELECT year_month, {SERIES}, monthly_cost, coalesce({TOTAL}, 0) AS month_cost,
       min(date) FILTER (spent > monthly_cost) AS crossed_on
FROM (
    SELECT *, {MONTH} AS year_month,
           coalesce(sum({CENTS}) OVER (PARTITION BY {SERIES}, year_month ORDER BY date), 0) / 100 AS spent
    FROM ({CURRENT_CHARGES}) JOIN base_rates USING ({SERIES})
) GROUP BY year_month, {SERIES}, monthly_cost HAVING month_cost > monthly_cost
"""

STREAM_ANOMALY_ALERTS = f"""
SELECT update_id, {CHARGE_KEY}, cost, round(z::DECIMAL(30, 12), 2)::DOUBLE AS z_score, severity
FROM {scored_charges_sql(_DISTINCT_UPDATES)} WHERE severity IS NOT NULL
"""

STREAM_FEED_LATENESS = f"""
SELECT date_trunc('hour', received_at) AS hour_start, resource_category, count(*) AS records,
       count(*) FILTER (lag > 1) AS late_records, coalesce(sum({CENTS}) FILTER (lag > 1), 0) / 100 AS late_cost,
       max(lag)::INT AS max_lag_days
FROM (SELECT *, received_at::DATE - date AS lag FROM {_DISTINCT_UPDATES}) GROUP BY ALL
"""

STREAM_SILENT_RESOURCES = f"""
SELECT {RESOURCE}, received_at AS last_heard,
       lead(received_at) OVER (PARTITION BY {RESOURCE} ORDER BY received_at) AS resumed_at
FROM cost_updates WHERE {all_not_null(RESOURCE)}
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM cost_updates)) > received_at + INTERVAL 72 HOUR
"""
