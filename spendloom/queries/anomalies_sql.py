"""DuckDB reference queries for :mod:`spendloom.queries.anomalies`."""

from spendloom.queries.common_sql import (
    ANOMALIES,
    CENTS,
    CHARGE_KEY,
    RESOURCE,
    SERIES,
    all_not_null,
    with_calendar_factors,
    with_event_multiplier,
)

TRAILING_ANOMALIES = f"""
SELECT date, {SERIES}, cents / 100 AS daily_cost, n::INT AS baseline_days, total / (100 * n) AS baseline_mean,
       if(spread > 0, (cents - total / n) / sd, NULL) AS z_score,
       if(gap * gap * (n - 1) > 9 * n * spread, 'CRITICAL', 'WARNING') AS severity
FROM (
    SELECT *, count(*) OVER baseline AS n, sum(cents) OVER baseline AS total,
           stddev_samp(cents) OVER baseline AS sd, n * cents - total AS gap,
           n * sum(cents * cents) OVER baseline - total * total AS spread
    FROM (
        SELECT date, {SERIES}, sum({CENTS}) AS cents
        FROM cost_data WHERE {all_not_null(f"date, {SERIES}, cost")} GROUP BY ALL
    )
    WINDOW baseline AS (
        PARTITION BY {SERIES} ORDER BY date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
) WHERE n >= 7 AND gap > 0 AND gap * gap * (n - 1) > 4 * n * spread
"""

ROBUST_ANOMALIES = f"""
SELECT {CHARGE_KEY}, cost, centre / 100 AS median_cost, deviation / 100 AS median_deviation,
       0.6745 * (cents - centre) / deviation AS robust_z
FROM (
    SELECT *, median(abs(cents - centre)) OVER (PARTITION BY {RESOURCE}) AS deviation
    FROM (
        SELECT *, round(cost * 100) AS cents, median(cents) OVER (PARTITION BY {RESOURCE}) AS centre
        FROM cost_data WHERE {all_not_null(f"{RESOURCE}, cost")}
    )
) WHERE deviation > 0 AND 6745 * (cents - centre) > 35000 * deviation
"""

ADJUSTED_ANOMALIES = f"""
SELECT {CHARGE_KEY}, cost, adjusted_cost,
       (adjusted_cost - avg(adjusted_cost) OVER series) / stddev_samp(adjusted_cost) OVER series AS z_score,
       if(z_score > 3, 'CRITICAL', 'WARNING') AS severity
FROM (
    SELECT *, cost / (month_factor * weekday_factor * event_multiplier) AS adjusted_cost
    FROM {with_calendar_factors(with_event_multiplier("cost_data"))} WHERE {all_not_null(f"{SERIES}, cost")}
)
WINDOW series AS (PARTITION BY {SERIES})
QUALIFY min(adjusted_cost) OVER series < max(adjusted_cost) OVER series AND z_score > 2
"""

ANOMALIES_VS_EVENTS = f"""
SELECT {CHARGE_KEY}, cost, severity, event_multiplier,
       CASE WHEN event_multiplier = 1 THEN 'unplanned'
            WHEN cost / event_multiplier <= mean + 2 * sd THEN 'explained' ELSE 'above_plan' END AS verdict
FROM {with_event_multiplier(ANOMALIES)}
"""

ANOMALY_EPISODES = f"""
SELECT {RESOURCE}, min(date) AS start_date, max(date) AS end_date, count(DISTINCT date)::INT AS days,
       count(*) AS anomalies, max(cost) AS peak_cost, sum(cost - mean) AS excess_cost, min(severity) AS severity
FROM (
    SELECT *, date - (dense_rank() OVER (PARTITION BY {RESOURCE} ORDER BY date))::INT AS run
    FROM {ANOMALIES} WHERE {all_not_null(CHARGE_KEY)}
) GROUP BY {RESOURCE}, run
"""

_SPIKED_CHARGES = f"""
SELECT {CHARGE_KEY}, cost > 0 AND turn < 3 AS planted,
       if(cost > 0 AND turn < 3, ({CENTS} * [5, 10, 14][turn + 1] + 1) // 2 / 100, cost) AS cost
FROM (
    SELECT *, ((({CENTS} + (date - DATE '1970-01-01')) % 200 + 200) % 200)::INT AS turn
    FROM cost_data WHERE {all_not_null(f"{CHARGE_KEY}, cost")}
)
"""


def _detector_results_sql(
    detector: str,
    alerts_sql: str,
    labels_table: str = "spiked",
    join_keys: str = f"{CHARGE_KEY}, cost",
) -> str:
    return f"""
    SELECT '{detector}' AS detector, resource_category, planted AS spike, alert IS NOT NULL AS alert
    FROM {labels_table} LEFT JOIN (
        WITH cost_data AS (SELECT * EXCLUDE planted FROM spiked) SELECT DISTINCT {join_keys}, true AS alert FROM ({alerts_sql})
    ) USING ({join_keys})"""


BACKTEST_DETECTORS = f"""
WITH spiked AS MATERIALIZED ({_SPIKED_CHARGES}),
     days AS (SELECT date, {SERIES}, bool_or(planted) AS planted FROM spiked GROUP BY ALL)
SELECT detector, resource_category, count(*) FILTER (spike) AS planted, count(*) FILTER (alert) AS flagged,
       count(*) FILTER (spike AND alert) AS caught,
       caught * 100 / nullif(planted, 0) AS recall_pct, caught * 100 / nullif(flagged, 0) AS precision_pct
FROM (
    {_detector_results_sql("cost_anomalies", ANOMALIES)}
    UNION ALL {_detector_results_sql("robust_anomalies", ROBUST_ANOMALIES)}
    UNION ALL {_detector_results_sql("adjusted_anomalies", ADJUSTED_ANOMALIES)}
    UNION ALL {_detector_results_sql("trailing_anomalies", TRAILING_ANOMALIES, "days", f"date, {SERIES}")}
) GROUP BY detector, resource_category
"""
