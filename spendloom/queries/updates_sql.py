"""DuckDB SQL equivalents of the queries in :mod:`spendloom.queries.updates`."""

from spendloom.queries.common_sql import (
    CHARGE_KEY,
    COST_COLUMNS,
    SERIES,
    all_not_null,
    scored_charges_sql,
)
from spendloom.queries.views_sql import MONTHLY_COST_TREND, monthly_trend_sql

CURRENT_CHARGES = f"""
SELECT {COST_COLUMNS}, update_id, received_at FROM cost_updates WHERE {all_not_null(CHARGE_KEY)}
QUALIFY row_number() OVER (PARTITION BY {CHARGE_KEY} ORDER BY received_at DESC, update_id DESC) = 1
"""

UPSERT_COST_UPDATES = f"""
SELECT {COST_COLUMNS}, update_id FROM ({CURRENT_CHARGES})
UNION ALL
SELECT {COST_COLUMNS}, NULL FROM cost_data ANTI JOIN cost_updates USING ({CHARGE_KEY})
"""


def _null_safe_join_sql(keys: str) -> str:
    return " AND ".join(
        f"o.{key} IS NOT DISTINCT FROM n.{key}" for key in keys.split(", ")
    )


def _coalesce_keys_sql(keys: str) -> str:
    return ", ".join(f"coalesce(o.{key}, n.{key}) AS {key}" for key in keys.split(", "))


REFRESH_MONTHLY_TREND = f"""
SELECT {_coalesce_keys_sql(f"year_month, quarter, {SERIES}")},
       CASE WHEN o.there IS NULL THEN 'added' WHEN n.there IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.total_cost AS old_total_cost, n.total_cost AS new_total_cost,
       o.mom_pct_change AS old_mom_pct_change, n.mom_pct_change AS new_mom_pct_change
FROM (SELECT *, true AS there FROM ({MONTHLY_COST_TREND})) o
FULL JOIN (SELECT *, true AS there FROM ({monthly_trend_sql(f"({UPSERT_COST_UPDATES})")})) n
  ON {_null_safe_join_sql(f"year_month, quarter, {SERIES}")}
WHERE o.there IS DISTINCT FROM n.there OR o.total_cost IS DISTINCT FROM n.total_cost
   OR o.mom_pct_change IS DISTINCT FROM n.mom_pct_change
"""

COST_VERSION_HISTORY = f"""
SELECT {CHARGE_KEY}, (row_number() OVER versions)::INT AS version, update_id, cost, utilization,
       received_at AS valid_from, lead(received_at) OVER versions AS valid_to
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM cost_updates WHERE {all_not_null(CHARGE_KEY)})
    WINDOW records AS (PARTITION BY {CHARGE_KEY} ORDER BY received_at, update_id)
    QUALIFY row_number() OVER records = 1 OR cost IS DISTINCT FROM lag(cost) OVER records
         OR utilization IS DISTINCT FROM lag(utilization) OVER records
)
WINDOW versions AS (PARTITION BY {CHARGE_KEY} ORDER BY received_at, update_id)
"""


def _severities_sql(cost_table: str) -> str:
    return f"(SELECT {CHARGE_KEY}, min(severity) AS severity FROM {scored_charges_sql(cost_table, cost_table)} GROUP BY ALL)"


ANOMALY_RECLASSIFICATION = f"""
WITH merged AS ({UPSERT_COST_UPDATES})
SELECT changed.*, update_id IS NOT NULL AS updated
FROM (
    SELECT {_coalesce_keys_sql(CHARGE_KEY)},
           coalesce(o.severity, 'NONE') AS old_severity, coalesce(n.severity, 'NONE') AS new_severity
    FROM {_severities_sql("cost_data")} o FULL JOIN {_severities_sql("merged")} n ON {_null_safe_join_sql(CHARGE_KEY)}
    WHERE o.severity IS DISTINCT FROM n.severity
) changed LEFT JOIN ({CURRENT_CHARGES}) USING ({CHARGE_KEY})
"""
