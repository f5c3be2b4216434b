"""DuckDB reference queries for :mod:`spendloom.queries.accounting`."""

from spendloom.queries.common_sql import (
    CENTS,
    CHARGE_KEY,
    MONTH,
    SERIES,
    nearest,
    all_not_null,
)

TEAM_CHARGEBACK = f"""
SELECT year_month, {SERIES}, direct / 100 AS direct_cost, allocated / 100 AS allocated_cost,
       (direct + allocated) / 100 AS charged_cost
FROM (
    SELECT *, CASE WHEN weights = 0 THEN 0 WHEN team IS NULL THEN -direct
                   ELSE {nearest("untagged * reached", "weights")}
                        - {nearest("untagged * (reached - weight)", "weights")} END AS allocated
    FROM (
        SELECT *, sum(weight) OVER (pool ORDER BY team) AS reached, sum(weight) OVER pool AS weights,
               sum(if(team IS NULL, direct, 0)) OVER pool AS untagged
        FROM (
            SELECT {MONTH} AS year_month, {SERIES}, sum({CENTS}) AS direct,
                   greatest(sum(if(team IS NULL, 0, {CENTS})), 0) AS weight
            FROM cost_data WHERE cost IS NOT NULL GROUP BY ALL
        )
        WINDOW pool AS (PARTITION BY year_month, resource_category)
    )
)
"""


def _merged_amounts_sql(update_filter: str) -> str:
    """Return SQL for the cents per fully non-null charge key after upserting updates that match ``update_filter``."""
    updates = f"(SELECT * FROM cost_updates WHERE {update_filter})"
    return f"""(
        SELECT {CHARGE_KEY}, coalesce(sum({CENTS}), 0) AS cents
        FROM (
            SELECT {CHARGE_KEY}, cost FROM {updates}
            QUALIFY row_number() OVER (PARTITION BY {CHARGE_KEY} ORDER BY received_at DESC, update_id DESC) = 1
            UNION ALL
            SELECT {CHARGE_KEY}, cost FROM cost_data ANTI JOIN {updates} USING ({CHARGE_KEY})
        ) WHERE {all_not_null(CHARGE_KEY)} GROUP BY ALL
    )"""


POST_CLOSE_ADJUSTMENTS = f"""
SELECT {MONTH} AS year_month, {SERIES},
       count(*) FILTER (late) AS late_charges, sum(if(late, change, 0)) / 100 AS late_cost,
       count(*) FILTER (NOT late) AS restated_charges, sum(if(late, 0, change)) / 100 AS restated_cost,
       sum(change) / 100 AS cost_change
FROM (
    SELECT {CHARGE_KEY}, closed.cents IS NULL AS late, latest.cents - coalesce(closed.cents, 0) AS change
    FROM {_merged_amounts_sql("true")} latest
    LEFT JOIN {_merged_amounts_sql("received_at::DATE <= last_day(date) + 3")} closed USING ({CHARGE_KEY})
) WHERE change <> 0 GROUP BY ALL
"""
