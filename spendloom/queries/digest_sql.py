"""DuckDB reference queries for :mod:`spendloom.queries.digest`."""

from spendloom.queries.common_sql import CHARGE_KEY, RESOURCE, TOTAL
from spendloom.queries.views_sql import (
    COST_ANOMALIES,
    MONTHLY_COST_TREND,
    UTILIZATION_EFFICIENCY,
)

_TEAM_TOTALS = f"(SELECT team, {TOTAL} AS total FROM cost_data GROUP BY team)"
_CRITICAL_ANOMALIES = f"(SELECT * FROM ({COST_ANOMALIES}) WHERE severity = 'CRITICAL')"
_OVERPROVISIONED_RESOURCES = f"(SELECT * FROM ({UTILIZATION_EFFICIENCY}) WHERE efficiency_label = 'Overprovisioned')"

LATEST_MONTH_CHANGES = f"""
SELECT DISTINCT resource_category, year_month, total_cost, mom_pct_change
FROM ({MONTHLY_COST_TREND}) QUALIFY year_month = max(year_month) OVER ()
ORDER BY resource_category, total_cost DESC, mom_pct_change
"""

TOP_SPENDING_TEAMS = f"SELECT * FROM {_TEAM_TOTALS} ORDER BY total DESC, team LIMIT 3"

TOP_CRITICAL_ANOMALIES = f"""
SELECT {RESOURCE}, cost, severity, z_score FROM {_CRITICAL_ANOMALIES} ORDER BY cost DESC, {CHARGE_KEY} LIMIT 5
"""

TOP_OVERPROVISIONED = f"""
SELECT resource_name, team, avg_daily_cost, avg_utilization
FROM {_OVERPROVISIONED_RESOURCES} ORDER BY avg_daily_cost DESC, {RESOURCE} LIMIT 3
"""


def _digest_sections_sql(recipient_expr: str, recipients_sql: str) -> str:
    """Return SQL for the sections of each recipient in ``recipients_sql``, assigning rows by ``recipient_expr``."""
    return f"""
    WITH changes AS (
        SELECT DISTINCT {recipient_expr} AS reader, resource_category, total_cost, mom_pct_change
        FROM ({MONTHLY_COST_TREND}) QUALIFY year_month = max(year_month) OVER (PARTITION BY reader)
    ), lines AS (
        SELECT reader, 'changes' AS section,
               row_number() OVER (ORDER BY resource_category, total_cost DESC, mom_pct_change) AS place,
               format('{{}} Cost {{}}{{:.1f}}%', coalesce(resource_category, 'None'),
                      if(mom_pct_change > 0, '+', ''), mom_pct_change) AS line
        FROM changes WHERE mom_pct_change IS NOT NULL
        UNION ALL
        SELECT {recipient_expr} AS reader, 'teams',
               row_number() OVER (PARTITION BY reader ORDER BY total DESC, team) AS place,
               coalesce(team, 'None') || ': $' || coalesce({_format_whole_number_sql("total")}, 'nan')
        FROM {_TEAM_TOTALS} QUALIFY place <= 3
        UNION ALL
        SELECT {recipient_expr} AS reader, 'anomalies',
               row_number() OVER (PARTITION BY reader ORDER BY cost DESC, {CHARGE_KEY}) AS place,
               format('{{}} / {{}}: ${{}} (z-score: {{:.1f}}, CRITICAL)',
                      team, coalesce(resource_name, 'None'), {_format_whole_number_sql("cost")}, z_score)
        FROM {_CRITICAL_ANOMALIES} QUALIFY place <= 5
        UNION ALL
        SELECT {recipient_expr} AS reader, 'waste',
               row_number() OVER (PARTITION BY reader ORDER BY avg_daily_cost DESC, {RESOURCE}) AS place,
               format('{{}} ({{}}): avg cost ${{}}/day, utilization {{}}%', coalesce(resource_name, 'None'),
                      coalesce(team, 'None'), {_format_whole_number_sql("avg_daily_cost")}, {_format_whole_number_sql("avg_utilization")})
        FROM {_OVERPROVISIONED_RESOURCES} QUALIFY place <= 3
    ), sections AS (
        SELECT reader, unnest([1, 2, 3, 4]) AS section_order,
               unnest(['changes', 'teams', 'anomalies', 'waste']) AS section,
               unnest(['  - No MoM data available', '', '  - No critical anomalies',
                       '  - No overprovisioned resources']) AS fallback
        FROM ({recipients_sql})
    )
    SELECT reader, section_order, section,
           coalesce(string_agg('  - ' || line, chr(10) ORDER BY place), fallback) AS text
    FROM sections LEFT JOIN lines USING (reader, section) GROUP BY reader, section_order, section, fallback
    """


def _format_whole_number_sql(value: str) -> str:
    return f"format('{{:,.0f}}', round_even({value}, 0))"


SPEND_DIGEST = f"SELECT * EXCLUDE (reader) FROM ({_digest_sections_sql('true', 'SELECT true AS reader')})"

SPEND_DIGEST_LINES = f"""
SELECT section_order, section, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT *, string_split(text, chr(10)) AS lines FROM ({SPEND_DIGEST}))
WHERE text NOT IN ('', '  - No MoM data available', '  - No critical anomalies',
                   '  - No overprovisioned resources')
"""

TEAM_DIGESTS = f"""
SELECT * RENAME (reader AS team)
FROM ({_digest_sections_sql("team", "SELECT DISTINCT team AS reader FROM cost_data WHERE team IS NOT NULL")})
"""
