"""DuckDB reference queries for the closed-form results in :mod:`spendloom.queries.models`."""

from spendloom.queries.common_sql import (
    SERIES,
    TOTAL,
    with_calendar_factors,
    with_event_multiplier,
)
from spendloom.queries.planning_sql import GROWTH

_TEAM_DAILY_TOTALS = f"(SELECT team, date, {TOTAL} AS total FROM cost_data WHERE team IS NOT NULL GROUP BY ALL)"

FIT_TEAM_GROWTH = f"""
SELECT team, count(*) AS days,
       exp(regr_slope(ln(total / (month_factor * weekday_factor)), (date - DATE '2024-01-01') / 365))
           AS fitted_multiple,
       1 + annual_growth AS planned_multiple
FROM {with_calendar_factors(_TEAM_DAILY_TOTALS)} LEFT JOIN team_growth USING (team)
WHERE total > 0 GROUP BY team, annual_growth HAVING count(*) >= 60
"""

_RECENT_DAILY_TOTALS = f"""(
    SELECT date, {SERIES}, {TOTAL} AS total FROM cost_data
    WHERE date > (SELECT max(date) FROM cost_data) - 90 GROUP BY ALL
)"""

FIT_BASE_RATES = f"""
SELECT {SERIES}, monthly_cost, count(total) AS days,
       median(30 * total / ({GROWTH} * month_factor * weekday_factor * event_multiplier)) AS fitted_monthly_cost
FROM base_rates JOIN team_growth USING (team)
LEFT JOIN {with_calendar_factors(with_event_multiplier(_RECENT_DAILY_TOTALS))} USING ({SERIES})
GROUP BY {SERIES}, monthly_cost
"""
