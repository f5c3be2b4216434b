"""SQL fragments shared by the DuckDB reference queries."""

SERIES = "team, resource_category"
RESOURCE = f"{SERIES}, resource_name"
CHARGE_KEY = f"date, {RESOURCE}"
COST_COLUMNS = f"{CHARGE_KEY}, cost, utilization, is_weekend, month, quarter"

MONTH = "strftime(date, '%Y-%m')"
WEEKDAY = "(isodow(date) - 1)"
CENTS = "round(cost * 100)::HUGEINT"
TOTAL = f"(sum({CENTS}) / 100)"
MEAN = f"(sum({CENTS}) / (100 * nullif(count(cost), 0)))"

EFFICIENCY_LABEL = f"""
CASE WHEN avg(utilization) < 40 AND {MEAN} > 300 THEN 'Overprovisioned'
     WHEN avg(utilization) > 80 AND {MEAN} > 500 THEN 'Optimized-HighLoad'
     WHEN avg(utilization) > 80 AND {MEAN} <= 500 THEN 'Efficient'
     ELSE 'Normal' END"""


def all_not_null(columns: str) -> str:
    """Return a predicate requiring all of the comma-separated columns to be non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns.split(", "))


def nearest(dividend: str, divisor: str) -> str:
    """Return SQL for the exact quotient of two integers, rounded half away from zero; null for a zero divisor."""
    magnitude = (
        f"(2 * abs({dividend}) + abs({divisor})) // (2 * nullif(abs({divisor}), 0))"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({magnitude}))"


def scored_charges_sql(charges: str = "cost_data", history: str = "cost_data") -> str:
    """Return SQL adding each charge's baseline ``mean`` and ``sd``, ``z``, and a ``severity`` from integer arithmetic."""
    scaled_deviation = f"(n * {CENTS} - total)"
    return f"""(
        SELECT c.*, mean, sd, (cost - mean) / nullif(sd, 0) AS z,
               CASE WHEN {scaled_deviation} <= 0 OR spread = 0 THEN NULL
                    WHEN {scaled_deviation} * {scaled_deviation} * (n - 1) > 9 * n * spread THEN 'CRITICAL'
                    WHEN {scaled_deviation} * {scaled_deviation} * (n - 1) > 4 * n * spread THEN 'WARNING' END AS severity
        FROM {charges} c
        LEFT JOIN (
            SELECT {SERIES}, count(cost) AS n, sum({CENTS}) AS total, {MEAN} AS mean, stddev_samp(cost) AS sd,
                   count(cost) * sum({CENTS} * {CENTS}) - sum({CENTS}) * sum({CENTS}) AS spread
            FROM {history} GROUP BY ALL
        ) USING ({SERIES})
    )"""


ANOMALIES = f"(SELECT * FROM {scored_charges_sql()} WHERE severity IS NOT NULL)"


def with_event_multiplier(relation: str) -> str:
    """Return SQL that adds ``event_multiplier`` using a correlated subquery over all planned events."""
    return f"""(
        SELECT r.*, greatest(1::DOUBLE, (
            SELECT max(multiplier) FROM planned_events e
            WHERE r.date BETWEEN e.start_date AND e.end_date
              AND (e.team IS NULL OR e.team = r.team)
              AND (e.resource_category IS NULL OR e.resource_category = r.resource_category)
        )) AS event_multiplier
        FROM {relation} r
    )"""


def with_calendar_factors(relation: str) -> str:
    """Return SQL that adds ``month_factor`` and ``weekday_factor``, dropping rows with a null date."""
    return f"""(
        SELECT r.*, m.factor AS month_factor, w.factor AS weekday_factor
        FROM {relation} r
        JOIN month_factors m ON m.month = month(r.date)
        JOIN weekday_factors w ON w.weekday = {WEEKDAY}
    )"""
