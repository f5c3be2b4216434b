"""The seven views as plain Spark SQL, so they can be registered in a catalog and queried without this package.

They return the same rows as :mod:`spendloom.operators.views` with its default thresholds. The views are not
materialized, so they always reflect the current contents of the source table.
"""

import uuid
from collections.abc import Iterable

from spendloom.functions import utilization
from spendloom.functions.moments import EXACT_SQUARES_LIMIT, BOUNDARY_TOLERANCE_FACTOR
from spendloom.functions.money import HIGH_UNIT
from spendloom.operators.baselines import CRITICAL, WARNING, AlertThresholds
from spendloom.sources.folders import Folder

STATEMENTS_FILE = "views.sql"

_SERIES_KEY = "team, resource_category"
_COST_CENTS = "RINT(cost * 100)"
_CENTS_HIGH_PART = f"BIGINT({_COST_CENTS} / {HIGH_UNIT})"
_TOTAL_CENTS = f"(CAST(SUM({_CENTS_HIGH_PART}) AS DECIMAL(20)) * {HIGH_UNIT} + SUM(BIGINT({_COST_CENTS} - {_CENTS_HIGH_PART} * {HIGH_UNIT}D)))"

# Hash series into a fixed number of buckets, so a per-bucket table can be broadcast at any series cardinality.
_HASH_BUCKET = f"PMOD(XXHASH64({_SERIES_KEY}), {2**21})"


def _rounded_hundredths_sql(dividend: str, divisor: str) -> str:
    """Return SQL that rounds a quotient of integers half away from zero, then divides it by 100."""
    numerator = f"(2 * ABS({dividend}) + ABS({divisor}))"
    denominator = f"NULLIF(2 * ABS({divisor}), 0)"
    return f"SIGN({dividend}) * SIGN({divisor}) * DOUBLE(({numerator} - {numerator} % {denominator}) / {denominator}) / 100 + 0D"


def _round_sql(value: str) -> str:
    return f"ROUND(({value}) * {BOUNDARY_TOLERANCE_FACTOR!r}D * 100) / 100"


def identifier(name: str) -> str:
    """Quote and escape a string as a single SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def qualify_name(schema: str | None, *names: str) -> str:
    """Return the qualified name of a dot-separated schema or an object in it, or the bare name without a schema."""
    return ".".join([*map(identifier, schema.split(".") if schema else ()), *names])


def build_view_ddl(name: str, query: str, schema: str | None = None) -> str:
    """Return DDL that creates or replaces a view in ``schema``, or a temporary view if no schema is given."""
    return f"CREATE OR REPLACE {'VIEW' if schema else 'TEMPORARY VIEW'} {qualify_name(schema, name)} AS{query}"


def build_all_view_ddl(table: str, schema: str | None = None) -> list[str]:
    """Return the :func:`build_view_ddl` statement for each view, in the same schema as the given cost table."""
    return [
        build_view_ddl(name, query, schema)
        for name, query in build_view_queries(qualify_name(schema, table)).items()
    ]


def save_statements(folder: Folder, statements: Iterable[str]) -> None:
    """Write the statements to the folder's SQL script, archiving the previous one in ``_superseded`` if it differs."""
    script = "".join(f"{statement};\n\n" for statement in statements)
    if STATEMENTS_FILE in folder.names():
        if folder.read_text(STATEMENTS_FILE) == script:
            return
        folder.move(
            STATEMENTS_FILE, f"_superseded/{uuid.uuid4().hex}-{STATEMENTS_FILE}"
        )
    folder.create_text(STATEMENTS_FILE, script)


def build_view_queries(table: str) -> dict[str, str]:
    """Return each view's query over the given cost table, keyed by view name."""
    rules = utilization.EfficiencyRules()
    thresholds = AlertThresholds()
    return {
        "VW_DAILY_COST_SUMMARY": f"""
SELECT date, {_SERIES_KEY}, quarter, DOUBLE(cents) / 100 AS total_cost, avg_utilization,
       DOUBLE(SUM(cents) OVER (
           PARTITION BY {_SERIES_KEY} ORDER BY date NULLS LAST, quarter NULLS LAST ROWS UNBOUNDED PRECEDING
       )) / 100 AS running_total_cost
FROM (
    SELECT date, {_SERIES_KEY}, quarter, {_TOTAL_CENTS} AS cents, AVG(utilization) AS avg_utilization
    FROM {table} GROUP BY ALL
)""",
        "VW_MONTHLY_COST_TREND": f"""
WITH months AS (
    SELECT TRUNC(date, 'month') AS month_start, quarter, {_SERIES_KEY}, {_TOTAL_CENTS} AS cents,
           AVG(utilization) AS avg_utilization
    FROM {table} GROUP BY ALL
)
SELECT month_start, DATE_FORMAT(month_start, 'yyyy-MM') AS year_month, quarter, {_SERIES_KEY},
       DOUBLE(cents) / 100 AS total_cost, avg_utilization, DOUBLE(previous) / 100 AS prev_month_cost,
       {_rounded_hundredths_sql("(cents - previous) * 10000", "previous")} AS mom_pct_change
FROM (
    SELECT *, LAG(cents) OVER (PARTITION BY {_SERIES_KEY} ORDER BY month_start NULLS LAST, quarter NULLS LAST) AS previous
    FROM months
)""",
        "VW_TEAM_COST_SHARE": f"""
WITH shares AS (SELECT {_SERIES_KEY}, quarter, {_TOTAL_CENTS} AS cents FROM {table} GROUP BY ALL)
SELECT {_SERIES_KEY}, quarter, DOUBLE(cents) / 100 AS total_cost,
       {_rounded_hundredths_sql("cents * 10000", "whole")} AS pct_of_quarter_spend
FROM shares JOIN (SELECT quarter AS label, SUM(cents) AS whole FROM shares GROUP BY ALL) ON quarter <=> label""",
        # Only charges that reach their hash bucket's minimum threshold, less a rounding margin, are shuffled.
        # Grouping by a struct forces a shuffle of the baselines before the join, so Spark can split a skewed series.
        "VW_COST_ANOMALIES": f"""
WITH charges AS (
    SELECT * FROM {table} WHERE team IS NOT NULL AND resource_category IS NOT NULL AND cost IS NOT NULL
), sums AS (
    SELECT STRUCT({_SERIES_KEY}) AS series, COUNT(*) AS n, {_TOTAL_CENTS} AS total,
           TRY_SUM(exact * exact) AS squares, SUM({_COST_CENTS} * {_COST_CENTS}) AS rough_squares
    FROM (SELECT *, CAST(TRY_CAST({_COST_CENTS} AS BIGINT) AS DECIMAL(19)) AS exact FROM charges) GROUP BY ALL
), baselines AS (
    SELECT series.*, n, total,
           SQRT(TRY_DIVIDE(GREATEST(0, COALESCE(
               IF(rough_squares < {EXACT_SQUARES_LIMIT}, DOUBLE(TRY_MULTIPLY(n, squares) - TRY_MULTIPLY(total, total)), NULL),
               n * rough_squares - POWER(total, 2)
           )), DOUBLE(n) * (n - 1))) AS deviation
    FROM sums
), floors AS (
    SELECT {_HASH_BUCKET} AS slot,
           MIN(mean + deviation * {thresholds.warning * BOUNDARY_TOLERANCE_FACTOR!r}D - (ABS(mean) + deviation) * 1E-9D) AS lowest
    FROM (SELECT *, DOUBLE(total) / n AS mean FROM baselines) WHERE deviation > 0 GROUP BY ALL
), suspects AS (
    SELECT /*+ BROADCAST(floors) */ * FROM charges LEFT SEMI JOIN floors
    ON {_HASH_BUCKET} = floors.slot AND {_COST_CENTS} >= floors.lowest
), scored AS (
    SELECT *, TRY_DIVIDE(n * {_COST_CENTS} - total, n * deviation) AS z FROM suspects JOIN baselines USING ({_SERIES_KEY})
)
SELECT date, {_SERIES_KEY}, resource_name, cost, {_rounded_hundredths_sql("total", "n")} AS baseline_mean,
       {_round_sql(f"DOUBLE(total) / (n * 100) + deviation * {thresholds.warning} / 100")} AS anomaly_threshold,
       {_round_sql("z")} AS z_score,
       IF(z > {thresholds.critical * BOUNDARY_TOLERANCE_FACTOR!r}D, '{CRITICAL}', '{WARNING}') AS severity
FROM scored WHERE z > {thresholds.warning * BOUNDARY_TOLERANCE_FACTOR!r}D
ORDER BY cost DESC, date NULLS LAST, {_SERIES_KEY}, resource_name NULLS LAST""",
        "VW_UTILIZATION_EFFICIENCY": f"""
SELECT *, CASE
    WHEN avg_utilization < {rules.low_utilization} AND avg_daily_cost > {rules.waste_cost}
        THEN '{utilization.OVERPROVISIONED}'
    WHEN avg_utilization > {rules.high_utilization} AND avg_daily_cost > {rules.high_cost}
        THEN '{utilization.HIGH_LOAD}'
    WHEN avg_utilization > {rules.high_utilization} AND avg_daily_cost <= {rules.high_cost}
        THEN '{utilization.EFFICIENT}'
    ELSE '{utilization.NORMAL}' END AS efficiency_label
FROM (
    SELECT {_SERIES_KEY}, resource_name, TRY_DIVIDE(DOUBLE({_TOTAL_CENTS}), COUNT(cost) * 100) AS avg_daily_cost,
           AVG(utilization) AS avg_utilization, DOUBLE({_TOTAL_CENTS}) / 100 AS total_cost
    FROM {table} GROUP BY ALL
)""",
        "VW_WEEKEND_VS_WEEKDAY": f"""
SELECT {_SERIES_KEY}, is_weekend, {_rounded_hundredths_sql("cents", "priced")} AS avg_cost, DOUBLE(cents) / 100 AS total_cost,
       record_count
FROM (
    SELECT {_SERIES_KEY}, is_weekend, {_TOTAL_CENTS} AS cents, COUNT(cost) AS priced, COUNT(*) AS record_count
    FROM {table} GROUP BY ALL
)""",
        "VW_TOP_EXPENSIVE_DAYS": f"""
SELECT date, DOUBLE({_TOTAL_CENTS}) / 100 AS total_daily_spend, COUNT(*) AS resource_count
FROM {table} GROUP BY ALL ORDER BY total_daily_spend DESC NULLS LAST, date NULLS LAST LIMIT 10""",
    }
