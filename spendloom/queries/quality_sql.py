"""DuckDB SQL equivalents of the queries in :mod:`spendloom.queries.quality`."""

from spendloom.queries.common_sql import (
    CENTS,
    CHARGE_KEY,
    COST_COLUMNS,
    RESOURCE,
    TOTAL,
    WEEKDAY,
    all_not_null,
)

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Split each line into unquoted fields. The field list is null if the line is malformed.
SPLIT_LINES = """
SELECT file_id, line_no, line,
       CASE WHEN array_to_string(pieces, ',') = line
            THEN [if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece) FOR piece IN pieces] END AS fields
FROM (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]+(?:"[^",]*"[^",]*)*|)', 1) AS pieces
    FROM (SELECT file_id, line_no, if(line_no = 1, ltrim(line, chr(65279)), line) AS line FROM cost_file_lines)
)
"""

# Join each record to its file's header and normalize missing values to null.
CSV_RECORDS = f"""
WITH split AS ({SPLIT_LINES})
SELECT r.file_id, r.line_no, r.line, h.fields AS header,
       [if(field IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, field) FOR field IN r.fields] AS fields
FROM split r LEFT JOIN split h ON h.file_id = r.file_id AND h.line_no = 1 AND h.line <> ''
WHERE r.line_no > 1 AND r.line <> ''
"""

FIRST_MISSING_COLUMN = """
[name FOR name IN ['date', 'team', 'resource_category', 'resource_name', 'cost', 'utilization', 'is_weekend',
                   'month', 'quarter'] IF list_contains(header, name) IS NOT TRUE][1]
"""


def _field_sql(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _number(name: str) -> str:
    return f"if(regexp_full_match({_field_sql(name)}, '{NUMBER_PATTERN}'), try_cast({_field_sql(name)} AS DOUBLE), NULL)"


# Cast each record's fields to their types. Rejected records include the reason and the offending column.
TYPED_RECORDS = f"""
SELECT *, CASE WHEN missing IS NOT NULL THEN 'missing_column' WHEN malformed THEN 'malformed'
               WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason,
       coalesce(missing, if(malformed, NULL, misfit)) AS column_name
FROM (
    SELECT file_id, line_no, line,
           if(regexp_full_match({_field_sql("date")}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'),
              try_cast({_field_sql("date")} AS DATE), NULL) AS date,
           {_field_sql("team")} AS team,
           {_field_sql("resource_category")} AS resource_category,
           {_field_sql("resource_name")} AS resource_name,
           if(isfinite({_number("cost")}), round({_number("cost")} * 100) / 100, NULL) AS cost,
           try_cast(round_even({_number("utilization")}, 0) AS INT) AS utilization,
           CASE lower({_field_sql("is_weekend")}) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_weekend,
           try_cast(round_even({_number("month")}, 0) AS INT) AS month,
           {_field_sql("quarter")} AS quarter,
           {FIRST_MISSING_COLUMN} AS missing,
           len(fields) IS DISTINCT FROM len(header) AS malformed,
           CASE WHEN date IS NULL AND {_field_sql("date")} IS NOT NULL THEN 'date'
                WHEN cost IS NULL AND {_field_sql("cost")} IS NOT NULL THEN 'cost'
                WHEN utilization IS NULL AND {_field_sql("utilization")} IS NOT NULL THEN 'utilization'
                WHEN is_weekend IS NULL AND {_field_sql("is_weekend")} IS NOT NULL THEN 'is_weekend'
                WHEN month IS NULL AND {_field_sql("month")} IS NOT NULL THEN 'month' END AS misfit
    FROM ({CSV_RECORDS})
)
"""

REJECTED_COST_LINES = f"""
SELECT file_id, line_no, file_name, reason, column_name, line
FROM ({TYPED_RECORDS}) LEFT JOIN cost_files USING (file_id) WHERE reason IS NOT NULL
"""

RESENT_FILE_CHANGES = f"""
WITH resent AS (
    SELECT file_name, file_id, lag(file_id) OVER (PARTITION BY file_name ORDER BY landed_at, file_id) AS previous_id
    FROM cost_files JOIN (SELECT file_id, fields AS header FROM ({SPLIT_LINES}) WHERE line_no = 1) USING (file_id)
    WHERE {FIRST_MISSING_COLUMN} IS NULL QUALIFY previous_id IS NOT NULL
), loaded AS (SELECT file_id AS origin, {COST_COLUMNS} FROM ({TYPED_RECORDS}) WHERE reason IS NULL),
newer AS (SELECT file_id, {COST_COLUMNS} FROM resent JOIN loaded ON origin = file_id),
older AS (SELECT file_id, {COST_COLUMNS} FROM resent JOIN loaded ON origin = previous_id),
compared AS (
    SELECT 0 AS effect, * FROM (FROM newer INTERSECT ALL FROM older)
    UNION ALL SELECT 1, * FROM (FROM newer EXCEPT ALL FROM older)
    UNION ALL SELECT -1, * FROM (FROM older EXCEPT ALL FROM newer)
)
SELECT file_name, file_id, previous_id, count(*) FILTER (effect = 0) AS kept_rows,
       count(*) FILTER (effect = 1) AS added_rows, count(*) FILTER (effect = -1) AS removed_rows,
       coalesce(sum(effect * {CENTS}), 0) / 100 AS cost_change
FROM resent LEFT JOIN compared USING (file_id) GROUP BY ALL
"""

_RULES = {
    "date_missing": "date IS NULL",
    "team_missing": "team IS NULL",
    "category_missing": "resource_category IS NULL",
    "resource_missing": "resource_name IS NULL",
    "cost_missing": "cost IS NULL",
    "weekend_missing": "is_weekend IS NULL",
    "cost_not_positive": "cost <= 0",
    "utilization_range": "(utilization BETWEEN 0 AND 100) IS NOT TRUE",
    "month_range": "(month BETWEEN 1 AND 12) IS NOT TRUE",
    "quarter_label": "(quarter IN ('Q1', 'Q2', 'Q3', 'Q4')) IS NOT TRUE",
    "calendar_mismatch": f"""is_weekend <> ({WEEKDAY} >= 5) OR month <> month(date)
                             OR quarter <> 'Q' || quarter(date)""",
}

VALIDATE_COST_DATA = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, (SELECT count(*) FROM cost_data) AS checked_rows, count(*) AS failed_rows,
           coalesce({TOTAL}, 0) AS failed_cost
    FROM cost_data WHERE {failure_condition}
    """
    for rule, failure_condition in {
        **_RULES,
        "any_rule": " OR ".join(_RULES.values()),
    }.items()
)

REPAIR_COST_DATA = f"""
WITH spellings AS (
    SELECT lower(nfc_normalize(trim(team, ' '))) AS spelling, min(team) AS planned_team
    FROM base_rates GROUP BY ALL HAVING count(DISTINCT team) = 1
), respelt AS (
    SELECT cost_data.*, row_number() OVER () AS row_id, coalesce(planned_team, team) AS named_team
    FROM cost_data LEFT JOIN spellings ON spelling = lower(nfc_normalize(trim(team, ' ')))
), owners AS (
    SELECT resource_category, resource_name, min(named_team) AS sole_team
    FROM respelt GROUP BY ALL HAVING count(DISTINCT named_team) = 1
), mended AS (
    SELECT *, coalesce(named_team, sole_team) AS new_team,
           if(utilization BETWEEN 0 AND 100, utilization, NULL) AS new_utilization,
           coalesce({WEEKDAY} >= 5, is_weekend) AS new_weekend, coalesce(month(date), month)::INT AS new_month,
           coalesce('Q' || quarter(date), quarter) AS new_quarter
    FROM respelt LEFT JOIN owners USING (resource_category, resource_name)
)
SELECT date, new_team AS team, resource_category, resource_name, cost, new_utilization AS utilization,
       new_weekend AS is_weekend, new_month AS month, new_quarter AS quarter, count(*) AS copies,
       concat_ws(',', if(count(*) > 1, 'repeat', NULL), if(bool_or(m.team <> new_team), 'spelling', NULL),
                 if(bool_or(m.team IS NULL AND new_team IS NOT NULL), 'owner', NULL),
                 if(bool_or(m.utilization IS DISTINCT FROM new_utilization), 'utilization', NULL),
                 if(bool_or(m.is_weekend IS DISTINCT FROM new_weekend OR m.month IS DISTINCT FROM new_month
                            OR m.quarter IS DISTINCT FROM new_quarter), 'calendar', NULL)) AS repairs
FROM mended m
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, if({all_not_null("date, new_team, resource_category, resource_name")}, 0, row_id)
"""

DUPLICATE_CHARGES = f"""
SELECT {CHARGE_KEY}, record_count, distinct_rows,
       all_cents / 100 AS total_cost, (all_cents - distinct_cents) / 100 AS repeated_cost
FROM (
    SELECT {CHARGE_KEY}, count(*) AS record_count, coalesce(sum({CENTS}), 0) AS all_cents
    FROM cost_data GROUP BY ALL HAVING count(*) > 1
) JOIN (
    SELECT {CHARGE_KEY}, count(*) AS distinct_rows, coalesce(sum({CENTS}), 0) AS distinct_cents
    FROM (SELECT DISTINCT * FROM cost_data) GROUP BY ALL
) USING ({CHARGE_KEY})
"""

MISSING_COST_DAYS = f"""
SELECT {RESOURCE}, date + 1 AS gap_start, following - 1 AS gap_end, (following - date - 1)::INT AS missing_days
FROM (
    SELECT *, lead(date) OVER (PARTITION BY {RESOURCE} ORDER BY date) AS following
    FROM cost_data WHERE {all_not_null(CHARGE_KEY)}
) WHERE following - date > 1
"""
