"""Data quality checks for a cost table: rule violations, duplicate charges and missing billing days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    month,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    unix_date,
    when,
)

from spendloom.functions.columns import all_not_null
from spendloom.functions.dates import is_weekend, quarter_label
from spendloom.functions.money import cents_to_dollars_or_zero, total_cents
from spendloom.functions.utilization import valid_utilization
from spendloom.scaling.groups import apply_with_single_shuffle
from spendloom.schema import CHARGE_KEY, COST_COLUMNS, RESOURCE_KEY

ANY_RULE = "any_rule"
_DAYS_PER_MASK = 63


def rule_violations() -> dict[str, Column]:
    """Map each validation rule's name to a predicate that is true for rows violating it."""
    return {
        "date_missing": isnull("date"),
        "team_missing": isnull("team"),
        "category_missing": isnull("resource_category"),
        "resource_missing": isnull("resource_name"),
        "cost_missing": isnull("cost"),
        "weekend_missing": isnull("is_weekend"),
        "cost_not_positive": col("cost") <= 0,
        "utilization_range": valid_utilization().isNull(),
        "month_range": isnull("month") | ~col("month").between(1, 12),
        "quarter_label": isnull("quarter")
        | ~col("quarter").isin("Q1", "Q2", "Q3", "Q4"),
        "calendar_mismatch": (col("is_weekend") != is_weekend())
        | (col("month") != month("date"))
        | (col("quarter") != quarter_label()),
    }


def split_by_rules(costs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the costs into valid and invalid rows, adding ``failed_rules`` to the invalid ones."""
    violations = rule_violations()
    is_invalid = greatest(*violations.values())
    failed_rules = array_compact(
        array(*(when(is_violated, rule) for rule, is_violated in violations.items()))
    )
    return costs.filter(~is_invalid), costs.filter(is_invalid).withColumn(
        "failed_rules", failed_rules
    )


def build_rule_report(invalid_rows: DataFrame, checked_rows: int) -> DataFrame:
    """Report the failed row count and cost per rule and for ``any_rule``. Rules with no failures report zeros."""
    rule_failures = {
        rule: array_contains("failed_rules", rule) for rule in rule_violations()
    } | {ANY_RULE: lit(True)}
    rule_metrics = [
        struct(
            lit(rule).alias("rule"),
            lit(checked_rows).cast("long").alias("checked_rows"),
            count_if(is_violated).alias("failed_rows"),
            cents_to_dollars_or_zero(total_cents(when(is_violated, col("cost")))).alias(
                "failed_cost"
            ),
        )
        for rule, is_violated in rule_failures.items()
    ]
    return invalid_rows.agg(array(*rule_metrics).alias("rules")).select(inline("rules"))


def duplicate_charges(costs: DataFrame) -> DataFrame:
    """Find resources billed more than once for a day, with the ``repeated_cost`` added by exact duplicates."""
    return apply_with_single_shuffle(
        costs.filter(all_not_null(*CHARGE_KEY)), CHARGE_KEY, _find_duplicate_keys
    )


def _find_duplicate_keys(charges: DataFrame) -> DataFrame:
    copies = col("copies")
    return (
        charges.groupBy(*COST_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(*CHARGE_KEY)
        .agg(
            F.sum(copies).alias("record_count"),
            count("*").alias("distinct_rows"),
            cents_to_dollars_or_zero(total_cents(times=copies)).alias("total_cost"),
            cents_to_dollars_or_zero(total_cents(times=copies - 1)).alias(
                "repeated_cost"
            ),
        )
        .filter(col("record_count") > 1)
    )


def missing_cost_days(costs: DataFrame) -> DataFrame:
    """Find each gap of consecutive missing days between two billed days of a resource.

    Before the shuffle, a resource's billed days are packed into one bitmask per nine weeks. Only the boundary
    days of each billed run are then sorted, since every gap lies between two of them.
    """
    bit_index = pmod(unix_date("date"), lit(_DAYS_PER_MASK))
    masks = (
        costs.filter(all_not_null(*CHARGE_KEY))
        .groupBy(*RESOURCE_KEY, date_sub("date", bit_index).alias("first_day"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
                "billed"
            )
        )
    )
    interior_mask = shiftleft("billed", 1).bitwiseAND(shiftright("billed", 1))
    boundary_mask = col("billed").bitwiseAND(bitwise_not(interior_mask))
    return (
        masks.withColumn("bit", explode(sequence(lit(0), lit(_DAYS_PER_MASK - 1))))
        .filter(bit_get(boundary_mask, "bit") == 1)
        .withColumn("date", date_add("first_day", "bit"))
        .withColumn(
            "next_edge",
            lead("date").over(Window.partitionBy(*RESOURCE_KEY).orderBy("date")),
        )
        .filter(bit_get("billed", col("bit") + 1) == 0)
        .select(
            *RESOURCE_KEY,
            date_add("date", 1).alias("gap_start"),
            date_sub("next_edge", 1).alias("gap_end"),
            (datediff("next_edge", "date") - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )
