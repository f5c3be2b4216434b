"""Build a five-section narrative version of the spend digest for non-technical readers.

Each section is generated from aggregates and top-N rankings, so the text stays a page long at any scale and
every figure in it can be traced to the cost table.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    element_at,
    format_string,
    greatest,
    last_day,
    lit,
    trunc,
    when,
)

from spendloom.functions.columns import (
    ColumnOrName,
    column,
    descending_order,
    or_zero,
    all_not_null,
    union_by_name,
)
from spendloom.functions.money import cents_to_dollars, percent, total_cents
from spendloom.functions.text import (
    format_count,
    format_dollars,
    concat_lines,
    format_name,
    format_decimal,
)
from spendloom.functions.utilization import OVERPROVISIONED, EfficiencyRules
from spendloom.operators import views
from spendloom.operators.baselines import CRITICAL
from spendloom.operators.digest import top_spending_teams
from spendloom.operators.spending_plan import DAYS_PER_MONTH
from spendloom.operators.summaries import get_latest_date
from spendloom.scaling.scratch import checkpoint, checkpoint_to_parquet
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY, SERIES_KEY

# Section headings in display order.
HEADINGS = (
    "Overall Spend Summary",
    "Key Cost Drivers",
    "Anomalies & Alerts",
    "Waste & Optimization Opportunities",
    "Executive One-liner",
)

# Sentence templates, grouped by section.
TOTAL_SPEND_TEMPLATE = "Cloud spend on record totals %s."
MONTH_TO_DATE_TEMPLATE = "%s has cost %s so far, %s."
TOP_SPENDER_TEMPLATE = "- %s is among the biggest spenders, at %s."

NO_CHANGES_TEXT = "No kind of service costs more or less than in the month before."
CHANGES_INTRO_TEMPLATE = (
    "Against the same days of the month before, %s changed in cost. The largest moves:"
)
CHANGE_TEMPLATE = "- %s %s by %s, to %s."

NO_ALERTS_TEXT = "No charge was unusual enough to need attention."
ALERTS_INTRO_TEMPLATE = "We found %s far above the usual level, adding %s. Owners should confirm that these were intended:"
ALERT_TEMPLATE = "- %s (%s) cost %s on %s, where %s is usual."

NO_WASTE_TEXT = "No expensive resource is standing mostly unused."
WASTE_INTRO_TEMPLATE = (
    "We have paid %s for %s with little to do. Smaller sizes would save most here:"
)
RIGHTSIZING_TEMPLATE = "- %s (%s) costs %s a day and is %s%% used; resizing it could save up to %s a month."

EXECUTIVE_SUMMARY_TEMPLATE = (
    "Cloud spend stands at %s, and we have %s to explain and %s to shrink."
)


class NarrativeViews(NamedTuple):
    """The three input views of a narrative. If they are materialized, the narrative does not read the cost table."""

    daily: DataFrame
    anomalies: DataFrame
    efficiency: DataFrame

    @classmethod
    def of(cls, costs: DataFrame) -> Self:
        """Build the views from a cost table. The daily totals are reused, so they are checkpointed eagerly."""
        daily = views.daily_cost_summary(costs).select(
            "date", *SERIES_KEY, "total_cost"
        )
        return cls(
            checkpoint_to_parquet(daily), *views.compute_anomalies_and_efficiency(costs)
        )


def build_spend_narrative(source: NarrativeViews, max_examples: int = 3) -> DataFrame:
    """Return exactly five rows of ``part_order``, ``heading`` and ``text``, each with up to ``max_examples`` examples."""
    costs = source.daily.withColumnRenamed("total_cost", "cost")
    category_totals = checkpoint(_aggregate_month_to_date(costs))
    critical = checkpoint(source.anomalies.filter(col("severity") == CRITICAL))
    overprovisioned = checkpoint(
        source.efficiency.filter(col("efficiency_label") == OVERPROVISIONED)
    )
    sums = (or_zero(F.sum(name)).alias(name) for name in ("all", "now", "before"))
    company_totals = category_totals.agg(F.max("month").alias("month"), *sums)
    sections = [
        _summary(
            company_totals,
            top_spending_teams(
                costs.filter(all_not_null("cost")), max_examples, amount="cost"
            ),
        ),
        _build_changes_section(category_totals, max_examples),
        _alerts(critical, max_examples),
        _build_waste_section(overprovisioned, max_examples),
        _build_executive_summary(company_totals, critical, overprovisioned),
    ]
    return (
        union_by_name(
            lines.withColumn("part_order", lit(order))
            for order, lines in enumerate(sections, start=1)
        )
        .groupBy(
            "part_order",
            element_at(lit(list(HEADINGS)), col("part_order")).alias("heading"),
        )
        .agg(
            concat_lines("line", order_by="weight DESC NULLS FIRST, line").alias("text")
        )
    )


def _aggregate_month_to_date(costs: DataFrame) -> DataFrame:
    """Sum cents per category: all time (``all``), latest month to date (``now``) and prior month to date (``before``).

    Comparing equivalent periods prevents a partial month from looking like a drop in spend.
    """
    as_of = lit(get_latest_date(costs))
    one_month_ago = add_months(as_of, -1)
    prior_as_of = when(as_of == last_day(as_of), last_day(one_month_ago)).otherwise(
        one_month_ago
    )

    def sum_month_to_date(day: Column) -> Column:
        return or_zero(
            total_cents(
                when(col("date").between(trunc(day, "month"), day), col("cost"))
            )
        )

    return costs.groupBy("resource_category").agg(
        when(count("date") > 0, date_format(as_of, "MMMM yyyy")).alias("month"),
        total_cents().alias("all"),
        sum_month_to_date(as_of).alias("now"),
        sum_month_to_date(prior_as_of).alias("before"),
    )


def _summary(company_totals: DataFrame, top_teams: DataFrame) -> DataFrame:
    month_to_date_text = when(
        all_not_null("month"),
        format_string(
            MONTH_TO_DATE_TEMPLATE, "month", _format_cents("now"), _format_trend()
        ),
    )
    opening = concat_ws(
        " ",
        format_string(TOTAL_SPEND_TEMPLATE, _format_cents("all")),
        month_to_date_text,
    )
    team_line = format_string(
        TOP_SPENDER_TEMPLATE,
        format_name("team", "Untagged use"),
        format_dollars("total"),
    )
    return _build_section(
        company_totals.select(opening), top_teams, team_line, weight="total"
    )


def _build_changes_section(category_totals: DataFrame, max_examples: int) -> DataFrame:
    changes = category_totals.withColumn(
        "size", F.abs(col("now") - col("before"))
    ).filter(col("size") > 0)
    change_line = format_string(
        CHANGE_TEMPLATE,
        format_name("resource_category", "Uncategorized use"),
        when(col("now") > col("before"), "rose").otherwise("fell"),
        _format_cents("size"),
        _format_cents("now"),
    )
    opening = _opening(
        changes,
        NO_CHANGES_TEXT,
        format_string(CHANGES_INTRO_TEMPLATE, format_count(count("*"), "service type")),
    )
    top_changes = changes.orderBy(*descending_order("size", "resource_category")).limit(
        max_examples
    )
    return _build_section(opening, top_changes, change_line, weight="size")


def _alerts(critical: DataFrame, max_examples: int) -> DataFrame:
    alert_line = format_string(
        ALERT_TEMPLATE,
        format_name("resource_name", "An unnamed resource"),
        "team",
        format_dollars("cost"),
        format_name(date_format("date", "d MMMM yyyy"), "an unknown day"),
        format_dollars("baseline_mean"),
    )
    excess_cost = _format_cents(total_cents() - total_cents("baseline_mean"))
    opening = _opening(
        critical,
        NO_ALERTS_TEXT,
        format_string(
            ALERTS_INTRO_TEMPLATE, format_count(count("*"), "charge"), excess_cost
        ),
    )
    top_anomalies = critical.orderBy(*descending_order("cost", *CHARGE_KEY)).limit(
        max_examples
    )
    return _build_section(opening, top_anomalies, alert_line, weight="cost")


def _build_waste_section(overprovisioned: DataFrame, max_examples: int) -> DataFrame:
    savings_ratio = (
        1 - greatest("avg_utilization", lit(0)) / EfficiencyRules().high_utilization
    )
    rightsizing_line = format_string(
        RIGHTSIZING_TEMPLATE,
        format_name("resource_name", "An unnamed resource"),
        format_name("team", "no team"),
        format_dollars("avg_daily_cost"),
        format_decimal("avg_utilization", 0),
        format_dollars(col("avg_daily_cost") * DAYS_PER_MONTH * savings_ratio),
    )
    total_cost = _format_cents(total_cents("total_cost"))
    resource_count = format_count(count("*"), "expensive resource")
    opening = _opening(
        overprovisioned,
        NO_WASTE_TEXT,
        format_string(WASTE_INTRO_TEMPLATE, total_cost, resource_count),
    )
    top_resources = overprovisioned.orderBy(
        *descending_order("avg_daily_cost", *RESOURCE_KEY)
    ).limit(max_examples)
    return _build_section(
        opening, top_resources, rightsizing_line, weight="avg_daily_cost"
    )


def _build_executive_summary(
    company_totals: DataFrame, critical: DataFrame, overprovisioned: DataFrame
) -> DataFrame:
    month_to_date_text = when(
        all_not_null("month"),
        format_string("%s in %s, %s", _format_cents("now"), "month", _format_trend()),
    )
    sentence = format_string(
        EXECUTIVE_SUMMARY_TEMPLATE,
        coalesce(month_to_date_text, _format_cents("all")),
        format_count(critical.groupBy().count().scalar(), "unusually high charge"),
        format_count(overprovisioned.groupBy().count().scalar(), "oversized resource"),
    )
    return company_totals.select(sentence.alias("line"))


def _opening(
    findings: DataFrame, fallback_text: str, summary_expr: Column
) -> DataFrame:
    """Summarize the findings in one sentence with the aggregate ``summary_expr``, or ``fallback_text`` if empty."""
    return findings.agg(when(count("*") == 0, fallback_text).otherwise(summary_expr))


def _build_section(
    opening: DataFrame, examples: DataFrame, line: Column, weight: ColumnOrName
) -> DataFrame:
    """Union the opening sentence, which has a null ``weight``, with one ``line`` per example."""
    return union_by_name(
        [
            opening.toDF("line"),
            examples.select(line.alias("line"), column(weight).alias("weight")),
        ]
    )


def _format_cents(amount_in_cents: ColumnOrName) -> Column:
    return format_dollars(cents_to_dollars(amount_in_cents))


def _format_trend() -> Column:
    pct_change = percent(col("now") - col("before"), "before")
    magnitude = format_decimal(F.abs(pct_change), 1)
    direction = when(pct_change > 0, "more").otherwise("less")
    return (
        when(col("before") <= 0, "with nothing to compare it to in the month before")
        .when(pct_change == 0, "the same as by this point of the month before")
        .otherwise(
            format_string(
                "%s%% %s than by this point of the month before", magnitude, direction
            )
        )
    )
