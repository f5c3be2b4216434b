"""Build the spend digest: four rankings from the cost views, formatted as input text for a spend report.

Throughout this module, ``by`` lists the grouping columns, with one digest per group: empty for the whole company,
or ``team``. Baselines and labels are computed within a team, so the same views can be reused for all teams.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    explode,
    format_string,
    lit,
)

from spendloom.functions.columns import (
    ColumnOrName,
    ascending,
    descending_order,
    all_not_null,
    union_by_name,
)
from spendloom.functions.dates import month_start
from spendloom.functions.money import cents_to_dollars, total_cents
from spendloom.functions.text import (
    format_percent_change,
    format_dollars,
    concat_lines,
    format_name,
    format_decimal,
)
from spendloom.functions.utilization import OVERPROVISIONED
from spendloom.operators.baselines import CRITICAL
from spendloom.operators.totals import Totals
from spendloom.operators.views import (
    compute_anomalies_and_efficiency,
    monthly_cost_trend,
)
from spendloom.scaling.groups import SLICE_COLUMN, OrderedGroups, top_n_per_group
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY

# Section names in display order, mapped to the fallback text for an empty section.
SECTIONS = {
    "changes": "  - No MoM data available",
    "teams": "",
    "anomalies": "  - No critical anomalies",
    "waste": "  - No overprovisioned resources",
}

# Line template for each section.
CHANGE_LINE = "  - %s Cost %s"
TEAM_LINE = "  - %s: %s"
ANOMALY_LINE = "  - %s / %s: %s (z-score: %s, CRITICAL)"
WASTE_LINE = "  - %s (%s): avg cost %s/day, utilization %s%%"

# Maximum number of entries in each ranking.
TOP_TEAMS = 3
TOP_ANOMALIES = 5
TOP_WASTE = 3


class DigestViews(NamedTuple):
    """The three input views of a digest. If they are materialized, the digest does not read the cost table."""

    trend: DataFrame
    anomalies: DataFrame
    efficiency: DataFrame

    @classmethod
    def of(cls, costs: DataFrame) -> Self:
        """Build the views in two scans of the cost table. The trend is reused, so it is checkpointed eagerly."""
        monthly_totals = Totals.of(costs).stored_by(
            month_start().alias("date"), "quarter", *RESOURCE_KEY, spread=True
        )
        return cls(
            checkpoint(monthly_cost_trend(monthly_totals)),
            *compute_anomalies_and_efficiency(costs, monthly_totals)
        )


def latest_month_changes(trend: DataFrame) -> DataFrame:
    """Return the distinct trend rows for the latest month, dropping ``team`` without aggregating across teams."""
    order = [
        *ascending("resource_category"),
        *descending_order("total_cost", "mom_pct_change"),
    ]
    return _get_latest_changes(trend, by=()).orderBy(*order)


def top_spending_teams(
    spend: DataFrame, n: int = TOP_TEAMS, amount: str = "total_cost"
) -> DataFrame:
    """Return the top ``n`` teams by total ``amount``, from either a view or the cost table."""
    return _get_top_teams(spend, amount, n, by=())


def top_critical_anomalies(anomalies: DataFrame, n: int = TOP_ANOMALIES) -> DataFrame:
    """Return the top ``n`` critical anomalies by cost, across all dates."""
    return _get_top_anomalies(anomalies, n, by=()).select(
        *RESOURCE_KEY, "cost", "severity", "z_score"
    )


def top_overprovisioned(efficiency: DataFrame, n: int = TOP_WASTE) -> DataFrame:
    """The ``n`` overprovisioned resources with the highest mean charge."""
    return _get_top_overprovisioned(efficiency, n, by=()).select(
        "resource_name", "team", "avg_daily_cost", "avg_utilization"
    )


def build_spend_digest(views: DigestViews) -> DataFrame:
    """Build the company-wide digest: always four rows of ``section_order``, ``section`` and ``text``."""
    company_row = views.trend.sparkSession.range(0, 1, numPartitions=1).select()
    return _build_sections(views, readers=company_row)


def team_digests(views: DigestViews) -> DataFrame:
    """Build a four-section digest for each non-null team, based only on that team's charges."""
    team_views = DigestViews(*(view.filter(all_not_null("team")) for view in views))
    return _build_sections(
        team_views, readers=team_views.trend.select("team").distinct()
    )


def build_digest_lines(views: DigestViews) -> DataFrame:
    """Build the company-wide digest with one row per numbered line, omitting empty sections.

    The changes section has a line for nearly every team and category. Above roughly 50 million lines
    it no longer fits in a single string, whereas this format stays distributed at any size.
    """
    lines = _build_numbered_lines(views, by=())
    return lines.select(
        _section_order().alias("section_order"), "section", "line_no", "line"
    )


def _get_latest_changes(trend: DataFrame, by: Sequence[str]) -> DataFrame:
    latest_month = trend.groupBy(*by).agg(F.max("month_start").alias("month_start"))
    if by:
        latest_trend = LookupTable(latest_month).join(
            trend, [*by, "month_start"], "left_semi"
        )
    else:
        latest_trend = trend.filter(col("month_start") == latest_month.scalar())
    return latest_trend.select(
        *by, "resource_category", "year_month", "total_cost", "mom_pct_change"
    ).distinct()


def _get_top_teams(
    spend: DataFrame, amount: str, n: int, by: Sequence[str]
) -> DataFrame:
    totals = spend.groupBy("team").agg(
        cents_to_dollars(total_cents(amount)).alias("total")
    )
    return _first(totals, n, descending_order("total", "team"), by)


def _get_top_anomalies(anomalies: DataFrame, n: int, by: Sequence[str]) -> DataFrame:
    critical = anomalies.filter(col("severity") == CRITICAL)
    return _first(critical, n, descending_order("cost", *CHARGE_KEY), by)


def _get_top_overprovisioned(
    efficiency: DataFrame, n: int, by: Sequence[str]
) -> DataFrame:
    overprovisioned = efficiency.filter(col("efficiency_label") == OVERPROVISIONED)
    return _first(
        overprovisioned, n, descending_order("avg_daily_cost", *RESOURCE_KEY), by
    )


def _first(
    df: DataFrame, n: int, order: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    return top_n_per_group(df, n, order, by) if by else df.orderBy(*order).limit(n)


def _lines(views: DigestViews, by: Sequence[str]) -> DataFrame:
    """Format every ``line`` of every ``section``, along with its grouping and sort columns."""
    team, category, resource = (format_name(name) for name in RESOURCE_KEY)
    z_score = format_decimal("z_score", 1)
    utilization = format_decimal("avg_utilization", 0)
    changes = _section(
        "changes",
        _get_latest_changes(views.trend, by).filter(all_not_null("mom_pct_change")),
        format_string(CHANGE_LINE, category, format_percent_change("mom_pct_change")),
        amount="total_cost",
        also=[*by, col("resource_category").alias("heading"), "mom_pct_change"],
    )
    teams = _section(
        "teams",
        _get_top_teams(views.trend, "total_cost", TOP_TEAMS, by),
        format_string(TEAM_LINE, team, format_dollars("total")),
        amount="total",
        also=["team"],
    )
    anomalies = _section(
        "anomalies",
        _get_top_anomalies(views.anomalies, TOP_ANOMALIES, by),
        format_string(ANOMALY_LINE, team, resource, format_dollars("cost"), z_score),
        amount="cost",
        also=CHARGE_KEY,
    )
    waste = _section(
        "waste",
        _get_top_overprovisioned(views.efficiency, TOP_WASTE, by),
        format_string(
            WASTE_LINE, resource, team, format_dollars("avg_daily_cost"), utilization
        ),
        amount="avg_daily_cost",
        also=RESOURCE_KEY,
    )
    return union_by_name([changes, teams, anomalies, waste])


def _section(
    name: str, df: DataFrame, line: Column, *, amount: str, also: Sequence[ColumnOrName]
) -> DataFrame:
    return df.select(
        lit(name).alias("section"),
        line.alias("line"),
        col(amount).alias("amount"),
        *also
    )


def _build_numbered_lines(views: DigestViews, by: Sequence[str]) -> DataFrame:
    """Slice and number each section's lines. Sections share one sort order, since unused sort columns are null."""
    order = [
        *ascending("heading"),
        *descending_order("amount", "mom_pct_change", *CHARGE_KEY),
    ]
    sections = OrderedGroups([*by, "section"], order)
    # Checkpoint because slicing reads its input twice, once to choose the slice boundaries.
    return sections.with_running_sums(
        sections.slice_all(checkpoint(_lines(views, by))), line_no=lit(1)
    )


def _build_sections(views: DigestViews, readers: DataFrame) -> DataFrame:
    """Build the section text for each reader by concatenating sorted lines per slice, then the slices in order."""
    by = readers.columns
    slice_texts = (
        _build_numbered_lines(views, by)
        .groupBy(*by, "section", SLICE_COLUMN)
        .agg(concat_lines("line", order_by="line_no").alias("text"))
    )
    all_sections = readers.withColumn("section", explode(lit(list(SECTIONS))))
    fallback_text = element_at(lit(list(SECTIONS.values())), _section_order())
    return (
        union_by_name([slice_texts, all_sections])
        .groupBy(*by, _section_order().alias("section_order"), "section")
        .agg(
            coalesce(concat_lines("text", order_by=SLICE_COLUMN), fallback_text).alias(
                "text"
            )
        )
    )


def _section_order() -> Column:
    return array_position(lit(list(SECTIONS)), col("section")).cast("int")
