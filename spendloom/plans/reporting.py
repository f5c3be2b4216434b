"""Jobs that write human-readable reports: the spend digest, per-team digests and the narrative."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import digest, narrative
from spendloom.scaling.scratch import checkpoint
from spendloom.sources.folders import Folder
from spendloom.sources.stored import StoredTable, read_parquet_or_stored


def write_digest(spark: SparkSession, costs_path: str, report_dir: str) -> DataFrame:
    """Overwrite the report in ``report_dir`` with the cost table's four digest sections and return them."""
    views = digest.DigestViews.of(read_parquet_or_stored(spark, costs_path))
    report = StoredTable(spark, report_dir)
    report.replace(digest.build_spend_digest(views))
    return report.read().orderBy("section_order")


def write_team_digests(
    spark: SparkSession, costs_path: str, report_dir: str
) -> DataFrame:
    """Overwrite the team digest table. Rows are sorted by team so that filtering on one team skips most files."""
    views = digest.DigestViews.of(read_parquet_or_stored(spark, costs_path))
    report = StoredTable(spark, report_dir)
    report.replace(digest.team_digests(views).orderBy("team", "section_order"))
    return report.read()


def write_narrative(
    spark: SparkSession,
    costs_path: str,
    report_dir: str,
    editor: Callable[[str], str] | None = None,
    now: datetime.datetime | None = None,
) -> DataFrame:
    """Save the five-section narrative as a new, timestamped Markdown file and return its sections.

    ``editor`` is an optional callback that rewrites the text before it is saved, for example with a language model.
    """
    views = narrative.NarrativeViews.of(read_parquet_or_stored(spark, costs_path))
    sections = checkpoint(narrative.build_spend_narrative(views))
    body = "\n\n".join(
        f"## {order}. {heading}\n\n{text}"
        for order, heading, text in sorted(sections.collect())
    )
    timestamp = (now or datetime.datetime.now(datetime.UTC)).strftime(
        "%Y-%m-%d_%H-%M-%S"
    )
    document = (
        f"# Cloud spend report, {timestamp}\n\n{editor(body) if editor else body}\n"
    )
    Folder(spark, report_dir).create_text(f"spend_report_{timestamp}.md", document)
    return sections.orderBy("part_order")
