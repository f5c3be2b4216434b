"""Job that publishes the spending plan's projected daily costs."""

import datetime

from pyspark.sql import DataFrame

from spendloom.operators.spending_plan import DAYS_PER_YEAR, SpendingPlan, project_costs
from spendloom.sources.csv_export import CsvExport

PROJECTION_DIR = "expected_costs"


def write_projection(
    plan: SpendingPlan,
    output_dir: str,
    start: datetime.date | None = None,
    days: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Overwrite the CSV files in ``<output_dir>/expected_costs`` with the projection and return its rows.

    A missing growth rate or factor fails the job and leaves the previous output in place.
    """
    output = CsvExport(plan.rates.sparkSession, output_dir, PROJECTION_DIR)
    output.replace(project_costs(plan, start, days))
    return output.read()
