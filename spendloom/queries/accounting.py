"""Team chargeback and post-close adjustment queries."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import accounting
from spendloom.sources.inputs import read_costs, read_updates


def team_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's spend per month and category, with untagged spend allocated to the cent."""
    return accounting.compute_team_chargeback(read_costs(spark, data_dir))


def post_close_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late and restated amounts that arrived after their month was closed."""
    return accounting.post_close_adjustments(
        read_costs(spark, data_dir), read_updates(spark, data_dir)
    )
