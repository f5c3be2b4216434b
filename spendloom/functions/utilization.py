"""Utilization validation and resource efficiency classification."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from spendloom.functions.columns import ColumnOrName, column

OVERPROVISIONED = "Overprovisioned"
HIGH_LOAD = "Optimized-HighLoad"
EFFICIENT = "Efficient"
NORMAL = "Normal"
EFFICIENCY_LABELS = (OVERPROVISIONED, HIGH_LOAD, EFFICIENT, NORMAL)


def valid_utilization() -> Column:
    """Return ``utilization`` if it is between 0 and 100, otherwise null."""
    return when(col("utilization").between(0, 100), col("utilization"))


@dataclass(frozen=True)
class EfficiencyRules:
    """Utilization (percent) and cost (dollars per charge) thresholds for the four efficiency labels."""

    low_utilization: float = 40
    high_utilization: float = 80
    waste_cost: float = 300
    high_cost: float = 500

    def label(self, mean_utilization: ColumnOrName, mean_cost: ColumnOrName) -> Column:
        """Return the efficiency label for a mean utilization and mean cost; ``Normal`` if either is null."""
        utilization = column(mean_utilization)
        cost = column(mean_cost)
        is_high_utilization = utilization > self.high_utilization
        return (
            when(
                (utilization < self.low_utilization) & (cost > self.waste_cost),
                OVERPROVISIONED,
            )
            .when(is_high_utilization & (cost > self.high_cost), HIGH_LOAD)
            .when(is_high_utilization & (cost <= self.high_cost), EFFICIENT)
            .otherwise(NORMAL)
        )
