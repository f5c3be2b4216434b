"""Additive aggregates that can be rolled up, so that several reports can share one scan of the cost table."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, try_sum

from spendloom.functions import moments
from spendloom.functions.columns import ColumnOrName
from spendloom.functions.money import cents_as_double, total_cents
from spendloom.scaling.scratch import checkpoint_to_parquet


@dataclass(frozen=True)
class Totals:
    """A cost table, either raw or pre-aggregated by a subset of its columns."""

    rows: DataFrame
    summed: bool

    @classmethod
    def of(cls, costs: "DataFrame | Totals") -> Self:
        """Wrap a raw cost table, or return an existing :class:`Totals` unchanged."""
        return costs if isinstance(costs, cls) else cls(costs, summed=False)

    def by(self, *keys: ColumnOrName, spread: bool = False) -> DataFrame:
        """Aggregate the row count and the non-null counts and sums of cost and utilization by ``keys``.

        ``spread`` adds the sum of squared cents as ``squares``. It is exact wherever its double-precision
        approximation, ``rough_squares``, is below :data:`moments.EXACT_SQUARES_LIMIT`.
        """
        measures = {
            "records": count("*"),
            "priced": count("cost"),
            "cents": total_cents(),
            "readings": count("utilization"),
            "load": F.sum("utilization"),
        }
        if spread:
            amount = cents_as_double()
            measures["squares"] = try_sum(moments.square(amount.try_cast("long")))
            measures["rough_squares"] = F.sum(amount * amount)
        if self.summed:
            measures = {name: try_sum(name) for name in measures}
        return self.rows.groupBy(*keys).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )

    def stored_by(self, *keys: ColumnOrName, spread: bool = False) -> "Totals":
        """Aggregate by ``keys`` and materialize the result, which can then be rolled up by any subset of them."""
        return Totals(checkpoint_to_parquet(self.by(*keys, spread=spread)), summed=True)


def mean_utilization() -> Column:
    """Return ``avg_utilization`` for an aggregated row, or null if it has no readings."""
    return try_divide("load", "readings").alias("avg_utilization")
