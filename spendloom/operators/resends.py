"""Diff a re-sent export against its previous delivery, for review before or after it replaces that delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from spendloom.functions.columns import or_zero, all_not_null
from spendloom.functions.money import cents_to_dollars_or_zero, total_cents
from spendloom.scaling.groups import OrderedGroups
from spendloom.scaling.lookup import LookupTable
from spendloom.schema import COST_COLUMNS


def build_delivery_sequence(deliveries: DataFrame) -> LookupTable:
    """Return the deliveries of each file name received more than once, linked by ``previous_id`` and ``next_id``."""
    ordered_groups = OrderedGroups(["file_name"], ["landed_at", "file_id"])
    sliced = ordered_groups.slice_all(deliveries)
    linked = ordered_groups.with_next(
        ordered_groups.with_previous(sliced, "previous_id", "file_id"),
        "next_id",
        "file_id",
    )
    resent = linked.filter(all_not_null("previous_id") | all_not_null("next_id"))
    return LookupTable(resent.select("file_name", "file_id", "previous_id", "next_id"))


def diff_resent_files(charges: DataFrame, delivery_sequence: LookupTable) -> DataFrame:
    """Return the kept, added and removed row counts and the net cost change for each delivery with a predecessor.

    ``charges`` has the nine cost columns and ``file_id``. Deliveries are compared as multisets of whole rows.
    Counting each row toward both its own delivery and the next one avoids a self-join.
    """
    sides = posexplode(array("file_id", "next_id")).alias("age", "file_id")
    before, after = col("before"), col("after")

    def sum_excess(copies: Column, over: Column) -> Column:
        return F.sum(greatest(copies - over, lit(0)))

    differences = (
        delivery_sequence.join(charges, ["file_id"])
        .select(*COST_COLUMNS, "previous_id", sides)
        .filter(
            when(col("age") == 0, all_not_null("previous_id")).otherwise(
                all_not_null("file_id")
            )
        )
        .groupBy("file_id", *COST_COLUMNS)
        .agg(
            count_if(col("age") == 1).alias("before"),
            count_if(col("age") == 0).alias("after"),
        )
        .groupBy("file_id")
        .agg(
            F.sum(least(before, after)).alias("kept"),
            sum_excess(after, over=before).alias("added"),
            sum_excess(before, over=after).alias("removed"),
            total_cents(times=after - before).alias("cents"),
        )
    )
    return (
        delivery_sequence.table.filter(all_not_null("previous_id"))
        .join(differences, "file_id", "left")
        .select(
            "file_name",
            "file_id",
            "previous_id",
            *(
                or_zero(name).alias(f"{name}_rows")
                for name in ("kept", "added", "removed")
            ),
            cents_to_dollars_or_zero("cents").alias("cost_change"),
        )
    )
