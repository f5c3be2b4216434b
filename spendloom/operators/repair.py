"""Repair data quality issues in a cost table that have an unambiguous fix, so that fewer rows fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnull,
    lit,
    when,
)

from spendloom.functions.columns import all_not_null, union_by_name
from spendloom.functions.money import normalize_negative_zero
from spendloom.functions.text import normalize_name
from spendloom.functions.utilization import valid_utilization
from spendloom.operators.summaries import calendar_columns
from spendloom.scaling.key_filter import CANDIDATE_COLUMN
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.repeats import flag_candidate_duplicates
from spendloom.scaling.scratch import checkpoint, checkpoint_to_parquet
from spendloom.schema import CHARGE_KEY, COST_COLUMNS, RESOURCE_KEY

_SERVICE_KEY = ("resource_category", "resource_name")
_REPAIR_TYPES = ("spelling", "owner", "utilization", "calendar")


def repair_costs(costs: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the repaired charges, each with its source row count (``copies``) and the ``repairs`` applied.

    - ``repeat``: rows with a complete charge key that were equal after repair were merged, along with their repairs.
    - ``spelling``: the team differed from one planned team only in case, surrounding spaces or Unicode form.
    - ``owner``: the team was null, and only one team was ever billed for that category and resource name.
    - ``utilization``: a value outside 0 to 100 was set to null.
    - ``calendar``: the weekend flag, month or quarter was null or inconsistent with the date.

    Amounts are never changed, so ``cost`` times ``copies`` sums to the original total. Only rows with a null team
    and candidate duplicates are shuffled in full; all others are repaired map-side.
    """
    resources = checkpoint(costs.select(*RESOURCE_KEY).distinct())
    misspellings = LookupTable(_find_team_misspellings(resources, rates))
    flagged = flag_candidate_duplicates(
        costs.select(*COST_COLUMNS),
        ["date", *_SERVICE_KEY, "cost", valid_utilization()],
    )
    needs_shuffle = col(CANDIDATE_COLUMN) | isnull("team")
    unique_charges = _normalize_unique_charges(
        _apply_repairs(
            misspellings.join(flagged.filter(~needs_shuffle), ["team"], "left")
        )
    )
    candidates = checkpoint_to_parquet(flagged.filter(needs_shuffle))
    resolved_teams = LookupTable(_resolve_resource_teams(resources, misspellings))
    repaired = _apply_repairs(
        resolved_teams.join(candidates, RESOURCE_KEY, "left", null_safe=True)
    )
    deduplicated = _deduplicate_charges(
        repaired, [f"bad_{name}" for name in _REPAIR_TYPES]
    )
    repairs = when(col("copies") > 1, "repeat"), *(
        when(col(f"bad_{name}"), name) for name in _REPAIR_TYPES
    )
    return union_by_name([unique_charges, deduplicated]).select(
        *COST_COLUMNS, "copies", concat_ws(",", *repairs).alias("repairs")
    )


def _apply_repairs(costs: DataFrame) -> DataFrame:
    """Repair the rows and add a flag for each repair type. The input must have a ``right_team`` column."""
    calendar = {
        name: coalesce(value, name) for name, value in calendar_columns().items()
    }
    repair_conditions = {
        "spelling": all_not_null("right_team", "team"),
        "owner": all_not_null("right_team") & isnull("team"),
        "utilization": all_not_null("utilization") & valid_utilization().isNull(),
        "calendar": greatest(
            *(~col(name).eqNullSafe(value) for name, value in calendar.items())
        ),
    }
    flagged = costs.withColumns(
        {f"bad_{name}": repair_conditions[name] for name in _REPAIR_TYPES}
    )
    return flagged.withColumns(
        {
            "team": coalesce("right_team", "team"),
            "utilization": valid_utilization(),
            **calendar,
        }
    )


def _deduplicate_charges(costs: DataFrame, flag_columns: list[str]) -> DataFrame:
    """Deduplicate rows and count their ``copies``. Rows with an incomplete key may be distinct charges and are kept."""
    has_complete_key = all_not_null(*CHARGE_KEY)
    merged_flags = (bool_or(name).alias(name) for name in flag_columns)
    deduplicated = (
        costs.filter(has_complete_key)
        .groupBy(*COST_COLUMNS)
        .agg(count("*").alias("copies"), *merged_flags)
    )
    return union_by_name(
        [deduplicated, costs.filter(~has_complete_key).withColumn("copies", lit(1))]
    )


def _normalize_unique_charges(costs: DataFrame) -> DataFrame:
    """Normalize unique rows to match :func:`_deduplicate_charges`, whose grouping turns a cost of -0.0 into 0.0."""
    cost = when(
        all_not_null(*CHARGE_KEY), normalize_negative_zero(col("cost"))
    ).otherwise(col("cost"))
    return costs.withColumns({"cost": cost, "copies": lit(1)})


def _resolve_resource_teams(
    resources: DataFrame, misspellings: LookupTable
) -> DataFrame:
    """Resolve the ``right_team`` for resources whose team is misspelled or null."""
    with_corrections = misspellings.join(resources, ["team"], "left")
    team = coalesce("right_team", "team")
    inferred_teams = (
        with_corrections.filter(all_not_null(*_SERVICE_KEY))
        .groupBy(*_SERVICE_KEY)
        .agg(
            when(
                bool_or(isnull("team")) & (F.min(team) == F.max(team)), F.min(team)
            ).alias("right_team")
        )
    )
    return union_by_name([with_corrections, inferred_teams]).filter(
        all_not_null("right_team")
    )


def _find_team_misspellings(resources: DataFrame, rates: DataFrame) -> DataFrame:
    """Map each misspelled ``team`` to its ``right_team`` when its normalized name matches exactly one planned team."""
    billed_teams, planned_teams = (
        table.select("team").distinct().withColumn("spelling", normalize_name("team"))
        for table in (resources, rates)
    )
    canonical_teams = planned_teams.groupBy("spelling").agg(
        when(count("*") == 1, F.min("team")).alias("right_team")
    )
    return (
        billed_teams.join(canonical_teams, "spelling")
        .filter(col("team") != col("right_team"))
        .drop("spelling")
    )
