"""Anomaly triage: match anomalies to planned events and group them into episodes and incidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    struct,
    when,
)

from spendloom.functions.columns import all_not_null
from spendloom.functions.money import cents_as_double, cents_to_dollars, total_cents
from spendloom.operators.baselines import (
    AlertThresholds,
    detect_anomalous_charges,
    baseline_mean,
    baseline_z_score,
)
from spendloom.operators.events import with_event_multiplier
from spendloom.scaling.components import connected_components
from spendloom.scaling.groups import date_streak_id
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY


def anomalies_vs_events(
    costs: DataFrame, events: DataFrame, levels: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Classify each anomaly as ``explained`` by a planned event, ``above_plan`` or ``unplanned``."""
    multiplier = col("event_multiplier")
    verdict = (
        when(multiplier == 1, "unplanned")
        .when(
            levels.is_anomaly(baseline_z_score(cents_as_double() / multiplier)),
            "above_plan",
        )
        .otherwise("explained")
    )
    anomalies = with_event_multiplier(detect_anomalous_charges(costs, levels), events)
    return anomalies.select(
        *CHARGE_KEY, "cost", "severity", multiplier, verdict.alias("verdict")
    )


def anomaly_episodes(
    costs: DataFrame, levels: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Group each resource's anomalies on consecutive days into episodes, with their cost above the baseline mean."""
    daily_anomalies = (
        detect_anomalous_charges(costs, levels)
        .filter(all_not_null(*CHARGE_KEY))
        .groupBy(*CHARGE_KEY)
        .agg(
            count("*").alias("anomalies"),
            F.max("cost").alias("peak_cost"),
            total_cents().alias("cents"),
            F.max(baseline_mean()).alias("mean"),
            F.max("z_score").alias("z_score"),
        )
    )
    return (
        daily_anomalies.withColumn("run", date_streak_id(RESOURCE_KEY))
        .groupBy(*RESOURCE_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.sum("anomalies").alias("anomalies"),
            F.max("peak_cost").alias("peak_cost"),
            (
                cents_to_dollars(F.sum("cents")) - F.sum("anomalies") * F.max("mean")
            ).alias("excess_cost"),
            levels.severity(F.max("z_score")).alias("severity"),
        )
        .drop("run")
    )


def group_anomalies_into_incidents(
    costs: DataFrame, levels: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Group anomalies into incidents, each identified by its first anomaly.

    Anomalies at most one day apart are linked if they share a team or a resource name, and links are transitive.
    To avoid a pairwise self-join, each team's anomalies on consecutive days are grouped into a session (``spell``).
    Incidents are the connected components of sessions linked by resource names that several teams share.
    """
    anomalies = checkpoint(
        detect_anomalous_charges(costs, levels)
        .filter(all_not_null(*CHARGE_KEY))
        .groupBy(*CHARGE_KEY)
        .agg(count("*").alias("anomalies"), total_cents().alias("cents"))
    )
    sessionized = checkpoint(
        LookupTable(_sessionize_team_anomalies(anomalies)).join(
            anomalies, ["team", "date"]
        )
    )
    incidents = LookupTable(
        connected_components(_build_session_edges(sessionized)).toDF(
            "spell", "incident"
        )
    )
    return (
        incidents.join(sessionized, ["spell"], "left")
        .groupBy(coalesce("incident", "spell"))
        .agg(
            F.min(struct(col("date").alias("start_date"), *RESOURCE_KEY)).alias(
                "first"
            ),
            F.max("date").alias("end_date"),
            F.sum("anomalies").alias("anomalies"),
            count_distinct("team").alias("teams"),
            cents_to_dollars(F.sum("cents")).alias("total_cost"),
        )
        .select("first.*", "end_date", "anomalies", "teams", "total_cost")
    )


def _sessionize_team_anomalies(anomalies: DataFrame) -> DataFrame:
    """Assign a session ID (``spell``) to each team and anomaly date. A team's consecutive days share a session."""
    session_id = concat_ws(":", date_streak_id(["team"]), "team")
    return anomalies.select("team", "date").distinct().withColumn("spell", session_id)


def _build_session_edges(sessionized: DataFrame) -> DataFrame:
    """Link all sessions within a resource name's streak of consecutive days to the streak's lowest session ID.

    Most streaks fall within a single session and need no edges, so they are filtered out before the join.
    """
    streak_window = Window.partitionBy("resource_name", "run")
    edge_targets = (
        sessionized.groupBy("resource_name", "date")
        .agg(F.min("spell").alias("lowest"), F.max("spell").alias("highest"))
        .withColumn("run", date_streak_id(["resource_name"]))
        .withColumns(
            {
                "lowest": F.min("lowest").over(streak_window),
                "highest": F.max("highest").over(streak_window),
            }
        )
        .filter(col("lowest") != col("highest"))
        .select("resource_name", "date", col("lowest").alias("target"))
    )
    return (
        LookupTable(edge_targets)
        .join(sessionized, ["resource_name", "date"])
        .select(col("spell").alias("source"), "target")
    )
