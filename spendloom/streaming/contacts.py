"""Stateful sessionization of feed activity per resource. Late records can extend or merge sessions, never shrink them."""

import datetime
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, struct, transform
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spendloom.functions.dates import ntz_from_micros, ntz_to_micros
from spendloom.scaling.workers import register_pickle_by_value
from spendloom.schema import RESOURCE_KEY

register_pickle_by_value(__name__)

_STATE_SCHEMA = "starts array<long>, ends array<long>"
_ACTIVITY_SCHEMA = (
    f"team string, resource_category string, resource_name string, {_STATE_SCHEMA}"
)


def pauses(
    updates_df: DataFrame, inactivity_threshold: datetime.timedelta
) -> DataFrame:
    """Emit each resource whose sessions changed, with its gaps as ``pauses`` of ``last_heard`` and ``resumed_at``.

    The last gap is still open, and all others exceed ``inactivity_threshold``. The state holds one interval per session,
    so its size is bounded by the time span covered. Records with a null name are grouped as a separate resource.
    """
    gap_micros = inactivity_threshold // datetime.timedelta(microseconds=1)
    if gap_micros <= 0:
        raise ValueError("A silence must have a length.")

    def compact_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep each time bucket's first and last record before the shuffle. No gap in a bucket exceeds the threshold."""
        for batch in batches:
            bucketed = batch.assign(stretch=batch["heard"] // gap_micros).sort_values(
                "heard"
            )
            is_first, is_last = (
                ~bucketed.duplicated([*RESOURCE_KEY, "stretch"], keep=end)
                for end in ("first", "last")
            )
            yield bucketed.loc[is_first | is_last, batch.columns]

    def update_sessions(
        key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_sessions = sessions = list(zip(*state.get)) if state.exists else []
        for batch in batches:
            sessions = _merge_intervals(
                [*sessions, *((ts, ts) for ts in batch["heard"].tolist())], gap_micros
            )
        if sessions != previous_sessions:
            starts, ends = map(list, zip(*sessions))
            state.update((starts, ends))
            yield pd.DataFrame(
                [(*key, starts, ends)], columns=[*RESOURCE_KEY, "starts", "ends"]
            )

    def build_gap(session_end: Column, index: Column) -> Column:
        resumed_at = ntz_from_micros(get("starts", index + 1))
        return struct(
            ntz_from_micros(session_end).alias("last_heard"),
            resumed_at.alias("resumed_at"),
        )

    activity_df = updates_df.select(
        *RESOURCE_KEY, ntz_to_micros("received_at").alias("heard")
    )
    return (
        activity_df.mapInPandas(compact_batches, activity_df.schema)
        .groupBy(*RESOURCE_KEY)
        .applyInPandasWithState(
            update_sessions,
            _ACTIVITY_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(*RESOURCE_KEY, transform("ends", build_gap).alias("pauses"))
    )


def _merge_intervals(
    intervals: list[tuple[int, int]], max_gap: int
) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start - merged[-1][1] <= max_gap:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
