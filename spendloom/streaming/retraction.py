"""Convert an upsert feed into a summable changelog in which each restatement retracts the version it replaces."""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    pmod,
    to_json,
    unix_date,
    xxhash64,
    year,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spendloom.functions.dates import ntz_to_micros
from spendloom.operators.updates import has_charge_key
from spendloom.scaling.workers import register_pickle_by_value
from spendloom.schema import RESOURCE_KEY, SERIES_KEY

register_pickle_by_value(__name__)

# Binary layout of one charge version. A null cost or utilization is encoded as NaN.
_VERSION_FIELDS = {
    "day": "i",
    "received": "q",
    "update_id": "q",
    "cost": "d",
    "utilization": "d",
}
_VERSION_DTYPE = np.dtype(
    [(name, f"<{code}") for name, code in _VERSION_FIELDS.items()]
)

# Resources are dictionary-encoded per shard: `owners` holds each version's index into `resources`.
_SHARD_STATE_SCHEMA = "resources array<string>, owners binary, versions binary"
_RESOURCE_INDEX_DTYPE = np.dtype("<i")
_SHARDS_PER_STORE = 32

_MIN_INT64 = -(2**63)
_CHANGELOG_SCHEMA = "team string, resource_category string, sign int, day int, cost double, utilization double"


def build_charge_changelog(
    updates_df: DataFrame, num_state_stores: int = 200
) -> DataFrame:
    """Return the ``date``, series key, ``cost`` and ``utilization`` of each charge version, with a ``sign``.

    The sign is 1 when a version becomes current and -1 when a newer one replaces it. Stale records, duplicates and
    records with an incomplete key produce no output.

    Passing a group to Python costs as much as hundreds of its rows, and more with each column. Each year's resources
    are therefore hashed into a few shards per state store and serialized as a JSON key plus binary-packed versions.
    Each shard is one state entry, within which resources are compared by their full key. ``num_state_stores`` must
    not change while a checkpoint is in use.
    """
    num_shards = num_state_stores * _SHARDS_PER_STORE
    versions_df = updates_df.where(has_charge_key()).select(
        (
            year("date").cast("long") * num_shards
            + pmod(xxhash64(*RESOURCE_KEY), lit(num_shards))
        ).alias("shard"),
        to_json(array(*RESOURCE_KEY, year("date").cast("string"))).alias(
            "resource_year"
        ),
        unix_date("date").alias("day"),
        coalesce(ntz_to_micros("received_at"), lit(_MIN_INT64)).alias("received"),
        coalesce("update_id", lit(_MIN_INT64)).alias("update_id"),
        "cost",
        col("utilization").cast("double"),
    )
    changelog_df = (
        versions_df.mapInArrow(
            _deduplicate_charge_batches,
            "shard long, resource_year string, versions binary",
        )
        .groupBy("shard")
        .applyInPandasWithState(
            _update_shard_state,
            _CHANGELOG_SCHEMA,
            _SHARD_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changelog_df.select(
        date_from_unix_date("day").alias("date"),
        *SERIES_KEY,
        "sign",
        "cost",
        col("utilization").cast("long"),
    )


def _latest_version_indices(
    resource_ids: np.ndarray, versions: np.ndarray
) -> np.ndarray:
    """Return the index of the latest version per resource and day, sorted by resource. Ties keep the last occurrence."""
    order = np.lexsort(
        (versions["update_id"], versions["received"], versions["day"], resource_ids)
    )
    return order[
        np.append(np.diff(resource_ids[order]) | np.diff(versions["day"][order]), 1)
        != 0
    ]


def _deduplicate_charge_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and pack each batch before the shuffle, so a frequently restated charge does not cause skew."""
    for batch in filter(len, batches):
        keys = batch["resource_year"].dictionary_encode()
        versions = np.empty(len(batch), _VERSION_DTYPE)
        for name in _VERSION_FIELDS:
            versions[name] = batch[name].to_numpy(zero_copy_only=False)
        resource_ids = keys.indices.to_numpy()
        latest_indices = _latest_version_indices(resource_ids, versions)
        offsets = np.append(0, np.bincount(resource_ids[latest_indices]).cumsum())
        buffers = [
            None,
            pa.py_buffer(offsets * _VERSION_DTYPE.itemsize),
            pa.py_buffer(versions[latest_indices].tobytes()),
        ]
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(keys.dictionary), buffers
        ).cast(pa.binary())
        shards = batch["shard"].take(latest_indices[offsets[:-1]])
        yield pa.record_batch(
            {"shard": shards, "resource_year": keys.dictionary, "versions": packed}
        )


def _update_shard_state(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    resources, stored_ids, stored_versions = (
        state.get if state.exists else ([], b"", b"")
    )
    id_by_resource = {resource: index for index, resource in enumerate(resources)}
    incoming_ids, incoming_versions = [], []
    for batch in batches:
        packed = batch["versions"].tolist()
        ids = [
            id_by_resource.setdefault(resource, len(id_by_resource))
            for resource in batch["resource_year"].tolist()
        ]
        incoming_ids.append(
            np.array(ids, _RESOURCE_INDEX_DTYPE).repeat(
                [len(blob) // _VERSION_DTYPE.itemsize for blob in packed]
            )
        )
        incoming_versions.append(b"".join(packed))
    # Stored versions go last so they win ties, which makes a duplicate record a no-op.
    resource_ids = np.concatenate(
        [*incoming_ids, np.frombuffer(stored_ids, _RESOURCE_INDEX_DTYPE)]
    )
    versions = np.frombuffer(
        b"".join([*incoming_versions, stored_versions]), _VERSION_DTYPE
    )
    latest_indices = _latest_version_indices(resource_ids, versions)
    signs = np.zeros(len(versions), np.int32)
    signs[latest_indices] = 1
    signs[sum(map(len, incoming_ids)) :] -= 1
    if len(changed_indices := np.flatnonzero(signs)):
        resources = list(id_by_resource)
        state.update(
            (
                resources,
                resource_ids[latest_indices].tobytes(),
                versions[latest_indices].tobytes(),
            )
        )
        changed_ids, inverse = np.unique(
            resource_ids[changed_indices], return_inverse=True
        )
        series_keys = np.array(
            [
                json.loads(resources[resource_id])[: len(SERIES_KEY)]
                for resource_id in changed_ids
            ],
            object,
        )[inverse]
        value_columns = {
            name: versions[name][changed_indices]
            for name in ("day", "cost", "utilization")
        }
        # Spark appends object-dtype padding, which pandas concatenates cleanly only with other object columns.
        yield pd.DataFrame(
            {
                **dict(zip(SERIES_KEY, series_keys.T)),
                "sign": signs[changed_indices],
                **value_columns,
            },
            dtype=object,
        )
