"""Check that the skew-safe utilities match native Spark operations and distribute hot keys across partitions."""

import random
import re
from statistics import median
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    lead,
    sort_array,
    spark_partition_id,
    when,
)

from spendloom import settings
from spendloom.scaling.components import connected_components
from spendloom.scaling.groups import SLICE_COLUMN, OrderedGroups
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.medians import compute_medians_and_mad
from spendloom.scaling.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_to_parquet,
    get_checkpoint_dir,
)
from tests.builders import make_df, spark_settings
from tests.comparison import assert_rows

TINY_SKEW_LIMITS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have the key ``hot`` and a quarter have a null key."""
    key = when(col("id") % 2 == 0, "hot").when(
        col("id") % 4 == 1, (col("id") % 401).cast("string")
    )
    return spark.range(0, 4000, numPartitions=16).select("id", key.alias("key"))


@pytest.fixture
def labels(spark):
    rows = [
        ("hot", 1),
        (None, 2),
        ("unused", 3),
        *((str(number), number) for number in range(200)),
    ]
    return make_df(spark, rows, "key string, label int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_matches_native_join(any_size, skewed, labels, how, null_safe):
    join_condition = (
        skewed.key.eqNullSafe(labels.key) if null_safe else skewed.key == labels.key
    )
    expected = skewed.join(labels, join_condition, how).drop(labels.key)
    assert_rows(
        LookupTable(labels).join(skewed, ["key"], how, null_safe=null_safe),
        expected.collect(),
    )


def test_broadcast_threshold_uses_byte_size_not_row_count(spark):
    with spark_settings(spark, {settings.BROADCAST_BYTES: "5000"}):
        assert LookupTable(make_df(spark, [("x",)] * 10, "key string")).fits_broadcast
        assert not LookupTable(
            make_df(spark, [("x" * 1000,)] * 10, "key string")
        ).fits_broadcast


def test_join_splits_hot_key_across_partitions(spark, as_if_huge, skewed, labels):
    with spark_settings(spark, TINY_SKEW_LIMITS):
        joined = (
            LookupTable(labels)
            .join(skewed, ["key"])
            .withColumn("task", spark_partition_id())
        )
        partition_ids = [row.task for row in joined.collect() if row.key == "hot"]
    assert len(partition_ids) == 2000
    assert max(map(partition_ids.count, set(partition_ids))) <= 1000


def test_filters_are_pushed_down_through_non_broadcast_lookup_join(
    as_if_huge, skewed, labels
):
    joined = (
        LookupTable(labels)
        .join(checkpoint_to_parquet(skewed), ["key"], "left")
        .filter(col("id") == 7)
    )
    assert "EqualTo(id,7)" in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "slicing", [OrderedGroups.slice_all, OrderedGroups.slice_large]
)
def test_sliced_windows_match_native_windows(as_if_huge, skewed, slicing):
    groups = OrderedGroups(["key"], ["id"])
    window = Window.partitionBy("key").orderBy("id")
    sliced = slicing(groups, skewed)
    assert (
        sliced.filter(col("key") == "hot").select(SLICE_COLUMN).distinct().count() >= 4
    )

    row_filter = ~col("id").between(500, 2500)
    summed = groups.with_running_sums(sliced.filter(row_filter), total="id")
    result = groups.with_next(
        groups.with_previous(summed, "before", "id"), "after", "id"
    )
    expected = skewed.filter(row_filter).select(
        "*", *(func("id").over(window) for func in (F.sum, lag, lead))
    )
    assert_rows(result.drop(SLICE_COLUMN), expected.collect())


def test_medians_are_exact_for_groups_of_any_size(spark, any_size):
    rng = random.Random(3)
    groups = {
        f"{size} within {bound}": [rng.randint(-bound, bound) for _ in range(size)]
        for size in (1, 2, 25, 26, 900, 901)
        for bound in (0, 2, 10**6)
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, amount long",
    )
    medians = {key: median(values) for key, values in groups.items()}
    expected = [
        (key, med, median(abs(value - med) for value in groups[key]))
        for key, med in medians.items()
    ]
    assert_rows(compute_medians_and_mad(df, ["key"], col("amount")), expected)


def test_finds_connected_components_of_chain_star_and_ring_graphs(spark, any_size):
    chain = range(600)
    star = range(1000, 1900)
    ring = range(2000, 2003)
    edges = [(node, node + 1) for node in chain[:-1]] + [
        (node, star[5]) for node in star
    ]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    components = connected_components(make_df(spark, edges, "source long, target long"))
    members = (
        components.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in members) == [
        list(chain),
        list(star),
        list(ring),
    ]
    assert all(component in nodes for component, nodes in members)


def test_parquet_checkpoint_resets_size_estimates_in_iterative_joins(spark, capsys):
    df = spark.range(100)
    for _ in range(5):
        df = checkpoint_to_parquet(df.join(df, "id").join(df, "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (Ki)?B\)", capsys.readouterr().out)
    assert df.count() == 100


def make_stub_session(
    master: str, conf: dict[str, str], recorded_dirs: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_and_uses_configured_checkpoint_dir():
    recorded_dirs = []
    assert (
        get_checkpoint_dir(
            make_stub_session(
                "yarn", {CHECKPOINT_SETTING: "hdfs:///scratch"}, recorded_dirs
            )
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_stub_session("yarn", {}, recorded_dirs))
    assert recorded_dirs == ["hdfs:///scratch"]


def test_local_mode_uses_default_checkpoint_dir():
    recorded_dirs = []
    assert [
        get_checkpoint_dir(make_stub_session("local[2]", {}, recorded_dirs))
    ] == recorded_dirs
