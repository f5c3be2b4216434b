"""Expand group pairs into member pairs, splitting large groups across tasks to avoid skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spendloom import settings
from spendloom.scaling.lookup import LookupTable


def paired_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each pair of group keys ``a`` and ``b`` into the cross product of their members, as ``a`` and ``b``.

    ``members`` has one row per ``key`` and ``member``. Groups are hashed into tiles, sized so that two tiles produce
    at most about ``spark.spendloom.groupRows`` pairs. Tiles are joined as single rows and repartitioned evenly across
    tasks before being exploded into pairs.
    """
    spark = pairs.sparkSession
    required_tiles = ceil(count("*") / settings.get_max_group_rows(spark) ** 0.5)
    large_groups = LookupTable(
        members.groupBy("key")
        .agg(required_tiles.alias("tiles"))
        .filter(col("tiles") > 1)
    )
    num_tiles = coalesce("tiles", lit(1))
    tiled = large_groups.join(members, ["key"], "left").withColumn(
        "tile", pmod(xxhash64("member"), num_tiles)
    )
    for side in "ab":
        tiles = tiled.groupBy("key", "tile").agg(collect_list("member").alias(side))
        keyed = large_groups.join(pairs.withColumnRenamed(side, "key"), ["key"], "left")
        pairs = keyed.withColumn("tile", explode(sequence(lit(0), num_tiles - 1))).join(
            tiles, ["key", "tile"]
        )
        pairs = pairs.select("a", "b")
    repartitioned = pairs.repartition(settings.get_shuffle_partitions(spark), "a", "b")
    return repartitioned.withColumn("a", explode("a")).withColumn("b", explode("b"))
