"""Candidate generation for the grouped prefix join: filter pairs of text groups, then pairs of their members.

A template can put one shingle into the prefixes of a third of all texts, so groups are never joined directly on this
skewed key. Groups with a common shingle, the same set size and the same number of remaining shingles form a *band*.
The filter gives the same result for every group in a band, so it runs on bands, whose count does not grow with the
number of texts. Only passing band pairs are expanded to groups, and only passing group pairs to texts.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from spendloom.llm.tiles import paired_members
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet

# Bands are joined within a size class. Each class is wider than the previous one by this factor.
_CLASS_RATIO = 1.1


def meets_jaccard_threshold(
    overlap: Column, a: str, b: str, threshold: Fraction
) -> Column:
    """Check whether two sets, given as structs with a ``size``, meet the Jaccard threshold with this overlap."""
    union = col(f"{a}.size") + col(f"{b}.size") - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


def passes_positional_filter(a: str, b: str, threshold: Fraction) -> Column:
    """Check whether two sets can still meet the threshold, assuming this is their first shared shingle.

    In that case the smaller ``rest`` is an upper bound on their overlap.
    """
    return meets_jaccard_threshold(least(f"{a}.rest", f"{b}.rest"), a, b, threshold)


def candidate_pairs(
    members: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all cross-component node pairs (``a``, ``b``) that pass the prefix filter, possibly with duplicates.

    ``members`` has each text's ``group``, ``component`` and ``node``. ``postings`` has each ``shingle`` in the prefix
    of a ``group``, with its ``bound``: the set ``size`` and ``rest``, the number of shingles from that one onward.
    """
    members = checkpoint_to_parquet(members.select("group", "component", "node"))
    groups = LookupTable(_majority_components(members))
    banded = checkpoint_to_parquet(
        _cross_component_postings(
            groups.join(postings.select("shingle", "group", "bound"), ["group"])
        )
    )
    band_pairs = checkpoint_to_parquet(_band_pairs(banded, threshold))
    if band_pairs.isEmpty():
        return band_pairs
    band_members = banded.select(
        col("band").alias("key"), struct("group", "component", "mixed").alias("member")
    )
    is_cross_component = (
        col("a.mixed") | col("b.mixed") | (col("a.component") != col("b.component"))
    )
    group_pairs = (
        paired_members(band_pairs, band_members)
        .filter(is_cross_component)
        .select(least("a", "b"), greatest("a", "b"))
    )
    return _member_pairs(
        checkpoint_to_parquet(group_pairs.toDF("a", "b").distinct()), members, groups
    )


def _majority_components(members: DataFrame) -> DataFrame:
    """Return each group's most common ``component``, its count of ``texts``, and whether the group is ``mixed``."""
    return (
        members.groupBy("group", "component")
        .agg(count("*").alias("texts"))
        .groupBy("group")
        .agg(
            F.max(struct("texts", "component")).alias("main"),
            (count("*") > 1).alias("mixed"),
        )
        .select("group", "main.*", "mixed")
    )


def _cross_component_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose shingle occurs in multiple components, and assign each a ``band``.

    Every cross-component pair has a text outside the shingle's largest component. Groups with such texts are flagged
    ``outside``. Only they form the probe side of the join, which avoids self-joining a cluster of near-duplicates.
    """
    largest_components = LookupTable(
        postings.groupBy("shingle", "component")
        .agg(F.sum("texts").alias("texts"), F.max("mixed").alias("mixed"))
        .groupBy("shingle")
        .agg(
            max_by("component", "texts").alias("largest"),
            ((count("*") > 1) | F.max("mixed")).alias("contested"),
        )
        .filter("contested")
    )
    is_outside = col("mixed") | (col("component") != col("largest"))
    flagged = largest_components.join(postings, ["shingle"]).select(
        *postings.columns, is_outside.alias("outside")
    )
    return flagged.withColumn("band", xxhash64("shingle", "bound", "outside"))


def _band_pairs(banded: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the band pairs (``a``, ``b``) that pass the positional filter and span more than one component."""
    is_single_component = (F.min("component") == F.max("component")) & ~F.max("mixed")
    sole_component = when(is_single_component, F.min("component")).alias(
        "sole_component"
    )
    bands = banded.groupBy("band", "shingle", "bound", "outside").agg(sole_component)
    is_canonical = ~col("b.outside") | (col("a.band") <= col("b.band"))
    is_cross_component = coalesce(
        col("a.sole_component") != col("b.sole_component"), lit(True)
    )
    candidates = _of_like_size(bands, threshold).filter(
        is_canonical
        & is_cross_component
        & passes_positional_filter("a.bound", "b.bound", threshold)
    )
    return candidates.select("a.band", "b.band").toDF("a", "b")


def _of_like_size(bands: DataFrame, threshold: Fraction) -> DataFrame:
    """Join each outside band ``a`` to every band ``b`` with the same shingle and a compatible size class."""

    def size_class(size: Column) -> Column:
        return floor(log(_CLASS_RATIO, greatest(size, lit(1))))

    size = col("bound.size")
    rest = col("bound.rest")
    min_size = floor(size * float(threshold))
    max_size = ceil(rest * float(1 + 1 / threshold)) - size
    compatible_classes = explode(sequence(size_class(min_size), size_class(max_size)))
    probe_bands = (
        bands.filter("outside").withColumn("size_class", compatible_classes).alias("a")
    )
    return probe_bands.join(
        bands.withColumn("size_class", size_class(size)).alias("b"),
        ["shingle", "size_class"],
    )


def _member_pairs(
    group_pairs: DataFrame, members: DataFrame, groups: LookupTable
) -> DataFrame:
    """Expand group pairs into cross-component node pairs.

    A group's majority and minority members are expanded separately, so the majority-to-majority expansion can be
    skipped when both groups have the same majority component.
    """
    group_members = members.select("group", struct("node", "component").alias("member"))
    is_minority = col("member.component") != col("component")
    subgroup_members = groups.join(group_members, ["group"]).select(
        xxhash64("group", is_minority).alias("key"), "member"
    )
    for side in "ab":
        minority_flags = when(col(f"{side}.mixed"), lit([False, True])).otherwise(
            lit([False])
        )
        group_pairs = group_pairs.withColumn(f"strays_{side}", explode(minority_flags))
    is_cross_component = col("a.component") != col("b.component")
    keys = (xxhash64(f"{side}.group", f"strays_{side}").alias(side) for side in "ab")
    subgroup_pairs = group_pairs.filter(
        col("strays_a") | col("strays_b") | is_cross_component
    ).select(*keys)
    return (
        paired_members(subgroup_pairs, subgroup_members)
        .filter(is_cross_component)
        .select("a.node", "b.node")
        .toDF("a", "b")
    )
