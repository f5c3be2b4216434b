"""Exact near-duplicate detection for embeddings, using dual-tree traversal of a ball tree.

The upper levels of the tree are DataFrames. Nodes are partitioned around centres until each fits in a task, and
are paired level by level by joining on their parents. Each resulting *cell* is indexed by a cover tree whose radii
halve at each level. Neighbouring cells are shuffled together as a *bundle*, and each task traverses the tree pairs
between two bundles. At every level, node pairs are pruned when their covering radii rule out a match.

Pruning effectiveness depends on the data. If vectors are spread uniformly over many dimensions, nothing is pruned
and the traversal degrades to matrix products of all cell pairs: still exact and memory-bounded, but quadratic.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from spendloom.functions.columns import or_zero, union_by_name
from spendloom.llm.arrays import lengths_to_offsets, mix64, label_components
from spendloom.llm.columns import pack_columns, unpack_columns
from spendloom.llm.cover_tree import (
    DISTANCE_SLACK,
    CoverTree,
    find_similar_pairs,
    cosine_to_distance,
    normalize_vectors,
)
from spendloom.llm.tasks import find_connected_components, configure_arrow_batch_size
from spendloom.scaling.groups import OrderedGroups, top_n_per_group
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet

_MAX_CHILDREN = 256
_ROWS_PER_SPLIT = 2**14
_MAX_PENDING_EDGES = 2**18
_POINT_COLUMNS = ("point", "first_id", "copies", "vector")


class EmbeddingSimilarityGraph:
    """A graph connecting all vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no edges. Vectors of different
    dimensions are never connected. The threshold is inclusive. Each row is a separate vertex, so duplicate rows
    are connected to each other; ids only label the results, and null ids are ignored when choosing labels. A cell
    has at most ``cell_points`` distinct vectors, and a task holds two bundles of about ``bundle_bytes`` each.
    """

    def __init__(
        self,
        df: DataFrame,
        *,
        min_cosine: float = 0.95,
        key: str = "vec_id",
        embedding: str = "embedding",
        cell_points: int = 8192,
        bundle_bytes: int = 32 * 2**20,
    ):
        ((_, input_type),) = df.select(embedding).dtypes
        vector = col(embedding).cast(
            input_type if input_type == "array<float>" else "array<double>"
        )
        is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
            vector, lambda x: x != 0
        )
        self._min_cosine = min_cosine
        self._rows = pack_columns(
            df, id=col(key).cast("long"), vector=when(is_valid, vector)
        )
        self._points = checkpoint_to_parquet(
            self._rows.filter(isnotnull("vector"))
            .groupBy("vector")
            .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
            .select(
                monotonically_increasing_id().alias("point"),
                "first_id",
                "copies",
                "vector",
            )
        )
        cells, cell_pairs = _partition_points(
            self._points, cell_points, float(cosine_to_distance(min_cosine))
        )
        schema = "node string, tree binary, points array<long>, first_ids array<long>, copies array<long>"
        self._trees = checkpoint_to_parquet(
            cells.groupBy("node").applyInArrow(_build_cell_tree, schema)
        )
        self._visits = _visits(cell_pairs, _assign_bundles(self._trees, bundle_bytes))

    def components(self) -> DataFrame:
        """Return the rows with ``n_links``, ``component_id`` (smallest id in the connected component) and ``kept``.

        ``first_id`` is the smallest id among identical vectors and identifies the row in :meth:`pairs`. Tasks
        emit only edge counts and a spanning forest, never the full edge list.
        """
        summaries = checkpoint_to_parquet(
            self._traverse(_summarize_edges, "point long, links long, root long")
        )
        degrees = summaries.groupBy("point").agg(F.sum("links").alias("links"))
        components = find_connected_components(summaries.select("point", "root")).toDF(
            "point", "component"
        )
        connected = checkpoint_to_parquet(
            self._points.select("point", "first_id")
            .join(components, "point")
            .join(degrees, "point")
        )
        component_ids = LookupTable(
            connected.groupBy("component").agg(F.min("first_id").alias("name"))
        )
        points = self._points.join(
            component_ids.join(connected, ["component"]).drop("first_id"),
            "point",
            "left",
        ).select(
            _fingerprint("vector").alias("fingerprint"),
            "first_id",
            (or_zero("links") + col("copies") - 1).alias("n_links"),
            coalesce("name", "first_id").alias("component_id"),
        )
        labelled_rows = (
            LookupTable(points)
            .join(
                self._rows.withColumn("fingerprint", _fingerprint("vector")),
                ["fingerprint"],
                "left",
            )
            .withColumns(
                {
                    "n_links": or_zero("n_links"),
                    "component_id": coalesce("component_id", "id"),
                }
            )
            .withColumn("kept", col("id").eqNullSafe(col("component_id")))
        )
        return unpack_columns(
            labelled_rows, "n_links", "component_id", "kept", "first_id"
        )

    def pairs(self) -> DataFrame:
        """Return all edges between distinct vectors as ``id_a`` and ``id_b``, using each vector's smallest id."""
        pairs = self._traverse(_emit_id_pairs, "a long, b long")
        return pairs.select(
            least("a", "b").alias("id_a"), greatest("a", "b").alias("id_b")
        )

    def _traverse(
        self, process_cells: Callable[..., Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        process_cells = partial(process_cells, self._min_cosine)

        def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from process_cells(pa.Table.from_batches(batches))

        configure_arrow_batch_size(self._trees.sparkSession)
        return (
            self._visits.join(self._trees, ["node"])
            .groupBy("bundle_a", "bundle_b")
            .applyInArrow(traverse, schema)
        )


def _fingerprint(vector_col: str) -> Column:
    """Hash the vector to a 128-bit join key, so results can be joined back without shuffling the vector again."""
    return struct(
        *(xxhash64(lit(half), vector_col).alias(half) for half in ("high", "low"))
    )


def _assign_bundles(trees: DataFrame, bundle_bytes: int) -> LookupTable:
    """Map each cell's ``node`` to a ``bundle``, shrinking bundles if too few bundle pairs would leave cores idle."""
    node_order = OrderedGroups([], ["node"])
    sizes = node_order.slice_all(trees.select("node", length("tree").alias("bytes")))
    (total_bytes,) = sizes.agg(or_zero(F.sum("bytes"))).first()
    min_bundles = math.ceil(
        math.sqrt(2 * trees.sparkSession.sparkContext.defaultParallelism)
    )
    bundle = floor(
        (col("end") - col("bytes") / 2)
        / max(min(bundle_bytes, total_bytes / min_bundles), 1)
    )
    return LookupTable(
        node_order.with_running_sums(sizes, end="bytes").select(
            "node", bundle.alias("bundle")
        )
    )


def _visits(pairs: DataFrame, bundles: LookupTable) -> LookupTable:
    """Return one row per cell and bundle pair that needs it, listing the cells to compare against in ``partners``."""
    for side in "ab":
        bundled = bundles.join(pairs.withColumn("node", col(side)), ["node"])
        pairs = bundled.withColumnRenamed("bundle", f"bundle_{side}")
    exploded_pairs = pairs.withColumn("node", explode(array_distinct(array("a", "b"))))
    partners = collect_list(when(col("node") == col("a"), col("b")))
    return LookupTable(
        exploded_pairs.groupBy("bundle_a", "bundle_b", "node").agg(
            partners.alias("partners")
        )
    )


def _partition_points(
    points: DataFrame, cell_points: int, max_distance: float
) -> tuple[DataFrame, DataFrame]:
    """Partition points into cells. Return the points with their ``node``, and candidate cell pairs ``a`` and ``b``.

    Nodes are identified by their path, with a separate root for each vector length.
    """
    pending = points.withColumn("node", size("vector").cast("string"))
    root = struct(
        "node",
        lit(None).cast("array<double>").alias("centre"),
        lit(2.0).alias("radius"),
    )
    pairs = pending.select("node").distinct().select(root.alias("a"), root.alias("b"))
    finalized = []
    while (
        oversized := LookupTable(
            pending.groupBy("node").count().filter(col("count") > cell_points)
        )
    ).rows:
        finalized.append(oversized.join(pending, ["node"], "left_anti"))
        assigned = checkpoint_to_parquet(
            _split_oversized_nodes(oversized.join(pending, ["node"]), cell_points)
        )
        ball = struct(
            "node", F.max("centre").alias("centre"), F.max("distance").alias("radius")
        )
        balls = checkpoint_to_parquet(
            assigned.groupBy("parent", "node").agg(ball.alias("child")).drop("node")
        )
        pairs = checkpoint_to_parquet(_child_pairs(pairs, balls, max_distance))
        pending = assigned.select(pending.columns)
    return union_by_name([*finalized, pending]), pairs.select(
        col("a.node").alias("a"), col("b.node").alias("b")
    )


def _split_oversized_nodes(oversized: DataFrame, cell_points: int) -> DataFrame:
    """Split each node by sampling child centres from its points and assigning each point to the nearest one."""
    n_salts = ceil(col("count") / _ROWS_PER_SPLIT)
    centres = (
        top_n_per_group(
            oversized.select("node", "count", "vector"),
            _MAX_CHILDREN,
            [xxhash64("node", "vector")],
            ["node"],
        )
        .filter(col("place") <= ceil(2 * col("count") / cell_points))
        .select(
            "node",
            "place",
            "vector",
            explode(sequence(lit(0), n_salts - 1)).alias("share"),
        )
    )
    salted_points = oversized.withColumn("share", pmod(xxhash64("point"), n_salts))
    point_schema = ", ".join(
        map(" ".join, salted_points.select(*_POINT_COLUMNS).dtypes)
    )
    return (
        salted_points.groupBy("node", "share")
        .cogroup(checkpoint_to_parquet(centres).groupBy("node", "share"))
        .applyInArrow(
            _assign_nearest_centre,
            f"{point_schema}, parent string, node string, distance double, centre array<double>",
        )
    )


def _child_pairs(pairs: DataFrame, balls: DataFrame, max_distance: float) -> DataFrame:
    for side in "ab":
        with_children = pairs.join(balls, col(f"{side}.node") == col("parent"), "left")
        pairs = with_children.withColumn(side, coalesce("child", side)).select("a", "b")
    squared_diffs = zip_with("a.centre", "b.centre", lambda x, y: (x - y) * (x - y))
    gap = (
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        - col("a.radius")
        - col("b.radius")
    )
    a, b = col("a.node"), col("b.node")
    return pairs.filter((a == b) | ((a < b) & (gap <= max_distance + DISTANCE_SLACK)))


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    return normalize_vectors(_to_vector_matrix(table))


def _assign_nearest_centre(points: pa.Table, centres: pa.Table) -> pa.Table:
    """Return each point with its nearest child node and distance. Only one row per child has ``centre`` set."""
    unit_centres = _to_unit_vectors(centres.sort_by("place"))
    rows = np.arange(len(points))
    cosines = _to_unit_vectors(points) @ unit_centres.T
    # Points that all share a direction tie for every centre. Break ties by hash so the split makes progress.
    hashed_child = (
        mix64(points["point"].to_numpy().view(np.uint64)) % len(unit_centres)
    ).astype(np.int64)
    is_tied = cosines[rows, hashed_child] >= cosines.max(axis=1) - DISTANCE_SLACK**2
    child = np.where(is_tied, hashed_child, cosines.argmax(axis=1))
    is_first_in_child = np.isin(rows, np.unique(child, return_index=True)[1])
    paths = pa.array(
        f"{points['node'][0]}/{index:03d}" for index in range(len(unit_centres))
    )
    assignments = {
        "parent": points["node"],
        "node": paths.take(child),
        "distance": cosine_to_distance(cosines[rows, child]),
        "centre": pa.array(list(unit_centres)).take(
            pa.array(child, mask=~is_first_in_child)
        ),
    }
    return pa.table({name: points[name] for name in _POINT_COLUMNS} | assignments)


def _build_cell_tree(cell: pa.Table) -> pa.Table:
    list_cols = {"points": "point", "first_ids": "first_id", "copies": "copies"}
    return pa.table(
        {
            "node": cell["node"][:1],
            "tree": [
                CoverTree.build(_to_unit_vectors(cell)).to_bytes(
                    _to_vector_matrix(cell)
                )
            ],
        }
        | {
            name: pa.ListArray.from_arrays(
                [0, len(cell)], cell[source].combine_chunks()
            )
            for name, source in list_cols.items()
        }
    )


def _links(
    min_cosine: float, cells: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the edges between each cell and its partners, as indices into the concatenated points of all cells."""
    trees = [CoverTree.from_bytes(tree.as_buffer()) for tree in cells["tree"]]
    offsets = lengths_to_offsets([len(tree.points) for tree in trees])
    row_by_node = {node: row for row, node in enumerate(cells["node"].to_pylist())}
    for row, partners in enumerate(cells["partners"].to_pylist()):
        for partner_row in map(row_by_node.get, partners):
            for left_indices, right_indices in find_similar_pairs(
                trees[row], trees[partner_row], min_cosine
            ):
                yield left_indices + offsets[row], right_indices + offsets[partner_row]


def _emit_id_pairs(min_cosine: float, cells: pa.Table) -> Iterator[pa.RecordBatch]:
    ids = pc.list_flatten(cells["first_ids"]).combine_chunks()
    for a, b in _links(min_cosine, cells):
        yield pa.record_batch({"a": ids.take(a), "b": ids.take(b)})


def _summarize_edges(min_cosine: float, cells: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield each connected point with its number of neighbouring rows and its component root within this group."""
    points, copies = (
        pc.list_flatten(cells[name]).to_numpy() for name in ("points", "copies")
    )
    degrees = np.zeros(len(points), np.int64)
    roots = np.arange(len(points))
    pending = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for a, b in _links(min_cosine, cells):
        np.add.at(degrees, a, copies[b])
        np.add.at(degrees, b, copies[a])
        if n_pending >= _MAX_PENDING_EDGES:
            roots = label_components(len(points), *np.hstack(pending))[roots]
            pending = []
            n_pending = 0
        pending.append(roots[np.vstack([a, b])])
        n_pending += len(a)
    roots = label_components(len(points), *np.hstack(pending))[roots]
    has_edges = degrees > 0
    yield pa.record_batch(
        {
            "point": points[has_edges],
            "links": degrees[has_edges],
            "root": points[roots[has_edges]],
        }
    )
