"""Approximate maximum inner product search over a k-NN graph built with NN-descent.

NN-descent is from Dong et al., "Efficient K-Nearest Neighbor Graph Construction" (2011): a
neighbour's neighbour is likely a neighbour. Each pass combines every node's forward and reverse
neighbours into a neighbourhood and compares its members pairwise. Queries run a greedy beam search
over the finished graph. Each step joins all active queries with the stored neighbourhoods, which
are bucketed so that only the query side is shuffled. A step that visits few nodes reads only the
neighbour ids and looks up the vectors it needs.

During the build, nodes are partitioned into blocks of bounded size. Edges and vectors are shuffled
between blocks as parcels (rows of packed records), and each vector is sent to a block only once,
regardless of how many nodes in that block request it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.batches import (
    column,
    to_flat_bytes,
    from_flat_bytes,
    as_id_column,
    map_arrow,
    get_bytes_per_task,
)
from lendlake.llm.parcels import PARCEL_SCHEMA, BlockPartitioner
from lendlake.operators.bitmaps import KeyBitmap, null_safe_anti_join
from lendlake.operators.joins import skew_join
from lendlake.operators.rows import union_all
from lendlake.runtime import materialize, resolve_output_folder, trigger_shuffle_cleanup

# Entry nodes sampled per LSH cell for queries whose vector is not in the graph.
ENTRY_NODES = 64

# A search step looks up neighbour vectors by id if the graph has at least this many nodes per visit.
NODES_PER_SPARSE_VISIT = 16

# Python tasks are expensive to start, so partitions smaller than this are coalesced.
NODES_PER_TASK = 2048
VISITS_PER_TASK = 32768

# Approximate upper bound on the size of one block's neighbourhood vectors.
BLOCK_BYTES = 32 * 2**20

_MAX_BROADCAST_VISITS = 2048
_CODE_BITS = 40
_GROUPS_PER_BATCH = 512
_PAIRS_PER_BATCH = 2**17

_EDGE_DTYPE = np.dtype([("id", "<i8"), ("other", "<i8"), ("score", "<f8")])
_LINK_DTYPE = np.dtype([("id", "<i8"), ("other", "<i8")])
_REQUEST_DTYPE = np.dtype([("id", "<i8"), ("block", "<i8")])

# A candidate neighbour. ``open`` is true until the query has expanded its neighbourhood.
_HIT_DTYPE = np.dtype([("id", "<i8"), ("score", "<f8"), ("open", "?")])
_CANDIDATES_SCHEMA = "vec_id long, hits binary"
_BEAM_SCHEMA = (
    "vec_id long, point binary, hits binary, ids array<long>, open array<long>"
)


@dataclass(frozen=True)
class _VectorSpace:
    """The k-NN graph for all vectors of one dimensionality.

    ``neighbourhoods`` is stored in the shared folder, bucketed by ``hub`` into ``buckets`` buckets.
    ``locate`` assigns points to the LSH cells used to initialize the graph's nodes, ``points``.
    """

    dimensions: int
    n_nodes: int
    vectors: DataFrame
    points: DataFrame
    locate: Callable[[DataFrame], DataFrame]
    neighbourhoods: DataFrame
    buckets: int


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN index with one space per dimensionality, as inner products require equal lengths."""

    spaces: tuple[_VectorSpace, ...]

    @property
    def vectors(self) -> DataFrame:
        """All indexed rows, each with the ``node`` that represents it and its duplicates."""
        return union_all(space.vectors for space in self.spaces)


def filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``vec_id`` and ``vector``, dropping null ids and null, zero or non-finite vectors."""
    vector = column(vector_column).cast("array<double>")
    all_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.select(as_id_column(id_column).alias("vec_id"), vector.alias("vector"))
    return rows.filter(
        F.col("vec_id").isNotNull() & all_finite & F.exists("vector", lambda x: x != 0)
    )


def build_graph(
    rows: DataFrame,
    neighbours: int = 32,
    passes: int = 2,
    tables: int = 8,
    cell_size: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
) -> NeighbourGraph:
    """Build a k-NN graph over all valid vectors; duplicate vectors share one node.

    Each node's initial ``neighbours`` come from random-hyperplane LSH cells of about ``cell_size``
    nodes in each of ``tables`` hash tables, and are refined by ``passes`` of NN-descent. The graph
    uses vectors quantized to 16 bits and has one bucket per shuffle partition. Duplicate ids keep
    their minimum vector, other columns are ignored, and empty input returns an empty graph.
    """
    spark = rows.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    valid_df = filter_valid_vectors(rows, id_column, vector_column)
    valid_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    nodes = valid_df.groupBy("vector").agg(F.min("vec_id").alias("node"))
    valid_df = materialize(skew_join(valid_df, nodes, ["vector"]))

    def build_space(dimensions: int, n_vectors: int, n_nodes: int) -> _VectorSpace:
        n_tasks = _estimate_num_tasks(valid_df, n_vectors)
        vectors = valid_df.filter(F.size("vector") == dimensions).coalesce(n_tasks)
        points = materialize(
            _encode_points(vectors.filter("vec_id = node"), dimensions)
        )
        planes = np.random.default_rng(seed).normal(
            size=(tables, dimensions, _CODE_BITS)
        )
        bits = min(max((n_vectors // cell_size).bit_length() - 1, 0), _CODE_BITS)
        assign_cells = partial(_assign_lsh_cells, planes=planes, bits=bits)
        nn_descent = _NNDescent(
            _plan_blocks(points, n_nodes, dimensions, neighbours), neighbours
        )
        graph = nn_descent.first_graph(points, assign_cells(points), cell_size, n_tasks)
        for _ in range(passes):
            trigger_shuffle_cleanup(spark)
            graph = nn_descent.improved(graph)
        trigger_shuffle_cleanup(spark)
        neighbourhoods = _write_bucketed_by_hub(
            nn_descent.neighbourhoods(graph), buckets
        )
        trigger_shuffle_cleanup(spark)
        return _VectorSpace(
            dimensions, n_nodes, vectors, points, assign_cells, neighbourhoods, buckets
        )

    count_exprs = F.count("*"), F.count_if(F.col("vec_id") == F.col("node"))
    dimension_stats = valid_df.groupBy(F.size("vector")).agg(
        *count_exprs
    ).collect() or [(1, 0, 0)]
    return NeighbourGraph(
        tuple(build_space(*stats) for stats in sorted(dimension_stats))
    )


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = 192,
    visitors_at_once: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's approximate top ``k``.

    A query starts at the node with the same vector, or else at entry nodes from its LSH cells. Each
    step expands the top ``beam`` nodes found so far, until none of them is left unexpanded. Results
    are then rescored from the original vectors in double precision, with ties broken by smaller id.
    Rows with the query's own id or a different dimensionality are excluded. Invalid queries return
    no results, and duplicate query ids keep their minimum vector.

    A node visited by more than ``visitors_at_once`` queries in one step is split across tasks to
    mitigate skew; this does not change the result.
    """
    queries = _deduplicate_queries(queries, id_column, vector_column)
    beam = max(beam, 2 * k)
    pairs = []
    for space in graph.spaces:
        space_queries = queries.filter(F.size("vector") == space.dimensions)
        beams = _beam_search(space, space_queries, beam, visitors_at_once)
        candidates = beams.select(
            "vec_id", F.explode(F.slice("ids", 1, 2 * k)).alias("node")
        )
        candidates = skew_join(candidates, space_queries, ["vec_id"]).toDF(
            "query_id", "node", "query"
        )
        row_number = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
        node_vectors = space.vectors.withColumn("place", row_number).filter(
            F.col("place") <= k + 1
        )
        pairs.append(skew_join(candidates, node_vectors, ["node"]))
    return _score_top_k(union_all(pairs), k)


def exact_search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    queries_at_once: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Run a brute-force :func:`search`, scoring every row against one query batch at a time."""
    queries = _deduplicate_queries(queries, id_column, vector_column)
    results = []

    def score_query_batch(
        query_batch: list, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        query_ids, query_vectors = map(np.array, zip(*query_batch))
        for batch in (unsorted.sort_by("vec_id") for unsorted in batches):
            scores = (
                query_vectors
                @ batch["vector"].flatten().to_numpy().reshape(len(batch), -1).T
            )
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            yield pa.record_batch(
                {
                    "query_id": query_ids.repeat(top_indices.shape[1]),
                    "vec_id": batch["vec_id"].take(top_indices.ravel()),
                    "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                }
            )

    schema = "query_id long, vec_id long, score double"
    for space in graph.spaces:
        query_iter = map(
            tuple,
            queries.filter(F.size("vector") == space.dimensions).toLocalIterator(),
        )
        while query_batch := list(islice(query_iter, queries_at_once)):
            scored_df = map_arrow(
                space.vectors, partial(score_query_batch, query_batch), schema
            )
            results.append(materialize(_select_top_k(scored_df, k)))
    return union_all(
        results or [_select_top_k(queries.sparkSession.createDataFrame([], schema), k)]
    )


def recall(
    results: DataFrame, vectors: DataFrame, queries: np.ndarray, ids: list[int], k: int
) -> float:
    """Compute recall@k of ``results`` for one batch of ``queries``.

    ``vectors`` holds the graph's vectors and ``ids`` the query ids. The ground truth comes from
    scoring every row. A result is a hit if it reaches the k-th best score, so ties are not penalized.
    """

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                queries @ batch["vector"].flatten().to_numpy().reshape(len(batch), -1).T
            )
            scores[np.array(ids)[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            top_scores = -np.sort(-scores, axis=1)[:, :k]
            query_ids = np.repeat(ids, top_scores.shape[1])
            yield pa.record_batch({"query_id": query_ids, "score": top_scores.ravel()})

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    scores = map_arrow(vectors, compute_top_scores, "query_id long, score double")
    ranked_df = scores.filter(F.col("score") > float("-inf")).withColumn("rank", rank)
    top_k_by_query = ranked_df.filter(f"rank <= {k}").groupBy("query_id")
    thresholds = materialize(
        top_k_by_query.agg(F.min("score").alias("bar"), F.count("*").alias("n"))
    )
    hits = results.join(thresholds, "query_id").filter(
        F.col("score") >= F.expr("bar - 1e-9 * abs(bar)")
    )
    return hits.count() / (thresholds.agg(F.sum("n")).first()[0] or 1)


def _deduplicate_queries(
    queries: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    valid_df = filter_valid_vectors(queries, id_column, vector_column)
    return materialize(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _estimate_num_tasks(rows: DataFrame, nodes: int, visits: int = 0) -> int:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, nodes // NODES_PER_TASK, visits // VISITS_PER_TASK)


def _beam_search(
    space: _VectorSpace, queries: DataFrame, beam: int, visitors_at_once: int
) -> DataFrame:
    """Return the top nodes for each query. Converged queries are excluded from later steps."""
    dimensions = space.dimensions
    spark = queries.sparkSession
    nodes = space.vectors.filter("vec_id = node").select("vector", "node")
    beams = skew_join(queries, nodes, ["vector"], "left").withColumns(
        {"open": F.array("node"), "ids": F.array("node"), "hits": F.lit(b"")}
    )
    n_tasks = _estimate_num_tasks(beams, max(space.n_nodes, queries.count()))
    beams = materialize(_encode_points(beams.coalesce(n_tasks), dimensions))
    n_active, n_indexed = beams.agg(F.count("*"), F.count("node")).first()
    entry_groups = (
        [_assign_entry_nodes(space, beams.filter("node IS NULL"))]
        if n_indexed < n_active
        else []
    )

    converged, n_visits = [beams.limit(0)], n_active
    while n_active:
        visits = beams.select(
            F.explode("open").alias("hub"), "vec_id", "point"
        ).dropna()
        may_be_skewed = n_active > visitors_at_once
        if may_be_skewed:
            groups = _join_skewed_neighbourhoods(
                visits, space, n_visits, visitors_at_once
            )
        else:
            groups = _join_neighbourhoods(visits, space, n_visits)
        groups = union_all([groups, *entry_groups]).coalesce(
            _estimate_num_tasks(beams, space.n_nodes, n_visits)
        )
        candidates = _offers(groups, dimensions, beam, own=True)
        n_tasks = _estimate_num_tasks(beams, n_active, n_visits)
        beams = _merge_top_k(beams, candidates, dimensions, beam, n_tasks)
        entry_groups = []
        trigger_shuffle_cleanup(spark)
        converged.append(beams.filter("size(open) = 0"))
        beams = beams.filter("size(open) > 0")
        n_active, n_visits = beams.agg(F.count("*"), F.sum(F.size("open"))).first()
    return union_all(df.select("vec_id", "ids") for df in converged)


def _assign_entry_nodes(space: _VectorSpace, beams: DataFrame) -> DataFrame:
    """Pair each query (``visitors``) with sampled nodes (``members``) of each of its LSH cells."""
    sample_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("cell", "point"))
    )
    sampled_df = (
        space.locate(space.points)
        .withColumn("drawn", sample_rank)
        .filter(f"drawn <= {ENTRY_NODES}")
    )
    entry_nodes = sampled_df.groupBy("cell").agg(
        F.collect_list("point").alias("members")
    )
    query_cells = space.locate(beams).select("cell", F.array("point").alias("visitors"))
    return skew_join(query_cells, entry_nodes, ["cell"])


def _score_top_k(pairs: DataFrame, k: int) -> DataFrame:
    products = F.zip_with("query", "vector", lambda x, y: x * y)
    score = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return _select_top_k(pairs.withColumn("score", score), k)


def _select_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    candidates = scored_df.filter("query_id != vec_id")
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _point_dtype(dimensions: int) -> np.dtype:
    """Return the dtype of a quantized vector. ``bar`` is the score a new neighbour must exceed."""
    code_field = ("code", "<i2", (dimensions,))
    return np.dtype([("id", "<i8"), ("bar", "<f8"), ("scale", "<f8"), code_field])


def _serialize_records(
    records: np.ndarray, offsets: np.ndarray | None = None
) -> pa.Array:
    """Serialize each record, or each range of records given by ``offsets``, to a binary value."""
    offsets = np.arange(len(records) + 1) if offsets is None else offsets
    return from_flat_bytes(
        records.view(np.uint8), offsets * records.itemsize, pa.binary()
    )


def _deserialize_records(
    list_array: pa.Array, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column of lists of binary values into flat records and row offsets."""
    data, byte_offsets = to_flat_bytes(list_array.flatten())
    row_offsets = list_array.offsets.to_numpy()
    return data.view(kind), byte_offsets[row_offsets - row_offsets[0]] // kind.itemsize


def _encode_points(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Replace the ``vector`` column with its quantized binary encoding, ``point``."""

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (
                batch["vector"].flatten().to_numpy().reshape(len(batch), dimensions)
            )
            points = np.zeros(len(batch), _point_dtype(dimensions))
            max_abs = abs(values).max(axis=1)
            points["id"], points["bar"] = batch["vec_id"].to_numpy(), -np.inf
            points["scale"], points["code"] = max_abs, np.rint(
                values / max_abs[:, None] * 32767
            )
            yield batch.drop_columns("vector").append_column(
                "point", _serialize_records(points)
            )

    template_df = vectors.drop("vector").withColumn("point", F.lit(None).cast("binary"))
    return map_arrow(vectors, quantize, template_df.schema)


def _generate_candidates(
    meetings: Iterable[tuple[np.ndarray, np.ndarray]], k: int, own: bool
) -> Iterator:
    """Yield each query point's top-``k`` candidates per group that exceed its score threshold."""
    query_ids, counts, hits = [], [], []
    for queries, members in meetings:
        scores = (
            queries["code"].astype(np.float32) @ members["code"].astype(np.float32).T
        )
        scores = scores * members["scale"] * queries["scale"][:, None]
        is_candidate = scores > queries["bar"][:, None]
        if not own:
            is_candidate &= queries["id"][:, None] != members["id"]
        if len(members) > 2 * k + 1:
            is_candidate &= scores >= np.partition(scores, -k - 1, axis=1)[:, [-k - 1]]
        rows, columns = np.nonzero(is_candidate)
        group_hits = np.ones(len(rows), _HIT_DTYPE)
        group_hits["id"], group_hits["score"] = (
            members["id"][columns],
            scores[rows, columns],
        )
        query_ids.append(queries["id"]), counts.append(
            is_candidate.sum(axis=1)
        ), hits.append(group_hits)
    if query_ids:
        ids = np.concatenate(query_ids)
        sizes = np.concatenate(counts)
        offsets = np.append(0, sizes[sizes > 0].cumsum())
        candidates = _serialize_records(
            np.frombuffer(b"".join(x.tobytes() for x in hits), _HIT_DTYPE), offsets
        )
        yield pa.record_batch({"vec_id": ids[sizes > 0], "hits": candidates})


def _assign_lsh_cells(points: DataFrame, planes: np.ndarray, bits: int) -> DataFrame:
    """Assign each point a ``cell`` per table. An extra table hashes by id to avoid isolated nodes."""
    dtype = _point_dtype(planes.shape[1])

    def hash_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = to_flat_bytes(batch["point"])[0].view(dtype)
            codes = list((records["code"] @ planes > 0) @ (1 << np.arange(_CODE_BITS)))
            codes.append(records["id"] * 0x1E3779B97F4A7C15 >> 23 & (2**_CODE_BITS - 1))
            for table, code in enumerate(codes):
                code = table << _CODE_BITS | code
                cell = code >> (_CODE_BITS - bits)
                yield pa.record_batch(
                    {"cell": cell, "code": code, "point": batch["point"]}
                )

    return map_arrow(
        points.select("point"), hash_points, "cell long, code long, point binary"
    )


def _plan_blocks(
    points: DataFrame, n_nodes: int, dimensions: int, neighbours: int
) -> BlockPartitioner:
    dtype = _point_dtype(dimensions)
    min_blocks = (
        n_nodes
        * (2 * neighbours + 1)
        * (dtype.itemsize + _EDGE_DTYPE.itemsize)
        // BLOCK_BYTES
        + 1
    )
    label_dtypes = {
        "nodes": dtype,
        "members": dtype,
        "edges": _EDGE_DTYPE,
        "reversed": _EDGE_DTYPE,
    }
    label_dtypes |= {
        "links": _LINK_DTYPE,
        "visits": _LINK_DTYPE,
        "requests": _REQUEST_DTYPE,
    }
    return BlockPartitioner(
        max(min_blocks, _estimate_num_tasks(points, n_nodes // 2)), label_dtypes
    )


def _build_records(kind: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), kind)
    for name, values in zip(kind.names, fields):
        records[name] = values
    return records


def _best(edges: np.ndarray, k: int) -> np.ndarray:
    """Deduplicate edges and return the top ``k`` by score for each node, sorted by node id."""
    endpoints = (
        pa.array(edges[field]).dictionary_encode() for field in ("id", "other")
    )
    src, dst = (
        x.dictionary.to_numpy().argsort().argsort()[x.indices.to_numpy()]
        for x in endpoints
    )
    keys = src << 32 | dst
    order = np.argsort(keys)
    order = order[np.diff(keys[order], prepend=-1) != 0]
    order = order[np.argsort(-edges["score"][order])]
    downcast_src = src[order].astype(np.min_scalar_type(src.max(initial=0)))
    order = order[np.argsort(downcast_src, kind="stable")]
    degrees = np.bincount(downcast_src)
    return edges.take(
        order[np.arange(len(order)) - (degrees.cumsum() - degrees).repeat(degrees) < k]
    )


@dataclass(frozen=True)
class _NNDescent:
    """NN-descent steps over a graph stored as parcels of ``nodes`` and ``k`` edges per node.

    A hub's neighbourhood consists of the hub and its top forward and reverse neighbours. A node can
    be a member of any number of neighbourhoods. To bound its number of candidates, it only searches
    the neighbourhoods of hubs with which it has a mutual link.
    """

    blocks: BlockPartitioner
    k: int

    def first_graph(
        self, nodes: DataFrame, cell_assignments: DataFrame, size: int, n_tasks: int
    ) -> DataFrame:
        """Build the initial graph from the top matches within LSH cells, splitting large cells."""
        dtype = self.blocks.labels["nodes"]
        send = self.blocks.send

        def partition_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                send("nodes", to_flat_bytes(batch["point"])[0].view(dtype))
                for batch in batches
            )

        def generate_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_flat_bytes(batch["point"])[0].view(dtype)
                cells = np.split(
                    points, np.flatnonzero(np.diff(batch["cell"].to_numpy())) + 1
                )
                chunks = [
                    x
                    for c in cells
                    for x in np.array_split(c, len(c) // (2 * size) + 1)
                ]
                for candidates in _generate_candidates(
                    zip(chunks, chunks), self.k, own=False
                ):
                    data, offsets = to_flat_bytes(candidates["hits"])
                    ids = (
                        candidates["vec_id"]
                        .to_numpy()
                        .repeat(np.diff(offsets) // _HIT_DTYPE.itemsize)
                    )
                    hits = data.view(_HIT_DTYPE)
                    yield send(
                        "edges",
                        _build_records(_EDGE_DTYPE, ids, hits["id"], hits["score"]),
                    )

        cells = cell_assignments.hint("rebalance", "cell").sortWithinPartitions("code")
        candidate_edges = map_arrow(
            cells.coalesce(n_tasks), generate_edges, PARCEL_SCHEMA
        )
        parcels = map_arrow(
            nodes.select("point"), partition_nodes, PARCEL_SCHEMA
        ).union(candidate_edges)
        return materialize(self.blocks.deliver(parcels, self._keep_best))

    def improved(self, graph: DataFrame) -> DataFrame:
        """Run one NN-descent pass and return the refined graph."""
        candidate_edges = self.blocks.deliver(
            self._gathered(graph), self._compare_members
        )
        return materialize(
            self.blocks.deliver(graph.union(candidate_edges), self._keep_best)
        )

    def neighbourhoods(self, graph: DataFrame) -> DataFrame:
        """Return one row per ``hub`` with the ``ids`` and encoded points of its ``members``."""
        schema = "hub long, ids array<long>, members array<binary>"
        return self.blocks.deliver(self._gathered(graph), self._list_members, schema)

    def _gathered(self, graph: DataFrame) -> DataFrame:
        """Gather the ``links``, ``members`` and member ``visits`` for the hubs in each block."""
        bidirectional_graph = map_arrow(graph, self._reverse, PARCEL_SCHEMA)
        return self.blocks.deliver(
            self.blocks.deliver(bidirectional_graph, self._link), self._answer
        )

    def _keep_best(self, block: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        nodes = _sort_by_id(block["nodes"])
        edges = _best(block["edges"], self.k)
        starts, ends = (
            edges["id"].searchsorted(nodes["id"], side) for side in ("left", "right")
        )
        has_k_edges = ends - starts == self.k
        nodes["bar"][has_k_edges] = edges["score"][ends[has_k_edges] - 1]
        yield self.blocks.send("nodes", nodes)
        yield self.blocks.send("edges", edges)

    def _reverse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add reverse edges, keeping each node's best per batch to limit skew from high in-degree."""
        for batch in batches:
            yield batch
            if len(
                parcels := batch["records"].filter(pc.equal(batch["label"], "edges"))
            ):
                edges = to_flat_bytes(parcels)[0].view(_EDGE_DTYPE)
                edges = _build_records(
                    _EDGE_DTYPE, edges["other"], edges["id"], edges["score"]
                )
                yield self.blocks.send("reversed", _best(edges, 2 * self.k))

    def _link(self, block: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        edges = _best(np.concatenate([block["edges"], block["reversed"]]), 2 * self.k)
        ids = block["nodes"]["id"]
        links = _sort_by_id(
            _build_records(
                _LINK_DTYPE, np.append(edges["id"], ids), np.append(edges["other"], ids)
            )
        )
        requested_ids = pc.unique(pa.array(links["other"])).to_numpy()
        yield self.blocks.send("nodes", block["nodes"])
        yield self.blocks.send("links", links)
        yield self.blocks.send(
            "requests",
            _build_records(_REQUEST_DTYPE, requested_ids, self.blocks.of(ids[:1])),
        )

    def _answer(self, block: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        nodes = block["nodes"]
        links = block["links"]
        requests = block["requests"]
        partitioner = self.blocks
        requested_idx, src_idx = (
            nodes["id"].searchsorted(x["id"]) for x in (requests, links)
        )
        node_block_keys = src_idx * partitioner.count + partitioner.of(links["other"])
        is_requested = np.isin(
            node_block_keys, requested_idx * partitioner.count + requests["block"]
        )
        yield partitioner.send("links", links)
        yield partitioner.send("members", nodes.take(requested_idx), requests["block"])
        yield partitioner.send(
            "visits",
            _build_records(
                _LINK_DTYPE, links["other"][is_requested], links["id"][is_requested]
            ),
        )

    def _compare_members(
        self, block: dict[str, np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Emit edges that exceed each visiting node's threshold, batching hubs of equal size."""
        points = _sort_by_id(block["members"])
        candidates = [np.empty(0, _EDGE_DTYPE)]
        ids, thresholds, scales, codes = (
            np.ascontiguousarray(points[x]) for x in points.dtype.names
        )
        hub_idx, member_idx = (
            ids.searchsorted(block["links"][field]) for field in _LINK_DTYPE.names
        )
        visited_idx, visitor_idx = (
            ids.searchsorted(block["visits"][field]) for field in _LINK_DTYPE.names
        )
        is_mutual = np.isin(
            hub_idx << 32 | member_idx,
            visited_idx << 32 | visitor_idx,
            assume_unique=True,
        )
        thresholds = np.where(is_mutual, thresholds[member_idx], np.inf)
        _, starts, sizes = np.unique(hub_idx, return_index=True, return_counts=True)
        for size in np.unique(sizes):
            same_size_links = starts[sizes == size, None] + np.arange(size)
            for link_idx in np.array_split(
                same_size_links, same_size_links.size * size // _PAIRS_PER_BATCH + 1
            ):
                members = member_idx[link_idx]
                code = codes[members].astype(np.float32)
                scale = scales[members]
                scores = (
                    (code @ code.transpose(0, 2, 1))
                    * scale[:, None, :]
                    * scale[:, :, None]
                )
                is_candidate = (scores > thresholds[link_idx][:, :, None]) & ~np.eye(
                    size, dtype=bool
                )
                group, src, dst = np.unravel_index(
                    np.flatnonzero(is_candidate), is_candidate.shape
                )
                candidates.append(
                    _build_records(
                        _EDGE_DTYPE,
                        ids[members[group, src]],
                        ids[members[group, dst]],
                        scores[is_candidate],
                    )
                )
        yield self.blocks.send("edges", np.concatenate(candidates))

    def _list_members(self, block: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        points = _sort_by_id(block["members"])
        links = block["links"]
        hubs, starts = np.unique(links["id"], return_index=True)
        offsets = np.append(starts, len(links))
        members = _serialize_records(
            points.take(points["id"].searchsorted(links["other"])), offsets
        )
        ids = pa.ListArray.from_arrays(offsets, links["other"])
        members = pa.ListArray.from_arrays(np.arange(len(offsets)), members)
        yield pa.record_batch({"hub": hubs, "ids": ids, "members": members})


def _sort_by_id(records: np.ndarray) -> np.ndarray:
    return records.take(np.argsort(records["id"], kind="stable"))


def _write_bucketed_by_hub(neighbourhoods: DataFrame, buckets: int) -> DataFrame:
    """Write a catalog table, as bucketing requires. The DataFrame stays bucketed after the drop."""
    spark = neighbourhoods.sparkSession
    table_name = f"neighbourhoods_{uuid.uuid4().hex}"
    writer = neighbourhoods.repartition(buckets, "hub").write.bucketBy(buckets, "hub")
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=f"{resolve_output_folder(spark)}/neighbourhoods",
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _join_neighbourhoods(
    visits: DataFrame, space: _VectorSpace, n_visits: int
) -> DataFrame:
    """Join each hub's queries (``visitors``) to its bucketed ``members``, shuffling only queries.

    If a bucket's queries fit in one task, a shuffle hash join avoids sorting the whole index.
    """
    if n_visits * NODES_PER_SPARSE_VISIT <= space.n_nodes:
        return _join_neighbourhoods_by_lookup(visits, space, n_visits)
    by_hub = (
        visits.select("hub", "point").repartition(space.buckets, "hub").groupBy("hub")
    )
    hub_queries = by_hub.agg(F.collect_list("point").alias("visitors"))
    query_bytes = n_visits * _point_dtype(space.dimensions).itemsize
    if query_bytes <= space.buckets * get_bytes_per_task(visits.sparkSession):
        hub_queries = hub_queries.hint("shuffle_hash")
    return hub_queries.join(space.neighbourhoods.drop("ids"), "hub")


def _join_neighbourhoods_by_lookup(
    visits: DataFrame, space: _VectorSpace, n_visits: int
) -> DataFrame:
    """Like ``_join_neighbourhoods``, but look up vectors by id to avoid reading per-hub copies."""
    maybe_broadcast = (
        F.broadcast if n_visits <= _MAX_BROADCAST_VISITS else lambda rows: rows
    )
    hubs = space.neighbourhoods.join(
        maybe_broadcast(visits.select("hub")), "hub", "left_semi"
    )
    member_ids = hubs.select("hub", F.explode("ids").alias("vec_id"))
    members = skew_join(
        space.points.select("vec_id", "point"), maybe_broadcast(member_ids), ["vec_id"]
    )
    dfs = [members.selectExpr("hub", "point AS member"), visits.select("hub", "point")]
    return (
        union_all(dfs)
        .groupBy("hub")
        .agg(
            F.collect_list("point").alias("visitors"),
            F.collect_list("member").alias("members"),
        )
    )


def _join_skewed_neighbourhoods(
    visits: DataFrame, space: _VectorSpace, n_visits: int, limit: int
) -> DataFrame:
    """Like ``_join_neighbourhoods``, but salt hubs over ``limit`` visits into groups of that size."""
    hot_hubs = materialize(visits.groupBy("hub").count().filter(F.col("count") > limit))
    if hot_hubs.isEmpty():
        return _join_neighbourhoods(visits, space, n_visits)
    hot_visits = skew_join(
        KeyBitmap(hot_hubs, ["hub"]).maybe_wanted(visits), hot_hubs, ["hub"]
    )
    salt = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("count") / limit)).alias("part")
    salted_df = (
        hot_visits.groupBy("hub", salt)
        .agg(F.collect_list("point").alias("visitors"))
        .drop("part")
    )
    hot_neighbourhoods = space.neighbourhoods.drop("ids").join(
        hot_hubs, "hub", "left_semi"
    )
    non_skewed_df = _join_neighbourhoods(
        null_safe_anti_join(visits, hot_hubs, ["hub"]), space, n_visits
    )
    return non_skewed_df.unionByName(skew_join(salted_df, hot_neighbourhoods, ["hub"]))


def _offers(meetings: DataFrame, dimensions: int, k: int, own: bool) -> DataFrame:
    """Find candidates for each row's ``visitors`` in its ``members``; ``own`` allows self-matches."""
    dtype = _point_dtype(dimensions)

    def deserialize_groups(list_array: pa.Array) -> list[np.ndarray]:
        points, offsets = _deserialize_records(list_array, dtype)
        return [points[start:end] for start, end in pairwise(offsets)]

    def score_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _GROUPS_PER_BATCH):
                chunk = batch.slice(start, _GROUPS_PER_BATCH)
                yield from _generate_candidates(
                    zip(
                        deserialize_groups(chunk["visitors"]),
                        deserialize_groups(chunk["members"]),
                    ),
                    k,
                    own,
                )

    return map_arrow(
        meetings.select("visitors", "members"), score_groups, _CANDIDATES_SCHEMA
    )


def _merge_top_k(
    beams: DataFrame, candidates: DataFrame, dimensions: int, k: int, n_tasks: int
) -> DataFrame:
    """Merge candidates into each beam, keep the top ``k`` and list the new ones in ``open``."""
    dtype = _point_dtype(dimensions)

    def merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hits, offsets = _deserialize_records(batch["hits"], _HIT_DTYPE)
        row_idx = np.arange(len(batch)).repeat(np.diff(offsets))
        ids, dense_ids = np.unique(hits["id"], return_inverse=True)
        keys = row_idx * len(ids) + dense_ids
        order = np.argsort(2 * keys + hits["open"])
        order = order[np.diff(keys[order], prepend=-1) != 0]
        order = order[np.lexsort((-hits["score"][order], row_idx[order]))]
        order = order[
            np.arange(len(order)) - row_idx[order].searchsorted(row_idx[order]) < k
        ]
        hits = hits[order]
        offsets = row_idx[order].searchsorted(np.arange(len(batch) + 1))

        points = to_flat_bytes(batch["point"])[0].view(dtype).copy()
        has_k_hits = np.diff(offsets) == k
        points["bar"][has_k_hits] = hits["score"][offsets[1:][has_k_hits] - 1]
        open_idx = np.flatnonzero(hits["open"])
        hits["open"] = False
        list_columns = {
            "ids": (offsets, hits["id"]),
            "open": (open_idx.searchsorted(offsets), hits["id"][open_idx]),
        }
        return pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "point": _serialize_records(points),
                "hits": _serialize_records(hits, offsets),
            }
            | {
                name: pa.ListArray.from_arrays(*arrays)
                for name, arrays in list_columns.items()
            }
        )

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                merge_batch(batch.slice(start, 256))
                for start in range(0, len(batch), 256)
            )

    combined_df = beams.select("vec_id", "hits", "point").unionByName(
        candidates, allowMissingColumns=True
    )
    grouped_df = combined_df.groupBy("vec_id").agg(
        F.max("point").alias("point"), F.collect_list("hits").alias("hits")
    )
    return materialize(
        map_arrow(grouped_df.coalesce(n_tasks), merge_batches, _BEAM_SCHEMA)
    )
