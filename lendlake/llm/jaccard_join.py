"""Exact document self-join on the Jaccard similarity of word shingles.

Jaccard distance is a metric, so documents can be partitioned into regions as in Jacox and Samet,
"Metric Space Similarity Joins" (2008): each document is assigned to its nearest pivot, and is
replicated to another pivot's region if the triangle inequality allows a match there. Regions are
split recursively until they fit in a task, and then within the task until they are trivial.

Unrelated texts are all at distance one, so pivots sampled from the whole corpus cannot separate
them. The initial regions therefore use prefix filtering: each document is assigned to pivots that
share its rarest shingles, which loses no matches. Shingle frequency is estimated from word
frequencies, so a widely quoted passage of rare words can still produce a skewed region. Such
regions are repartitioned using exact shingle counts, which rank that passage last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.batches import (
    column,
    as_id_column,
    map_batches,
    slice_batches,
    get_bytes_per_task,
)
from lendlake.llm.shingles import build_shingle_sets, compute_word_log_frequencies
from lendlake.operators.bitmaps import KeyBitmap, null_safe_anti_join
from lendlake.operators.components import connected_components
from lendlake.operators.joins import skew_join
from lendlake.runtime import materialize, trigger_shuffle_cleanup, short_lived_shuffles

NUM_PIVOTS = 8

# Counting a region's shingles is cheaper than tiling once it would fill more than this many tasks.
SKEWED_REGION_TASKS = 2

# Floating-point tolerance for distance bounds. Matches are decided with integer arithmetic.
_EPSILON = 1e-9


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    region_shingles: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    also_as: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum id).

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents match if the Jaccard
    similarity of their shingle sets is at least ``min_percent``, and clusters are the connected
    components of those matches. Shingles are compared by 56-bit hash. Each task joins about
    ``region_shingles`` shingles at a time, by default a quarter of a task's input size; this
    setting does not affect the result.

    A text with fewer than ``shingle_words`` words has one shingle. A null or blank text has none
    and never matches. A row with a null id never matches either, and its component is null. Rows
    with the same id share a component. Long texts are not truncated and take 8 bytes per shingle.
    Other columns are ignored, and empty input produces empty output.

    ``also_as`` supplies extra rows with alternate texts for some ids, such as earlier versions.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and shingle_words at least 1."
        )
    spark = docs.sparkSession
    texts = _texts(docs, also_as, id_column, text_column)
    with short_lived_shuffles(spark):
        word_log_freqs = spark.sparkContext.broadcast(
            compute_word_log_frequencies(texts)
        )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            other_columns = [
                values.to_pylist() for values in batch.drop_columns("text").columns
            ]
            yield from zip(
                *other_columns,
                build_shingle_sets(batch["text"], shingle_words, word_log_freqs.value),
            )

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for *ids, hashes in shingle_batches(batches):
            digest = blake2b(hashes, digest_size=16).digest()
            yield *ids, len(hashes), digest, hashes[
                : _prefix_length(len(hashes), min_percent)
            ].copy()

    schema = (
        "doc_id long, text_id long, n_shingles long, digest binary, rarest array<long>"
    )
    profiles = materialize(map_batches(texts, build_profiles, schema))

    # Deduplicate identical shingle sets so that only one representative enters the join.
    eligible = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = eligible.groupBy("digest").agg(F.min("doc_id").alias("original"))
    limit = region_shingles or get_bytes_per_task(spark) // 32
    with short_lived_shuffles(spark):
        duplicates = skew_join(
            eligible.select("doc_id", "digest"), representatives, ["digest"]
        )
        duplicates = materialize(duplicates.filter("doc_id != original"))
        members = _assign_initial_regions(
            null_safe_anti_join(eligible, duplicates, ["doc_id", "digest"]), min_percent
        )
        trigger_shuffle_cleanup(spark)

        edges = _join_regions(members, texts, shingle_batches, min_percent, limit)
        components = connected_components(
            edges.union(duplicates.select("doc_id", "original"))
        )

    components = components.select(F.col("node").alias("doc_id"), "component")
    sizes = profiles.select("doc_id", "n_shingles")
    return skew_join(sizes, components, ["doc_id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    also_as: DataFrame | None = None,
    **settings: int,
) -> DataFrame:
    """Keep the rows of ``docs`` with the minimum id in each ``cluster_near_duplicates`` cluster.

    ``also_as`` supplies alternate texts for some ids, such as earlier versions, to match on too.
    """
    column_kwargs = {"id_column": id_column, "text_column": text_column}
    clusters = cluster_near_duplicates(
        docs, also_as=also_as, **column_kwargs, **settings
    )
    duplicate_ids = materialize(
        clusters.filter("doc_id != component_id").select("doc_id")
    )
    rows = docs.select(
        as_id_column(id_column).alias("doc_id"), F.struct("*").alias("row")
    )
    return null_safe_anti_join(rows, duplicate_ids, ["doc_id"]).select("row.*")


def _texts(
    docs: DataFrame, also_as: DataFrame | None, id_column: str, text_column: str
) -> DataFrame:
    """Return all texts, keyed by ``doc_id`` for edges and by ``text_id`` for region membership.

    Each version has its own ``text_id``. In another version's regions it would be far from every
    pivot, forcing large groups of near duplicates into pairwise tiles. A ``text_id`` collision
    only affects performance.
    """
    doc_id = as_id_column(id_column)
    text = F.coalesce(column(text_column).cast("string"), F.lit(""))

    def select_texts(df: DataFrame, text_id: Column) -> DataFrame:
        return df.select(
            doc_id.alias("doc_id"), text_id.alias("text_id"), text.alias("text")
        )

    texts = select_texts(docs, doc_id)
    return (
        texts
        if also_as is None
        else texts.union(select_texts(also_as, F.xxhash64(doc_id, text)))
    )


def _floor_div(dividend, divisor: int):
    """Floor-divide a number or a Column."""
    return (
        F.floor(dividend / divisor)
        if isinstance(dividend, Column)
        else dividend // divisor
    )


def _skippable_shingle_count(size, min_percent: int):
    """Return the number of prefix shingles that a document may skip."""
    return _floor_div(size * min_percent, 5000)


def _prefix_length(size, min_percent: int):
    """Return a prefix length that ensures matches share a shingle that neither of them skips.

    A match lacks at most ``size - min_overlap`` of the shingles, and has at most ``max_size``.
    """
    min_overlap = _floor_div(size * min_percent + 99, 100)
    max_size = _floor_div(size * 100, min_percent)
    return (
        size
        - min_overlap
        + 1
        + _skippable_shingle_count(size, min_percent)
        + _skippable_shingle_count(max_size, min_percent)
    )


def _assign_initial_regions(profiles: DataFrame, min_percent: int) -> DataFrame:
    """Assign each document to the pivot (minimum id) of each of its shared prefix shingles.

    Matching documents share a prefix shingle, so they share a region. Near duplicates map to the
    same few pivots repeatedly, while a chance overlap maps to its pivot only once and is pruned
    within the document's allowance of skippable shingles.
    """
    shingles = profiles.select("text_id", F.explode("rarest").alias("shingle"))
    shingle_stats = shingles.groupBy("shingle").agg(
        F.min("text_id").alias("region"),
        F.max("text_id").alias("last"),
        F.count("*").alias("count"),
    )
    pivots = materialize(shingle_stats.filter("region != last"))

    # Most shared shingles occur in just two texts. The min and max identify both without a join.
    pairs = pivots.filter("count = 2").selectExpr(
        "stack(2, region, last) AS text_id", "region"
    )
    frequent = pivots.filter("count > 2").select("shingle", "region")
    frequent_hits = skew_join(
        KeyBitmap(frequent, ["shingle"]).maybe_wanted(shingles), frequent, ["shingle"]
    )
    hit_counts = (
        pairs.union(frequent_hits.select("text_id", "region"))
        .groupBy("text_id", "region")
        .count()
    )
    sizes = profiles.groupBy("text_id").agg(F.min("n_shingles").alias("n_shingles"))
    assignments = hit_counts.withColumnRenamed("count", "times").join(sizes, "text_id")
    text_window = Window.partitionBy("text_id")
    cumulative_hits = F.sum("times").over(
        text_window.orderBy("times", F.desc("region"))
    )
    is_needed = cumulative_hits > _skippable_shingle_count(
        F.col("n_shingles"), min_percent
    )
    assignments = assignments.withColumn("needed", is_needed).filter("needed")
    return materialize(assignments.select("region", "text_id", "n_shingles"))


def _reassign_regions_by_frequency(
    shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Redo the initial assignment, ranking shingles by exact frequency in ``shingle_sets``."""
    occurrences = shingle_sets.select(
        "text_id", F.xxhash64("shingles").alias("version"), "shingles"
    )
    occurrences = occurrences.select(
        "text_id", "version", F.explode("shingles").alias("shingle")
    )
    with_counts = skew_join(
        occurrences, occurrences.groupBy("shingle").count(), ["shingle"]
    )
    sorted_shingles = F.sort_array(F.collect_set(F.struct("count", "shingle")))[
        "shingle"
    ]
    ranked = with_counts.groupBy("text_id", "version").agg(
        sorted_shingles.alias("shingles")
    )
    size = F.size("shingles").cast("long")
    prefix = F.slice("shingles", 1, _prefix_length(size, min_percent).cast("int"))
    profiles = ranked.select(
        "text_id", size.alias("n_shingles"), prefix.alias("rarest")
    )
    members = _assign_initial_regions(materialize(profiles), min_percent)
    return members.withColumn("region", F.xxhash64("region"))


def _join_regions(
    members: DataFrame,
    texts: DataFrame,
    shingle_batches: Callable,
    min_percent: int,
    limit: int,
) -> DataFrame:
    """Split regions down to ``limit`` shingles and return edges spanning their components.

    A text is half the size of its shingle set, so it is shuffled as text and converted afterwards
    by ``shingle_batches``.
    """
    texts = KeyBitmap(members, ["text_id"]).maybe_wanted(texts)
    leaf_regions = []
    edges = []
    shingle_sets = None
    reassigned = False
    while True:
        region_sizes = members.groupBy("region").agg(
            F.count("*").alias("count"), F.sum("n_shingles").alias("load")
        )
        members = materialize(
            skew_join(members, region_sizes.filter("count > 1"), ["region"])
        )
        fits_in_task = (F.col("load") <= limit) | (F.col("count") <= NUM_PIVOTS)
        leaf_regions.append(members.filter(fits_in_task).select("region", "text_id"))
        if (oversized := members.filter(~fits_in_task)).isEmpty():
            break
        if shingle_sets is None:
            candidate_texts = KeyBitmap(oversized, ["text_id"]).maybe_wanted(texts)
            shingle_sets = map_batches(
                candidate_texts,
                shingle_batches,
                "doc_id long, text_id long, shingles array<long>",
            )
            shingle_sets = materialize(shingle_sets.filter("size(shingles) > 0"))
        assignments = materialize(
            _assign_voronoi_cells(oversized, shingle_sets, min_percent)
        )
        edges.append(assignments.select("doc_id", F.explode("linked_pivots")))
        members, stuck = _split_regions(assignments.filter("NOT is_pivot"))
        stuck = _with_settled_flag(stuck)
        if (
            not reassigned
            and (skewed_regions := _find_skewed_regions(stuck, limit)) is not None
        ):
            skewed_text_ids = (
                skew_join(stuck, skewed_regions, ["region"], "left_semi")
                .select("text_id")
                .distinct()
            )
            reassigned_members = _reassign_regions_by_frequency(
                _with_shingle_sets(skewed_text_ids, shingle_sets), min_percent
            )
            members = members.unionByName(reassigned_members)
            reassigned = True
            stuck = skew_join(stuck, skewed_regions, ["region"], "left_anti")
        leaf_regions.append(_tiles(stuck, limit))

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for row in shingle_batches(batches) if len(row[-1]))
        for _, region_rows in groupby(rows, itemgetter(0)):
            _, ids, shingles = zip(*region_rows)
            labels = _Region(shingles, min_percent).components()
            yield from (
                (ids[row], ids[label])
                for row, label in enumerate(labels)
                if row != label
            )

    regions = skew_join(
        reduce(DataFrame.union, leaf_regions), texts, ["text_id"]
    ).repartition("region")
    regions = regions.sortWithinPartitions("region", F.xxhash64("text_id"))
    local_edges = map_batches(
        regions.select("region", "doc_id", "text"), join_partition, "a long, b long"
    )
    return reduce(DataFrame.union, edges, local_edges)


def _with_shingle_sets(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Join members to their shingle sets, prefiltering to avoid shuffling sets no longer needed."""
    return skew_join(
        members, KeyBitmap(members, ["text_id"]).maybe_wanted(shingle_sets), ["text_id"]
    )


def _assign_voronoi_cells(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Compare each member with its region's pivots to find its matching pivots and ``cells``."""
    sampling_window = Window.partitionBy("region").orderBy(
        F.xxhash64("region", "text_id"), "text_id"
    )
    sampled = members.withColumn("rank", F.row_number().over(sampling_window)).filter(
        f"rank <= {NUM_PIVOTS}"
    )
    sorted_pivots = F.array_sort(
        F.collect_set(F.struct("text_id", "doc_id", "shingles"))
    )
    pivots = (
        _with_shingle_sets(materialize(sampled), shingle_sets)
        .groupBy("region")
        .agg(sorted_pivots.alias("pivots"))
    )

    def compare_to_pivot(pivot: Column) -> Column:
        overlap = F.size(F.array_intersect("shingles", pivot.shingles)).cast("long")
        total_size = F.size("shingles").cast("long") + F.size(pivot.shingles)
        return F.struct(
            pivot.doc_id.alias("id"),
            overlap.alias("overlap"),
            total_size.alias("sizes"),
        )

    def jaccard_distance(pair: Column) -> Column:
        return 1 - pair.overlap / (pair.sizes - pair.overlap)

    def is_match(pair: Column) -> Column:
        return 100 * pair.overlap >= min_percent * (pair.sizes - pair.overlap)

    comparisons = skew_join(
        _with_shingle_sets(members, shingle_sets), pivots, ["region"]
    ).select(
        "region",
        "doc_id",
        "text_id",
        "n_shingles",
        "load",
        F.array_contains("pivots.text_id", F.col("text_id")).alias("is_pivot"),
        F.explode(F.array(F.transform("pivots", compare_to_pivot))).alias("pairs"),
    )
    comparisons = comparisons.withColumn(
        "distances", F.transform("pairs", jaccard_distance)
    )
    min_distance = F.array_min("distances")
    nearest_cell = F.size("distances") - F.array_position(
        F.reverse("distances"), min_distance
    )
    max_distance = min_distance + _replication_margin(min_percent)
    cells = F.transform(
        "distances",
        lambda d, cell: F.when((cell >= nearest_cell) & (d <= max_distance), cell),
    )
    return comparisons.select(
        "region",
        "doc_id",
        "text_id",
        "n_shingles",
        "load",
        "is_pivot",
        F.filter("pairs", is_match)["id"].alias("linked_pivots"),
        F.array_compact(cells).alias("cells"),
    )


def _replication_margin(min_percent: int) -> float:
    """Return how much farther than the nearest pivot another can be and have a match in its cell.

    Documents are only replicated to higher-indexed cells, and ties go to the highest index, so
    documents far from every pivot are never replicated.
    """
    return 2 * (1 - min_percent / 100) + _EPSILON


def _split_regions(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split regions into cells where that at least halves the pairwise comparison cost.

    Return the members of the new regions and the members of the unsplit (stuck) regions.
    """
    replicas = assignments.withColumn("cell", F.explode("cells"))
    load_shares = replicas.groupBy("region", "cell").agg(
        F.sum(F.expr("n_shingles / load")).alias("share")
    )
    split_flags = load_shares.groupBy("region").agg(
        F.expr("sum(share * share) <= 0.5").alias("halved")
    )
    assignments = materialize(skew_join(assignments, split_flags, ["region"]))
    cells = assignments.filter("halved").withColumn("cell", F.explode("cells"))
    cells = cells.select(
        F.xxhash64("region", "cell").alias("region"), "text_id", "n_shingles"
    )
    return cells, assignments.filter("NOT halved")


def _with_settled_flag(stuck: DataFrame) -> DataFrame:
    """Flag members as ``settled`` if already connected via their region's most-matched pivot."""
    hubs = stuck.groupBy("region").agg(
        F.mode(F.get("linked_pivots", 0), True).alias("hub")
    )
    is_settled = F.coalesce(
        F.array_contains("linked_pivots", F.col("hub")), F.lit(False)
    )
    return materialize(
        skew_join(stuck, hubs, ["region"]).withColumn("settled", is_settled)
    )


def _find_skewed_regions(stuck: DataFrame, limit: int) -> DataFrame | None:
    """Return the regions whose unsettled members would be replicated to many tiles, or None."""
    loads = (
        stuck.filter("NOT settled")
        .groupBy("region")
        .agg(F.sum("n_shingles").alias("load"))
    )
    skewed_regions = materialize(
        loads.filter(F.col("load") > SKEWED_REGION_TASKS * limit).select("region")
    )
    return None if skewed_regions.isEmpty() else skewed_regions


def _tiles(stuck: DataFrame, limit: int) -> DataFrame:
    """Hash-partition regions too dense for pivots into blocks, with one tile per pair of blocks.

    Blocks of settled members are not paired with each other, so the cost of a large group of near
    duplicates stays linear in its size.
    """

    def count_blocks(condition: Column) -> Column:
        load = F.sum(F.when(condition, F.col("n_shingles")).otherwise(0))
        return F.least(F.ceil(2 * load / limit), F.count_if(condition))

    block_counts = stuck.groupBy("region").agg(
        count_blocks(~F.col("settled")).alias("open"),
        count_blocks(F.col("settled")).alias("closed"),
    )
    id_hash = F.xxhash64("text_id")
    block = F.when(F.col("settled"), F.col("open") + F.pmod(id_hash, "closed"))
    num_paired_blocks = F.when(F.col("settled"), F.col("open")).otherwise(
        F.col("open") + F.col("closed")
    )
    block_pairs = skew_join(stuck, block_counts.filter("open > 0"), ["region"]).select(
        "region",
        "text_id",
        block.otherwise(F.pmod(id_hash, "open")).alias("block"),
        F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)).alias("partner"),
    )
    tile_id = F.xxhash64(
        "region", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return block_pairs.select(tile_id.alias("region"), "text_id")


class _Region:
    """Recursive pivot partitioning within a task, skipping members that are already connected."""

    def __init__(self, shingle_sets: tuple[np.ndarray, ...], min_percent: int) -> None:
        self.min_percent = min_percent
        self.sizes = np.array([len(hashes) for hashes in shingle_sets])
        self.labels = np.arange(len(shingle_sets))
        _, codes, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        shared_positions = np.flatnonzero(counts[codes] > 1)
        offsets = shared_positions.searchsorted(np.append(0, self.sizes.cumsum()))
        self.shared = pa.LargeListArray.from_arrays(offsets, codes[shared_positions])
        self.linkable = np.flatnonzero(
            100 * np.diff(offsets) >= min_percent * self.sizes
        )
        self._marks = np.zeros(len(counts), bool)
        self._rarity = counts * len(counts) + np.arange(len(counts))

    def components(self) -> np.ndarray:
        pending_cells = [self.linkable]
        while pending_cells:
            members = pending_cells.pop()
            if len(set(self.labels[members])) < 2:
                continue
            distances = np.array(
                [self._compare(pivot, members) for pivot in members[:NUM_PIVOTS]]
            )
            non_pivots, distances = members[NUM_PIVOTS:], distances[:, NUM_PIVOTS:]
            nearest_cell = len(distances) - 1 - distances[::-1].argmin(axis=0)
            cell_masks = distances <= distances.min(axis=0) + _replication_margin(
                self.min_percent
            )
            cell_masks &= np.arange(len(distances))[:, None] >= nearest_cell
            if (cell_masks.sum(axis=1) ** 2).sum() <= 0.8 * len(members) ** 2:
                pending_cells += [non_pivots[mask] for mask in cell_masks]
            else:
                self._compare_within_rings(non_pivots, distances.T)
        return self.labels

    def _compare_within_rings(self, members: np.ndarray, distances: np.ndarray) -> None:
        """Compare pairs that share a prefix shingle and are at similar distances from every pivot.

        The smaller set of a matching pair has fewer unshared shingles, so a shorter prefix is
        enough for the inverted index.
        """
        size_order = np.argsort(self.sizes[members], kind="stable")
        members, distances, percent = (
            members[size_order],
            distances[size_order],
            self.min_percent,
        )
        index_prefixes = [
            self._rarest(member, 2 * percent, 100 + percent) for member in members
        ]
        shingles = np.concatenate(index_prefixes)
        order = np.argsort(shingles)
        postings = np.arange(len(members)).repeat(list(map(len, index_prefixes)))[order]
        shingles, radius = shingles[order], _replication_margin(percent) / 2
        for row, member in enumerate(members):
            is_unconnected = self.labels[members[:row]] != self.labels[member]
            if not is_unconnected.any():
                continue
            probe_prefix, shares_shingle = self._rarest(member, percent, 100), np.zeros(
                len(members), bool
            )
            starts, ends = (
                shingles.searchsorted(probe_prefix, side) for side in ("left", "right")
            )
            for start, end in zip(starts[starts < ends], ends[starts < ends]):
                shares_shingle[postings[start:end]] = True
            candidates = np.flatnonzero(is_unconnected & shares_shingle[:row])
            candidates = candidates[
                (abs(distances[candidates] - distances[row]) <= radius).all(axis=1)
            ]
            if len(candidates):
                self._compare(member, members[candidates])

    def _rarest(self, member: int, part: int, whole: int) -> np.ndarray:
        """Return the member's rarest shared shingles for prefix filtering.

        Any other set with at least ``part / whole`` of the member's shingles contains one of them.
        """
        shared = np.sort(self._rarity[self.shared[member].values.to_numpy()])
        min_overlap = -(-self.sizes[member] * part // whole)
        return shared[: max(len(shared) - min_overlap + 1, 0)]

    def _compare(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return exact Jaccard distances to ``candidates`` and merge the components of matches."""
        member_shingles = self.shared[member].values.to_numpy()
        candidate_shingles = self.shared.take(candidates)
        self._marks[member_shingles] = True
        in_member = self._marks[candidate_shingles.values.to_numpy()]
        self._marks[member_shingles] = False
        overlap = np.add.reduceat(
            in_member, candidate_shingles.offsets.to_numpy()[:-1], dtype=np.int64
        )
        union = self.sizes[member] + self.sizes[candidates] - overlap
        should_merge = np.zeros(len(self.labels), bool)
        should_merge[
            self.labels[candidates[100 * overlap >= self.min_percent * union]]
        ] = True
        self.labels[should_merge[self.labels]] = self.labels[member]
        return 1 - overlap / union
