"""Near-duplicate detection with a Chosen Path set similarity join.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Independent trees recursively partition the documents by sampled MinHash tokens until a node is
   small enough for a pairwise comparison of its sketches. See Christiani, Pagh and Sivertsen,
   "Scalable and robust set similarity join", 2018.
3. Documents with similar sketches form candidate clusters, and links are verified on the full
   shingle sets within each. A text is thus shuffled once rather than once per candidate pair.

Shingles are compared by 64-bit hashes. No step enumerates all pairs in a group. Each emits only
enough links to keep its groups connected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm import shingles
from stampbook.llm.corpus import (
    WORD_PATTERN,
    explode_buckets,
    fetch_texts,
    hash_bucket,
    join_findings,
)
from stampbook.llm.shingles import LINK_SCHEMA, SKETCH_SCHEMA, SKETCH_TOKENS
from stampbook.operators.components import connected_components
from stampbook.operators.joins import Lookup, salted_join
from stampbook.storage import coalesce_by_row_count, materialize, materialize_with_count

# Added to each document's shingle count when sizing tiles, so that rows per tile are bounded too.
_DOCUMENT_OVERHEAD = 250
_HUBS_PER_TILE = 8


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Documents are linked when their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `percent`. A pair exactly at the threshold is found with probability `recall`, even
    if the search reaches `max_depth`; recall is much higher for more similar pairs and those in
    small nodes. Nodes of up to `leaf_size` documents are compared exhaustively. A task verifies at
    most about twice `tile_shingles` shingles.
    """

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.999
    leaf_size: int = 250
    max_depth: int = 6
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 1 to 100, and recall between 0 and 1"
            )
        if (
            min(self.shingle_words, self.leaf_size, self.max_depth, self.tile_shingles)
            < 1
        ):
            raise ValueError("Sizes and depths must be at least 1")

    @property
    def branching(self) -> float:
        """Mean tokens sampled per node, so a pair at the threshold shares one child on average."""
        return 100 / self.percent

    @property
    def min_equal_tokens(self) -> int:
        """Minimum equal tokens for a candidate pair, using 1% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._equal_token_odds()), (1 - self.recall) / 100
            )
        )

    @property
    def tree_count(self) -> int:
        """Minimum number of independent trees needed to reach `recall`."""
        equal_counts = np.arange(SKETCH_TOKENS + 1)
        whole, fraction = divmod(self.branching, 1)
        hit_prob = np.where(equal_counts >= self.min_equal_tokens, 1.0, 0.0)
        for _ in range(self.max_depth):
            token_hit_prob = hit_prob * equal_counts / SKETCH_TOKENS
            hit_prob = 1 - (1 - token_hit_prob) ** whole * (
                1 - fraction * token_hit_prob
            )
        pmf = self._equal_token_odds()
        return next(
            n_trees
            for n_trees in count(1)
            if pmf @ (1 - hit_prob) ** n_trees <= 1 - self.recall
        )

    def _equal_token_odds(self) -> np.ndarray:
        """Return the binomial distribution of equal token counts for a pair at the threshold."""
        p, n = self.percent / 100, SKETCH_TOKENS
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    A component's id is the smallest `doc_id` in it. Words are split on ASCII whitespace, with A to
    Z lowercased. A text with too few words is a single shingle; a null or blank text has none and
    is never linked. Rows that share an id form one graph node, with the links of all their texts.
    A row with a null id has no component and is kept. Empty input gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    shingle_size = settings.shingle_words
    root_count = math.ceil(settings.tree_count * settings.branching)
    sketches = materialize(
        texts.mapInArrow(
            lambda batches: shingles.sketch_texts(batches, shingle_size, root_count),
            SKETCH_SCHEMA,
        )
    )
    linkable = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    exact_links = materialize(
        _link_exact_duplicates(linkable.select("doc_id", "digest"))
    )
    exact_duplicates = exact_links.select(F.col("b").alias("doc_id"), "digest")
    deduplicated = Lookup.measure(exact_duplicates, exact_duplicates.columns).attach(
        linkable, "left_anti"
    )

    candidate_clusters = _assign_components(
        *_generate_candidate_links(deduplicated, settings)
    )
    verified_links = _verify_links(texts, deduplicated, candidate_clusters, settings)
    components = _assign_components(exact_links.select("a", "b"), *verified_links)
    component_id = F.coalesce("component", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one unchanged row of `docs` per component, plus all rows with a null id.

    If the kept id has several rows, the one whose text sorts last is retained.
    """
    duplicate_ids = materialize(
        find_near_duplicates(docs, settings)
        .groupBy(F.col("doc_id").alias("key"), "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
    )
    join_key = F.col("doc_id").cast("bigint")
    unique_rows = join_findings(
        docs, join_key, duplicate_ids.select("key"), "left_anti"
    )
    repeated_id_rows = join_findings(
        docs, join_key, duplicate_ids.where("kept").select("key"), "inner"
    )
    deduplicated = repeated_id_rows.groupBy("key").agg(
        F.max_by("row", F.struct("row.text")).alias("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _link_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Link the lowest id of each `digest` (`a`) to every other id with that digest (`b`)."""
    id_ranges = digests.groupBy("digest").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("last")
    )
    min_ids = Lookup.store(id_ranges.where("a < last").drop("last"), ["digest"])
    return min_ids.attach(digests.withColumnRenamed("doc_id", "b"), "inner").where(
        "a < b"
    )


def _generate_candidate_links(
    docs: DataFrame, settings: NearDuplicateSettings
) -> Iterator[DataFrame]:
    """Build all trees together and yield links that connect every similar pair within a node.

    No token can split a large cluster of near duplicates. Members of large first-level nodes that
    are similar to a pivot are therefore merged, across all trees, into groups that need no internal
    comparison. A node then stops splitting once few of its members (`strays`) fall outside its
    largest group.
    """
    min_equal = settings.min_equal_tokens
    is_large = F.col("size") > settings.leaf_size
    members, large_count = materialize_with_count(
        _build_first_level_nodes(docs), is_large
    )
    leaves = [
        members.where(~is_large).select(
            "node", F.col("doc_id").alias("group"), "sketch"
        )
    ]
    if large_count:
        groups = _assign_components(
            _link_to_pivots(members.where(is_large), large_count, min_equal)
        )
        yield groups.toDF("a", "b")
        oversized = members.where(is_large).join(groups, "doc_id", "left")
        oversized = oversized.withColumn("group", F.coalesce("component", "doc_id"))
        is_oversized = F.col("strays") > settings.leaf_size
        oversized_count = large_count
        for depth in range(settings.max_depth):
            level = (
                _split_into_child_nodes(oversized, settings.branching)
                if depth
                else oversized
            )
            level = _filter_multi_group_nodes(level, oversized_count)
            members, oversized_count = materialize_with_count(level, is_oversized)
            leaves.append(
                _split_into_leaves(members.where(~is_oversized), settings.leaf_size)
            )
            oversized = members.where(is_oversized)
            if not oversized_count:
                break
        # Link all groups in nodes that are still oversized at max depth, so no pair is lost.
        yield oversized.select("bulk", "group").toDF("a", "b")
    yield (
        reduce(DataFrame.unionByName, leaves)
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("group", "sketch"))).alias("members"))
        .mapInArrow(
            lambda batches: shingles.link_sketches(batches, min_equal), LINK_SCHEMA
        )
    )


def _build_first_level_nodes(docs: DataFrame) -> DataFrame:
    """Build first-level nodes. Most are singletons, so drop those before joining the sketches."""
    roots = docs.select("doc_id", F.explode("roots").alias("node"))
    pivot = F.min_by("doc_id", F.xxhash64("node", "doc_id"))
    nodes = roots.groupBy("node").agg(F.count("*").alias("size"), pivot.alias("pivot"))
    members = salted_join(roots, nodes.where("size > 1"), ["node"])
    return members.join(docs.select("doc_id", "sketch"), "doc_id")


def _link_to_pivots(members: DataFrame, row_count: int, min_equal: int) -> DataFrame:
    pivots = (
        members.where("doc_id = pivot")
        .groupBy("node")
        .agg(F.min("sketch").alias("model"))
    )
    with_pivots = Lookup.store(
        coalesce_by_row_count(pivots, row_count), ["node"]
    ).attach(members, "inner")
    is_similar = _count_equal_tokens(F.col("sketch"), F.col("model")) >= min_equal
    return with_pivots.where(is_similar).select("pivot", "doc_id").toDF("a", "b")


def _split_into_child_nodes(members: DataFrame, branching_factor: float) -> DataFrame:
    """Sample token positions per node and assign each member to one child node per position."""
    branch_count = F.floor(branching_factor + hash_bucket(1 << 20, "node") / (1 << 20))
    token = F.substring(
        "sketch", hash_bucket(SKETCH_TOKENS, "node", "branch") + 1, F.lit(1)
    )
    branches = members.withColumn("branch", explode_buckets(branch_count))
    return branches.withColumn("node", F.xxhash64("node", "branch", token))


def _filter_multi_group_nodes(members: DataFrame, estimated_rows: int) -> DataFrame:
    """Add each node's largest group as `bulk`, and drop nodes with no other members (`strays`)."""
    largest_group_size = F.max("count")
    nodes = (
        members.groupBy("node", "group")
        .count()
        .groupBy("node")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("bulk"),
            largest_group_size.alias("bulk_size"),
            (F.sum("count") - largest_group_size).alias("strays"),
        )
    )
    multi_group_nodes = Lookup.store(
        coalesce_by_row_count(nodes.where("strays > 0"), estimated_rows), ["node"]
    )
    joined = multi_group_nodes.attach(
        members.select("node", "doc_id", "group", "sketch"), "inner"
    )
    return coalesce_by_row_count(joined, estimated_rows)


def _split_into_leaves(members: DataFrame, leaf_size: int) -> DataFrame:
    """Split each node's largest group into bounded leaves, replicating other members to each."""
    leaf_count = F.ceil(F.col("bulk_size") / leaf_size)
    in_largest_group = F.col("group") == F.col("bulk")
    replicated = members.withColumn(
        "copy", explode_buckets(F.when(in_largest_group, 1).otherwise(leaf_count))
    )
    leaf_index = F.when(in_largest_group, hash_bucket(leaf_count, "doc_id")).otherwise(
        F.col("copy")
    )
    return replicated.select(
        F.xxhash64("node", leaf_index).alias("node"), "group", "sketch"
    )


def _count_equal_tokens(left: Column, right: Column) -> Column:
    def is_equal(position: Column) -> Column:
        return F.substring(left, position, F.lit(1)) == F.substring(
            right, position, F.lit(1)
        )

    return F.size(F.filter(F.sequence(F.lit(1), F.lit(SKETCH_TOKENS)), is_equal))


def _verify_links(
    texts: DataFrame,
    sketches: DataFrame,
    candidate_clusters: DataFrame,
    settings: NearDuplicateSettings,
) -> Iterator[DataFrame]:
    """Yield links, verified on full shingle sets, that give each cluster's exact components.

    A candidate cluster (`hood`) too large for one task is split into tiles that share a few hub
    documents, which connects most of it in linear time. Only documents outside its largest
    component are then compared against every tile.
    """
    shingle_size = settings.shingle_words
    percent = settings.percent
    weight = (F.col("n_shingles") + _DOCUMENT_OVERHEAD).alias("weight")
    members = candidate_clusters.toDF("doc_id", "hood").join(
        sketches.select("doc_id", weight), "doc_id"
    )
    tile_count = F.ceil(F.sum("weight") / settings.tile_shingles)
    tiles_per_cluster = Lookup.store(
        members.groupBy("hood").agg(tile_count.alias("tiles")), ["hood"]
    )
    members, tiled_count = materialize_with_count(
        tiles_per_cluster.attach(members), F.col("tiles") > 1
    )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        """Replicate each text to its assigned tiles (`places`) and find links within each tile."""
        tile_lookup = Lookup.store(
            assignments.select("doc_id", "hood", "settled", "places"), ["doc_id"]
        )
        return materialize(
            fetch_texts(texts.where(F.col("text").rlike(WORD_PATTERN)), tile_lookup)
            .select(
                "doc_id", "text", "settled", "hood", F.explode("places").alias("tile")
            )
            .groupBy("hood", "tile")
            .applyInArrow(
                lambda tile: shingles.link_texts(tile, shingle_size, percent),
                LINK_SCHEMA,
            )
        )

    n_tiles = F.col("tiles")
    zero = F.lit(0).cast("bigint")
    primary_tile = hash_bucket(n_tiles, "doc_id")
    is_hub = hash_bucket(n_tiles * _HUBS_PER_TILE, "doc_id") == 0
    tile_ids = F.when(is_hub, F.sequence(zero, n_tiles - 1)).otherwise(
        F.array(primary_tile)
    )
    links = verify_tiles(
        members.withColumns({"places": tile_ids, "settled": F.lit(False)})
    )
    yield links
    if not tiled_count:
        return

    members = _mark_largest_component(
        members.where(n_tiles > 1), _assign_components(links)
    )
    outlier_tile_counts = (
        members.where(~F.col("settled"))
        .groupBy("hood")
        .agg(tile_count.alias("stray_tiles"))
    )
    # In a `stray_tiles` by `tiles` grid, replicate every document down one column. Outliers
    # (documents outside the largest component) are also replicated across one row.
    grid_column = F.sequence(primary_tile, F.col("stray_tiles") * n_tiles - 1, n_tiles)
    row_start = hash_bucket(F.col("stray_tiles"), "doc_id", "hood") * n_tiles
    grid_row = F.sequence(row_start, row_start + n_tiles - 1)
    tile_ids = F.when(F.col("settled"), grid_column).otherwise(
        F.array_union(grid_column, grid_row)
    )
    with_outliers = Lookup.store(outlier_tile_counts, ["hood"]).attach(members, "inner")
    yield verify_tiles(with_outliers.withColumn("places", tile_ids))


def _mark_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Flag the members of each cluster's largest component, by total weight, as `settled`."""
    members = members.join(components, "doc_id", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "doc_id"))
    )
    largest_components = (
        members.groupBy("hood", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("hood")
        .agg(F.max(F.struct("weight", "component"))["component"].alias("bulk"))
    )
    joined = Lookup.store(largest_components, ["hood"]).attach(members)
    return joined.withColumn("settled", F.col("component") == F.col("bulk"))


def _assign_components(*links: DataFrame) -> DataFrame:
    """Map each linked `doc_id` to the lowest id in its connected `component`."""
    edges = reduce(DataFrame.unionByName, links).where("a != b").distinct()
    components = connected_components(edges)
    return components.select(
        F.col("node").alias("doc_id"), F.col("lowest_node").alias("component")
    )
