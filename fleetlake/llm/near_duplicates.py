"""Group near-duplicate documents by the Jaccard similarity of their shingle sets.

1. Documents with identical sets collapse into one node, so exact duplicates add no further cost.
2. Nodes whose MinHash signatures match in a band share an LSH bucket. Each bucket generates a star
   of candidate edges from its first node to every other, avoiding a quadratic all-pairs comparison.
3. Candidate edges are verified against the full sets, and verified edges form connected components.
4. A bucket that spans several components is *unresolved*, since two of its nodes may match each
   other without matching the centre. These nodes are rebucketed by prefix filtering on their rarest
   shingles, which similar sets must share (Xiao et al., "Efficient similarity joins for near
   duplicate detection", 2008). Nodes outside a bucket's largest component then become the centres
   of new stars until every bucket is resolved, so using stars loses no match found by LSH.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.arrays import lists
from fleetlake.llm.batches import with_kernel_columns
from fleetlake.llm.frames import ROW_KEY, row_key, stored, sanitise_text
from fleetlake.llm.minhash import band_buckets, shingle_sets, minhash_signatures
from fleetlake.operators.components import find_component_representatives
from fleetlake.operators.joins import lookup_join

# Minimum probability that a pair at the similarity threshold collides in a given band.
_BAND_COLLISION_PROBABILITY = 0.25
# Approximate number of new centres per unresolved bucket in the first iteration; the second uses
# its square, and so on. Edges from the early centres usually merge most of the remaining nodes,
# which then need no star of their own.
_CENTRES_PER_STEP = 256


@dataclass(frozen=True)
class SimilarityRule:
    """Parameters for near-duplicate matching.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity, as a percentage.
        bands: Number of LSH bands. The false negative rate at the threshold is at most
            `0.75 ** bands`, or 1 in 10,000 by default, and drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32

    def __post_init__(self) -> None:
        if not 25 <= self.min_percent <= 100 or min(self.shingle_words, self.bands) < 1:
            raise ValueError(
                "min_percent must be 25 to 100, and the other values positive"
            )

    @property
    def bins(self) -> int:
        """The length of a MinHash signature."""
        return self.bands * int(
            math.log(_BAND_COLLISION_PROBABILITY, min(self.min_percent, 92) / 100)
        )


def _compute_sketches(rule: SimilarityRule, texts: pa.Array) -> list:
    sets = shingle_sets(texts, rule.shingle_words)
    buckets = band_buckets(minhash_signatures(sets, rule.bins), rule.bands)
    return [
        np.diff(sets.offsets),
        [xxhash.xxh3_128_digest(sets.of(index)) for index in range(len(texts))],
        lists(buckets.ravel(), np.arange(len(texts) + 1) * rule.bands),
    ]


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, represented by its first row."""
    by_digest = sketches.where(F.col("n_shingles") > 0).groupBy("digest")
    representatives = by_digest.agg(
        F.min(F.struct(*ROW_KEY, "doc_id")).alias("first"),
        F.first("buckets").alias("buckets"),
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return stored(
        representatives.select(node_id, "digest", "first.*", "buckets"), "distinct-sets"
    )


def _find_candidate_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, with the `centre` of the bucket's star."""
    members = distinct_sets.select(
        "node", "row_id", F.explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min_by("node", "row_id").alias("centre"), F.count("*").alias("members")
    )
    candidate_buckets = bucket_stats.where(F.col("members") > 1).drop("members")
    return stored(
        lookup_join(members.drop("row_id"), candidate_buckets, ["bucket"]),
        "bucket-members",
    )


def _build_candidate_shingles(
    texts: DataFrame, distinct_sets: DataFrame, members: DataFrame, width: int
) -> DataFrame:
    """Materialise `shingles` for the nodes in `members`. Other sets are never stored."""

    def compute_shingles(batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, width)
        return [lists(shingles.view(np.int64), offsets)]

    candidate_keys = distinct_sets.join(
        members.select("node").distinct(), "node"
    ).select(*ROW_KEY, "node")
    candidate_texts = (
        texts.join(candidate_keys, ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .select("node", "text")
    )
    candidate_shingles = with_kernel_columns(
        candidate_texts,
        [F.col("text")],
        compute_shingles,
        "shingles array<bigint>",
        drop=["text"],
    )
    return stored(candidate_shingles, "shingle-sets")


def _verify_edges(edges: DataFrame, shingles: DataFrame, min_percent: int) -> DataFrame:
    """Return the edges (a, b) whose exact Jaccard similarity is at least `min_percent`."""
    pairs = edges.distinct().join(shingles.toDF("a", "of_a"), "a")
    pairs = pairs.join(shingles.toDF("b", "of_b"), "b")
    intersection_size = F.size(F.array_intersect("of_a", "of_b")).cast("bigint")
    total_size = F.size("of_a").cast("bigint") + F.size("of_b")
    is_similar = (100 + min_percent) * intersection_size >= min_percent * total_size
    return stored(pairs.where(is_similar).select("a", "b"), "links")


def _with_component(df: DataFrame, representatives: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`."""
    component = F.coalesce("leader", "node").alias("component")
    return df.join(representatives, "node", "left").select(*df.columns, component)


def _filter_cross_component_buckets(labelled_members: DataFrame) -> DataFrame:
    """Filter to buckets that span multiple components, adding the bucket size as `members`."""
    bucket_stats = labelled_members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    return lookup_join(
        labelled_members, bucket_stats.where("is_open").drop("is_open"), ["bucket"]
    )


def _build_prefix_filter_buckets(
    nodes: DataFrame, shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Assign each node a `bucket` per shingle that could be the rarest it shares with a match.

    Only shingles that also occur in another component can produce a new edge. The later a shingle
    ranks among these in rarest-first order, the smaller the possible overlap, and so the smaller
    the maximum size of a matching set (`reach`).
    """
    node_shingles = shingles.join(nodes, "node").select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("bucket"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("members"), "bucket")
    max_overlap = F.col("left")
    size = F.col("size").cast("bigint")
    max_match_size = (
        F.floor(max_overlap * (100 + min_percent) / min_percent) - size
    ).alias("reach")
    ranked = _filter_cross_component_buckets(node_shingles).withColumn(
        "left", F.row_number().over(frequency_window).cast("bigint")
    )
    return ranked.where(100 * max_overlap >= min_percent * size).select(
        "bucket", "node", "size", max_match_size
    )


def _get_unresolved_members(labelled_members: DataFrame) -> DataFrame:
    """Return the bucket members that could still produce a new edge.

    Each row includes its bucket's largest component (`main`) and the number of members outside
    that component (`strays`).
    """
    component_stats = labelled_members.groupBy("bucket", "component").agg(
        F.count("*").alias("members"), F.min("size").alias("smallest")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("members", "component")).component.alias("main"),
        (F.sum("members") - F.max("members")).alias("strays"),
        F.min("smallest").alias("smallest"),
    )
    members = lookup_join(
        labelled_members, bucket_stats.where(F.col("strays") > 0), ["bucket"]
    )
    return stored(members.where(F.col("reach") >= F.col("smallest")), "open-members")


def _find_component_leaders(
    members: DataFrame, shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Find the component representatives over all verified edges between bucket `members`."""
    candidate_edges = (
        members.where(F.col("node") != F.col("centre"))
        .select("centre", "node")
        .toDF("a", "b")
    )
    representatives = find_component_representatives(
        edges := _verify_edges(candidate_edges, shingles, min_percent)
    )
    unresolved_nodes = (
        _filter_cross_component_buckets(_with_component(members, representatives))
        .select("node", "component")
        .distinct()
    )
    if (unresolved_nodes := stored(unresolved_nodes, "unsettled")).isEmpty():
        return representatives

    members = stored(
        _build_prefix_filter_buckets(unresolved_nodes, shingles, min_percent),
        "rare-shingles",
    )
    n_centres = _CENTRES_PER_STEP
    while not (
        pending := _get_unresolved_members(_with_component(members, representatives))
    ).isEmpty():
        is_outside_main = F.col("component") != F.col("main")
        is_centre = is_outside_main & (F.pmod(F.xxhash64("node"), "strays") < n_centres)
        endpoints = F.least("a.node", "b.node").alias("a"), F.greatest(
            "a.node", "b.node"
        ).alias("b")
        candidate_edges = (
            pending.where(is_centre)
            .alias("a")
            .join(pending.alias("b"), "bucket")
            .where(
                "a.component != b.component AND a.size <= b.reach AND b.size <= a.reach"
            )
            .select(*endpoints)
        )
        representatives = find_component_representatives(
            edges := edges.union(_verify_edges(candidate_edges, shingles, min_percent))
        )
        if pending.where(is_outside_main & ~is_centre).isEmpty():
            break
        members = pending.where(~is_centre).select(*members.columns)
        n_centres *= _CENTRES_PER_STEP
    return representatives


def _assign_groups(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each row's key, id and shingle count, with its group's representative as `first`."""
    texts = docs.select(*row_key("doc_id", "text"), "doc_id", sanitise_text())
    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = with_kernel_columns(
        texts, [F.col("text")], partial(_compute_sketches, rule), schema, drop=["text"]
    )
    sketches = stored(sketches, "sketches")
    distinct_sets = _deduplicate_sets(sketches)
    members = _find_candidate_buckets(distinct_sets)
    shingles = _build_candidate_shingles(
        texts, distinct_sets, members, rule.shingle_words
    )
    representatives = _find_component_leaders(members, shingles, rule.min_percent)

    key_struct = F.struct(*ROW_KEY, "doc_id")
    labelled_sets = _with_component(
        distinct_sets.select("node", "digest", key_struct.alias("row")), representatives
    )
    first_by_component = labelled_sets.groupBy("component").agg(
        F.min("row").alias("first")
    )
    first_by_digest = lookup_join(
        labelled_sets, first_by_component, ["component"]
    ).select("digest", "first")
    return sketches.join(first_by_digest, "digest", "left").select(
        *ROW_KEY, "doc_id", "n_shingles", F.coalesce("first", key_struct).alias("first")
    )


def group_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Label each row with the smallest `doc_id` in its connected component of near-duplicates.

    `text` is split on ASCII whitespace and compared ignoring ASCII case. A text shorter than the
    shingle width produces a single shingle. Null texts and texts with no words match nothing. Long
    texts are not truncated.

    Every row produces a result, even with a duplicate id, and null ids sort last. Other columns
    are ignored, and empty input produces empty output.

    Returns:
        `doc_id`, `n_shingles`, `component_id`, and `kept`, which is true if the two ids are equal.
    """
    component_id = F.col("first.doc_id")
    return _assign_groups(docs, rule).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Deduplicate `docs` to the first row of each group found by `group_near_duplicates`.

    All columns are preserved. If several rows share a group's smallest id, only one is kept.
    """
    is_representative = F.struct(*ROW_KEY) == F.col("first").dropFields("doc_id")
    representative_keys = stored(
        _assign_groups(docs, rule).where(is_representative).select(*ROW_KEY).distinct(),
        "firsts",
    )
    keyed_docs = docs.select(*row_key("doc_id", "text"), F.struct("*").alias("row"))
    return (
        keyed_docs.join(representative_keys, ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )
