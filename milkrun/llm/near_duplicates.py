"""Near-duplicate detection using min-max hashing, LSH banding and exact Jaccard verification.

Min-max hashing (Ji et al., 2013) keeps both the minimum and the maximum of a set under each
permutation. Each matches between two sets with probability equal to their Jaccard similarity, so
a signature needs half the hashing of MinHash, and its estimate has slightly lower variance.

Only connected components are needed, not all similar pairs, which keeps the work linear:

1. Documents with identical shingle sets are deduplicated into a single node.
2. In each LSH bucket, every node is verified against one leader, the most central member.
3. The other members are compared only if the bucket still spans multiple components. An exact
   bound prunes those that can have no further edge, and the rest are compared in bounded tiles.

The components therefore reflect every edge between nodes that share a bucket, with no cap on
bucket size.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milkrun.llm import arrays
from milkrun.llm.columns import let, text_or_empty
from milkrun.operators.graph import connected_components
from milkrun.operators.joins import semi_join, bloom_filter_matches, skew_join
from milkrun.session import releasing_shuffles
from milkrun.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_steps,
)

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle size and LSH parameters for near-duplicate detection.

    Half of the `bands` use minima and half use maxima, each from `rows` permutations.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    rows: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.bands % 2
            or min(self.bands, self.rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and bands must come in pairs"
            )

    @property
    def miss_rate(self) -> float:
        """The probability that a pair exactly at the threshold shares no bucket."""
        return (1 - self.threshold**self.rows) ** self.bands

    def reached(self, intersection, union):
        """Return whether `intersection / union` meets the threshold. Accepts columns or arrays."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return ratio.denominator * intersection >= ratio.numerator * union


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and offsets.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words has one shingle, and a text without words has none.
    """
    data, byte_offsets = arrays.flatten_to_bytes(pc.ascii_lower(texts))
    starts, lengths, offsets = arrays.find_words(_IS_WORD_BYTE[data], byte_offsets)
    word_hashes = arrays.hash_spans(data, starts, lengths)
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    widths = np.repeat(np.minimum(n_words, shingle_words), counts)
    shingles = arrays.hash_spans(
        word_hashes, arrays.span_indices(offsets[:-1], counts), widths
    )
    for start, end in itertools.pairwise(arrays.lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    text_ids = np.repeat(np.arange(len(texts)), counts)
    distinct = arrays.run_starts(shingles, text_ids)
    return shingles[distinct], np.searchsorted(
        text_ids[distinct], np.arange(len(texts) + 1)
    )


def min_max_signatures(
    shingles: np.ndarray, starts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one signature per non-empty set: its per-permutation minima followed by its maxima."""
    hash_params = arrays.mix64(
        np.arange(1, 2 * n_permutations + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
    )
    masks, multipliers = hash_params.astype(np.uint32).reshape(2, -1)
    values = shingles.astype(np.uint32)
    signatures = np.empty((2, n_permutations, len(starts)), np.uint32)
    for index, (mask, multiplier) in enumerate(
        zip(masks, multipliers | 1, strict=True)
    ):
        permuted = (values ^ mask) * multiplier
        signatures[0, index] = np.minimum.reduceat(permuted, starts)
        signatures[1, index] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, -1).T


def _compute_fingerprints(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    n_permutations = similarity.bands * similarity.rows // 2
    signatures = min_max_signatures(
        shingles, offsets[:-1][sizes > 0], n_permutations
    ).ravel()
    band_starts = np.arange(0, len(signatures), similarity.rows)
    buckets = arrays.hash_spans(
        signatures, band_starts, np.full(len(band_starts), similarity.rows)
    )
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
        for start, end in itertools.pairwise(offsets.tolist())
    ]
    bucket_offsets = arrays.lengths_to_offsets(similarity.bands * (sizes > 0))
    return pa.StructArray.from_arrays(
        [
            sizes,
            pa.array(digests, pa.binary()),
            arrays.to_list_array(bucket_offsets, buckets.view(np.int64)),
        ],
        ["size", "digest", "buckets"],
    )


def _add_fingerprints(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @F.arrow_udf("size long, digest binary, buckets array<long>")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fingerprint_slice = functools.partial(_compute_fingerprints, similarity)
        return (arrays.map_slices(fingerprint_slice, batch) for batch in batches)

    fingerprints = texts.select("doc_id", "print", fingerprint("text").alias("found"))
    return fingerprints.select("doc_id", "print", "found.*")


def _build_nodes(fingerprints: DataFrame) -> DataFrame:
    """Build one `node` per distinct non-empty shingle set, represented by its lowest `doc_id`."""
    representative = F.min_by(
        F.struct("doc_id", "print", "size", "buckets"), _nulls_last("doc_id")
    )
    return (
        fingerprints.where("size > 0")
        .groupBy("digest")
        .agg(representative.alias("first"))
        .select(F.monotonically_increasing_id().alias("node"), "digest", "first.*")
    )


def _nulls_last(column_name: str) -> Column:
    return F.struct(F.col(column_name).isNull(), column_name)


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, `size` and `leader` for each member of a multi-node bucket.

    The leader is the member with the most collisions across all bands. Among edited copies of a
    document, that is the one closest to the original, which most of the others match.
    """
    memberships = nodes.select(
        "node", "size", F.explode(F.array_distinct("buckets")).alias("bucket")
    )
    shared_buckets = memberships.groupBy("bucket").count().where("count > 1")
    members = materialize(skew_join(memberships, shared_buckets, "bucket"))
    tie_break = F.pmod(F.xxhash64("node"), F.lit(1 << 16))
    centrality = members.groupBy("node").agg(
        (F.sum("count") * (1 << 16) + tie_break).alias("meets")
    )
    leaders = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max_by("node", "meets").alias("leader"))
    )
    return skew_join(members.drop("count"), materialize(leaders), "bucket")


def _compute_node_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the full set of `shingles` for each `node`.

    Most texts share no bucket, so a Bloom filter on the join keys drops them before the shuffle.
    """

    def shingle_slice(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, similarity.shingle_words)
        return arrays.to_list_array(offsets, shingles.view(np.int64))

    @F.arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (arrays.map_slices(shingle_slice, batch) for batch in batches)

    join_keys = ["doc_id", "print"]
    node_keys = materialize(nodes.select("node", *join_keys))
    node_texts = skew_join(
        bloom_filter_matches(texts, node_keys, join_keys),
        node_keys,
        join_keys,
        nulls_match=True,
    )
    return node_texts.dropDuplicates(["node"]).select(
        "node", compute_shingles("text").alias("shingles")
    )


def _find_leader_edges(
    members: DataFrame, node_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified edges (`a`, `b`) between bucket leaders and their members."""
    leader_sizes = (
        members.where("node = leader")
        .selectExpr("leader", "size AS leader_size")
        .distinct()
    )
    pairs = members.where("node != leader").drop("bucket").distinct()
    candidate_pairs = skew_join(pairs, leader_sizes, "leader").where(
        similarity.reached(
            F.least("size", "leader_size"), F.greatest("size", "leader_size")
        )
    )
    # Join the member shingles first, so that skew on a hot leader key is visible in the byte sizes.
    leader_shingles = node_shingles.selectExpr(
        "node AS leader", "shingles AS leader_shingles"
    )
    pair_shingles = skew_join(
        candidate_pairs.join(node_shingles, "node"), leader_shingles, "leader"
    )
    intersection_size = F.size(F.array_intersect("shingles", "leader_shingles")).cast(
        "bigint"
    )
    total_size = F.col("size") + F.col("leader_size")
    is_match = let(
        intersection_size,
        lambda overlap: similarity.reached(overlap, total_size - overlap),
    )
    return pair_shingles.where(is_match).selectExpr("leader AS a", "node AS b")


def _relabel_components(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap `component` using `labels`, leaving unmapped components unchanged."""
    mapping = labels.selectExpr("node AS component", "component AS merged")
    joined = skew_join(nodes, mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _filter_multi_component_buckets(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets that span multiple components, and their row count."""
    bucket_flags = members.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AS mixed")
    )
    filtered = skew_join(members, bucket_flags.where("mixed"), "bucket", "left_semi")
    materialized, metrics = materialize_with_metrics(filtered, rows=F.count("*"))
    return materialized, metrics["rows"]


def _prune_candidates(
    members: DataFrame, node_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members whose Jaccard upper bound rules out an edge to another component.

    A shingle found in only one component counts toward the union of such a pair but never its
    intersection. This prunes texts that share only a boilerplate passage.
    """
    occurrences = node_shingles.join(
        members.select("node", "component").distinct(), "node"
    ).select("node", "component", F.explode("shingles").alias("shingle"))
    shingle_flags = occurrences.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS bridge")
    )
    overlap_bounds = (
        skew_join(
            occurrences.drop("component"),
            shingle_flags.where("bridge"),
            "shingle",
            "left_semi",
        )
        .groupBy("node")
        .agg(F.count("*").alias("shareable"))
    )
    candidates = materialize(members.join(overlap_bounds, "node"))
    min_exclusive_counts = candidates.groupBy("bucket").agg(
        F.expr("min(size - shareable) AS least_own")
    )
    can_match = similarity.reached(
        F.col("shareable"), F.col("size") + F.col("least_own")
    )
    return (
        skew_join(candidates, min_exclusive_counts, "bucket")
        .where(can_match)
        .select(members.columns)
    )


def _merge_components(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Compare a tile's probes with its targets and return one edge per merge of two components."""
    shingle_lists = tile["shingles"].combine_chunks()
    shingle_ids, unique_shingles = pd.factorize(shingle_lists.flatten().to_numpy())
    sizes = tile["size"].to_numpy()
    is_probe = tile["probe"].to_numpy()
    offsets = arrays.lengths_to_offsets(sizes)
    components = tile["component"].to_numpy().copy()
    target_shingle_ids = shingle_ids[np.repeat(~is_probe, sizes)]
    target_sizes = sizes[~is_probe]
    target_starts = arrays.lengths_to_offsets(target_sizes)[:-1]

    edges = []
    for probe in np.flatnonzero(is_probe):
        in_other_component = components[~is_probe] != components[probe]
        if not in_other_component.any():
            continue
        in_probe = np.zeros(len(unique_shingles), np.int32)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = 1
        overlaps = np.add.reduceat(
            in_probe[target_shingle_ids], target_starts, dtype=np.int32
        ).astype(np.int64)
        is_match = in_other_component & similarity.reached(
            overlaps, sizes[probe] + target_sizes - overlaps
        )
        matched_components = np.unique(components[~is_probe][is_match])
        edges += [(components[probe], other) for other in matched_components]
        components[np.isin(components, matched_components)] = components[probe]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _find_cross_component_edges(
    members: DataFrame,
    node_shingles: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Find edges between components that share a bucket.

    Every such edge has an endpoint outside the bucket's largest component. Those members are the
    probes, and blocks of probes are compared with blocks of all members. Buckets with identical
    membership are deduplicated.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("node")).alias("roll")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("shingles", "component")).alias("largest"),
        F.sum("shingles").alias("shingles"),
        F.bit_xor("roll").alias("roll"),
    )
    tile_layouts = bucket_stats.dropDuplicates(
        ["largest", "shingles", "roll"]
    ).selectExpr(
        "bucket",
        "largest.component AS largest",
        f"ceil((shingles - largest.shingles) / {tile_shingles}) AS rows",
        f"ceil(shingles / {tile_shingles}) AS columns",
    )
    probe_tiles_sql = """transform(sequence(0, columns - 1), j ->
        named_struct('tile', pmod(xxhash64(node), rows) * columns + j, 'probe', true))"""
    target_tiles_sql = """transform(sequence(0, rows - 1), i ->
        named_struct('tile', i * columns + pmod(xxhash64(node), columns), 'probe', false))"""
    tile_assignments = F.expr(
        f"concat({target_tiles_sql}, if(component = largest, array(), {probe_tiles_sql}))"
    )
    return (
        skew_join(members, materialize(tile_layouts), "bucket")
        .join(node_shingles, "node")
        .select("bucket", "component", "size", "shingles", F.inline(tile_assignments))
        .groupBy("bucket", "tile")
        .applyInArrow(
            lambda tile: _merge_components(similarity, tile), "a long, b long"
        )
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return the `digest`, representative `doc_id` and `component` of each node."""
    members = materialize(_bucket_members(nodes))
    node_shingles = materialize(
        _compute_node_shingles(semi_join(nodes, members, "node"), texts, similarity)
    )
    labels = connected_components(
        materialize(_find_leader_edges(members, node_shingles, similarity))
    )
    labelled_nodes = nodes.selectExpr("node", "digest", "doc_id", "node AS component")
    labelled_nodes = materialize(_relabel_components(labelled_nodes, labels))

    non_leaders = members.where("node != leader").drop("leader")
    candidates, n_candidates = _filter_multi_component_buckets(
        non_leaders.join(labelled_nodes["node", "component"], "node")
    )
    if n_candidates:
        candidates, n_candidates = _filter_multi_component_buckets(
            _prune_candidates(candidates, node_shingles, similarity)
        )
    if n_candidates:
        edges = materialize(
            _find_cross_component_edges(
                candidates, node_shingles, similarity, tile_shingles
            ).distinct()
        )
        labelled_nodes = materialize(
            _relabel_components(labelled_nodes, connected_components(edges))
        )
    return labelled_nodes


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster.

    Return one row per input row: `doc_id`, `n_shingles`, `component_id` and `kept`.

    Two documents share an edge if the Jaccard similarity of their `shingle_sets` meets the
    threshold. `component_id` is the smallest ID in the connected component, and that document is
    flagged as `kept`. There are no false positives, and an edge is missed with probability at most
    `similarity.miss_rate`. A task holds about twice `tile_shingles` shingles; this setting does
    not affect the result.

    Texts are never truncated, and null texts or texts without words match nothing. Duplicate rows
    get identical results, and a null ID is kept only if its component has no other ID. Other
    columns are ignored, and empty input gives empty output.
    """
    text = text_or_empty()
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("print"))

    def cluster_documents() -> DataFrame:
        fingerprints = materialize(_add_fingerprints(texts, similarity))
        labelled_nodes = _find_connected_components(
            materialize(_build_nodes(fingerprints)), texts, similarity, tile_shingles
        )
        representatives = labelled_nodes.groupBy("component").agg(
            F.min("doc_id").alias("first")
        )
        digest_lookup = skew_join(labelled_nodes, representatives, "component").select(
            "digest", "first"
        )
        return skew_join(fingerprints, digest_lookup, "digest", "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first, doc_id) AS component_id",
            "doc_id <=> coalesce(first, doc_id) AS kept",
        )

    with releasing_shuffles(docs.sparkSession):
        return materialize_steps(docs.sparkSession, cluster_documents)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, returning one unchanged row per ID that `find_near_duplicates` keeps."""
    # A struct key makes the join null-safe, and the groupBy reuses the join's shuffle.
    join_key = F.struct("doc_id").alias("key")
    retained_keys = (
        find_near_duplicates(docs, similarity).where("kept").select(join_key)
    )
    return (
        docs.select(join_key, F.struct("*").alias("row"))
        .join(retained_keys, "key", "left_semi")
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64("row.text")).alias("row"))
        .select("row.*")
    )
