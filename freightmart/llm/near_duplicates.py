"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

1. Texts with identical words are deduplicated to one representative, so any number of copies costs one row.
2. Representatives whose signatures match in a band share an LSH bucket. Overlapping buckets are merged into
   candidate groups (the ``family`` column) to avoid shuffling a text once per band.
3. Each group is verified in blocks of bounded size. Every block also receives the group's most central text, the
   anchor, and returns a spanning forest of its similarity edges rather than all matching pairs.
4. Texts connected to the anchor need not be compared with each other. Only the remaining texts are compared with
   the rest of their group, again in bounded tiles, so no connection is missed regardless of bucket size.
5. The clusters are the connected components of the resulting graph.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from freightmart.llm.arrays import (
    lengths_to_row_indices,
    pack_lists,
    slices_by_size,
    unpack_lists,
)
from freightmart.llm.corpus import (
    corpus_job,
    select_keyed_texts,
    join_doc_results,
    word_hashes,
)
from freightmart.llm.probminhash import (
    compute_band_hashes,
    probability_jaccard,
    build_shingles,
    compute_signatures,
    similarity_upper_bounds,
)
from freightmart.operators.graphs import connected_components
from freightmart.operators.groups import first_per_group, mark_repeats
from freightmart.operators.joins import broadcast_if_small, join_lookup
from freightmart.sources.scratch import stage

_ROUNDING_TOLERANCE = 1e-9
_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the probability Jaccard similarity of their count-weighted shingles is at least ``threshold``.
    The default banding has a false negative rate of three per million pairs at similarity 0.8, and less above it.
    The block sizes limit task memory and do not affect which candidates are verified.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_texts: int = 128
    block_shingles: int = 500_000


@corpus_job
def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row ``(doc_id, class_id, is_duplicate)`` per row of ``docs``.

    A cluster contains all transitively matching documents. Its ``class_id`` is its smallest ``doc_id`` (nulls
    first), and all its other documents are duplicates. Case, punctuation and whitespace are ignored.
    A text shorter than one shingle matches only texts with the same words, and a text without words matches only
    identical text. Null text is treated as empty. Duplicate rows get the same result.
    """
    return _assign_representatives(docs, config).select(
        "doc_key.doc_id",
        col("leader.doc_id").alias("class_id"),
        expr("leader <> doc_key AS is_duplicate"),
    )


@corpus_job
def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest ``doc_id``, preserving all columns."""
    dedup_flags = (
        _assign_representatives(docs, config)
        .groupBy("doc_key", expr("leader = doc_key").alias("leads"))
        .count()
    )
    dedup_flags = stage(dedup_flags.filter("NOT leads OR count > 1").drop("count"))
    flagged_docs = join_doc_results(docs, dedup_flags)
    deduplicated = flagged_docs.filter("leads IS NULL")
    if not dedup_flags.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            first_per_group(flagged_docs.filter("leads"), ["doc_key"], [to_json("doc")])
        )
    return deduplicated.select("doc.*")


def _assign_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_key`` with the key of its cluster representative as ``leader``."""
    texts = select_keyed_texts(docs)
    sketches = stage(
        texts.withColumn(
            "sketch", _sketch(_word_hashes_with_fallback(), config)
        ).select("doc_key", "sketch.*")
    )
    candidate_groups = _group_candidates(
        stage(first_per_group(sketches, ["fingerprint"], ["doc_key"])), config
    )

    candidates = texts.join(broadcast_if_small(candidate_groups), "doc_key").distinct()
    candidates = stage(
        candidates.withColumn("words", _word_hashes_with_fallback()).drop("text")
    )
    edges = stage(_find_edges_within_blocks(candidates, config))
    if not candidate_groups.filter("blocks > 1").isEmpty():
        edges = edges.union(
            _find_edges_across_blocks(candidates.filter("blocks > 1"), edges, config)
        )
    components = stage(connected_components(edges.select("node", "neighbour")))

    min_doc_key = F.min("doc_key").alias("node")
    doc_nodes = mark_repeats(
        sketches.select("doc_key", "fingerprint"),
        ["fingerprint"],
        min_doc_key,
        spread_by=["doc_key"],
    )
    doc_nodes = doc_nodes.select("doc_key", coalesce("node", "doc_key").alias("node"))
    clustered = join_lookup(
        doc_nodes, components, ["node"], "left", spread_by=["doc_key"]
    )
    return clustered.select("doc_key", coalesce("component", "node").alias("leader"))


def _word_hashes_with_fallback() -> Column:
    has_words = col("text").rlike(r"[\p{L}\p{N}]")
    return when(has_words, word_hashes("text")).otherwise(array(xxhash64("text")))


def _sketch(words: Column, config: SimilarityConfig) -> Column:
    signature_size = config.bands * config.band_size

    def sketch_batch(word_lists: pa.ListArray) -> pa.StructArray:
        texts = build_shingles(word_lists, config.shingle_words)
        buckets = compute_band_hashes(
            compute_signatures(texts, signature_size), config.bands
        )
        fields = {
            "fingerprint": [
                xxhash.xxh3_128_digest(text.hashes.tobytes() + text.weights.tobytes())
                for text in texts
            ],
            "shingles": [len(text.hashes) for text in texts],
            "buckets": pack_lists(buckets.ravel(), np.full(len(texts), config.bands)),
        }
        return pa.record_batch(fields).to_struct_array()

    @arrow_udf("fingerprint binary, shingles long, buckets array<long>")
    def compute_sketches(word_lists: pa.Array) -> pa.Array:
        batch_slices = slices_by_size(
            word_lists.value_lengths().to_numpy() + signature_size, _WORDS_PER_BATCH
        )
        return pa.concat_arrays(
            [sketch_batch(word_lists[batch_slice]) for batch_slice in batch_slices]
        )

    return compute_sketches(words)


def _group_candidates(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Merge LSH buckets into candidate groups, returning ``(doc_key, shingles, family, anchor, blocks, ranges)``.

    All members of a bucket share a group, identified by the largest bucket that any of them belongs to.
    """
    entries = sketches.select("doc_key", "shingles", explode("buckets").alias("bucket"))
    entries = mark_repeats(
        entries, ["bucket"], count("*").alias("members"), spread_by=["doc_key"]
    )
    doc_window = Window.partitionBy("doc_key")
    entries = stage(
        entries.filter("members > 1")
        .withColumn("fullest", F.max(struct("members", "bucket")).over(doc_window))
        .withColumn("centrality", F.sum("members").over(doc_window))
    )
    members = mark_repeats(
        entries,
        ["bucket"],
        F.max("fullest")["bucket"].alias("family"),
        spread_by=["doc_key"],
    )
    members = stage(
        members.select("doc_key", "shingles", "family", "centrality").distinct()
    )
    anchor = F.max(struct("centrality", "doc_key"))["doc_key"]
    num_ranges = ceil(F.sum("shingles") / config.block_shingles)
    group_layout = struct(
        anchor.alias("anchor"),
        _required_block_count(config).alias("blocks"),
        num_ranges.alias("ranges"),
    )
    members = mark_repeats(
        members, ["family"], group_layout.alias("shape"), spread_by=["doc_key"]
    )
    return stage(members.select("doc_key", "shingles", "family", "shape.*"))


def _required_block_count(config: SimilarityConfig) -> Column:
    blocks_by_size = least(F.sum("shingles") / config.block_shingles, count("*") / 2)
    return ceil(greatest(count("*") / config.block_texts, blocks_by_size))


def _block_index(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_key"), col(block_count_col))


def _all_block_indices(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)


def _find_edges_within_blocks(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    block_indices = when(
        col("doc_key") == col("anchor"), _all_block_indices("blocks")
    ).otherwise(array(_block_index("blocks")))
    block_members = candidates.withColumn("node", col("doc_key")).withColumn(
        "block", explode(block_indices)
    )
    return _verify_candidates(block_members, ["block"], config)


def _find_edges_across_blocks(
    candidates: DataFrame, edges: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare texts not connected to the anchor within their own block against every block of their group."""
    block_roots = edges.select(
        "family", col("node").alias("doc_key"), col("neighbour").alias("node")
    )
    members = stage(
        candidates.join(
            _find_prunable_candidates(candidates, config),
            ["family", "doc_key"],
            "left_anti",
        )
        .join(block_roots, ["family", "doc_key"], "left")
        .withColumn("node", coalesce("node", "doc_key"))
    )
    is_unanchored = col("node") != col("anchor")
    probe_block_counts = stage(
        members.filter(is_unanchored)
        .groupBy("family")
        .agg(_required_block_count(config).alias("visits"))
    )
    members = join_lookup(
        members, probe_block_counts, ["family"], "inner", spread_by=["doc_key"]
    )
    targets = members.withColumn("block", _block_index("blocks")).withColumn(
        "visit", explode(_all_block_indices("visits"))
    )
    probes = members.filter(is_unanchored).withColumn("visit", _block_index("visits"))
    tiles = targets.unionByName(
        probes.withColumn("block", explode(_all_block_indices("blocks")))
    )
    return _verify_candidates(tiles, ["block", "visit"], config)


def _find_prunable_candidates(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find texts that cannot reach the threshold because too much of their shingle weight is unique in their group.

    This prunes, in linear time, the large groups caused only by shared boilerplate. A group's shingles are counted
    in hash partitions of bounded size (the ``range`` column) and shuffled as one list per text and partition.
    """

    @arrow_udf("array<struct<range: long, hashes: array<long>, shares: array<double>>>")
    def partition_shingles(word_lists: pa.Array, range_counts: pa.Array) -> pa.Array:
        range_structs, ranges_per_text = [], []
        for text, num_ranges in zip(
            build_shingles(word_lists, config.shingle_words), range_counts.to_pylist()
        ):
            order = np.argsort(text.hashes % num_ranges)
            range_ids, sizes = np.unique(text.hashes % num_ranges, return_counts=True)
            hashes = text.hashes[order].view(np.int64)
            shares = text.weights[order] / text.weights.sum()
            columns = (
                range_ids.view(np.int64),
                pack_lists(hashes, sizes),
                pack_lists(shares, sizes),
            )
            range_structs.append(
                pa.StructArray.from_arrays(columns, ["range", "hashes", "shares"])
            )
            ranges_per_text.append(len(range_ids))
        return pack_lists(pa.concat_arrays(range_structs), ranges_per_text)

    def sum_unique_shares(table: pa.Table) -> pa.Table:
        (hashes, sizes), (shares, _) = (
            unpack_lists(table[name].combine_chunks()) for name in ("hashes", "shares")
        )
        _, inverse_indices, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        unique_shares = np.bincount(
            lengths_to_row_indices(sizes), shares * (doc_freqs[inverse_indices] == 1)
        )
        return table.select(["family", "doc_key"]).append_column(
            "share", pa.array(unique_shares)
        )

    key_type = candidates.schema["doc_key"].dataType.simpleString()
    return (
        candidates.select(
            "family", "doc_key", inline_outer(partition_shingles("words", "ranges"))
        )
        .groupBy("family", "range")
        .applyInArrow(
            sum_unique_shares, f"family long, doc_key {key_type}, share double"
        )
        .groupBy("family", "doc_key")
        .agg(F.sum("share").alias("own_share"))
        .filter(1 - col("own_share") < config.threshold - 2 * _ROUNDING_TOLERANCE)
    )


def _verify_candidates(
    members: DataFrame, tile_cols: list[str], config: SimilarityConfig
) -> DataFrame:
    """Return the edges ``(family, node, neighbour)`` of a spanning forest over the similar texts in each tile.

    Texts with the same ``node`` are already connected. Nodes connected to the anchor point directly to it.
    """
    min_similarity = config.threshold - _ROUNDING_TOLERANCE

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        table = table.sort_by([("anchored", "descending")])
        texts = build_shingles(table["words"].combine_chunks(), config.shingle_words)
        keys = (tuple(key.values()) for key in table["node"].to_pylist())
        first_row_by_key = {}
        nodes = np.array(
            [
                first_row_by_key.setdefault(key, row_index)
                for row_index, key in enumerate(keys)
            ]
        )
        roots = nodes.copy()
        for i, is_candidate in enumerate(
            np.triu(similarity_upper_bounds(texts) >= min_similarity, 1)
        ):
            for j in np.flatnonzero(is_candidate & (roots != roots[i])):
                if (
                    roots[i] != roots[j]
                    and probability_jaccard(texts[i], texts[j]) >= min_similarity
                ):
                    min_root, max_root = sorted((roots[i], roots[j]))
                    roots[roots == max_root] = min_root
        merged_nodes = np.unique(nodes[roots != nodes])
        return (
            table.select(["family", "node"])
            .take(merged_nodes)
            .append_column("neighbour", table["node"].take(roots[merged_nodes]))
        )

    tile_rows = members.select(
        "family", *tile_cols, "node", expr("node = anchor AS anchored"), "words"
    )
    key_type = tile_rows.schema["node"].dataType.simpleString()
    output_schema = f"family long, node {key_type}, neighbour {key_type}"
    return tile_rows.groupBy("family", *tile_cols).applyInArrow(
        build_spanning_forest, output_schema
    )
