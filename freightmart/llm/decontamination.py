"""Benchmark decontamination with spaced-seed hashing, using only built-in DataFrame functions.

A document overlaps a benchmark item if the two can be aligned so that at least 11 of 13 consecutive words match.
Case, punctuation and whitespace are ignored. Items shorter than 13 words must match in full, and items shorter
than five words are skipped because such phrases are too common to indicate contamination.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from freightmart.llm.corpus import (
    corpus_job,
    select_keyed_texts,
    text_or_empty,
    join_doc_results,
    word_hashes,
)
from freightmart.operators.joins import broadcast_if_small, join_lookup
from freightmart.sources.scratch import stage


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to find candidates. A mask hashes the words at its 1 positions.

    The masks must be lossless: for any placement of substitutions in a window, at least one mask must avoid them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101111", "110101111", "11110010011")
    shortest_item: int = 5

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                placement.isdisjoint(substituted_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted_positions}"
                )
        if any(mask != mask.strip("0") for mask in self.masks):
            raise ValueError("a mask must start and end with 1")


@corpus_job
def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row ``(doc_key, item_id, first_word, last_word, matched_words)`` per verified alignment.

    ``benchmark`` has columns ``(item_id, text)``. Its null and empty texts never match, and its rows are
    deduplicated. Word positions are zero-based within the document. If the benchmark seeds are small enough to
    broadcast, no documents are shuffled; otherwise only seed hashes are shuffled.
    """
    items = benchmark.select("item_id", word_hashes(text_or_empty()).alias("words"))
    items = items.filter(size("words") >= seeds.shortest_item).distinct()
    items = stage(
        items.select(
            struct("item_id", xxhash64("words").alias("hash")).alias("item"), "words"
        )
    )

    is_short = size("words") < seeds.window
    masks = list(seeds.masks)
    item_seeds = _compute_seed_hashes(items.filter(~is_short), "item", masks)
    if not items.filter(is_short).isEmpty():
        masks.append("1" * seeds.shortest_item)
        item_seeds = item_seeds.union(
            _compute_seed_hashes(items.filter(is_short), "item", masks[-1:]).filter(
                "position = 0"
            )
        )
    item_seeds = stage(
        item_seeds.filter("fits").select(
            "seed", "item", col("position").alias("item_position")
        )
    )

    texts = select_keyed_texts(docs)
    doc_seeds = _compute_seed_hashes(
        texts.select("doc_key", word_hashes("text").alias("words")), "doc_key", masks
    )
    hits = join_lookup(doc_seeds, item_seeds, ["seed"], "inner", spread_by=["doc_key"])
    hits = stage(
        hits.select(
            "doc_key", "item", expr("position - item_position AS shift")
        ).distinct()
    )

    candidate_docs = texts.join(
        broadcast_if_small(hits.select("doc_key")), "doc_key", "left_semi"
    )
    candidate_docs = candidate_docs.select(
        "doc_key", word_hashes("text").alias("doc_words")
    )
    alignments = candidate_docs.join(broadcast_if_small(hits), "doc_key")
    return _verify_alignments(
        join_lookup(alignments, items, ["item"], "inner", spread_by=["doc_key"]), seeds
    ).distinct()


@corpus_job
def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row ``(doc_id, contaminated, n_items, matched_words)`` per row of ``docs``.

    ``matched_words`` comes from the best alignment. Null and empty texts are never flagged, and an empty benchmark
    flags nothing. Rows with a null or duplicate id are each evaluated on their own text.
    """
    return join_doc_results(
        docs, _aggregate_overlaps_by_document(docs, benchmark, seeds)
    ).select(
        "doc_key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("matched_words", lit(0)).alias("matched_words"),
    )


@corpus_job
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contamination`` does not flag, preserving all columns."""
    return (
        join_doc_results(docs, _aggregate_overlaps_by_document(docs, benchmark, seeds))
        .filter("n_items IS NULL")
        .select("doc.*")
    )


def _aggregate_overlaps_by_document(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    agg_exprs = count_distinct(struct("item_id")).alias("n_items"), F.max(
        "matched_words"
    ).alias("matched_words")
    return stage(
        find_overlaps(docs, benchmark, seeds).groupBy("doc_key").agg(*agg_exprs)
    )


def _compute_seed_hashes(df: DataFrame, key_col: str, masks: list[str]) -> DataFrame:
    """Compute each mask's seed hash at each position of ``words``, with ``fits`` true if the mask is within bounds."""
    position = col("position")
    words = col("words")

    def build_seed(mask: str) -> Column:
        seed_hash = xxhash64(
            lit(int(mask, 2)),
            *(get(words, position + offset) for offset in _mask_offsets(mask)),
        )
        return struct(
            seed_hash.alias("seed"), (position + len(mask) <= size(words)).alias("fits")
        )

    # Use posexplode_outer so Spark does not tokenize each text a second time just to check for an empty array.
    exploded = df.select(
        key_col, words, posexplode_outer(words).alias("position", "word")
    )
    return exploded.select(key_col, position, inline(array(*map(build_seed, masks))))


def _verify_alignments(alignments: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compare item and document words at each hit's offset, and keep alignments with enough matches in one window."""
    item_length = size("words")
    shift = col("shift")
    matches = col("matches")
    window_size = least(item_length, lit(seeds.window))
    min_matches = when(item_length < seeds.window, item_length).otherwise(
        seeds.window - seeds.substitutions
    )
    positions = sequence(shift, shift + item_length - 1)
    matching_positions = F.filter(
        positions, lambda pos: get("doc_words", pos) == get("words", pos - shift)
    )
    has_enough_matches = transform(
        matches,
        lambda pos, index: get(matches, index + min_matches - 1) - pos < window_size,
    )
    return (
        alignments.withColumn("matches", explode(array(matching_positions)))
        .filter(array_contains(has_enough_matches, True))
        .select(
            "doc_key",
            "item.item_id",
            array_min(matches).alias("first_word"),
            array_max(matches).alias("last_word"),
            size(matches).alias("matched_words"),
        )
    )
