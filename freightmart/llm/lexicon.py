"""Language-agnostic learning of a lexicon of toxic words and stems from labelled texts.

A term is a prefix of a lowercase word with ``WORD_END`` appended, so it represents either a stem or a whole word.
Its strength is the natural log of the ratio of its frequency in toxic texts to its frequency in clean texts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    col,
    concat,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    left,
    lit,
    log,
    lower,
    row_number,
    split,
    struct,
)

from freightmart.sources.scratch import stage

WORD_END = " "
_TERM_SIZES = range(3, 13)
_MIN_STRENGTH = 2.0
_MIN_MENTIONS = 2.0

# A word gets full weight in texts with up to this many distinct words and is down-weighted in longer texts.
# Weights are stored as integer thousandths so that their sums do not depend on row order.
_FULL_WEIGHT_WORDS = 200
_PER_MILLE = 1000

Lexicon = dict[str, float]


def learn_lexicons(
    examples: DataFrame, num_folds: int, max_terms: int
) -> list[Lexicon]:
    """Return one lexicon per fold, learned with that fold held out, followed by one learned from all folds.

    ``examples`` has columns ``(tokens, label, fold)``. Each lexicon keeps the top ``max_terms`` terms, ranked by
    weighted count in toxic texts times strength.
    """
    words = array_distinct(split(lower(array_join("tokens", " ")), " "))
    weight = ceil(
        _PER_MILLE
        * _FULL_WEIGHT_WORDS
        / greatest(F.size("words"), lit(_FULL_WEIGHT_WORDS))
    )
    word_weights = stage(
        examples.select("label", "fold", words.alias("words"))
        .select(
            "label",
            "fold",
            weight.alias("weight"),
            explode_outer("words").alias("word"),
        )
        .groupBy("word", "label", "fold")
        .agg(F.sum("weight").alias("weight"))
    )
    sum_exprs = [
        expr(
            f"sum(IF(label = {label} AND fold <> {held_out_fold}, weight, 0)) / {_PER_MILLE} AS {name}_{held_out_fold}"
        )
        for held_out_fold in range(num_folds + 1)
        for label, name in enumerate(["clean", "toxic"])
    ]
    totals = word_weights.agg(*sum_exprs).fillna(0).first()

    terminated_word = concat("word", lit(WORD_END))
    terms = array_distinct(
        array(*(left(terminated_word, lit(size)) for size in _TERM_SIZES))
    )
    fold_stats = []
    for held_out_fold in range(num_folds + 1):
        toxic_count = col(f"toxic_{held_out_fold}")
        clean_count = col(f"clean_{held_out_fold}")
        prior_odds = (totals[f"toxic_{held_out_fold}"] + 1) / (
            totals[f"clean_{held_out_fold}"] + 1
        )
        strength = log((toxic_count / prior_odds + 1) / (clean_count + 1))
        stat_cols = toxic_count.alias("mentions"), strength.alias("strength")
        fold_stats.append(struct(lit(held_out_fold).alias("left_out"), *stat_cols))
    rank_window = Window.partitionBy("left_out").orderBy(
        desc(col("mentions") * col("strength")), "term"
    )
    top_terms = (
        word_weights.withColumn("term", explode(terms))
        .groupBy("term")
        .agg(*sum_exprs)
        .select("term", inline(array(*fold_stats)))
        .filter((col("mentions") >= _MIN_MENTIONS) & (col("strength") >= _MIN_STRENGTH))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= max_terms)
    )
    lexicons = [{} for _ in range(num_folds + 1)]
    for held_out_fold, term, strength in top_terms.select(
        "left_out", "term", "strength"
    ).collect():
        lexicons[held_out_fold][term] = strength
    return lexicons


def lookup_strengths(words: pa.StringArray, lexicon: Lexicon) -> np.ndarray:
    """Return the maximum strength among the terms that prefix each lowercase word, or zero if none match."""
    terms = pa.array(lexicon, pa.string())
    strengths = np.array([*lexicon.values(), 0.0])
    terminated_words = pc.binary_join_element_wise(words, WORD_END, "")
    max_strengths = np.zeros(len(words))
    for size in _TERM_SIZES:
        term_indices = pc.index_in(
            pc.utf8_slice_codeunits(terminated_words, 0, size), terms
        ).fill_null(len(terms))
        max_strengths = np.maximum(max_strengths, strengths[term_indices.to_numpy()])
    return max_strengths
