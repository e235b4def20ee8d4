"""Exact top-k inner product search, with one ball tree per shard.

Shards are searched in waves of increasing size. After each wave, every query's current kth best score is passed to
the later shards as a lower bound, which prunes their trees and filters out nearly all candidates before the shuffle.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from freightmart.llm.arrays import unpack_lists
from freightmart.llm.ball_tree import NO_SCORE, search
from freightmart.llm.corpus import corpus_job
from freightmart.operators.groups import first_per_group
from freightmart.sources.scratch import stage, stage_and_aggregate

_WAVE_GROWTH = 8
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embedding: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x), or null if the result is not finite or overflows 64 bits."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


@corpus_job
def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    max_shard_size: int = 100_000,
    query_block_size: int = 20_000,
) -> DataFrame:
    """Return each query's top ``k`` matches, or all if there are fewer, as ``(query_id, rank, vec_id, score)``.

    Both inputs have ``(vec_id, vector)`` with integer components. Ties go to the smaller ``vec_id``, and a query
    never matches its own id. Rows with a null id, vector or component are dropped, as are vectors whose norm could
    overflow a 64-bit score. For duplicate ids, the smallest vector is kept. Vectors of different dimensions are
    zero-padded for comparison. Each task holds one shard and one block of queries.
    """
    queries, query_count = stage_and_aggregate(
        _get_valid_vectors(queries).withColumnRenamed("vec_id", "query_id"), count("*")
    )
    vectors, vector_count = stage_and_aggregate(_get_valid_vectors(vectors), count("*"))
    num_shards = max(math.ceil(vector_count / max_shard_size), _WAVE_GROWTH)
    num_blocks = max(math.ceil(query_count / query_block_size), 1)
    vectors = vectors.withColumn("shard", pmod(F.hash("vec_id"), lit(num_shards)))
    queries = queries.withColumn("block", pmod(F.hash("query_id"), lit(num_blocks)))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )

    top_k = vectors.sparkSession.createDataFrame(
        [], f"{_RESULT_SCHEMA}, rank int"
    ).limit(0)
    start, stop = 0, 1
    while start < num_shards:
        lower_bounds = top_k.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        wave_queries = queries.join(lower_bounds, "query_id", "left").withColumn(
            "shard", _explode_range(start, stop)
        )
        wave_vectors = vectors.filter(col("shard").between(start, stop - 1)).withColumn(
            "block", _explode_range(0, num_blocks)
        )
        cogrouped = wave_queries.groupBy("shard", "block").cogroup(
            wave_vectors.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k), _RESULT_SCHEMA
        )
        top_k = stage(
            top_k.drop("rank")
            .union(candidates)
            .withColumn("rank", rank)
            .filter(col("rank") <= k)
        )
        start = stop
        stop = min(stop * _WAVE_GROWTH, num_shards)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return first_per_group(
        df.filter(col("vec_id").isNotNull() & (squared_norm < 9e18)),
        ["vec_id"],
        ["vector"],
    )


def _explode_range(start: int, stop: int) -> Column:
    return explode(sequence(lit(start), lit(stop - 1)))


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(shard):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], pa.array([], pa.int64()))
        )
    shard = shard.sort_by("vec_id")
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, shard)
    )
    lower_bounds = queries["floor"].fill_null(NO_SCORE).to_numpy()
    self_match_indices = (
        pc.index_in(queries["query_id"], shard["vec_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    scores, indices = search(
        _to_matrix(queries, dim),
        lower_bounds,
        self_match_indices,
        _to_matrix(shard, dim),
        k,
    )
    has_score = scores != NO_SCORE
    query_ids = queries["query_id"].take(np.nonzero(has_score)[0])
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": shard["vec_id"].take(indices[has_score]),
            "score": scores[has_score],
        }
    )


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    components, lengths = unpack_lists(table["vector"].combine_chunks())
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = components
    return matrix
