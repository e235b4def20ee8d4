"""Iterative join-based graph algorithms. Each iteration is staged, so executor loss only recomputes that iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least, when

from freightmart.operators.groups import mark_repeats
from freightmart.operators.joins import join_lookup
from freightmart.sources.scratch import stage, stage_and_aggregate, with_scratch_scope

_MAX_HOPS = 2**22


@with_scratch_scope
def connected_components(edges: DataFrame) -> DataFrame:
    """Map the nodes of undirected edges ``(node, neighbour)`` to the minimum node of their component.

    Returns ``(node, component)`` for every node except each component's minimum. Large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) alternate until each component
    is a star, which takes a logarithmic number of iterations even on a long chain.
    """
    current_edges = _canonicalize_edges(edges, col("node"), col("neighbour"))
    while True:
        current_edges = stage(current_edges)

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        symmetric_edges = current_edges.unionByName(
            current_edges.select(
                col("neighbour").alias("node"), col("node").alias("neighbour")
            )
        )
        is_star_edge = col("smallest") == least("node", "neighbour")
        edges_with_min, non_star_count = stage_and_aggregate(
            _with_min_neighbour(symmetric_edges), count_if(~is_star_edge)
        )
        ascending_edges = edges_with_min.filter(col("neighbour") > col("node"))
        if not non_star_count:
            return ascending_edges.select(
                col("neighbour").alias("node"), col("node").alias("component")
            )

        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        large_star_edges = _canonicalize_edges(
            ascending_edges, col("neighbour"), col("smallest")
        )
        node_to_connect = when(
            col("neighbour") == col("smallest"), col("node")
        ).otherwise(col("neighbour"))
        current_edges = _canonicalize_edges(
            _with_min_neighbour(large_star_edges), node_to_connect, col("smallest")
        )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient each edge from its larger node to its smaller one, dropping self-loops and duplicates."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a ``smallest`` column with the minimum of each edge's node and all of that node's neighbours."""
    edges_with_min = mark_repeats(
        edges, ["node"], F.min("neighbour").alias("smallest"), spread_by=["neighbour"]
    )
    return edges_with_min.withColumn("smallest", least("smallest", "node", "neighbour"))


@with_scratch_scope
def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over directed edges ``(source, target, length)``.

    Lengths must be positive integers. Returns ``(source, target, length, hops)`` for each connected pair, breaking
    ties by fewest hops. Subpaths of a shortest path are also shortest paths, so once all those of up to n hops
    are known, extending the ones with exactly n hops finds all those of up to 2n.
    """
    # Pack length and hops into one long, which adds and compares like the pair but aggregates much faster.
    cost = col("cost")
    hops = (col("cost") % _MAX_HOPS).cast("int")
    candidates = edges.select(
        "source", "target", (col("length").cast("long") * _MAX_HOPS + 1).alias("cost")
    )
    hop_limit = 1
    while True:
        best_paths = (
            candidates.filter("source <> target")
            .groupBy("source", "target")
            .agg(F.min(cost).alias("cost"))
        )
        best_paths, frontier_size = stage_and_aggregate(
            best_paths, count_if(hops == hop_limit)
        )
        if not frontier_size:
            return best_paths.select(
                "source",
                "target",
                expr(f"cost DIV {_MAX_HOPS} AS length"),
                hops.alias("hops"),
            )
        if 2 * hop_limit >= _MAX_HOPS:
            raise OverflowError(f"a shortest path may have {_MAX_HOPS} hops or more")
        # The join has a high fan-out, so even a small frontier is worth repartitioning across all tasks.
        frontier = best_paths.filter(hops == hop_limit).toDF(
            "source", "via", "head_cost"
        )
        frontier = frontier.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "source"
        )
        extended_paths = join_lookup(
            frontier,
            best_paths.withColumnRenamed("source", "via"),
            ["via"],
            "inner",
            spread_by=["source"],
        )
        candidates = best_paths.union(
            extended_paths.select("source", "target", col("head_cost") + cost)
        )
        hop_limit *= 2
