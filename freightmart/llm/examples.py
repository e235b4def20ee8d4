"""Bounded sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from freightmart.llm.corpus import text_or_empty
from freightmart.operators.groups import first_per_group
from freightmart.sources.scratch import stage


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct, untruncated texts with their ``label`` and a pseudorandom ``order``.

    ``labels`` has columns ``(doc_id, label)``. Null ids and labels other than 0 and 1 are ignored, and conflicting
    labels for an id or a text resolve to 1. Sampling is hash-based, so it does not depend on partitioning.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = first_per_group(
        texts.withColumn("order", xxhash64("text")), ["doc_id"], ["order"]
    )
    texts = texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "order"
    )
    return stage(first_per_group(texts, ["order"], [desc("label")]).drop("doc_id"))
