"""Document quality scoring with a byte-level convolutional network."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from freightmart.llm.arrays import slices_by_size
from freightmart.llm.byte_network import CHUNK, Weights, predict, train
from freightmart.llm.corpus import text_or_empty
from freightmart.llm.examples import sample_labelled_examples
from freightmart.sources.scratch import with_scratch_scope

_BYTES_PER_BATCH = 1 << 22


@with_scratch_scope
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    max_bytes: int = 1 << 25,
    steps: int = 800,
) -> Weights:
    """Train the network on ``labels``, which has columns ``(doc_id, label)`` with 1 for a high-quality document.

    The training sample is limited to ``max_examples`` untruncated texts and ``max_bytes`` in total. Texts larger
    than 1/16 of ``max_bytes`` are excluded. With no examples, the model scores every document 0.5; with only one
    class, its scores are close to that class's label.
    """
    examples = sample_labelled_examples(docs, labels, max_examples).withColumn(
        "size", octet_length("text")
    )
    examples = examples.filter(col("size") <= max_bytes // 16)
    sizes = examples.select("order", "size").toArrow().sort_by("order")
    over_limit_keys = sizes["order"].filter(
        np.cumsum(sizes["size"].to_numpy()) > max_bytes
    )
    if len(over_limit_keys):
        examples = examples.filter(col("order") < over_limit_keys[0].as_py())
    sample = (
        examples.select("order", col("text").cast("binary"), "label")
        .toArrow()
        .sort_by("order")
    )
    return train(sample["text"].to_pylist(), sample["label"].to_numpy(), steps)


def score_quality(docs: DataFrame, model: Weights) -> DataFrame:
    """Return one row ``(doc_id, score)`` per row of ``docs``, with the probability that its full text is high quality.

    The score depends only on the text, and null text is treated as empty. No shuffle is required.
    """

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        batch_slices = slices_by_size(
            pc.binary_length(texts).to_numpy() + CHUNK, _BYTES_PER_BATCH
        )
        return pa.array(
            np.concatenate(
                [
                    predict(model, texts[batch_slice].to_pylist())
                    for batch_slice in batch_slices
                ]
            )
        )

    return docs.select(
        "doc_id", predict_quality(text_or_empty().cast("binary")).alias("score")
    )
