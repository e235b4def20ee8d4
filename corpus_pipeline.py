"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All
stages except the last preserve the input columns. Every stage treats null text as empty, evaluates rows with a null
or duplicate id on their own text, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from freightmart.llm.corpus import read_corpus_table
from freightmart.llm.decontamination import drop_contaminated
from freightmart.llm.near_duplicates import drop_near_duplicates
from freightmart.llm.queries import (
    TOXICITY_THRESHOLD,
    encode_and_decode,
    train_toxicity_model,
)
from freightmart.llm.secrets import redact_live_secrets
from freightmart.llm.toxicity import drop_toxic
from freightmart.sources.scratch import scratch_scope, stage, with_scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the dataset's labelled documents and drop the documents it classifies as toxic."""
    model = train_toxicity_model(read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials, ignoring widely copied examples, and update ``n_chars`` for modified documents."""
    return redact_live_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("bpe", tokenize),
]


@with_scratch_scope
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        with scratch_scope(spark) as scope:
            docs = scope.keep(stage(apply_stage(spark, docs, sf_dir)))
    return docs
