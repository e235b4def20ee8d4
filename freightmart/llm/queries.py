"""Corpus operators configured with production parameters and exposed as functions of ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_set,
    concat_ws,
    count_if,
    crc32,
    explode,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from freightmart.llm.bpe import decode_ids, encode_texts, stage_encoded, stage_tokenized
from freightmart.llm.corpus import corpus_job, read_corpus_table, join_doc_results
from freightmart.llm.decontamination import flag_contamination
from freightmart.llm.near_duplicates import cluster_near_duplicates
from freightmart.llm.quality import fit_quality_model, score_quality
from freightmart.llm.secrets import BASE_PATTERNS, scan_secrets
from freightmart.llm.sentence_spans import remove_repeated_spans
from freightmart.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from freightmart.llm.vector_search import quantize, top_k_inner_products
from freightmart.sources.scratch import stage

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a passage from a benchmark item, allowing for some word substitutions."""
    return flag_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. Labels for one fifth of the documents are held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_hash_bucket(5, 0)
    model = fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return _build_predictions(
        score_quality(docs, model), is_held_out, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for one third of the documents are held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    return _build_predictions(
        score_toxicity(docs, train_toxicity_model(docs, data_dir)),
        _in_hash_bucket(3, 1),
        TOXICITY_THRESHOLD,
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the dataset's labels, excluding the held-out split."""
    return fit_toxicity_model(
        docs,
        _read_labels(docs.sparkSession, data_dir, "toxic").filter(
            ~_in_hash_bucket(3, 1)
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the secrets in each document, treating the document as a repository and its source as the owner."""
    return summarize_secrets(_read_documents(spark, data_dir))


@corpus_job
def summarize_secrets(docs: DataFrame) -> DataFrame:
    """Count base pattern matches per document, and list each document's spans as ``kind:start:end``.

    ``base_sha256`` is the digest of the base pattern spans only. ``spans`` contains those spans plus a ``live``
    span for each candidate, including opaque tokens, that is classified as a live credential based on ownership.
    """
    kinds = [*(pattern.kind for pattern in BASE_PATTERNS), "live"]
    spans = scan_secrets(docs).select(
        "doc_key", "start", "end", explode(array("kind", "verdict")).alias("kind")
    )
    kind = col("kind")
    kind_order = array_position(lit(kinds), kind)
    span = struct(
        "start",
        kind_order.alias("place"),
        "end",
        concat_ws(":", kind, "start", "end").alias("label"),
    )

    def concat_span_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, span)))["label"], ",")

    summary = spans.groupBy("doc_key").agg(
        *(count_if(kind == name).alias(f"n_{name}") for name in [*kinds, "example"]),
        concat_span_labels(kind.isin(kinds[:-1])).alias("base_spans"),
        concat_span_labels(kind.isin(kinds)).alias("spans"),
    )
    return (
        join_doc_results(docs, stage(summary))
        .fillna(0)
        .fillna("")
        .withColumn("base_sha256", sha2("base_spans", 256))
        .select(
            "doc_key.doc_id",
            "n_assign",
            "n_access",
            "n_hex",
            "base_sha256",
            "spans",
            "n_live",
            "n_example",
        )
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return encode_and_decode(_read_documents(spark, data_dir), keep_ids=False)


@corpus_job
def encode_and_decode(
    docs: DataFrame, keep_ids: bool = True, tokenizer_path: str | None = None
) -> DataFrame:
    """Round-trip documents through the tokenizer, returning ``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)``.

    The default tokenizer is loaded from ``TOKENIZER_DIR``. With ``keep_ids``, token ids are staged before decoding
    so that each task needs one Python worker instead of two. Otherwise they are streamed directly to the decoder,
    use no disk space and are omitted from the result.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    encoded = encode_texts(docs, tokenizer_path)
    digests = decode_ids(
        stage_encoded(encoded) if keep_ids else encoded, tokenizer_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
    return stage_tokenized(digests if keep_ids else digests.drop("ids"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, with vectors quantized to 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_k_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen sentence spans removed."""
    return remove_repeated_spans(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _in_hash_bucket(num_buckets: int, bucket: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_buckets).eqNullSafe(bucket)


def _build_predictions(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
