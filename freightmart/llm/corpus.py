"""Shared helpers for the corpus operators: reading documents, building document keys and splitting words.

Documents are rows with a ``doc_id`` and a ``text``. Null text is treated as empty. Ids may be null or duplicated:
rows are keyed by both id and text, so each row is evaluated on its own text.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from freightmart.operators.joins import broadcast_if_small
from freightmart.session import session_setting
from freightmart.sources.dataset import table_path
from freightmart.sources.filesystem import escape_glob
from freightmart.sources.scratch import with_scratch_scope

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Each thread of a vectored read retains an off-heap buffer as large as a row group's text column.
_READ_OPTIONS = {"parquet.hadoop.vectored.io.enabled": "false"}

_JOB_SETTINGS = _READ_OPTIONS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending a batch to Python holds several copies of it in memory, some of them off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 1024 * 1024),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.options(**_READ_OPTIONS).parquet(
        escape_glob(table_path(data_dir, name))
    )


def corpus_job[**Arguments](
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Limit the disk and memory usage of a job that stages its steps. The job's first argument must be a DataFrame.

    A staged step's shuffle files are deleted as soon as its table is written. Staging tables are deleted when the
    job returns, except for those its result reads. Staged steps send text to Python in small batches.
    """

    @wraps(job)
    def wrapper(df: DataFrame, /, *args, **kwargs) -> DataFrame:
        with ExitStack() as stack:
            for name, value in _JOB_SETTINGS.items():
                stack.enter_context(session_setting(df.sparkSession, name, value))
            result = with_scratch_scope(job)(df, *args, **kwargs)
        # Return a new DataFrame: ``result`` retains the shuffle cleanup setting, and callers may evaluate it repeatedly.
        return result.select("*")

    return wrapper


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def doc_key() -> Column:
    """Build the document join key. It is never null and sorts by ``doc_id``, nulls first."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("text_hash")
    ).alias("doc_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``(doc_key, text)`` to avoid name collisions with an operator's own columns."""
    return docs.select(doc_key(), text_or_empty().alias("text"))


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each row of ``docs`` into a ``doc`` struct and left join ``results`` on ``doc_key``."""
    return docs.select(doc_key(), struct("*").alias("doc")).join(
        broadcast_if_small(results), "doc_key", "left"
    )


def word_hashes(text: Column | str) -> Column:
    """Return a 64-bit hash of each word, in order. Words are lowercased sequences of letters and digits."""
    return transform(
        regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0),
        lambda word: xxhash64(word),
    )
