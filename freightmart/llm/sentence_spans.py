"""Substring deduplication using sliding spans of whole sentences.

Every span is hashed and matched by hash across the corpus. The first occurrence of a span is kept, and the
sentences covered by any later occurrence are removed.
"""

import re
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
)

from freightmart.llm.arrays import lengths_to_offsets, pack_lists
from freightmart.llm.corpus import corpus_job, select_keyed_texts
from freightmart.operators.joins import join_salted
from freightmart.sources.scratch import stage

# A sentence ends at a newline, a CJK terminator, or . ! ? followed by optional closing punctuation and whitespace.
_SENTENCE_END = re.compile(r"""[.!?。！？\n](?:(?<![.!?])|["'”’»)\]]*+\s)\s*""")


@dataclass(frozen=True)
class SpanLength:
    """Minimum span length: a span must reach both ``sentences`` and ``words``, or just ``words_alone``.

    The minimum word count prevents sequences like "Yes. No. Thanks." from counting as duplicates. A text's spans are
    the shortest qualifying sequences starting or ending at each sentence, so they cover any qualifying sequence.
    """

    sentences: int = 3
    words: int = 25
    words_alone: int = 40


@corpus_job
def remove_repeated_spans(
    docs: DataFrame, min_length: SpanLength = SpanLength()
) -> DataFrame:
    """Remove duplicate spans, returning ``(doc_id, text, removed_sentences, removed_chars)`` for each row of ``docs``.

    Comparison ignores case and whitespace differences. The earliest occurrence in the document with the smallest
    ``doc_id`` is kept. Rows with the same id are not deduplicated against each other, and null ids rank last.
    A text that is too short for a span is unchanged; a null text becomes empty.
    """
    texts = select_keyed_texts(docs)
    spans = stage(
        texts.select("doc_key", _extract_spans(col("text"), min_length).alias("spans"))
    )
    rank = coalesce(col("doc_key.doc_id"), lit(2**63 - 1)).alias("rank")
    spans = spans.select("doc_key", inline("spans"))

    first_in_doc = spans.filter(~col("seen_above"))
    duplicates = stage(
        first_in_doc.groupBy("hash", "words")
        .agg(F.min(rank).alias("first_rank"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    matched = join_salted(
        first_in_doc,
        duplicates.drop("count"),
        duplicates.drop("first_rank"),
        "inner",
        spread_by=["doc_key"],
    )
    removal_cols = "doc_key", struct("start", "stop").alias("cut")
    removals = (
        matched.filter(rank > col("first_rank"))
        .select(*removal_cols)
        .union(spans.filter("seen_above").select(*removal_cols))
    )
    removals = stage(removals.groupBy("doc_key").agg(collect_set("cut").alias("cuts")))

    joined = texts.join(removals, "doc_key", "left")
    return joined.withColumn("trimmed", _remove_spans(col("text"), col("cuts"))).select(
        "doc_key.doc_id", "trimmed.*"
    )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that concatenating them restores the text."""
    ends = [
        match.end()
        for match in _SENTENCE_END.finditer(text, len(text) - len(text.lstrip()))
    ]
    return [
        text[start:end] for start, end in pairwise([0, *ends, len(text)]) if start < end
    ]


def _span_bounds(
    word_offsets: np.ndarray, min_length: SpanLength
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's start and exclusive stop sentence indices, given the word offset of each sentence."""
    indices = np.arange(len(word_offsets))
    word_thresholds = np.array([[min_length.words], [min_length.words_alone]])
    min_stops = np.searchsorted(word_offsets, word_offsets + word_thresholds)
    max_starts = (
        np.searchsorted(word_offsets, word_offsets - word_thresholds, "right") - 1
    )
    stops = np.minimum(
        np.maximum(indices + min_length.sentences, min_stops[0]), min_stops[1]
    )
    starts = np.maximum(
        np.minimum(indices - min_length.sentences, max_starts[0]), max_starts[1]
    )
    forward_spans = (indices * len(indices) + stops)[stops < len(indices)]
    backward_spans = (starts * len(indices) + indices)[starts >= 0]
    return np.divmod(np.union1d(forward_spans, backward_spans), len(indices))


def _extract_spans(text: Column, min_length: SpanLength) -> Column:
    def hash_spans(text: str) -> tuple[np.ndarray, ...]:
        sentences = [sentence.lower().split() for sentence in split_sentences(text)]
        word_offsets = lengths_to_offsets([len(words) for words in sentences])
        starts, stops = _span_bounds(word_offsets, min_length)
        normalized = [" ".join(words).encode() for words in sentences]
        span_bytes = (
            b" ".join(normalized[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, span_bytes), np.uint64, len(starts)
        )
        is_duplicate = np.ones(len(hashes), bool)
        is_duplicate[np.unique(hashes, return_index=True)[1]] = False
        return (
            hashes.view(np.int64),
            word_offsets[stops] - word_offsets[starts],
            starts,
            stops,
            is_duplicate,
        )

    @arrow_udf(
        "array<struct<hash: long, words: int, start: int, stop: int, seen_above: boolean>>"
    )
    def extract_spans_udf(texts: pa.Array) -> pa.Array:
        spans_per_text = [hash_spans(text.as_py()) for text in texts]
        hashes, *int_fields, is_duplicate = map(np.concatenate, zip(*spans_per_text))
        columns = [
            hashes,
            *(field.astype(np.int32) for field in int_fields),
            is_duplicate,
        ]
        structs = pa.StructArray.from_arrays(
            columns, ["hash", "words", "start", "stop", "seen_above"]
        )
        return pack_lists(
            structs, [len(text_spans[0]) for text_spans in spans_per_text]
        )

    return extract_spans_udf(text)


def _remove_spans(text: Column, spans: Column) -> Column:
    def remove_sentences(text: str, spans: pa.StructArray | None) -> dict:
        if spans is None:
            return {"text": text, "removed_sentences": 0, "removed_chars": 0}
        sentences = split_sentences(text)
        start_counts, stop_counts = (
            np.bincount(bounds.to_numpy(), minlength=len(sentences) + 1)
            for bounds in spans.flatten()
        )
        is_covered = np.cumsum(start_counts - stop_counts) > 0
        remaining = "".join(compress(sentences, ~is_covered))
        return {
            "text": remaining,
            "removed_sentences": int(is_covered.sum()),
            "removed_chars": len(text) - len(remaining),
        }

    @arrow_udf("text string, removed_sentences long, removed_chars long")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {
                "text": pa.string(),
                "removed_sentences": pa.int64(),
                "removed_chars": pa.int64(),
            }
        )
        return pa.array(
            (
                remove_sentences(text.as_py(), spans.values)
                for text, spans in zip(texts, span_lists)
            ),
            result_type,
        )

    return remove_spans_udf(text, spans)
