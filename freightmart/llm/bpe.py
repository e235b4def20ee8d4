"""Byte-pair encoding via a lookup table of distinct words, and decoding via a join with the vocabulary.

Spark splits the texts into words, encodes each distinct word once and joins its token ids back to every
occurrence. A bounded number of the most frequent words use a broadcast join. This keeps all hot keys and most
occurrences out of the shuffle; only the rarer words need a shuffle join.

The tokenizer must be a ``tokenizers`` file whose BPE model uses an end-of-word suffix and drops whitespace.
"""

import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from freightmart.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    slices_by_size,
    unpack_lists,
)
from freightmart.llm.corpus import corpus_job, select_keyed_texts
from freightmart.session import session_setting
from freightmart.sources.scratch import stage, with_scratch_scope

# A word is a span that tokenizes independently of its context: Latin-1 letters followed by another ASCII character,
# or else everything up to the next ASCII whitespace. The tokenizer handles normalization and further splitting.
# Java matches enumerated characters faster than ranges, and possessive quantifiers much faster than atomic groups.
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_WORD_PATTERN = rf"[{_LETTERS}]++(?![^\x00-\x7F])|[^ \t\n\x0B\f\r]++"

# Synthetic text covering the word boundaries that tokenizers handle differently.
_PROBE_TEXT = "It's 42,  isn't it?\nÉcole_2b (x'd) naïve… end."

_MAX_BROADCAST_WORD_LENGTH = 32
_ITEMS_PER_BATCH = 1 << 18

# Texts are sent to Python in rows of at most this many characters, so a batch's row limit also bounds its byte size.
_CHUNK_LENGTH = 512
_CHUNKS_PER_BATCH = 1 << 13

# Sending a row to Python costs far more than a broadcast join, so each row packs this many consecutive ids.
_IDS_PER_ROW = 8

# Python processes a batch of ids in about a second. A worker with no reads or writes for this long is considered hung.
_SILENT_WORKER_SECONDS = 60


@corpus_job
def encode_texts(
    docs: DataFrame, tokenizer_path: str, broadcast_words: int = 250_000
) -> DataFrame:
    """Return one ``(doc_id, ids)`` row per row of ``docs``, matching the tokenizer's encoding of the full text.

    No special tokens, truncation or padding are applied. Null and empty texts produce no ids. Rows with a null
    or duplicate ``doc_id`` are each encoded from their own text. ``broadcast_words`` does not affect the result.
    """
    tokenizer_json = _read_tokenizer(tokenizer_path)
    texts = select_keyed_texts(docs)
    words = regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    table = texts.select(explode(words).alias("word")).groupBy("word").count()
    # A task sees far more words than Spark's first-level aggregation map holds, so most would be looked up twice.
    with session_setting(
        docs.sparkSession, "spark.sql.codegen.aggregate.map.twolevel.enabled", "false"
    ):
        table = stage(table.withColumn("ids", _encode_words(table, tokenizer_json)))
    short_words = table.filter(octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    frequent_df = broadcast(
        stage(
            short_words.filter(
                col("count") > _get_frequency_cutoff(short_words, broadcast_words)
            ).drop("count")
        )
    )

    occurrences = texts.select("doc_key", posexplode(words).alias("position", "word"))
    rare_df = stage(
        _anti_join_words(occurrences, frequent_df)
        .join(table, "word")
        .select("doc_key", "position", "ids")
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    rare_df = stage(
        rare_df.groupBy("doc_key").agg(array_join(ordered_ids, " ").alias("rare_ids"))
    )

    # An unused token id is the placeholder for rare words until their ids are joined back to the document.
    gap = max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    join_frequent = partial(
        _join_frequent_words,
        docs.sparkSession.sparkContext.broadcast(frequent_df.toArrow()),
        gap,
    )
    chunks = regexp_extract_all(
        array_join(words, " "), lit(f"(?s).{{1,{_CHUNK_LENGTH}}}"), 0
    )
    return (
        texts.select("doc_key", posexplode_outer(chunks).alias("position", "stretch"))
        .mapInArrow(
            join_frequent,
            f"doc_key struct<{_doc_id_ddl(docs)}, text_hash long>, tokens long, packed binary",
        )
        .join(rare_df, "doc_key", "left")
        .mapInArrow(partial(_fill_gaps, gap), f"{_doc_id_ddl(docs)}, ids array<int>")
    )


@with_scratch_scope
def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row of ``encoded`` to ``(doc_id, ids, id_bytes, decoded)``, keeping special tokens.

    Null and unknown ids are dropped, and a null list is treated as empty. ``id_bytes`` holds the ids as little-endian
    32-bit integers for training data loaders. The fixed-size vocabulary is broadcast, so there is no shuffle.
    """
    vocabulary = Tokenizer.from_str(_read_tokenizer(tokenizer_path)).get_vocab()
    vocab_table = pa.table(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )
    vocab_table = broadcast(stage(encoded.sparkSession.createDataFrame(vocab_table)))

    slots = range(_IDS_PER_ROW)
    offsets = sequence(lit(0), greatest(size("ids") - 1, lit(0)), lit(_IDS_PER_ROW))
    rows = (
        encoded.select("doc_id", col("ids").cast("array<int>"))
        .select("*", posexplode(offsets).alias("position", "start"))
        .select(
            "doc_id",
            "position",
            *(get("ids", col("start") + slot).alias(f"id{slot}") for slot in slots),
        )
    )
    for slot in slots:
        rows = rows.join(
            vocab_table.toDF(f"known{slot}", f"piece{slot}"),
            expr(f"id{slot} = known{slot}"),
            "left",
        )
    return rows.select(
        "doc_id",
        "position",
        array(*(f"known{slot}" for slot in slots)).alias("ids"),
        concat_ws(" ", *(f"piece{slot}" for slot in slots)).alias("pieces"),
    ).mapInArrow(
        _join_up_pieces,
        f"{_doc_id_ddl(encoded)}, ids array<int>, id_bytes binary, decoded string",
    )


def stage_encoded(rows: DataFrame) -> DataFrame:
    """Stage the output of ``encode_texts``. Tasks whose Python worker hangs are retried."""
    with _worker_idle_timeout(rows.sparkSession):
        return stage(rows)


def stage_tokenized(rows: DataFrame) -> DataFrame:
    """Stage the output of ``decode_ids``. Evaluating it any other way gives the same result but is slower.

    Spark checks an Arrow batch's byte size after every row, which costs more than processing a row of a few tokens,
    so the byte limit is lifted. The usual row limit still applies and also bounds the text batches in
    ``encode_texts``. Tasks whose Python worker hangs are retried.
    """
    with (
        session_setting(
            rows.sparkSession,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            str(2**31 - 1),
        ),
        _worker_idle_timeout(rows.sparkSession),
    ):
        return stage(rows)


@contextmanager
def _worker_idle_timeout(spark: SparkSession) -> Iterator[None]:
    """Kill a Python worker after an idle timeout, so that its task is retried like any other failure.

    By default Spark waits indefinitely, and one hung task blocks the whole job. Only time spent waiting for the
    worker counts, not the task's own I/O. Use this only for steps that process bounded batches.
    """
    with (
        session_setting(
            spark,
            "spark.sql.execution.pyspark.udf.idleTimeoutSeconds",
            str(_SILENT_WORKER_SECONDS),
        ),
        session_setting(
            spark, "spark.sql.execution.pyspark.udf.killOnIdleTimeout", "true"
        ),
    ):
        yield


def _read_tokenizer(path: str) -> str:
    """Load the tokenizer JSON with truncation and padding disabled, and validate that it works word by word."""
    config = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    tokenizer_json = json.dumps(config)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    full_encoding, *word_encodings = (
        tokenizer.encode(text, add_special_tokens=False)
        for text in [_PROBE_TEXT, *re.findall(_WORD_PATTERN, _PROBE_TEXT)]
    )
    if config["decoder"] or full_encoding.ids != [
        token for encoding in word_encodings for token in encoding.ids
    ]:
        raise ValueError(
            f"{path} must hold a tokenizer that encodes words one by one and has no decoder"
        )
    return tokenizer_json


def _encode_words(table: DataFrame, tokenizer_json: str) -> Column:
    """Encode each word as comma-separated ids. Spark shuffles and serializes strings much faster than arrays."""
    broadcast_json = table.sparkSession.sparkContext.broadcast(tokenizer_json)

    @arrow_udf("string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = None
        for words in batches:
            tokenizer = tokenizer or Tokenizer.from_str(broadcast_json.value)
            encodings = tokenizer.encode_batch_fast(
                words.to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
            yield pc.binary_join(ids.cast(pa.list_(pa.string())), ",")

    return encode(table["word"])


def _get_frequency_cutoff(table: DataFrame, word_budget: int) -> int:
    """Return the lowest frequency exceeded by at most ``word_budget`` words."""
    histogram = (
        table.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(word_budget + 1)
    )
    for frequency, num_words in histogram.collect():
        word_budget -= num_words
        if word_budget < 0:
            return frequency
    return 0


def _anti_join_words(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Return the rows whose ``word`` is not in ``table``, using a broadcast anti join.

    Spark looks up numeric keys much faster than strings, so the hash is the only join key. Words are then
    compared with a range predicate, which Spark does not treat as a second join key.
    """
    lookup = table.select(xxhash64("word").alias("hash"), col("word").alias("listed"))
    join_condition = (xxhash64("word") == col("hash")) & col("word").between(
        col("listed"), col("listed")
    )
    return rows.join(broadcast(lookup), join_condition, "left_anti")


def _doc_id_ddl(rows: DataFrame) -> str:
    return f"doc_id {rows.schema['doc_id'].dataType.simpleString()}"


def _rebatch_by_document(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete documents with each document's start row, using the ``position`` column.

    A broadcast join preserves partitioning and row order, so a document's rows remain contiguous.
    """

    def get_positions(rows: pa.RecordBatch) -> np.ndarray:
        return rows["position"].fill_null(0).to_numpy()

    def finalize_batch(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(parts)
        positions = get_positions(rows)
        if np.any((positions != 0) & (np.diff(positions, prepend=-1) != 1)):
            raise RuntimeError("the rows of a document were separated")
        return rows, np.flatnonzero(positions == 0)

    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) >= min_rows and len(
            doc_starts := np.flatnonzero(get_positions(batch) == 0)
        ):
            yield finalize_batch([*buffer, batch[: doc_starts[0]]])
            buffer, batch = [], batch[doc_starts[0] :]
        buffer.append(batch)
    if buffer:
        yield finalize_batch(buffer)


def _parse_token_ids(encoded_words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Parse comma-separated ids into a flat array and a token count per word."""
    id_lists = pc.split_pattern(
        pc.if_else(pc.equal(encoded_words, ""), None, encoded_words), ","
    )
    return (
        id_lists.flatten().cast(pa.int32()).to_numpy(),
        id_lists.value_lengths().fill_null(0).to_numpy(),
    )


def _join_frequent_words(
    table: Broadcast, gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up each document's words with a map-side hash join, and compress the ids for the shuffle."""
    frequent_words = table.value["word"].combine_chunks()
    ids, counts = _parse_token_ids(
        pa.concat_arrays([*table.value["ids"].chunks, pa.array([str(gap)])])
    )
    ids_by_word = pack_lists(ids.astype(np.min_scalar_type(gap)), counts)
    compress = zstandard.ZstdCompressor(level=1).compress
    for rows, doc_starts in _rebatch_by_document(batches, _CHUNKS_PER_BATCH):
        chunks = pack_lists(rows["stretch"], np.diff(doc_starts, append=len(rows)))
        words = pc.split_pattern(pc.binary_join(chunks, ""), " ")
        ids, counts = unpack_lists(
            ids_by_word.take(
                pc.index_in(words.flatten(), frequent_words).fill_null(
                    len(frequent_words)
                )
            )
        )
        offsets = lengths_to_offsets(counts)[
            lengths_to_offsets(words.value_lengths().fill_null(0).to_numpy())
        ]
        packed = [
            compress(token_ids.tobytes()) for token_ids in np.split(ids, offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "doc_key": rows["doc_key"].take(doc_starts),
                "tokens": np.diff(offsets),
                "packed": packed,
            }
        )
    # The worker is reused across tasks, and Arrow's memory pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def _fill_gaps(gap: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress each document's ids and replace the ``gap`` placeholders with its rare words' ids, in order."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row_slice in slices_by_size(batch["tokens"].to_numpy(), _ITEMS_PER_BATCH):
            docs = batch[row_slice]
            ids = np.frombuffer(
                b"".join(map(decompress, docs["packed"].to_pylist())),
                np.min_scalar_type(gap),
            )
            repeats = np.ones(len(ids), np.int64)
            rare_ids, repeats[ids == gap] = _parse_token_ids(
                pc.split_pattern(docs["rare_ids"], " ").flatten()
            )
            ids = np.repeat(ids.astype(np.int32), repeats)
            ids[ids == gap] = rare_ids
            lengths = np.diff(
                lengths_to_offsets(repeats)[
                    lengths_to_offsets(docs["tokens"].to_numpy())
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_key"].field("doc_id"),
                    "ids": pack_lists(ids, lengths),
                }
            )


def _join_up_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, doc_starts in _rebatch_by_document(
        batches, _ITEMS_PER_BATCH // _IDS_PER_ROW
    ):
        ids = rows["ids"].flatten()
        counts = np.asarray(ids.is_valid()).reshape(-1, _IDS_PER_ROW).sum(axis=1)
        ids = pack_lists(ids.drop_null(), np.add.reduceat(counts, doc_starts))
        pieces = pack_lists(
            rows["pieces"].filter(counts > 0),
            np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
        )
        id_bytes = [
            token_ids.values.to_numpy().astype("<u4").tobytes() for token_ids in ids
        ]
        decoded_columns = {"id_bytes": id_bytes, "decoded": pc.binary_join(pieces, " ")}
        yield pa.record_batch(
            {"doc_id": rows["doc_id"].take(doc_starts), "ids": ids} | decoded_columns
        )
