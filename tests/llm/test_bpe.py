import hashlib
import os
import random
import struct
import time

import pytest
from tokenizers import Tokenizer

from freightmart.llm import bpe
from freightmart.llm.bpe import decode_ids, encode_texts
from freightmart.llm.queries import encode_and_decode
from freightmart.session import session_setting
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    random_sentence,
    with_clashing_columns,
)

# Synthetic fragments that cover normalization and pre-tokenization edge cases.
FRAGMENTS = [
    *[
        "It",
        "'s",
        "'LL",
        "'",
        "e",
        "J",
        "É",
        "ß",
        "İ",
        "ΟΔΟΣ",
        "naïve",
        "42",
        "²",
        ".",
        "!?",
        "=",
        "_",
        "×",
        "ª",
    ],
    *[
        " ",
        " ",
        "\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u2003",
        "\u200b",
        "\u0301",
        "\u030c",
        "\u0338",
    ],
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "</w>",
        "日本語",
        "\u1100\u1161",
        "📦",
        "\U00031350",
    ],
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("size", "broadcast_words"), [("spark", 100_000), ("spark", 0), ("as_if_huge", 40)]
)
def test_token_ids_match_tokenizer_for_any_broadcast_size(
    spark, request, path, tokenizer, size, broadcast_words
):
    request.getfixturevalue(size)
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(60))))
        for doc_id in range(600)
    ]
    rows += [
        rows[0],
        (0, "the same id"),
        (None, "no id"),
        (None, "\xa0"),
        (700, None),
        (701, ""),
        (702, " \n"),
    ]
    encoded = encode_texts(make_documents_df(spark, rows), path, broadcast_words)
    assert collect_sorted_rows(encoded) == sort_rows(
        (doc_id, encode_text(tokenizer, text)) for doc_id, text in rows
    )


def test_digests_match_for_very_long_and_empty_texts(spark, tokenizer):
    rng = random.Random(0)
    rows = list(
        enumerate(
            [
                None,
                random_sentence(rng, 300_000),
                "",
                "Héllo <|endoftext|>",
                *(random_sentence(rng, 900) for _ in range(30)),
            ]
        )
    )
    expected = []
    for doc_id, text in rows:
        ids = encode_text(tokenizer, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        collect_sorted_rows(
            encode_and_decode(make_documents_df(spark, rows), keep_ids=False)
        )
        == expected
    )


def test_long_texts_are_split_into_small_arrow_batches(spark, tokenizer, monkeypatch):
    original_join = bpe._join_frequent_words
    oversized_count = spark.sparkContext.accumulator(0)

    def spy_join(table, gap, batches):
        batches = list(batches)
        oversized_count.add(sum(batch.nbytes > 40_000 for batch in batches))
        yield from original_join(table, gap, batches)

    monkeypatch.setattr(bpe, "_join_frequent_words", spy_join)
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=20_000))) for doc_id in range(4)]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        digests = encode_and_decode(make_documents_df(spark, rows), keep_ids=False)
    ids_per_doc = [encode_text(tokenizer, text) for _, text in rows]
    expected = [
        hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        for ids in ids_per_doc
    ]
    assert collect_sorted_rows(digests, "doc_id", "ids_sha256") == list(
        enumerate(expected)
    )
    assert oversized_count.value == 0


@pytest.mark.parametrize(
    ("step", "keep_ids"),
    [("_join_up_pieces", True), ("_join_up_pieces", False), ("_fill_gaps", True)],
)
def test_stalled_worker_fails_task_instead_of_blocking_job(
    spark, monkeypatch, step, keep_ids
):
    original_step = getattr(bpe, step)

    def stall_step(*args):
        for batch in original_step(*args):
            time.sleep(30)
            yield batch

    monkeypatch.setattr(bpe, step, stall_step)
    monkeypatch.setattr(bpe, "_SILENT_WORKER_SECONDS", 3, raising=False)
    # Local mode attempts each task once, so a failure that a cluster would retry propagates to the caller.
    with pytest.raises(
        Exception, match="Python worker .*(idle timeout|exited unexpectedly)"
    ):
        encode_and_decode(
            make_documents_df(spark, [(1, "Two parcels arrived.")]), keep_ids
        )
    assert (
        spark.conf.get("spark.sql.execution.pyspark.udf.killOnIdleTimeout") == "false"
    )


def test_decode_skips_null_and_unknown_ids(spark, path):
    rows = [(1, [320, None, 99_999, 49_407]), (1, [320]), (None, None), (2, [])]
    decoded = decode_ids(
        with_clashing_columns(make_df(spark, "doc_id long, ids array<int>", rows)), path
    )
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == [
        (None, ""),
        (1, "a</w>"),
        (1, "a</w> <|endoftext|>"),
        (2, ""),
    ]


def test_decode_skips_any_number_of_consecutive_unknown_ids(spark, path):
    rows = [
        (length, [99_999] * length + [320] + [None] * length + [320] + [-1] * length)
        for length in range(20)
    ]
    decoded = decode_ids(make_df(spark, "doc_id long, ids array<int>", rows), path)
    assert (
        collect_sorted_rows(decoded, "ids", "decoded")
        == [([320, 320], "a</w> a</w>")] * 20
    )


def test_handles_empty_input(spark):
    assert encode_and_decode(make_documents_df(spark, [])).count() == 0


def test_rejects_tokenizer_that_preserves_whitespace(spark):
    with pytest.raises(ValueError, match="one by one"):
        encode_texts(
            make_documents_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        )
