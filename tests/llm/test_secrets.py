"""All keys, tokens and passwords in this module are fake test credentials."""

import hashlib
import random
import re

import pytest

from freightmart.llm.queries import summarize_secrets
from freightmart.llm.secrets import OwnershipConfig, redact_live_secrets, scan_secrets
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import sort_rows, with_clashing_columns

HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
OPAQUE_TOKEN = "madeUp0Token1For2The3Tests4"

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def make_documents_with_source_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    )


def reference_summary(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == rule_index for span in spans) for rule_index in range(len(RULES))
    ]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


@pytest.mark.parametrize("size", ["spark", "as_if_huge"])
def test_base_spans_match_reference_regex_search(spark, request, size):
    request.getfixturevalue(size)
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "secret: ",
        " = ",
        "=",
        '"',
        "'",
        " ",
        "\n",
        "📦é",
        "short",
        "ſecret=",
    ]
    fragments += [HEX_SECRET, HEX_SECRET[:23], AWS_ACCESS_KEY, AWS_ACCESS_KEY[:19]]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=30)), "one") for doc_id in range(200)
    ]
    rows += [
        rows[0],
        (0, rows[1][1], None),
        (None, HEX_SECRET, None),
        (300, None, None),
        (301, "", "two"),
    ]
    rows.append((302, f"é token={HEX_SECRET}\n" * 20_000 + "a" * 100_000, "two"))
    summary = summarize_secrets(make_documents_with_source_df(spark, rows))
    actual = collect_sorted_rows(
        summary, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    )
    assert actual == sort_rows(
        (doc_id, *reference_summary(text)) for doc_id, text, _ in rows
    )


def test_repository_and_owner_counts_distinguish_examples_from_live_secrets(spark):
    owners_by_secret = {
        "copied1": "aabbc",
        "oneowner": "aaaaaaa",
        "twoowners": "aaabbb",
        "fewrepos": "abcd",
        "changeme": "a",
    }
    occurrences = [
        (f"password={value} password={value}", owner)
        for value, owners in owners_by_secret.items()
        for owner in owners
    ]
    docs = make_documents_with_source_df(
        spark, [(doc_id, *occurrence) for doc_id, occurrence in enumerate(occurrences)]
    )
    assert collect_sorted_rows(
        scan_secrets(docs).select("repositories", "owners", "verdict").distinct()
    ) == [
        (1, 1, "placeholder"),
        (4, 4, "live"),
        (5, 3, "example"),
        (6, 2, "live"),
        (7, 1, "live"),
    ]
    by_source = scan_secrets(
        docs, OwnershipConfig(repository="source", example_repositories=4)
    )
    assert collect_sorted_rows(
        by_source.filter("verdict = 'example'").select("owners").distinct()
    ) == [(4,)]


def test_summary_adds_live_spans_and_preserves_base_spans(spark):
    example_rows = [(doc_id, AWS_ACCESS_KEY, str(doc_id)) for doc_id in range(5)]
    summary = summarize_secrets(
        make_documents_with_source_df(
            spark, [*example_rows, (5, f"📦 {HEX_SECRET} {OPAQUE_TOKEN}", "a")]
        )
    ).filter("doc_id > 3")
    assert collect_sorted_rows(summary, "spans", "n_live", "n_example") == [
        ("access:0:20", 0, 1),
        ("hex:2:34,live:2:34,live:35:62", 2, 0),
    ]


def test_redacts_only_live_secrets(spark):
    cases = [
        (
            10,
            f'é📦 token = "{HEX_SECRET}" and {AWS_ACCESS_KEY}, then {OPAQUE_TOKEN}',
            f'é📦 token = "[SECRET]" and {AWS_ACCESS_KEY}, then [SECRET]',
        ),
        (
            10,
            f"{HEX_SECRET[::-1]} ü secret:x{HEX_SECRET}y ü",
            "[SECRET] ü secret:[SECRET] ü",
        ),
        (None, "passwd=hunter22", "passwd=[SECRET]"),
        (None, "passwd=hunter22", "passwd=[SECRET]"),
        (11, "api_key: YOUR_KEY_HERE", "api_key: YOUR_KEY_HERE"),
        (12, None, None),
        (13, "", ""),
        (14, f"é {HEX_SECRET}\n" * 20_000, "é [SECRET]\n" * 20_000),
        *((doc_id, AWS_ACCESS_KEY, AWS_ACCESS_KEY) for doc_id in range(5)),
    ]
    docs = make_documents_with_source_df(
        spark, [(doc_id, text, str(doc_id)) for doc_id, text, _ in cases]
    )
    redacted = redact_live_secrets(docs)
    assert redacted.columns == docs.columns
    assert collect_sorted_rows(redacted, "doc_id", "text") == sort_rows(
        (doc_id, expected) for doc_id, _, expected in cases
    )


def test_handles_empty_input(spark):
    assert summarize_secrets(make_documents_with_source_df(spark, [])).count() == 0
