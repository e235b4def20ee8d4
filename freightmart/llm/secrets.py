"""Secret scanning with corpus-wide ownership frequencies, using only built-in DataFrame functions.

Regex patterns find candidate secrets. Distinct repositories and owners are then counted per value hash: a value
shared by many owners is a copied example, while a realistic value with few owners is a live credential.
Only the hashes of extracted values are shuffled or stored, never the values themselves.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from freightmart.llm.corpus import corpus_job, doc_key, text_or_empty, join_doc_results
from freightmart.operators.joins import join_lookup
from freightmart.sources.scratch import stage


@dataclass(frozen=True)
class SecretPattern:
    """A detection regex. ``group`` captures the value, which must end the match and be at least ``min_length`` long."""

    kind: str
    regex: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class OwnershipConfig:
    """Repository and owner column names, and the minimum counts for classifying a value as a copied example."""

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 5
    example_owners: int = 3


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, 6, group=2),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 24),
)

# A long token mixing digits, uppercase and lowercase letters. Only ownership counts can tell whether it is a secret.
_OPAQUE_TOKEN_PATTERN = (
    r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])[\w+-]+"
)
PATTERNS = (*BASE_PATTERNS, SecretPattern("opaque", _OPAQUE_TOKEN_PATTERN, 24))

# Common placeholder values, or a single repeated character.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxxxx|^password$|^secret$|^(.)\1*+$"


@corpus_job
def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    patterns: Sequence[SecretPattern] = PATTERNS,
) -> DataFrame:
    """Return one row per match: ``(doc_key, kind, start, end, value_bytes, value_sha256, repositories, owners, verdict)``.

    Matches are leftmost and non-overlapping within a kind. ``start`` and ``end`` are zero-based code point offsets,
    end exclusive; ``value_bytes`` is the value's byte range in the UTF-8 text. The verdict is ``example`` for a
    widely copied value, else ``placeholder`` for an obvious dummy value, else ``live``. Null and empty texts have no
    matches, matches from duplicate rows are deduplicated, and all null owners or repositories count as one.
    """
    ownership_cols = col(ownership.repository).alias("repository"), col(
        ownership.owner
    ).alias("owner")
    candidates = stage(
        _find_candidates(
            docs.select(doc_key(), *ownership_cols, text_or_empty().alias("text")),
            patterns,
        )
    )
    ownership_counts = stage(
        candidates.groupBy("value_sha256", "owner")
        .agg(count_distinct(struct("repository")).alias("repositories"))
        .groupBy("value_sha256")
        .agg(F.sum("repositories").alias("repositories"), count("*").alias("owners"))
    )
    repository_count = col("repositories")
    owner_count = col("owners")
    is_example = (repository_count >= ownership.example_repositories) & (
        owner_count >= ownership.example_owners
    )
    verdict = (
        when(is_example, "example")
        .when(col("is_placeholder"), "placeholder")
        .otherwise("live")
    )
    matches = candidates.drop("repository", "owner").distinct()
    matches_with_counts = join_lookup(
        matches,
        ownership_counts,
        ["value_sha256"],
        "inner",
        spread_by=["doc_key", "start"],
    )
    return matches_with_counts.withColumn("verdict", verdict).drop("is_placeholder")


@corpus_job
def redact_live_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each live secret in ``text`` with ``mask``, preserving all rows and columns of ``docs``.

    Overlapping values are merged into one mask. Examples, placeholders and null texts are left unchanged. If
    ``length_column`` is given, it is updated with the new length of each redacted text.
    """
    live_ranges = (
        scan_secrets(docs, ownership)
        .filter("verdict = 'live'")
        .select("doc_key", "value_bytes.*")
    )
    doc_window = Window.partitionBy("doc_key").orderBy("start", "end")
    masked_up_to = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_gap = struct(
        coalesce("masked_up_to", lit(0)).alias("start"), col("start").alias("end")
    )
    starts_new_mask = col("masked_up_to").isNull() | (
        col("masked_up_to") < col("start")
    )
    unmasked_ranges = stage(
        live_ranges.withColumn("masked_up_to", masked_up_to)
        .groupBy("doc_key")
        .agg(
            sort_array(collect_list(when(starts_new_mask, preceding_gap))).alias(
                "before"
            ),
            F.max("end").alias("rest"),
        )
    )
    # Slicing bytes avoids counting characters from the start, which keeps the runtime linear on long texts.
    text_bytes = explode(
        array(when(col("rest").isNotNull(), col("doc.text").cast("binary")))
    )
    unmasked_parts = transform(
        "before",
        lambda gap: substring("bytes", gap["start"] + 1, gap["end"] - gap["start"]),
    )
    unmasked_parts = array_append(
        unmasked_parts, substr("bytes", col("rest") + 1)
    ).cast("array<string>")
    redacted = array_join(unmasked_parts, mask)
    doc = col("doc").withField("text", coalesce(redacted, "doc.text"))
    if length_column:
        doc = doc.withField(
            length_column, coalesce(length(redacted), col("doc")[length_column])
        )
    return (
        join_doc_results(docs, unmasked_ranges)
        .withColumn("bytes", text_bytes)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _find_candidates(texts: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Return pattern matches with their offsets, computed as running sums of match and gap lengths."""

    def extract_matches(pattern: SecretPattern) -> Column:
        def build_match_struct(segment: Column, index: Column) -> Column:
            value = regexp_extract(segment["match"], pattern.regex, pattern.group)
            return struct(
                lit(pattern.kind).alias("kind"),
                index.alias("number"),
                length(segment["match"]).alias("length"),
                (length(segment["gap"]) + length(segment["match"])).alias("chars_on"),
                (octet_length(segment["gap"]) + octet_length(segment["match"])).alias(
                    "bytes_on"
                ),
                octet_length(value).alias("value_length"),
                when(length(value) >= pattern.min_length, sha2(value, 256)).alias(
                    "value_sha256"
                ),
                value.rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
            )

        matches = regexp_extract_all("text", lit(pattern.regex), 0).alias("match")
        segments = arrays_zip(split("text", pattern.regex).alias("gap"), matches)
        return when(
            col("text").rlike(pattern.regex), transform(segments, build_match_struct)
        ).otherwise(array())

    key_cols = ["doc_key", "repository", "owner"]
    running_window = Window.partitionBy(*key_cols, "kind").orderBy("number")
    char_end, byte_end = (
        F.sum(name).over(running_window).cast("int")
        for name in ("chars_on", "bytes_on")
    )
    return (
        texts.select(*key_cols, inline(concat(*map(extract_matches, patterns))))
        .distinct()
        .select(
            *key_cols,
            "kind",
            (char_end - col("length")).alias("start"),
            char_end.alias("end"),
            struct(
                (byte_end - col("value_length")).alias("start"), byte_end.alias("end")
            ).alias("value_bytes"),
            "value_sha256",
            "is_placeholder",
        )
        .filter(col("value_sha256").isNotNull())
    )
