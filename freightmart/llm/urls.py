"""URL filtering with host and path rules and a blocklist of any size."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from freightmart.llm.bloom import BlockedBloomFilter
from freightmart.llm.corpus import corpus_job
from freightmart.operators.joins import join_lookup
from freightmart.sources.scratch import stage

# Captures a URL's host, path and query, starting at the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|fbclid|gclid|msclkid|ref)(=|\z)"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to any ``/``, ``?`` or ``#``; empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to any ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, ``www.``, default port, trailing slashes, tracking parameters and fragment, and
    sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), r"^(?!\z)", "?")
    return concat(nullif(host, lit("")), rtrim(extract_path(url), lit("/")), query)


@corpus_job
def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bloom_bits_per_url: float = 16,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, listed)`` for each ``(page_id, url)`` row of ``pages``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when it is
    ``listed``: its canonical URL equals that of a ``url`` in the blocklist. A null URL or one without ``://`` has
    an empty host and path and is never listed. Duplicate rows and null ids are classified like any other row.

    A Bloom filter of the blocklist rules out most pages without a shuffle. Only distinct hits are shuffled into an
    exact hash join that removes false positives, so the filter size never affects the result.
    """
    url = col("url")
    blocked_urls = stage(
        blocklist.select(canonical_url(url).alias("canonical")).dropna().distinct()
    )
    bloom = BlockedBloomFilter.of(blocked_urls, "canonical", bloom_bits_per_url)
    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical_url(url).alias("canonical"),
    )
    probed = bloom.probe(parsed, "canonical", "is_hit")
    probed = stage(
        probed.withColumn("canonical", when(col("is_hit"), col("canonical"))).drop(
            "is_hit"
        )
    )

    hits = probed.filter(col("canonical").isNotNull())
    confirmed = (
        hits.select("canonical")
        .distinct()
        .join(blocked_urls.hint("shuffle_hash"), "canonical", "left_semi")
    )
    confirmed = stage(confirmed.withColumn("listed", lit(True)))
    checked = join_lookup(hits, confirmed, ["canonical"], "left", spread_by=["page_id"])
    checked = checked.unionByName(
        probed.filter(col("canonical").isNull()), allowMissingColumns=True
    )

    rule = _longest_matching_rule(rules)
    is_listed = col("listed").isNotNull()
    verdict = coalesce(rule["verdict"], when(is_listed, "block").otherwise("allow"))
    return checked.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        is_listed.alias("listed"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), col("host"))
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
