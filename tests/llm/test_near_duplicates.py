import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from freightmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from freightmart.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
)
from tests.brute_force import components
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    random_sentence,
    random_words,
    tokenize_words,
)


def reference_similarity(x, y):
    intersection, union = (
        Counter((x[key], y[key]) for key in keys) for keys in (x & y, x | y)
    )
    return sum(
        frequency
        / sum(
            count * max(Fraction(a, weight_a), Fraction(b, weight_b))
            for (a, b), count in union.items()
        )
        for (weight_a, weight_b), frequency in intersection.items()
    )


def brute_force_clusters(texts):
    shingle_counts = [
        Counter(zip(*(tokenize_words(text)[offset:] for offset in range(5))))
        for text in texts
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_similarity(shingle_counts[a], shingle_counts[b]) >= Fraction(4, 5)
    ]
    cluster_ids = {
        doc_id: min(component)
        for component in components(edges)
        for doc_id in component
    }
    return [(doc_id, cluster_ids.get(doc_id, doc_id)) for doc_id in range(len(texts))]


def as_shingles(counts):
    return Shingles(
        np.array(sorted(counts), np.uint64),
        np.array([counts[key] for key in sorted(counts)]),
    )


def random_counts(seed, num_keys):
    rng = random.Random(seed)
    return Counter(
        {
            random.Random(key).getrandbits(64): rng.choice([1, 1, 2, 9])
            for key in rng.sample(range(40), num_keys)
        }
    )


def replace_random_words(rng, words, num_edits):
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.randrange(10**9)}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_signatures_approximate_exact_similarity_and_upper_bound_holds(seed):
    x = random_counts(seed, 35)
    y = random_counts(seed + 100, 10 + 7 * seed)
    batch = [as_shingles(x), as_shingles(y)]
    exact = float(reference_similarity(x, y))
    assert probability_jaccard(*batch) == pytest.approx(exact)
    assert similarity_upper_bounds(batch)[0, 1] >= exact - 1e-12
    assert np.mean(np.equal(*compute_signatures(batch, 8000))) == pytest.approx(
        exact, abs=0.02
    )


def test_signatures_are_independent_of_batching():
    large = Shingles(
        np.unique(
            np.random.default_rng(0).integers(2**63, size=50_000, dtype=np.uint64)
        ),
        np.ones(50_000),
    )
    batch = [as_shingles(random_counts(0, 1)), large, as_shingles(random_counts(1, 30))]
    assert np.array_equal(
        compute_signatures(batch, 160),
        np.vstack([compute_signatures([shingles], 160) for shingles in batch]),
    )


@pytest.mark.parametrize(("size", "block_texts"), [("spark", 128), ("as_if_huge", 6)])
def test_clusters_match_brute_force_pairwise_comparison(
    spark, request, size, block_texts
):
    request.getfixturevalue(size)
    rng = random.Random(0)
    original = random_words(rng, 150)
    boilerplate = random_words(rng, 80)
    edit_chain = [random_words(rng, 120)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    variants = [
        replace_random_words(rng, original, rng.randrange(7)) for _ in range(50)
    ]
    edited_variants = [
        replace_random_words(rng, variant, 1) for variant in variants[:20]
    ]
    padded = [boilerplate + random_words(rng, rng.randrange(40)) for _ in range(30)]
    repetitive = [
        original[:6] * repeats + boilerplate[:20] for repeats in (1, 10, 11, 40)
    ]
    texts = [
        " ".join(words)
        for words in edit_chain + variants + edited_variants + padded + repetitive
    ]
    rng.shuffle(texts)

    expected = brute_force_clusters(texts)
    assert 20 < len({cluster_id for _, cluster_id in expected}) < 80
    clusters = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        SimilarityConfig(block_texts=block_texts),
    )
    assert collect_sorted_rows(clusters, "doc_id", "class_id") == expected


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_text = random_sentence(random.Random(0), 200_000)
    words = [f"w{i}" for i in range(104)]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, "..."),
            (5, "Two words"),
            (6, "two,  WORDS"),
            (7, "two other words"),
        ],
        *[
            (8, "repeated row"),
            (8, "repeated row"),
            (8, "same id"),
            (None, "no id"),
            (None, "no id either"),
        ],
        *[
            (10, long_text),
            (11, f"Only the start differs. {long_text}"),
            (12, long_text[:300_000]),
        ],
        *[
            (20, " ".join(words)),
            (21, " ".join(words[:84])),
            (22, " ".join(words[21:])),
        ],
    ]
    docs = make_documents_df(spark, rows)
    clusters = cluster_near_duplicates(docs)
    assert clusters.count() == len(rows)
    assert collect_sorted_rows(
        clusters.filter("is_duplicate"), "doc_id", "class_id"
    ) == [(2, 1), (6, 5), (11, 10), (21, 20)]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        None,
        1,
        3,
        4,
        5,
        7,
        8,
        8,
        10,
        12,
        20,
        22,
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0
