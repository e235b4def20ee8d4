import random
from itertools import combinations

import pytest

from freightmart.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    random_sentence,
    random_words,
    with_clashing_columns,
    tokenize_words,
)

# A synthetic benchmark item with 13 distinct words.
BENCHMARK_ITEM = (
    "Which river flows past the old mill before it joins our northern lake?"
)


def make_benchmark_df(spark, *items):
    return with_clashing_columns(make_df(spark, "item_id long, text string", items))


def brute_force_overlaps(doc, item):
    """Return whether the document overlaps the benchmark item by checking every alignment and window."""
    window_size, min_matches = (
        (13, 11) if len(item) >= 13 else (len(item), max(len(item), 5))
    )
    for offset in range(-len(item), len(doc)):
        matches = [
            0 <= offset + pos < len(doc) and doc[offset + pos] == word
            for pos, word in enumerate(item)
        ]
        if any(
            sum(matches[start : start + window_size]) >= min_matches
            for start in range(len(item))
        ):
            return True
    return False


def replace_item_words_at(positions):
    return " ".join(
        "other" if pos in positions else word
        for pos, word in enumerate(BENCHMARK_ITEM.split())
    )


def test_matching_tolerates_at_most_two_substitutions_per_window(spark):
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = make_documents_df(
        spark,
        [
            (doc_id, f"Before. {replace_item_words_at(positions)} After.")
            for doc_id, positions in enumerate(cases)
        ],
    )
    flags = collect_sorted_rows(
        flag_contamination(docs, make_benchmark_df(spark, (1, BENCHMARK_ITEM))),
        "doc_id",
        "contaminated",
        "matched_words",
    )
    assert flags == [
        (doc_id, len(positions) < 3, 13 - len(positions) if len(positions) < 3 else 0)
        for doc_id, positions in enumerate(cases)
    ]


@pytest.mark.parametrize("size", ["spark", "as_if_huge"])
def test_flags_match_brute_force_search(spark, request, size):
    request.getfixturevalue(size)
    rng = random.Random(0)
    items = [random_words(rng, length) for length in (3, 5, 9, 12, 13, 14, 30, 60)]
    texts = []
    for _ in range(150):
        mutation_rate, item = rng.choice([0, 0.1, 0.2, 0.4]), rng.choice(items)
        mutated = [
            word if rng.random() >= mutation_rate else "swapped"
            for word in item[rng.choice([0, 0, 2, 10]) :]
        ]
        texts.append(
            " ".join(
                random_words(rng, rng.randrange(9))
                + mutated
                + random_words(rng, rng.randrange(9))
            )
        )
    benchmark = make_benchmark_df(spark, *enumerate(map(" ".join, items)))
    expected = [
        (
            doc_id,
            sum(brute_force_overlaps(tokenize_words(text), item) for item in items),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert 30 < sum(count for _, count in expected) < 120
    assert (
        collect_sorted_rows(
            flag_contamination(make_documents_df(spark, enumerate(texts)), benchmark),
            "doc_id",
            "n_items",
        )
        == expected
    )


def test_edge_case_rows_are_flagged_independently_on_full_text(spark):
    long_text = f"{random_sentence(random.Random(0), 300_000)}\n{BENCHMARK_ITEM.upper().replace(' ', ',  ')}"
    rows = [
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (3, "clean"),
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (4, long_text),
    ]
    docs = make_documents_df(spark, rows)
    benchmark = make_benchmark_df(
        spark,
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, None),
        (3, ""),
    )
    is_contaminated = {BENCHMARK_ITEM, long_text}.__contains__
    flags = collect_sorted_rows(
        flag_contamination(docs, benchmark), "doc_id", "n_items"
    )
    assert flags == sort_rows(
        (doc_id, 2 * is_contaminated(text)) for doc_id, text in rows
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == sort_rows(
        row for row in rows if not is_contaminated(row[1])
    )


def test_find_overlaps_returns_word_positions_in_document(spark):
    overlaps = find_overlaps(
        make_documents_df(spark, [(7, f"One two three. {BENCHMARK_ITEM}")]),
        make_benchmark_df(spark, (9, BENCHMARK_ITEM)),
    )
    assert collect_sorted_rows(
        overlaps, "doc_key.doc_id", "item_id", "first_word", "last_word"
    ) == [(7, 9, 3, 15)]


def test_handles_empty_inputs(spark):
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, (1, BENCHMARK_ITEM))
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        flag_contamination(
            make_documents_df(spark, [(1, BENCHMARK_ITEM)]), make_benchmark_df(spark)
        )
    ) == [(1, False, 0, 0)]


def test_rejects_seed_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("1111111",))
