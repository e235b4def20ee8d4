import random
from itertools import combinations

import pytest

from freightmart.llm.sentence_spans import remove_repeated_spans, split_sentences
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents_df, sort_rows, random_sentence

PASSAGE = " ".join(
    random_sentence(random.Random(seed), word_count)
    for seed, word_count in enumerate([2, 14, 12, 20, 9, 1])
)


def is_long_enough(span):
    word_count = len(" ".join(span).split())
    return (len(span) >= 3 and word_count >= 25) or word_count >= 40


def reference_deduplicate_spans(texts):
    """Scan the corpus sequentially and yield each text with previously seen sentence spans removed."""
    seen = set()
    for text in texts:
        sentences, duplicate_indices = split_sentences(text), set()
        for start, stop in combinations(range(len(sentences) + 1), 2):
            span = sentences[start:stop]
            if is_long_enough(span) and not (
                is_long_enough(span[1:]) and is_long_enough(span[:-1])
            ):
                words = tuple(" ".join(span).lower().split())
                duplicate_indices |= set(range(start, stop)) if words in seen else set()
                seen.add(words)
        yield "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )


def test_sentence_splitting_is_lossless():
    sentences = [
        '\n It costs 3.50, "really?!" ',
        "Yes...  ",
        "A line\n\n",
        "好。",
        "no end",
    ]
    assert split_sentences("".join(sentences)) == sentences
    assert split_sentences("") == []


@pytest.mark.parametrize("size", ["spark", "as_if_huge"])
def test_span_deduplication_matches_sequential_reference(spark, request, size):
    request.getfixturevalue(size)
    rng = random.Random(0)
    source_sentences = [
        random_sentence(rng, rng.choice([1, 2, 6, 12, 45])) for _ in range(60)
    ]

    def sample_excerpt():
        start = rng.randrange(60)
        return [
            *source_sentences[start : start + rng.randrange(9)],
            random_sentence(rng, 8),
        ]

    texts = [
        rng.choice(" \n").join(sample_excerpt() + sample_excerpt() + sample_excerpt())
        for _ in range(80)
    ]
    expected = list(reference_deduplicate_spans(texts))
    assert 20 < sum(before != after for before, after in zip(texts, expected)) < 80
    assert collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
    ) == [*enumerate(expected)]


def test_keeps_only_first_occurrence_of_passage_in_edge_case_rows(spark):
    long_text = " ".join(f"Sentence number {i} is here." for i in range(60_000))
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"Intro. {PASSAGE} Middle. {PASSAGE}", f"Intro. {PASSAGE} Middle. "),
        (3, PASSAGE, PASSAGE),
        (
            4,
            f"Mine.\n{PASSAGE.upper().replace(' ', '  ')}\nAlso mine.",
            "Mine.\nAlso mine.",
        ),
        (5, PASSAGE, ""),
        (5, PASSAGE, ""),
        (None, PASSAGE, ""),
        (6, "Yes. No. Thanks. Bye.", "Yes. No. Thanks. Bye."),
        (7, "Yes. No. Thanks. Bye.", "Yes. No. Thanks. Bye."),
        (8, f"{long_text} {PASSAGE}", f"{long_text} "),
        (9, " \n ", " \n "),
    ]
    deduplicated = remove_repeated_spans(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    expected = [
        (doc_id, after, len(before or "") - len(after))
        for doc_id, before, after in cases
    ]
    assert collect_sorted_rows(
        deduplicated, "doc_id", "text", "removed_chars"
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        deduplicated.filter("doc_id = 4"), "removed_sentences"
    ) == [(6,)]


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).count() == 0
