"""The toxic texts in this module are synthetic test data."""

import random

import pyarrow as pa
import pytest

from freightmart.llm import queries
from freightmart.llm.corpus import read_corpus_table
from freightmart.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from freightmart.llm.toxicity_features import measure
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_labels_df,
    random_sentence,
    random_words,
)


def random_toxic_text(rng, words):
    """Generate a random sentence followed by synthetic insults that share a stem."""
    return " ".join(
        [
            random_sentence(rng, words),
            *(f"grok{word}" for word in random_words(rng, 2 + words // 30)),
        ]
    )


def test_computes_expected_features_for_known_tokens():
    tokens = pa.array(
        [
            ["YOU", "are", "an", "1d10t", "!"],
            ["Grokba", "a", "b", "c", "d", "you", "grok", "?"],
            [],
        ]
    )
    features = {
        name: values.tolist()
        for name, values in measure(tokens, {"grokb": 4.5, "gro ": 9.0}).items()
    }
    assert features["insult_density"] == [0.2, 0, 0]
    assert (features["level_4.0_count"], features["level_5.0_count"]) == (
        [0, 1, 0],
        [0, 0, 0],
    )
    assert features["second_person_rate"] == [0.2, 0.125, 0]
    assert features["question_rate"] == [0, 0.125, 0]
    for name in (
        "second_person_proximity",
        "capitals_rate",
        "exclamation_rate",
        "obfuscation_rate",
    ):
        assert features[name] == [0.2, 0, 0]


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir)
    assert scores.count() == read_corpus_table(spark, sample_dir, "documents").count()
    held_out = scores.filter("held_out").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.7 and positive_rate_by_label[0] < 0.03


def test_learns_unlisted_insults_and_scores_edge_case_rows(spark):
    rng = random.Random(0)
    examples = [
        (
            doc_id,
            (random_sentence, random_toxic_text)[doc_id % 5 == 0](
                rng, rng.randrange(1, 90)
            ),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)] + [
        (None, 1),
        (1, None),
        (0, 1),
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, [*examples, examples[0], (401, None)]),
        make_labels_df(spark, labels),
        trees=5,
    )
    assert model.lexicon["grok"] > 5

    toxic = [
        (1, random_toxic_text(rng, 40)),
        (None, random_toxic_text(rng, 40)),
        (5, random_toxic_text(rng, 100_000)),
        (6, "Be gr0kba, GR0KDE."),
    ]
    clean = [
        (1, random_sentence(rng, 40)),
        (2, None),
        (3, ""),
        (3, ""),
        (None, random_sentence(rng, 9)),
        (4, random_sentence(rng, 100_000)),
    ]
    docs = make_documents_df(spark, toxic + clean)
    assert (
        score_toxicity(docs, model).filter("score BETWEEN 0 AND 1").count()
        == docs.count()
    )
    filtered_docs = drop_toxic(docs, model, 0.7)
    assert filtered_docs.columns == docs.columns
    assert collect_sorted_rows(filtered_docs, "doc_id", "text") == sort_rows(clean)
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(1, 1)], 1.0)])
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, score):
    docs = make_documents_df(spark, [(1, "one"), (2, None)])
    assert collect_sorted_rows(
        score_toxicity(docs, fit_toxicity_model(docs, make_labels_df(spark, labels)))
    ) == [(1, score), (2, score)]
