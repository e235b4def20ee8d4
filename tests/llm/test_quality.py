import random

import numpy as np
import pytest

from freightmart.llm import byte_network, quality, queries
from freightmart.llm.corpus import read_corpus_table
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents_df, make_labels_df, random_sentence


def random_weights():
    rng = np.random.default_rng(1)
    return byte_network.Weights(
        *(
            0.3 * rng.normal(size=layer.shape)
            for layer in byte_network.initialize_weights(0.5)
        )
    )


@pytest.mark.parametrize("length", [5, 127, 128, 129, 252, 253, 1000])
def test_each_byte_window_appears_in_exactly_one_chunk(length):
    text = random.Random(0).randbytes(length)
    chunks = byte_network.Chunks([b"", text]).symbols(slice(1, None)).tolist()
    windows = [
        chunk[start : start + 5] for chunk in chunks for start in range(len(chunk) - 4)
    ]
    assert [bytes(window) for window in windows if 256 not in window] == [
        text[i : i + 5] for i in range(length - 4)
    ]


def test_gradients_match_finite_differences():
    weights, rng = random_weights(), random.Random(0)
    texts = [rng.randbytes(300), b"", rng.randbytes(40)]
    labels = np.array([1, 0, 0])

    def compute_loss(perturbed_weights):
        return -np.mean(
            np.log(np.abs(1 - labels - byte_network.predict(perturbed_weights, texts)))
        )

    for name, gradient in (
        byte_network.compute_gradients(weights, texts, labels)._asdict().items()
    ):
        step = 1e-7 * np.random.default_rng(0).normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(weights._replace(**{name: getattr(weights, name) + delta}))
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir)
    assert scores.count() == read_corpus_table(spark, sample_dir, "documents").count()
    held_out = scores.filter("held_out").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.2


def test_edge_case_rows_are_scored_independently_on_full_text(spark):
    long_text = random_sentence(random.Random(0), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "same"),
        (4, long_text),
        (5, long_text + "#" * 999),
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            quality.score_quality(make_documents_df(spark, rows), random_weights())
        )
    ]
    assert all(0 < score < 1 for score in scores)
    assert (
        scores[1] == pytest.approx(scores[2])
        and scores[0] == pytest.approx(scores[3]) == scores[4]
    )
    assert scores[5] != pytest.approx(scores[6], abs=1e-9)


def test_score_is_constant_when_training_data_lacks_a_class(spark):
    docs = make_documents_df(
        spark, [(1, "one"), (1, "one"), (2, None), (None, "three")]
    )
    for labels, score in ([], 0.5), (
        [(1, 1), (1, 0), (2, None), (None, 0), (9, 0)],
        0.75,
    ):
        model = quality.fit_quality_model(docs, make_labels_df(spark, labels))
        assert (
            collect_sorted_rows(quality.score_quality(docs, model), "score")
            == [(pytest.approx(score),)] * 4
        )
    assert quality.score_quality(make_documents_df(spark, []), model).count() == 0


def test_training_sample_respects_example_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(quality, "train", lambda texts, *_: texts)
    docs = make_documents_df(
        spark, [(doc_id, f"{doc_id:010}") for doc_id in range(100)]
    )
    labels = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(100)])
    assert len(quality.fit_quality_model(docs, labels, max_examples=30)) == 30
    assert len(quality.fit_quality_model(docs, labels, max_bytes=205)) == 20
