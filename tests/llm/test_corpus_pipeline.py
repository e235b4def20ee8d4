"""All texts in this module, including the insults and the password, are synthetic test data."""

import random

import corpus_pipeline
from freightmart.sources.scratch import stage
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import sort_rows, random_sentence, with_clashing_columns


def write_corpus(spark, corpus_dir, texts, labels=(), benchmark=()):
    docs = [
        (doc_id, text, None, None, text and len(text) or 0) for doc_id, text in texts
    ]
    tables = {
        "documents": make_df(
            spark,
            "doc_id long, text string, lang string, source string, n_chars long",
            docs,
        ),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(spark, "item_id long, text string", benchmark),
    }
    for name, df in tables.items():
        with_clashing_columns(df).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return spark.read.parquet(str(corpus_dir / "documents.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    item = random_sentence(rng, 20)
    clean = [(doc_id, random_sentence(rng, 90)) for doc_id in range(60)] + [
        (None, "No id."),
        (70, None),
        (71, random_sentence(rng, 50_000)),
    ]
    toxic = [
        (doc_id, f"{random_sentence(rng, 90)} You stupid idiot!")
        for doc_id in range(100, 120)
    ]
    duplicates = [clean[0], (200, clean[1][1]), (201, f"Fwd: {clean[2][1]}"), (202, "")]
    contaminated = (300, f"{random_sentence(rng, 50)} {item}")
    secret = (400, "Log in with password=hunter22 today.")
    labels = [(doc_id, 0) for doc_id in range(60)] + [
        (doc_id, 1) for doc_id in range(100, 116)
    ]
    docs = write_corpus(
        spark,
        tmp_path,
        [*clean, *toxic, *duplicates, contaminated, secret],
        labels,
        [(1, item)],
    )
    redacted = 400, "Log in with password=[SECRET] today."

    input_dtypes = docs.dtypes
    extra_rows_per_stage = (
        [*duplicates, contaminated, secret],
        [contaminated, secret],
        [secret],
        [redacted],
    )
    for (name, apply_stage), extra_rows in zip(
        corpus_pipeline.STAGES[:-1], extra_rows_per_stage, strict=True
    ):
        docs = stage(apply_stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes, name
        assert collect_sorted_rows(docs, "doc_id", "text") == sort_rows(
            [*clean, *extra_rows]
        ), name
    assert docs.filter("n_chars <> length(text)").isEmpty()
    tokens = corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    assert collect_sorted_rows(tokens, "doc_id") == collect_sorted_rows(docs, "doc_id")
    assert collect_sorted_rows(tokens.filter("n_tokens = 0"), "doc_id", "ids") == [
        (70, [])
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
