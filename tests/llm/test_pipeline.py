"""Test that each stage removes exactly the bad records seeded for it. Toxic words are synthetic."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import generate_text, with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, rows_of
from tillworth.llm.corpus import read_corpus
from tillworth.scratch import materialize

CLEAN_TEXTS = {doc_id: generate_text(doc_id) for doc_id in range(120)}
BENCHMARK_QUESTION = generate_text(9000, 30)
BAD_TEXTS_BY_STAGE = {
    "toxicity": {
        200 + n: f"{generate_text(200 + n)} You blarg, you snerk." for n in range(60)
    },
    "quality_rules": {
        300: None,
        301: "",
        302: generate_text(302).upper(),
        303: "the same again " * 50,
    },
    "near_duplicates": {
        400: CLEAN_TEXTS[1],
        401: f"{CLEAN_TEXTS[2]} And more.",
        402: CLEAN_TEXTS[2].lower(),
    },
    "decontamination": {500: f"{generate_text(500)} {BENCHMARK_QUESTION}"},
}


@pytest.fixture(scope="module")
def planted_corpus(tmp_path_factory) -> str:
    texts = CLEAN_TEXTS | {
        doc_id: text
        for bad_texts in BAD_TEXTS_BY_STAGE.values()
        for doc_id, text in bad_texts.items()
    }
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "en", "hot", len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, 1, int(doc_id >= 200))
            for doc_id in (*range(100), *range(200, 250))
        ],
        benchmark=[(1, BENCHMARK_QUESTION)],
    )


def test_each_stage_removes_only_its_own_bad_records(spark, planted_corpus):
    conflicting_cols = (
        "score predicted kept class_id contaminated length offset".split()
    )
    docs = with_conflicting_columns(
        read_corpus(spark, planted_corpus), *conflicting_cols
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(BAD_TEXTS_BY_STAGE)
    for name, stage in filter_stages:
        filtered_docs = materialize(stage(spark, docs, planted_corpus))
        assert filtered_docs.dtypes == docs.dtypes
        assert_same_rows(
            filtered_docs, docs.where(~docs.doc_id.isin(*BAD_TEXTS_BY_STAGE[name]))
        )
        docs = filtered_docs
    assert rows_of(pack(spark, docs, planted_corpus).select("doc_id")) == [
        (n,) for n in CLEAN_TEXTS
    ]


@pytest.mark.parametrize(
    "corpus, kept", [("odd_corpus", {-5, 100, None}), ("empty_corpus", set())]
)
def test_full_run_cleans_up_intermediate_output(
    spark, request, tmp_path, monkeypatch, corpus, kept
):
    materialize(spark.range(1))
    monkeypatch.setattr("tillworth.scratch.shared_folder", lambda _: str(tmp_path))
    pieces = corpus_pipeline.run(spark, request.getfixturevalue(corpus))
    assert {row.doc_id for row in pieces.collect()} == kept
    assert [path.name.split("-")[0] for path in Path(tmp_path).iterdir()] == ["packing"]
