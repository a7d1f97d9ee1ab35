"""Test quality counts against reference SQL, and each rule against a text that violates it."""

import random

import pytest

from tests.llm.support import (
    WORDS,
    create_documents_df,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of
from tillworth.llm.corpus import read_corpus
from tillworth.llm.quality import QualityRule, evaluate_quality, remove_low_quality
from tillworth.llm.queries import quality_verdicts
from tillworth.llm.queries_sql import QUALITY_BASE_COUNTS

VALID_TEXT = generate_text(1)
SENTENCES = [generate_text(seed, 10) for seed in range(8)]
RULE_VIOLATIONS = {
    "too_short": generate_text(1, 19),
    "repetitive": f"{VALID_TEXT} {VALID_TEXT}",
    "odd_word_length": " ".join(f"the {word * 5}" for word in WORDS[:30]),
    "symbols": VALID_TEXT.replace(" ", " | "),
    "few_letters": " ".join(f"the {number}" for number in range(1000, 1030)),
    "shouting": VALID_TEXT.upper(),
    "no_stop_words": " ".join(WORDS[:50]),
    "duplicate_lines": "".join(f"{text}\nRead on\nShare\n" for text in SENTENCES),
    "bullet_list": "".join(f" • {text}\n" for text in SENTENCES),
    "teasers": "".join(f"{text}..\r\n" for text in SENTENCES),
}


def assert_counts_match_sql(spark, data_dir: str) -> None:
    expected = run_corpus_sql(data_dir, QUALITY_BASE_COUNTS)
    result = quality_verdicts(spark, data_dir).toArrow()
    assert result.schema.names[:8] == [*expected.schema.names, "kept"]
    assert result.schema.types[:7] == expected.schema.types
    assert_same_rows(result.select(expected.schema.names), expected)
    assert (True, True) not in rows_of(result.select(["base_failed", "kept"]))


def test_query_matches_reference_sql(spark, any_corpus):
    assert_counts_match_sql(spark, any_corpus)


def test_overlapping_repeats_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n"], k=rng.randrange(45)))
        for _ in range(300)
    ]
    assert_counts_match_sql(spark, write_corpus(tmp_path, documents=enumerate(texts)))


def test_each_rule_flags_its_violation(spark):
    evaluated = evaluate_quality(
        create_documents_df(spark, [VALID_TEXT, *RULE_VIOLATIONS.values(), None])
    ).orderBy("doc_id")
    failures = [
        [],
        *[[name] for name in RULE_VIOLATIONS],
        ["too_short", "odd_word_length", "few_letters"],
    ]
    expected = [(names, not names) for names in failures]
    assert evaluated.select("failed_rules", "kept").collect() == expected


def test_rule_thresholds_are_inclusive(spark):
    rules = [
        QualityRule("length", "words", least=2, most=3),
        QualityRule("signs", "symbols_per_word", most=0.5),
    ]
    texts = ["a", "a b", "a b c", "a b c d", "a# b", "a# b#"]
    valid_documents = evaluate_quality(create_documents_df(spark, texts), rules).where(
        "kept"
    )
    assert rows_of(valid_documents.select("doc_id")) == [(1,), (2,), (4,)]
    assert evaluate_quality(create_documents_df(spark, [None]), []).first().kept


def test_rejects_rule_with_unknown_metric(spark):
    with pytest.raises(ValueError, match="must bound one of"):
        evaluate_quality(
            create_documents_df(spark, []), [QualityRule("odd", "beauty", least=1)]
        )


def test_filter_leaves_valid_rows_unchanged(spark):
    documents = with_conflicting_columns(
        create_documents_df(spark, [VALID_TEXT, "", VALID_TEXT]), "kept", "n_words"
    )
    assert_same_rows(remove_low_quality(documents), documents.where("doc_id <> 1"))


def test_quality_verdicts_agree_with_labels(spark, medium_dir):
    labels = read_corpus(spark, medium_dir, "labels")
    pdf = quality_verdicts(spark, medium_dir).join(labels, "doc_id").toPandas()
    assert pdf.kept[(pdf.quality == 1) & ~pdf.base_failed].mean() > 0.99
    assert pdf.kept[pdf.quality == 0].mean() < 0.05
