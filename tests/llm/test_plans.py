"""Test corpus query plans for shuffles and Python UDFs, and recovery from lost shuffle files."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import read_corpus_texts
from tests.support import rows_of
from tests.test_lost_executors import delete_alternate_shuffle_files
from tillworth.llm import queries
from tillworth.llm.corpus import read_corpus
from tillworth.llm.decontamination import remove_contaminated
from tillworth.llm.quality import remove_low_quality


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.document_licenses])
def test_rule_based_queries_have_no_python_udf_or_shuffle(
    spark, sample_dir, capsys, query
):
    plan = get_query_plan(query(spark, sample_dir), capsys)
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.page_texts, queries.toxicity_scores],
)
def test_text_queries_use_one_arrow_udf_and_no_shuffle(
    spark, sample_dir, capsys, query
):
    plan = get_query_plan(query(spark, sample_dir), capsys)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_filters_evaluate_each_text_once(spark, sample_dir, capsys):
    documents = read_corpus(spark, sample_dir)
    assert (
        get_query_plan(remove_low_quality(documents), capsys).count(
            "regexp_extract_all"
        )
        == 1
    )
    decontaminated = remove_contaminated(
        documents, read_corpus(spark, sample_dir, "benchmark")
    )
    assert get_query_plan(decontaminated, capsys).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query",
    [queries.balanced_shards, queries.cross_entropy_scores, queries.token_records],
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, odd_corpus, as_if_large, query
):
    result = query(spark, odd_corpus)
    before = rows_of(result.collect())
    delete_alternate_shuffle_files(spark)
    assert rows_of(result.collect()) == before


def test_executors_do_not_need_package_installed(sample_dir, tmp_path):
    root = str(Path(queries.__file__).parents[2])
    script = f"import sys; sys.path += [{root!r}]; from tillworth.llm.__main__ import main; main()"
    options = ["token_records", "--corpus", sample_dir, "--save-as", "result"]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script, *options]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
    assert len(pq.read_table(tmp_path / "result")) == len(read_corpus_texts(sample_dir))
