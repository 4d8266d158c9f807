"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from docketline.llm import queries
from docketline.llm.mixing import build_mix
from docketline.llm.pii.detection import find_personal_data, mask_personal_data
from tests.support import configured


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with auto-broadcast joins and AQE disabled."""

    def get_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield get_plan


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.token_counts, queries.url_verdicts]
)
def test_row_level_queries_evaluate_udf_once_without_shuffle(
    spark, odd_corpus_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_corpus_dir))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_url_filter_prunes_html_column(spark, odd_corpus_dir, plan_of):
    assert "html" not in plan_of(queries.url_verdicts(spark, odd_corpus_dir))


def test_decontamination_runs_in_jvm_without_shuffling_fingerprints(
    spark, odd_corpus_dir, plan_of
):
    plan = plan_of(queries.benchmark_contamination(spark, odd_corpus_dir))
    assert not re.search(r"Python|Arrow|hashpartitioning\(k#", plan)


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_pii_operators_run_in_jvm_with_one_scan_and_no_shuffle(
    spark, odd_corpus_dir, plan_of, operator
):
    plan = plan_of(operator(queries.read_table(spark, odd_corpus_dir, "documents")))
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("FileScan") == 1


def test_build_mix_does_not_shuffle_text(spark, odd_corpus_dir, plan_of):
    plan = plan_of(
        build_mix(queries.read_table(spark, odd_corpus_dir, "documents"), queries.MIX)
    )
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"]


def test_passage_dedup_shuffles_text_once(spark, odd_corpus_dir, plan_of):
    plan = plan_of(queries.repeated_passages(spark, odd_corpus_dir))
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L, text#", plan)) == 2
