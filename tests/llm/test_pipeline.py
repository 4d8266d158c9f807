import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docketline.llm import queries
from docketline.sources.scratch import materialize
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, rows_of, read_table_rows


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    stage_dfs = [queries.read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduped, decontaminated, masked, mix = map(rows_of, stage_dfs)

    def get_ids(rows) -> list[int]:
        return sorted(row["doc_id"] for row in rows)

    overlaps = brute_force.benchmark_overlap(
        deduped, read_table_rows(corpus_dir, "benchmark"), 10
    )
    assert get_ids(filtered) == get_ids(
        rows_of(queries.quality_scores(spark, corpus_dir).filter("predicted = 1"))
    )
    assert get_ids(deduped) == get_ids(
        row
        for row in brute_force.simhash_groups(filtered)
        if row["doc_id"] == row["component_id"]
    )
    assert (
        get_ids(decontaminated)
        == get_ids(masked)
        == get_ids(row for row in overlaps if not row["n_hit"])
    )
    assert not any(
        brute_force.find_high_confidence_spans(row["text"]) for row in masked
    )

    words_before, words_after = (
        sum(len(brute_force.split_words(row["text"])) for row in rows)
        for rows in (masked, mix)
    )
    max_doc_words = max(
        (len(brute_force.split_words(row["text"])) for row in masked), default=0
    )
    assert abs(words_after - 1.5 * words_before) <= max_doc_words
    assert set(get_ids(mix)) <= set(get_ids(masked)) and {
        row["copy"] for row in mix
    } <= {1, 2}
    assert_same_rows(corpus_pipeline.run(spark, corpus_dir), mix)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, odd_corpus_dir, name, stage
):
    docs = queries.read_table(spark, odd_corpus_dir, "documents")
    docs = made_up.with_clashing_columns(
        docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    )
    rows = rows_of(stage(spark, docs, odd_corpus_dir))
    assert rows and all(
        row[column] == column
        for row in rows
        for column in made_up.COLLIDING_COLUMN_NAMES
    )
    assert list(rows[0]) == docs.columns + ["copy"] * (name == "mixing")
