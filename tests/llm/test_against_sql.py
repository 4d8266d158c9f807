import pytest

from docketline.llm import plain_sql, queries
from tests.support import assert_same_rows, run_duckdb_query


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.benchmark_contamination,
            plain_sql.BENCHMARK_CONTAMINATION,
            id="benchmark",
        ),
        pytest.param(queries.url_verdicts, plain_sql.URL_VERDICTS, id="urls"),
        pytest.param(
            queries.repeated_passages, plain_sql.REPEATED_PASSAGES, id="passages"
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    assert_same_rows(query(spark, corpus_dir), run_duckdb_query(corpus_dir, statement))
