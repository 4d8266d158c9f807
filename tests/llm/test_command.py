import pyarrow.parquet as pq

from docketline.llm import queries
from docketline.llm.__main__ import main
from tests.support import assert_same_rows


def test_cli_writes_full_query_result(spark, odd_corpus_dir, tmp_path):
    main(["url_verdicts", odd_corpus_dir, str(tmp_path / "verdicts")])
    assert_same_rows(
        pq.read_table(tmp_path / "verdicts").to_pylist(),
        queries.url_verdicts(spark, odd_corpus_dir),
    )
