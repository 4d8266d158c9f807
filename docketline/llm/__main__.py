"""Run one corpus query with its production settings and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from docketline.llm import queries

QUERIES = (
    queries.quality_scores,
    queries.token_counts,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.source_mix,
    queries.repeated_passages,
    queries.embedding_duplicates,
    queries.personal_data,
    queries.repeated_bytes,
    queries.simhash_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m docketline.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.add_argument(
            "data_dir", help="the folder with the tables, each at <table>.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    builder = SparkSession.builder.appName(options.name).config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    options.query(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
