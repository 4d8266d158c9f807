"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. A stage consumes the previous stage's output, processes text without
truncation, and passes extra columns through regardless of their names. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///mix
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline.llm import queries
from docketline.llm.decontamination import drop_contaminated
from docketline.llm.mixing import build_mix
from docketline.llm.pii.detection import mask_personal_data
from docketline.llm.quality.classifier import quality_score
from docketline.llm.simhash import drop_near_duplicates
from docketline.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold.

    Scores depend only on text (null is treated as empty), so duplicates score alike. Without labels, all rows are kept.
    """
    model = queries.quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score("text", model) >= queries.MIN_QUALITY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near or exact duplicates.

    The row with the smallest id is kept (nulls last). All null texts and texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark.

    Matching depends only on text, so duplicates are kept or dropped together. Null and empty texts are kept.
    """
    return drop_contaminated(
        docs,
        queries.read_table(spark, sf_dir, "benchmark"),
        queries.BENCHMARK_WINDOW_WORDS,
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row and recompute ``n_chars`` from the redacted text.

    All rows are kept, including duplicates and rows with a null id. Null text stays null and has a null length.
    """
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, numbered in ``copy``.

    A null source is its own group, and duplicates each count towards their source. Null or wordless texts are excluded.
    """
    return build_mix(docs, queries.MIX)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, arguments.data_dir).write.parquet(arguments.output)
