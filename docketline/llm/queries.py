"""The corpus operators with their production settings, as functions of ``(spark, data_dir)``.

``data_dir`` holds Parquet data at ``<table>.parquet``. Each function reads whole tables and returns one
row per input row, with texts and lists reduced to digests that are cheap to store and compare between runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline.llm.decontamination import benchmark_overlap
from docketline.llm.embeddings.dedup import near_duplicate_embeddings
from docketline.llm.mixing import MixConfig, plan_mix
from docketline.llm.pii.detection import find_personal_data
from docketline.llm.quality.classifier import (
    QualityModel,
    quality_score,
    train_quality_model,
)
from docketline.llm.simhash import near_duplicate_groups
from docketline.llm.substring_dedup import remove_repeated_passages
from docketline.llm.suffix_dedup import remove_repeated_bytes
from docketline.llm.summaries import compact_partitions
from docketline.llm.texts import null_to_empty
from docketline.llm.tokens.counting import token_count
from docketline.llm.url_filter import UrlRule, apply_url_rules

MIN_QUALITY = 0.3
FOLDS = 5
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
BENCHMARK_WINDOW_WORDS = 10
PASSAGE_WORDS = 50
REPEAT_BYTES = 400
MIN_COSINE = 0.98
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)

SITE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Block hosts containing common spam keywords, and software downloads. These apply only if no site rule matches.
SPAM_RULES = (
    *(
        UrlRule("block", f"*{word}*", priority=-1)
        for word in ("casino", "-pills", "porn", "viagra")
    ),
    *(
        UrlRule("block", "*", f"/*.{extension}$", priority=-1)
        for extension in ("apk", "exe", "torrent")
    ),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model, excluding the labels of the held-out fold."""
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, and flag the held-out fold so scores can be evaluated against unseen labels.

    A row with a null id belongs to no fold, so it is not held out.
    """
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(
        "text", quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document, and flag documents that exceed the context window.

    The tokenizer is read from ``tokenizer_dir``, which defaults to the local directory in ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, data_dir, "documents")
    base_uri = tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    n_bytes = F.octet_length(null_to_empty("text")).cast("bigint")
    n_tokens = token_count(docs, f"{base_uri}/{TOKENIZER_FILE}")
    counts = docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, and identify the matching items."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return compact_partitions(
        benchmark_overlap(docs, items, BENCHMARK_WINDOW_WORDS)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site ``rule``, falling back to a ``spam_rule``. The default is to allow."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), SITE_RULES + SPAM_RULES
    )
    rule = F.col("rule")
    is_site_rule = F.col("priority") >= 0
    site_rule = F.when(is_site_rule, rule).alias("rule")
    spam_rule = F.when(~is_site_rule, rule).alias("spam_rule")
    return verdicts.select("page_id", "host", "path", site_rule, "verdict", spam_rule)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, including repeats."""
    plan = compact_partitions(plan_mix(read_table(spark, data_dir, "documents"), MIX))
    n_sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that also appear in an earlier document, and hash the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    return compact_partitions(
        deduped.select(
            "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
        )
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, and mark the first of each group as ``kept``."""
    groups = near_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )
    is_representative = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return groups.rows.withColumns(
        {"kept": is_representative, "audited_recall": F.lit(groups.recall)}
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The counts and the digest cover only spans flagged ``is_certain``."""
    detections = compact_partitions(
        find_personal_data(read_table(spark, data_dir, "documents"))
    )
    certain_spans = F.filter("spans", lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of long repeated byte sequences, and hash the remaining bytes."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    )
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return compact_partitions(
        deduped.select(
            "doc_id",
            "n_bytes",
            "n_removed",
            n_spans,
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    hex_fingerprint = F.format_string("%016x", "fingerprint")
    return compact_partitions(groups).select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
