"""Column expressions and joins shared by the corpus operators.

A document table has an integer ``doc_id`` and a string ``text``. Operators select the columns they need
first, so extra columns may have any name.
"""

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.functions.columns import ColumnOrName

# A word is a run of characters other than ASCII whitespace, unless an operator specifies otherwise.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Zero-based, end-exclusive ranges of word or byte positions in a text.
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(pattern)).cast("bigint")


def document_join_key(*extra_keys: str) -> Column:
    """Build a join key from a row's id, its text hash and any ``extra_keys`` columns.

    The key is never null and distinguishes different texts with the same id, so results always join back
    to the text they were computed from. Only duplicate rows share a key.
    """
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        *extra_keys,
    )


def join_results(
    docs: DataFrame, results: DataFrame, *extra_keys: str, how: str = "left"
) -> tuple[DataFrame, Column]:
    """Join ``docs`` to ``results``, which has one row per ``document_join_key(*extra_keys)``.

    The results are added as a single struct column, uniquely named to avoid colliding with columns of ``docs``.
    """
    name = f"findings_{uuid.uuid4().hex}"
    result_col = F.col(name)
    return (
        docs.join(
            results.select(F.struct("*").alias(name)),
            document_join_key(*extra_keys) == result_col["document"],
            how,
        ),
        result_col,
    )


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the rows whose ``document_join_key(*extra_keys)`` is not in the materialized ``exclusions`` table."""
    return (
        docs
        if exclusions.isEmpty()
        else join_results(
            docs, exclusions.select("document"), *extra_keys, how="left_anti"
        )[0]
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that names may contain special characters."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def join_results_and_deduplicate(
    docs: DataFrame, results: DataFrame, *extra_keys: str
) -> tuple[DataFrame, Column]:
    """Inner-join materialized ``results`` using ``join_results``, keeping one row per matched document.

    This aggregates the full texts, so ``results`` should list only duplicated documents. If it is empty, ``docs``
    is not read. Among rows that differ only in other columns, the one that sorts first as a string is kept.
    """
    joined, result_col = join_results(
        docs,
        results.limit(0) if results.isEmpty() else results,
        *extra_keys,
        how="inner",
    )
    first_row = F.min_by(
        F.struct("*"), F.struct(*quoted_columns(docs.drop("text"))).cast("string")
    )
    return (
        joined.groupBy(result_col["document"])
        .agg(first_row.alias("row"))
        .select("row.*"),
        result_col,
    )
