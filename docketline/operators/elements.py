"""Explode nested rows into long format, with one row per array element.

Grouping exploded rows by the whole element distributes even the most skewed case evenly across tasks,
and duplicate elements are combined map-side before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketline.functions.timelines import AMOUNT, STATE

ELEMENT_KEY = ("case_ref", "kind", "estado", "importe", "ts")
STEP_KEY = ("case_ref", "estado", "ts")


def elements(df: DataFrame, *keep_cols: str, keep_empty: bool = False) -> DataFrame:
    """Explode both arrays into ``keep_cols``, kind ('amount' or 'state'), pos (1-based per array), estado, importe, ts.

    With ``keep_empty``, a row with two empty arrays yields one row in which the five element columns are null.
    """
    n_amounts = F.array_size("cuantia.ts")
    index = F.col("index").cast("bigint")
    # Amounts come first, followed by states; arrays_zip pads the shorter arrays with nulls.
    zipped = F.arrays_zip(
        F.concat(
            F.array_repeat(F.lit(None).cast("string"), n_amounts), "estado.estado"
        ).alias("estado"),
        F.col("cuantia.importe").alias("importe"),
        F.concat("cuantia.ts", "estado.ts").alias("ts"),
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded_df = df.withColumn("first_state", n_amounts).select(
        *keep_cols, "first_state", explode(zipped).alias("index", "item")
    )
    is_amount = index < F.col("first_state")
    kind = F.when(is_amount, AMOUNT.kind).when(~is_amount, STATE.kind)
    pos = 1 + F.when(is_amount, index).otherwise(index - F.col("first_state"))
    return exploded_df.select(
        *keep_cols, kind.alias("kind"), pos.alias("pos"), "item.*"
    )


def explode_with_latest_flag(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Apply ``elements`` and flag the last element of each array as ``is_latest``. The arrays must be sorted."""
    lengths = {"n_states": STATE.length(), "n_amounts": AMOUNT.length()}
    array_length = F.when(F.col("kind") == STATE.kind, F.col("n_states")).otherwise(
        F.col("n_amounts")
    )
    exploded_df = elements(df.withColumns(lengths), *keep_cols, *lengths)
    return exploded_df.withColumn("is_latest", F.col("pos") == array_length).drop(
        *lengths
    )


def explode_steps(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return case_ref, ``keep_cols``, estado and ts for each state element with no null fields."""
    return df.select("case_ref", *keep_cols, F.inline_outer("estado")).dropna(
        subset=["estado", "ts"]
    )


def deduplicate_staged_steps(staging: DataFrame) -> DataFrame:
    """Deduplicate staged steps, keeping the earliest ingestion timestamp as ``first_ingested``."""
    steps = explode_steps(staging, "ingestion_timestamp")
    return steps.groupBy(*STEP_KEY).agg(
        F.min("ingestion_timestamp").alias("first_ingested")
    )
