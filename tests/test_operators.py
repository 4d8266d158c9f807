"""Tests that operators which split skewed groups across tasks match the result of processing each group in order."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docketline import settings
from docketline.operators.quantiles import duration_quantiles
from docketline.operators.skew import HotCases, with_preceding_max
from tests.support import assert_same_rows, configured, rows_of


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.mark.parametrize(
    "crowded_above", [10, 1_000_000], ids=["subdivided", "not subdivided"]
)
def test_quantiles_match_nearest_rank_values(spark, table, crowded_above):
    rng = random.Random(5)
    groups = {
        "spread": [rng.randrange(10**13) for _ in range(501)],
        "within a second": [10**12 + rng.randrange(10**6) for _ in range(2_000)],
        "equal": [0] * 100 + [None],
        "never measured": [None, None],
        None: [7],
    }
    quantiles = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "p90": Fraction(9, 10)}
    expected = []
    for name, durations in groups.items():
        non_null = sorted(duration for duration in durations if duration is not None)
        stats = dict.fromkeys([*quantiles, "mean", "max"])
        if non_null:
            stats = {
                label: non_null[math.ceil(q * len(non_null)) - 1]
                for label, q in quantiles.items()
            }
            stats |= {"mean": sum(non_null) / len(non_null), "max": non_null[-1]}
        expected.append(
            {"name": name, "n_rows": len(durations), "n": len(non_null), **stats}
        )

    df = table(
        [
            {"name": name, "micros": micros}
            for name, durations in groups.items()
            for micros in durations
        ]
    )
    with configured(spark, {settings.HOT_CASE_THRESHOLD.key: crowded_above}):
        assert_same_rows(
            duration_quantiles(df, ["name"], "micros", **quantiles), expected
        )


@pytest.mark.usefixtures("small_limits")
def test_running_max_propagates_across_hot_case_partitions(table):
    rng, expected = random.Random(6), []
    for ref, n_rows in (("hot", 900), ("also hot", 50), ("ordinary", 5)):
        values = [i + rng.randrange(300) for i in range(n_rows)]
        for i, preceding_max in enumerate([None, *accumulate(values[:-1], max)]):
            expected.append(
                {
                    "case_ref": ref,
                    "number": i,
                    "value": values[i],
                    "before": preceding_max,
                }
            )
    df = table(rng.sample(expected, len(expected))).drop("before")
    assert_same_rows(
        with_preceding_max(
            df, ["number"], "value", "before", HotCases.among(df, F.lit(1))
        ),
        expected,
    )


@pytest.mark.usefixtures("small_limits")
def test_shuffle_join_distributes_hot_case_across_partitions(spark, table):
    ref = (
        F.when(F.col("id") < 5, "ordinary")
        .when(F.col("id") < 10, "unknown")
        .otherwise("hot")
    )
    df = spark.range(1_000, numPartitions=16).withColumn("case_ref", ref)
    courts_df = table(
        [{"case_ref": "hot", "court": 1}, {"case_ref": "ordinary", "court": 2}]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = HotCases.among(df, F.lit(1)).join(df, courts_df, "inner")
        assert_same_rows(joined_df, df.join(courts_df, "case_ref"))
        partition_ids = {
            row["task"]
            for row in rows_of(joined_df.withColumn("task", F.spark_partition_id()))
            if row["court"] == 1
        }
    assert len(partition_ids) >= min(2, spark.sparkContext.defaultParallelism)


@pytest.mark.usefixtures("small_limits")
def test_shuffle_join_distributes_hot_cases_beyond_max_named_limit(spark, table):
    df = spark.range(3_000, numPartitions=16).withColumn(
        "case_ref", (F.col("id") % 3).cast("string")
    )
    courts_df = table([{"case_ref": ref, "court": 1} for ref in "012"])
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            settings.MAX_NAMED_HOT_CASES.key: 1,
        },
    ):
        joined_df = HotCases.among(df, F.lit(1)).join(df, courts_df, "inner")
        assert_same_rows(joined_df, df.join(courts_df, "case_ref"))
        joined_rows = rows_of(joined_df.withColumn("task", F.spark_partition_id()))
    for ref in "012":
        partition_ids = {row["task"] for row in joined_rows if row["case_ref"] == ref}
        assert len(partition_ids) >= min(2, spark.sparkContext.defaultParallelism)
