"""Tests that sketch-based estimates stay within their error bounds, compared with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docketline.queries import reports
from docketline.reports import arrivals
from tests.support import rows_of, read_table_rows


def test_active_cases_are_within_five_percent(spark, data_dir):
    refs_by_period = defaultdict(list)
    for row in read_table_rows(data_dir, "case_staging"):
        date = row["ingestion_timestamp"].date()
        for period in (("day", date), ("month", date.replace(day=1)), ("all", None)):
            refs_by_period[period].append(row["case_ref"])

    estimates = rows_of(reports.approx_active_cases(spark, data_dir))
    assert len(estimates) == len(refs_by_period)
    for row in estimates:
        staged_refs = refs_by_period[row["grain"], row["period_start"]]
        assert row["staged_rows"] == len(staged_refs)
        assert row["approx_refs"] == pytest.approx(
            len(set(staged_refs)), rel=0.05, abs=2
        )


def test_active_cases_stay_accurate_at_high_cardinality(spark):
    staging_df = spark.range(600_000).select(
        F.hex(F.col("id") % 300_000).alias("case_ref"),
        F.expr("TIMESTAMP_NTZ '2024-06-01' AS ingestion_timestamp"),
    )
    estimates = {
        row["approx_refs"] for row in rows_of(arrivals.approx_active_cases(staging_df))
    }
    deduplicated_estimates = {
        row["approx_refs"]
        for row in rows_of(arrivals.approx_active_cases(staging_df.distinct()))
    }
    assert estimates == deduplicated_estimates
    assert list(estimates) == [pytest.approx(300_000, rel=0.05)]


def test_latency_quantile_rank_error_is_within_half_percent(spark, data_dir):
    latencies = defaultdict(list)
    for row in read_table_rows(data_dir, "case_staging"):
        ingestion_ts = row["ingestion_timestamp"]
        for element in row["cuantia"] + row["estado"]:
            if element["ts"]:
                latencies[ingestion_ts.date().replace(day=1)].append(
                    (ingestion_ts - element["ts"]).total_seconds()
                )

    estimates = rows_of(reports.approx_latency_quantiles(spark, data_dir))
    assert len(estimates) == len(latencies)
    for row in estimates:
        sorted_latencies = sorted(latencies[row["ingestion_month"]])
        assert row["n_elements"] == len(sorted_latencies)
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_seconds"]
            assert (
                bisect_left(sorted_latencies, estimate) / len(sorted_latencies)
                <= percentile / 100 + 0.005
            )
            assert (
                bisect_right(sorted_latencies, estimate) / len(sorted_latencies)
                >= percentile / 100 - 0.005
            )


def test_detects_all_hot_cases_without_false_positives(spark, data_dir):
    counts = Counter(
        row["case_ref"] for row in read_table_rows(data_dir, "case_staging")
    )
    hot_cases = {
        row["case_ref"]: row
        for row in rows_of(reports.approx_hot_cases(spark, data_dir))
    }
    assert {
        ref for ref, row_count in counts.items() if row_count >= 0.005 * counts.total()
    } <= hot_cases.keys()
    for ref, row in hot_cases.items():
        assert row["approx_rows"] == counts[ref] >= 0.004 * counts.total()
        assert row["total_rows"] == counts.total()


def test_detects_hot_case_in_long_tail_of_unique_refs(spark):
    ref_col = F.when(F.col("id") % 200 == 0, "hot").otherwise(F.hex("id"))
    hot_cases_df = arrivals.approx_hot_cases(
        spark.range(200_000, numPartitions=7).select(ref_col.alias("case_ref"))
    )
    assert hot_cases_df.collect() == [("hot", 1_000, 200_000)]
