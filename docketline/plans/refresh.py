"""End-to-end pipeline: load, ingest, merge and serve."""

from pyspark.sql import DataFrame, SparkSession

from docketline.operators.cases import summarise_cases
from docketline.plans.load import load_cases
from docketline.plans.merge import merge_new_staging, recorded_run
from docketline.sources.queue import read_file_deliveries
from docketline.sources.tables import CASES, open_master
from docketline.sources.warehouse import Warehouse
from docketline.streaming.ingest import stage_deliveries
from docketline.streaming.runner import Schedule


def refresh_cases(
    spark: SparkSession,
    warehouse: Warehouse,
    lines_location: str,
    messages_location: str,
    load_id: str,
    as_text: bool = False,
) -> DataFrame:
    """Load new cases, stage pending messages, run an incremental merge and return a summary of each case.

    Missing tables are created first. Every stage tracks its progress, so repeating the call after an
    interruption resumes the run without loading or staging anything twice.
    """
    warehouse.create(spark)
    load_cases(
        spark,
        lines_location,
        warehouse.master,
        warehouse.refused_lines,
        load_id,
        as_text,
    )

    deliveries = read_file_deliveries(spark, messages_location)
    schedule = Schedule(warehouse.checkpoint("ingest"))
    stage_deliveries(
        deliveries, warehouse.staging, warehouse.quarantine, schedule
    ).awaitTermination()

    with recorded_run(spark, warehouse.merge_runs):
        merge_new_staging(spark, warehouse.master, warehouse.staging)
    return summarise_cases(open_master(spark, warehouse.master).read(CASES))
