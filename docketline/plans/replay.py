"""Point-in-time reconstruction of case timelines for auditing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docketline.operators.merge import build_timelines
from docketline.sources.snapshots import Snapshot
from docketline.sources.tables import staging_table

TIMELINES = "timelines"


def replay_timelines(
    spark: SparkSession, staging_location: str, output_location: str, as_of: datetime
) -> DataFrame:
    """Write and return each ref's nested timelines, built from rows ingested up to and including ``as_of``."""
    output = Snapshot(spark, output_location)
    output.replace(
        TIMELINES,
        build_timelines(staging_table(spark, staging_location).read(until=as_of)),
    )
    output.marks["as_of"] = as_of.isoformat()
    output.commit()
    return output.read(TIMELINES)
