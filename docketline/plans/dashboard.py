"""The four aggregate tables that back the dashboard."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline.functions.timelines import ordered_states
from docketline.functions.times import truncate_to_month
from docketline.sources.scratch import materialize
from docketline.sources.snapshots import Snapshot
from docketline.sources.tables import CASES, open_master


def build_dashboard_panels(master: DataFrame) -> dict[str, DataFrame]:
    """Build the (label, estado, n) panels: cases by procedure and by court, steps by procedure and by month.

    The histories make up most of the master, so they are scanned once for both step panels.
    """
    cases = master.withColumns({"estado": F.lit(None).cast("string"), "n": F.lit(1)})
    step_counts = materialize(
        master.select("procedimiento", F.inline(ordered_states()))
        .groupBy("procedimiento", "estado", truncate_to_month("ts").alias("month"))
        .agg(F.count("*").alias("n"))
        .withColumn(
            "month", F.format_string("%04d-%02d", F.year("month"), F.month("month"))
        )
    )

    def build_panel(df: DataFrame, label_col: str) -> DataFrame:
        return df.groupBy(F.col(label_col).alias("label"), "estado").agg(
            F.sum("n").alias("n")
        )

    return {
        "procedure": build_panel(cases, "procedimiento"),
        "court": build_panel(cases, "juzgado"),
        "state": build_panel(step_counts, "procedimiento"),
        "month": build_panel(step_counts, "month"),
    }


def refresh_dashboard(
    spark: SparkSession, master_location: str, dashboard_location: str
) -> DataFrame:
    """Atomically rebuild all panels from a single master version and return their rows."""
    master = open_master(spark, master_location)
    dashboard = Snapshot(spark, dashboard_location)
    panels = build_dashboard_panels(master.read(CASES))
    for name, panel_df in panels.items():
        dashboard.replace(name, panel_df)
    dashboard.marks["master_version"] = master.version
    dashboard.commit()
    return reduce(
        DataFrame.union,
        [
            dashboard.read(name).select(F.lit(name).alias("panel"), "*")
            for name in panels
        ],
    )
