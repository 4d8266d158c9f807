"""The standard layout of all tables under a warehouse root folder."""

from pyspark.sql import SparkSession

from docketline.sources.files import Location
from docketline.sources.procedures import standard_transitions
from docketline.sources.tables import (
    create_master,
    create_staging,
    merge_runs_table,
    transitions_table,
)


class Warehouse:
    """Default table locations. Jobs take locations as arguments, so custom layouts also work."""

    def __init__(self, root: str):
        self.root = str(root).rstrip("/")
        self.master = f"{self.root}/case_master"
        self.staging = f"{self.root}/case_staging"
        self.archive = f"{self.root}/case_messages"
        self.transitions = f"{self.root}/procedure_transitions"
        self.merge_runs = f"{self.root}/merge_runs"
        self.quarantine = f"{self.root}/quarantine"
        self.recoveries = f"{self.root}/recoveries"
        self.refused_lines = f"{self.root}/refused_lines"
        self.merge_audit = f"{self.root}/merge_audit"
        self.outbox = f"{self.root}/outbox"
        self.change_feed = f"{self.root}/change_feed"
        self.dashboard = f"{self.root}/dashboard"

    def live_table(self, stream_name: str) -> str:
        return f"{self.root}/live/{stream_name}"

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def versioned_locations(self, spark: SparkSession) -> list[str]:
        """Return the locations where each commit creates a new version and retains the previous ones."""
        stream_names = Location(spark, f"{self.root}/live").names()
        return [
            self.master,
            self.change_feed,
            self.dashboard,
            *map(self.live_table, stream_names),
        ]

    def create(
        self,
        spark: SparkSession,
        adopt_master: str | None = None,
        adopt_staging: str | None = None,
    ) -> None:
        """Create any missing tables that the jobs require.

        Master and staging start empty, or reference existing Parquet data without copying or modifying it.
        """
        create_master(spark, self.master, adopt_master)
        create_staging(spark, self.staging, adopt_staging)
        merge_runs_table(spark, self.merge_runs).create()

    def add_standard_rules(self, spark: SparkSession) -> None:
        """Write the standard procedure rules, once, for the reports and alerts that check conformance."""
        transitions_table(spark, self.transitions).create().append(
            standard_transitions(spark), "standard"
        )
