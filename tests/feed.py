"""File source harness for streaming tests."""

from pathlib import Path

from docketline.sources.queue import read_file_deliveries
from docketline.sources.tables import staging_table
from docketline.streaming.runner import Schedule
from tests.made_up import write_table
from tests.support import stopped_at


class FileStreamHarness:
    """Manages the landing, output and checkpoint directories for a streaming query under test."""

    def __init__(self, spark, base_dir):
        self._spark = spark
        self._landing = base_dir / "landing"
        self._landing.mkdir()
        self.output = str(base_dir / "output")
        self.schedule = Schedule(str(base_dir / "checkpoint"))

    def add(self, table: str, rows: list[dict]) -> None:
        target_path = self._landing / f"{len(list(self._landing.iterdir()))}.parquet"
        Path(write_table(self._landing / "_incomplete", table, rows)).rename(
            target_path
        )

    @property
    def updates(self):
        return staging_table(self._spark, str(self._landing)).stream()

    @property
    def deliveries(self):
        return read_file_deliveries(self._spark, str(self._landing), files_per_batch=1)

    def in_interrupted_batches(
        self, table: str, rows: list[dict], start_query, *failure_point
    ) -> None:
        """Run three batches with restarts, failing the first just before ``failure_point`` and the second just after."""
        for batch_index in range(3):
            self.add(table, rows[batch_index::3])
            if batch_index < 2:
                with stopped_at(*failure_point, afterwards=bool(batch_index)):
                    start_query().awaitTermination()
            start_query().awaitTermination()
