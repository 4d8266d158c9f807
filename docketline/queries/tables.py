"""Access to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from docketline import schemas
from docketline.sources.files import Location, column_types
from docketline.sources.queue import read_file_deliveries
from docketline.sources.scratch import new_scratch_path
from docketline.sources.tables import (
    CASES,
    create_master,
    create_staging,
    open_master,
    record_retraction,
    get_retracted_periods,
    staging_table,
    exclude_retracted,
)


class Tables:
    """Table accessors for a warehouse or a directory with plain Parquet data at ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Location(spark, data_dir)

    def location(self, table: str) -> str:
        return (
            self.folder / (table if self._is_live(table) else f"{table}.parquet")
        ).path

    @property
    def master(self) -> DataFrame:
        return self._master("case_master")

    @property
    def prior_master(self) -> DataFrame:
        return self._master("case_master_prior")

    @property
    def staging(self) -> DataFrame:
        if self._is_live("case_staging"):
            return staging_table(self.spark, self.location("case_staging")).read()
        return self._plain("case_staging", schemas.UPDATES)

    @property
    def mergeable_staging(self) -> DataFrame:
        """Staged rows eligible for merging, excluding those retracted from a live master."""
        if self._is_live("case_master"):
            return exclude_retracted(
                self.staging, open_master(self.spark, self.location("case_master"))
            )
        return self.staging

    @property
    def messages(self) -> DataFrame:
        return self._plain("case_messages", schemas.MESSAGES)

    @property
    def transitions(self) -> DataFrame:
        return self._plain("procedure_transitions", schemas.TRANSITIONS)

    @property
    def merge_runs(self) -> DataFrame:
        return self._plain("merge_runs", schemas.MERGE_RUNS)

    @property
    def staging_stream(self) -> DataFrame:
        return staging_table(self.spark, self.location("case_staging")).stream()

    @property
    def message_stream(self) -> DataFrame:
        return read_file_deliveries(self.spark, self.location("case_messages"))

    def adoptable(self, table: str) -> str:
        """Return a plain Parquet path for seeding a scratch table. Only live tables are copied."""
        if not self._is_live(table):
            return self.location(table)
        copy_path = new_scratch_path(self.spark, table)
        df = (
            self.staging
            if table == "case_staging"
            else open_master(self.spark, self.location(table)).read(CASES)
        )
        df.write.parquet(copy_path)
        return copy_path

    def trial_master(self, table: str = "case_master") -> str:
        """Create a scratch master seeded with the table's rows and retractions, and return its path."""
        scratch_master = create_master(
            self.spark, new_scratch_path(self.spark, "master"), self.adoptable(table)
        )
        if self._is_live(table):
            for period in get_retracted_periods(
                open_master(self.spark, self.location(table))
            ):
                record_retraction(scratch_master, *period)
            scratch_master.commit()
        return scratch_master.location.path

    def readable_master(self) -> str:
        """Return a master path for read-only lookups: the live master if present, otherwise a scratch master."""
        return (
            self.location("case_master")
            if self._is_live("case_master")
            else self.trial_master()
        )

    def trial_staging(self, empty: bool = False) -> str:
        """Create a scratch staging table, seeded with the staged rows unless ``empty``, and return its path."""
        seed_path = None if empty else self.adoptable("case_staging")
        return create_staging(
            self.spark, new_scratch_path(self.spark, "staging"), seed_path
        ).location.path

    def _is_live(self, table: str) -> bool:
        return (self.folder / table).exists()

    def _master(self, table: str) -> DataFrame:
        if self._is_live(table):
            return open_master(self.spark, self.location(table)).read(CASES)
        return self._plain(table, schemas.MASTER)

    def _plain(self, table: str, schema: str) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.location(table))
            .select(*column_types(schema))
        )
