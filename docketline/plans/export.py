"""Export the master as Parquet and JSON Lines for downstream tools."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from docketline.operators.case_files import to_case_files
from docketline.schemas import MASTER_COLUMNS
from docketline.sources.files import Location
from docketline.sources.tables import CASES, open_master


@dataclass(frozen=True)
class ExportLocations:
    """Output paths of an export: Parquet ``cases`` in the declared schema, and UTF-8 ``lines`` for a bulk load."""

    cases: str
    lines: str
    master_version: int


def export_master(
    spark: SparkSession, master_location: str, export_location: str
) -> ExportLocations:
    """Write the latest master version in both formats, one row or line per case, without a shuffle.

    Each export is a numbered directory, published by an atomic rename, that supersedes the previous one,
    so readers should use the highest number. An interrupted run leaves the previous export intact.
    """
    master = open_master(spark, master_location)
    export_root = Location(spark, export_location)
    export_number = 1 + max(
        (int(name) for name in export_root.names() if name.isdecimal()), default=0
    )
    export_dir = export_root / f"{export_number:010d}"
    cases = master.read(CASES).select(*MASTER_COLUMNS)
    temp_dir = export_dir.pending()
    cases.write.parquet((temp_dir / "cases").path)
    to_case_files(cases).write.text((temp_dir / "lines").path)
    (temp_dir / "about.json").create_json(
        {"master": master.location.qualified(), "master_version": master.version}
    )
    temp_dir.move_to(export_dir)
    return ExportLocations(
        (export_dir / "cases").path, (export_dir / "lines").path, master.version
    )
