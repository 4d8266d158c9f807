"""Bulk load new cases into the master."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline import schemas
from docketline.functions.columns import dataset_fingerprint
from docketline.functions.timelines import AMOUNT, STATE
from docketline.operators.case_files import parse_case_files
from docketline.operators.joins import lookup
from docketline.operators.skew import repartition_small_input
from docketline.sources.log_table import validate_batch_name
from docketline.sources.scratch import materialize
from docketline.sources.snapshots import Snapshot, commit_change
from docketline.sources.tables import CASES, open_master, refused_lines_table

log = logging.getLogger(__name__)

_LAST_LOAD = "last_load"


@dataclass(frozen=True)
class LoadReport:
    """Result of a load. ``lines`` has each line's error or parsed case, and whether its ref was already in the master."""

    loaded: int
    refused: int
    lines: DataFrame = field(repr=False)


def read_lines(spark: SparkSession, location: str, as_text: bool = False) -> DataFrame:
    """Read the load input from a Parquet table of numbered lines or from JSON Lines files."""
    if as_text:
        return (
            spark.read.text(location)
            .select(F.monotonically_increasing_id(), "value")
            .toDF("line_id", "line_text")
        )
    return spark.read.schema(schemas.LOAD_LINES).parquet(location)


def load_cases(
    spark: SparkSession,
    lines_location: str,
    master_location: str,
    rejected_location: str,
    load_id: str,
    as_text: bool = False,
) -> LoadReport:
    """Append valid lines unchanged to the existing master, and store rejected lines with their errors.

    The load is idempotent: the master records ``load_id`` with a fingerprint of the input, so a rerun appends
    nothing and returns the original report. Reusing an id with different input raises an error.
    """
    master = open_master(spark, master_location)
    is_valid = F.isnull("error")
    parsed = parse_case_files(
        repartition_small_input(read_lines(spark, lines_location, as_text))
    )
    line_cols = {
        "line_hash": F.xxhash64("line_text"),
        "line_text": F.when(~is_valid, F.col("line_text")),
    }
    validated = materialize(parsed.withColumns(line_cols))
    n_loaded, n_rejected, fingerprint = validated.agg(
        F.count_if(is_valid), F.count("error"), dataset_fingerprint("line_hash")
    ).first()
    start_version = _reserve_load_id(master, load_id, fingerprint)

    def append_valid_cases(snapshot: Snapshot) -> None:
        if not _find_load_version(load_id, snapshot, start_version):
            snapshot.append(
                CASES, validated.filter(is_valid).select(*schemas.MASTER_COLUMNS)
            )
            snapshot.marks[_LAST_LOAD] = load_id

    refused_lines_table(spark, rejected_location).create().append(
        validated.filter(~is_valid), load_id
    )
    if not _find_load_version(load_id, master, start_version):
        master = commit_change(spark, master_location, append_valid_cases)
    log.info("load %s: %d lines loaded, %d refused", load_id, n_loaded, n_rejected)
    prior_master = open_master(
        spark, master_location, _find_load_version(load_id, master, start_version) - 1
    )
    return LoadReport(
        n_loaded, n_rejected, _build_line_outcomes(validated, prior_master)
    )


def _reserve_load_id(master: Snapshot, load_id: str, fingerprint: str) -> int:
    """Reserve ``load_id`` for this fingerprint and return the master version at which it was first reserved."""
    reservation_file = master.location / f"_loads/{validate_batch_name(load_id)}.json"
    if not reservation_file.exists():
        reservation_file.create_json(
            {"fingerprint": fingerprint, "begun_at": master.version}
        )
    reservation = reservation_file.read_json()
    if reservation["fingerprint"] != fingerprint:
        raise ValueError(
            f"load id {load_id} was used for other lines; choose a new one"
        )
    return reservation["begun_at"]


def _find_load_version(
    load_id: str, master: Snapshot, start_version: int
) -> int | None:
    """Return the version committed by a load, or None if uncommitted. This is usually the first version checked."""
    snapshots = (
        Snapshot(master.spark, master.location.path, version + 1)
        for version in range(start_version, master.version)
    )
    return next(
        (
            snapshot.version
            for snapshot in snapshots
            if snapshot.marks.get(_LAST_LOAD) == load_id
        ),
        None,
    )


def _build_line_outcomes(validated: DataFrame, prior_master: Snapshot) -> DataFrame:
    matching_cases = prior_master.read(
        CASES, only=validated.select("case_ref").distinct()
    )
    existing_refs = (
        matching_cases.select("case_ref").distinct().withColumn("is_known", F.lit(True))
    )
    return lookup(validated, existing_refs, ["case_ref"]).select(
        "line_id",
        "error",
        "case_ref",
        "procedimiento",
        "juzgado",
        "fecha_creacion",
        AMOUNT.length().alias("n_amounts"),
        STATE.length().alias("n_states"),
        F.when(F.isnull("error"), F.isnotnull("is_known")).alias("known_ref"),
    )
