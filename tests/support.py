"""Test helpers for comparing results, reading tables and injecting job failures."""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from docketline import plain_sql
from docketline.sources.snapshots import Snapshot
from docketline.sources.tables import CASES, open_master
from docketline.sources.warehouse import Warehouse


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def read_master_cases(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return open_master(spark, warehouse.master).read(CASES)


def read_as_plain_parquet(
    spark: SparkSession, location: str, table: str = CASES
) -> DataFrame:
    """Read a versioned table as plain Parquet from the folders listed in its manifest."""
    return spark.read.option("mergeSchema", "true").parquet(
        *Snapshot(spark, location).folders(table)
    )


@contextmanager
def folders_read() -> Iterator[dict[str, set[str]]]:
    """Record which folders of versioned tables are read inside the block, keyed by table name."""
    original = Snapshot._read_folders
    folders_by_table = defaultdict(set)

    def read_folders_spy(
        snapshot: Snapshot, name: str, folders: list[str]
    ) -> DataFrame:
        folders_by_table[name].update(folders)
        return original(snapshot, name, folders)

    with patch.object(Snapshot, "_read_folders", read_folders_spy):
        yield folders_by_table


def snapshot_files(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def run_duckdb_query(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_expected_rows(data_dir: str, query_name: str) -> list[dict]:
    return run_duckdb_query(data_dir, plain_sql.build_statement(query_name))


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that columns and rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(rows_of(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(row, expected_row), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def configured(spark: SparkSession, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1, afterwards: bool = False):
    """Inject a failure just before or just after the nth call to a method, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _sort_key(row: dict) -> tuple:
    values = [row[column] for column in sorted(row)]
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in values
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
