import itertools
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from docketline import settings
from docketline.plans.merge import merge_new_staging
from docketline.sources.tables import staging_table
from docketline.sources.warehouse import Warehouse
from tests import made_up
from tests.feed import FileStreamHarness
from tests.support import configured


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("docketline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The optimising JIT and PySpark's per-expression call-site capture are not worth the overhead on tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Reuse generated code, since the same queries run on several datasets.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Europe/Madrid")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes a table's test rows to a new Parquet file and returns its path."""
    file_ids = itertools.count()
    return lambda table, rows: made_up.write_table(
        tmp_path / "input" / f"{table}-{next(file_ids)}.parquet", table, rows
    )


@pytest.fixture
def frame(spark, stored):
    """Return a function that builds a DataFrame from a table's test rows."""
    return lambda table, rows: spark.read.parquet(stored(table, rows))


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse(str(tmp_path / "warehouse"))


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamHarness:
    return FileStreamHarness(spark, tmp_path)


@pytest.fixture
def staged(frame):
    """Return a function that builds a staging DataFrame from test updates, with null message metadata."""
    null_metadata = {
        "message_id": F.lit(None).cast("bigint"),
        "publish_time": F.lit(None).cast("timestamp_ntz"),
    }
    return lambda *updates: frame("case_staging", list(updates)).withColumns(
        null_metadata
    )


@pytest.fixture
def stage(spark, warehouse, staged):
    """Return a function that appends test updates to the warehouse's staging table as a new batch."""
    batch_ids = itertools.count()
    return lambda *updates: staging_table(spark, warehouse.staging).append(
        staged(*updates), f"test-{next(batch_ids)}"
    )


@pytest.fixture
def busy_warehouse(spark, warehouse, stored) -> Warehouse:
    """Return a warehouse with filed cases c0 to c49, merged through day 100 and thus spread across all buckets."""
    refs = [f"c{i}" for i in range(50)]
    filed_states = made_up.make_states(("Demanda", 1))
    master = map(made_up.case, refs)
    updates = (made_up.update(ref, filed_states) for ref in refs)
    warehouse.create(
        spark,
        stored("case_master", list(master)),
        stored("case_staging", list(updates)),
    )
    merge_new_staging(spark, warehouse.master, warehouse.staging)
    return warehouse


@pytest.fixture
def small_limits(spark):
    """Lower the thresholds so a few dozen rows exercise the same code paths as a full-scale mass claim."""
    limits = {
        settings.HOT_CASE_THRESHOLD.key: 20,
        settings.MAX_BUCKET_FOLDERS.key: 2,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, limits):
        yield
