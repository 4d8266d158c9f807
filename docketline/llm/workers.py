"""Run this package's vectorized functions on executors, which need not have the library installed."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import docketline
from docketline.functions.columns import ColumnOrName
from docketline.llm.kernels.chunks import text_slices
from docketline.sources.files import Location
from docketline.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, np.ndarray | pa.Array | list]

_shipped_application_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield dicts keyed by the column names in ``schema``.

    Spark has no unsigned integers, so 64-bit hashes are reinterpreted as signed values with the same bits.
    """
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                [_to_signed(columns[name]) for name in arrow_schema.names], arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], np.ndarray | pa.Array],
    result_type: str,
) -> Column:
    """Apply ``func`` to a text column in chunks, treating null as empty. Other columns stay in the JVM."""
    _ship_library(SparkSession.active())

    @F.arrow_udf(result_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(texts[row_slice].fill_null("")))
                for row_slice in text_slices(texts)
            ]
        )

    return process_texts(text)


def _to_signed(column: np.ndarray | pa.Array | list) -> np.ndarray | pa.Array | list:
    return (
        column.view(np.int64)
        if isinstance(column, np.ndarray) and column.dtype == np.uint64
        else column
    )


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to the executors via the shared scratch directory, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped_application_ids:
        return
    package_dir = Path(docketline.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    location = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
    location.create_bytes(buffer.getvalue())
    context.addPyFile(location.qualified())
    _shipped_application_ids.add(context.applicationId)
