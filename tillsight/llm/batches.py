"""Run NumPy code on a DataFrame's Arrow batches, a few megabytes at a time."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillsight.llm.arrays import lengths_to_offsets, run_starts
from tillsight.sources.storage import (
    join_path,
    full_uri,
    publish_bytes,
    new_scratch_path,
)

Values = pa.Array | np.ndarray | list

# Intermediate arrays are tens of times larger than the input text, so process it in slices.
SLICE_BYTES = 1 << 20

_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-code.zip"
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` bytes of text. Rows are never split."""
    for batch in batches:
        row_bytes = np.ones(len(batch), np.int64)
        for column in batch.columns:
            if column.type in _TEXT_TYPES:
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            run_starts(lengths_to_offsets(row_bytes)[:-1] // slice_bytes)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Sequence[Values]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each batch slice and build a DataFrame from the returned columns."""
    prepare_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.record_batch(list(transform(batch)), schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_partition, spark_schema)


def make_arrow_udf(
    transform: Callable[..., Values], return_type: str
) -> Callable[..., Column]:
    """Create a scalar UDF from a function that takes Arrow arrays and returns one value per row."""
    prepare_executors(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def transform_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=list(map(str, range(len(columns))))
        )
        parts = [
            pa.array(transform(*part.columns), arrow_type)
            for part in slice_batches([batch])
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    # Mark as nondeterministic so that filter pushdown doesn't evaluate the UDF twice.
    return transform_batch.asNondeterministic()


def prepare_executors(spark: SparkSession) -> None:
    """Configure the session to run this library's Python code on executors.

    Sets a small Arrow batch size limit unless one is already configured. Executors hold several
    off-heap copies of each batch, and Spark's default allows text batches of up to 64 MB.
    """
    if spark.conf.get(_BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(_BATCH_LIMIT_SETTING, _BATCH_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package to executors as a zip archive, once per application.

    Skipped if the package was loaded from an archive, as ``--py-files`` has already shipped it.
    """
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = full_uri(spark, join_path(new_scratch_path(spark, "code"), _ARCHIVE_NAME))
    publish_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
