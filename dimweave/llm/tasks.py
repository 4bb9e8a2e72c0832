"""Helpers for running NumPy code in Spark tasks on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import dimweave
from dimweave.llm.arrays import (
    binary_array,
    get_binary_buffers,
    chunk_slices,
    find_run_starts,
)
from dimweave.plans.files import HadoopFileSystem
from dimweave.plans.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of times as much memory as the input text.
CHUNK_BYTES = 1 << 20
_SLICE_VALUES = 1 << 11
_CODE_ARCHIVE_NAME = "dimweave-code.zip"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order."""
    _distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It receives non-null UTF-8 bytes."""
    _distribute_library(SparkSession.active())

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in _chunk_binary_values(texts)]
        )

    # Mark as nondeterministic so Spark does not inline the UDF into every filter and field access.
    return arrow_udf(run, result_type).asNondeterministic()(encode_utf8(text))


def encode_utf8(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def chunk_batches(batches: Batches, payload_col: str = "text") -> Batches:
    """Split batches into chunks of about ``CHUNK_BYTES`` of the binary column ``payload_col``."""
    for batch in batches:
        for chunk in _chunk_binary_values(batch[payload_col]):
            yield batch[chunk]


def chunk_batches_by_group(
    batches: Batches, find_group_starts: Callable[[pa.RecordBatch], np.ndarray]
) -> Batches:
    """Chunk sorted rows like :func:`chunk_batches`, but split only at group boundaries."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = find_group_starts(rows)
        split_points = starts[
            find_run_starts(get_binary_buffers(rows["text"])[1][starts] // CHUNK_BYTES)
        ].tolist()
        yield from (rows[start:end] for start, end in pairwise(split_points))
        remainder = rows[split_points[-1] :] if split_points else None
    if remainder is not None:
        yield remainder


def sum_over_partitions(
    df: DataFrame, accumulate: Callable[[Batches, np.ndarray], None], size: int
) -> np.ndarray:
    """Accumulate each partition into a zero vector of length ``size``, then sum the vectors.

    The partial sums are shuffled and reduced by slice, so only the total is collected to the driver.
    """
    padded_shape = -(-size // _SLICE_VALUES), _SLICE_VALUES
    schema = "slice long, amounts binary"

    def serialize_slices(sums: np.ndarray) -> list:
        slice_ids = np.flatnonzero(sums.any(axis=1))
        return [
            slice_ids,
            binary_array(
                sums[slice_ids].ravel(), np.arange(len(slice_ids) + 1) * _SLICE_VALUES
            ),
        ]

    def sum_slices(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(padded_shape)
        for batch in batches:
            for slice_id, amounts in zip(
                batch["slice"].to_numpy(), batch["amounts"], strict=True
            ):
                sums[slice_id] += np.frombuffer(amounts.as_buffer())
        return sums

    def aggregate_partition(batches: Batches) -> Iterator[list]:
        sums = np.zeros(padded_shape)
        accumulate(batches, sums.reshape(-1)[:size])
        yield serialize_slices(sums)

    partial_sums_df = map_batches(df, aggregate_partition, schema).repartition("slice")
    totals_df = map_batches(
        partial_sums_df, lambda batches: [serialize_slices(sum_slices(batches))], schema
    )
    return sum_slices(totals_df.toArrow().to_batches()).reshape(-1)[:size]


def _chunk_binary_values(values: pa.Array) -> Iterator[slice]:
    return chunk_slices(get_binary_buffers(values)[1], CHUNK_BYTES)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once, so it does not need to be installed on them."""
    package_dir = Path(dimweave.__file__).parent
    if not package_dir.is_dir() or any(
        url.endswith(_CODE_ARCHIVE_NAME) for url in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    # Create the archive outside any scratch scope, since executors that start later also fetch it.
    archive_dir = Context().run(scratch_folder, spark, "code")
    HadoopFileSystem(spark, archive_dir).publish(_CODE_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{archive_dir}/{_CODE_ARCHIVE_NAME}")
