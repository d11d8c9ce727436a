"""Helpers for running vectorized code in Spark tasks, in chunks that bound memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readerpulse.llm.ragged import Ragged

CHUNK_BYTES = 2**20
# Minimum size assumed per row, since some operators build a dense vector even for short rows.
MIN_ROW_BYTES = 2**11

Chunk = pa.RecordBatch
Columns = Sequence[pa.Array | np.ndarray | list]


def split_chunks(
    batch: pa.RecordBatch, max_bytes: int = CHUNK_BYTES
) -> Iterator[Chunk]:
    """Split a batch into chunks, in row order. Only single-row chunks may exceed ``max_bytes``."""
    if len(batch) > 1 and max(batch.nbytes, len(batch) * MIN_ROW_BYTES) > max_bytes:
        yield from split_chunks(batch[: len(batch) // 2], max_bytes)
        yield from split_chunks(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Chunk]], Iterable[Columns]],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's chunks. Only single-row chunks may exceed ``max_bytes``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in split_chunks(batch, max_bytes)
        )
        for columns in func(chunks):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[Chunk], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` to produce columns matching ``schema``."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema, max_bytes)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    func: Callable[[Chunk, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to chunks of complete groups, each sorted by ``order_by``, and their offsets.

    The keys must be integers, and the caller must bound the group size. Small groups are batched
    into one call, which is much cheaper than ``applyInArrow`` for high-cardinality keys.
    """

    def find_group_offsets(chunk: Chunk) -> np.ndarray:
        key_values = np.column_stack([chunk[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        return np.concatenate([[0], boundaries, [len(chunk)]])

    def process_groups(chunks: Iterator[Chunk]) -> Iterator[Columns]:
        pending = []
        for chunk in chunks:
            chunk = pa.concat_batches([*pending, chunk])
            offsets = find_group_offsets(chunk)[:-1]
            pending = [chunk[offsets[-1] :]]
            if len(offsets) > 1:
                yield func(chunk[: offsets[-1]], offsets)
        for chunk in pending:
            yield func(chunk, find_group_offsets(chunk))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, order_by),
        process_groups,
        schema,
    )


def sum_matrices(
    df: DataFrame, func: Callable[[Chunk], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Compute one matrix per chunk and return their sum.

    Each task computes a partial sum, and a shuffle then aggregates by matrix row, so exactly
    one matrix is collected regardless of the number of tasks.
    """

    def sum_per_partition(
        source: DataFrame, to_matrix: Callable[[Chunk], np.ndarray]
    ) -> DataFrame:
        def sum_chunks(chunks: Iterator[Chunk]) -> Iterator[Columns]:
            total = sum(map(to_matrix, chunks), np.zeros(shape))
            row_indices = np.flatnonzero(total.any(axis=1))
            yield row_indices, list(total[row_indices])

        return map_partitions(source, sum_chunks, "line int, values array<double>")

    def scatter_add_rows(chunk: Chunk) -> np.ndarray:
        total = np.zeros(shape)
        rows = Ragged.of_lists(chunk["values"]).values.reshape(-1, shape[1])
        np.add.at(total, chunk["line"].to_numpy(), rows)
        return total

    matrix = np.zeros(shape)
    for index, values in sum_per_partition(
        sum_per_partition(df, func).repartition("line"), scatter_add_rows
    ).collect():
        matrix[index] = values
    return matrix


class WorkerSingleton:
    """An object built once per Python worker from broadcast data and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, data: object):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]
