"""Partition rows into tiles of bounded size, each processed by a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloom.functions.columns import collection_literal
from tabloom.runtime.session import get_target_task_count, get_core_count
from tabloom.runtime.storage import checkpoint
from tabloom.runtime.tasks import ship_package
from tabloom.runtime.workspace import materialize

# A task that cross joins two partitions of blocks holds one of them in memory.
BLOCKS_PER_PARTITION = 8


def apply_to_tiles(
    frame: DataFrame,
    n_tiles: int,
    compute: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each group of rows sharing a ``tile`` ID. The caller must bound the tile size.

    Tiles are assigned to partitions round-robin. They are small but compute-intensive, so hash partitioning
    would cause skew and adaptive query execution would coalesce them.
    """
    spark = frame.sparkSession
    ship_package(spark)
    n_tasks = min(n_tiles, get_target_task_count(spark)) or 1

    def process_tile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return compute(key[0].as_py(), table)

    tiled_df = frame.withColumn("tile", F.col("tile").cast("int"))
    return (
        tiled_df.repartitionById(n_tasks, "tile")
        .groupBy("tile")
        .applyInArrow(process_tile, schema)
    )


def apply_to_pairings(
    visitors: DataFrame,
    residents: DataFrame,
    resident_counts: Sequence[int],
    max_rows: int,
    compute: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compute(left, right)`` to tiles that cover every left-right row pair within a cell exactly once.

    ``visitors`` (left) and ``residents`` (right) both need ``cell`` and ``key`` columns. To handle skewed cells,
    each side is salted into buckets of about ``max_rows`` rows; a tile pairs one left bucket with one right bucket.
    """
    left_counts = np.zeros(len(resident_counts), np.int64)
    for cell, count in visitors.groupBy("cell").count().collect():
        left_counts[cell] = count
    left_bucket_size = np.clip(
        np.ceil(left_counts.sum() / get_core_count(visitors.sparkSession)), 1, max_rows
    )
    left_buckets = np.ceil(left_counts / left_bucket_size).astype(int)
    right_buckets = np.ceil(np.divide(resident_counts, max_rows)).astype(int)
    tile_counts = left_buckets * right_buckets

    def lookup_by_cell(values: np.ndarray) -> Column:
        return collection_literal(values.tolist(), "array<int>")[
            F.col("cell").cast("int")
        ]

    def assign_tiles(frame: DataFrame, is_right: bool) -> DataFrame:
        salt_counts, replica_counts = (
            (right_buckets, left_buckets) if is_right else (left_buckets, right_buckets)
        )
        salt = F.pmod(F.hash("key"), lookup_by_cell(salt_counts))
        replica_id = F.col("_copy")
        right_index, left_index = (salt, replica_id) if is_right else (replica_id, salt)
        return (
            frame.where(lookup_by_cell(tile_counts) > 0)
            .withColumn(
                "_copy",
                F.explode(F.sequence(F.lit(0), lookup_by_cell(replica_counts) - 1)),
            )
            .withColumn(
                "tile",
                lookup_by_cell(np.cumsum(tile_counts) - tile_counts)
                + right_index * lookup_by_cell(left_buckets)
                + left_index,
            )
            .withColumn("_is_resident", F.lit(is_right))
            .drop("_copy")
        )

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def process_tile(_: int, table: pa.Table) -> pa.Table:
        sides = table.filter(pc.invert(table["_is_resident"])), table.filter(
            table["_is_resident"]
        )
        return compute(*sides) if all(map(len, sides)) else empty_result

    tiled_df = assign_tiles(visitors, False).unionByName(
        assign_tiles(residents, True), allowMissingColumns=True
    )
    return apply_to_tiles(tiled_df, int(tile_counts.sum()), process_tile, schema)


def build_compressed_blocks(
    frame: DataFrame, counts: Sequence[int], max_rows: int
) -> DataFrame:
    """Hash each ``cell``'s rows by ``key`` into compressed blocks of about ``max_rows`` rows and checkpoint them.

    ``counts`` is the row count per cell. The output is partitioned so that a cross join of two saturates the cluster.
    """
    block_counts = np.ceil(np.divide(counts, max_rows)).astype(int)
    cell_lookups = block_counts, block_counts.cumsum() - block_counts
    n_buckets, tile_offset = (
        collection_literal(values.tolist(), "array<int>")[F.col("cell")]
        for values in cell_lookups
    )

    def compress_tile(tile_id: int, table: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(table.combine_chunks())
        return pa.table(
            {
                "tile": pa.array([tile_id], pa.int32()),
                "block": [sink.getvalue().to_pybytes()],
            }
        )

    tiled_df = frame.withColumn("tile", tile_offset + F.pmod(F.hash("key"), n_buckets))
    n_blocks = int(block_counts.sum())
    target_partitions = math.isqrt(2 * get_target_task_count(frame.sparkSession))
    blocks_df = apply_to_tiles(
        tiled_df, n_blocks, compress_tile, "tile int, block binary"
    )
    n_partitions = max(
        1, min(n_blocks, target_partitions), math.ceil(n_blocks / BLOCKS_PER_PARTITION)
    )
    return checkpoint(blocks_df.repartitionById(n_partitions, "tile").select("block"))


def apply_to_block_pairs(
    visitors: DataFrame,
    residents: DataFrame,
    compute: Callable[[pa.Table, pa.Table], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Cross join two outputs of :func:`build_compressed_blocks` and apply ``compute`` to each block pair.

    Tasks read the checkpointed blocks directly, so rows are not replicated on disk for each pair they appear in.
    """

    def process_block_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in zip(*batch.columns)):
            for table in compute(
                *(pa.ipc.open_stream(block.as_buffer()).read_all() for block in pair)
            ):
                yield from table.to_batches()

    pairs_df = visitors.toDF("visitors").crossJoin(
        residents.toDF("residents").hint("shuffle_replicate_nl")
    )
    return materialize(pairs_df.mapInArrow(process_block_pairs, schema), "block-pairs")
