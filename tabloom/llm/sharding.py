"""Balance shards by bytes, tokens and rows simultaneously using vector bin packing.

Each group of rows is represented as a (bytes, tokens, rows) vector, normalised by the per-shard target. Groups are
assigned largest first. Among the shards with enough byte capacity, each goes to the one whose remaining capacity has
the highest dot product with its vector (Panigrahy et al., 2011). A bounded number of the largest groups is assigned
first. The rest are hash-partitioned into lanes of bounded size, which run in parallel, each packing its own share of
the remaining capacity.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import column, collection_literal, require_columns
from tabloom.llm.shuffle.documents import text_bytes
from tabloom.llm.shuffle.memory import configure_arrow_batch_size, with_memory_release
from tabloom.llm.text.chunks import read_tokenizer
from tabloom.llm.text.encoder import ChunkEncoder
from tabloom.llm.text.words import text_slices
from tabloom.operators.joins import broadcast_if_small
from tabloom.operators.ordering import add_row_number
from tabloom.runtime.frames import spread
from tabloom.runtime.tasks import ship_package
from tabloom.runtime.tiling import apply_to_tiles
from tabloom.runtime.workspace import workspace

logger = logging.getLogger(__name__)

DIMENSIONS = ("bytes", "tokens", "rows")
DIMENSION_WEIGHTS = np.array([4.0, 1.0, 1.0])
CAPACITY_EPSILON = 1e-30
# Groups larger than this fraction of a lane's share of a shard are assigned before the lanes run.
LARGE_GROUP_FRACTION = 0.25
MAX_LARGE_GROUPS = 100_000
GROUPS_PER_LANE = 25_000
PLACEMENT_SCHEMA = "group binary, rows bigint, shard int"


def text_token_count(spark: SparkSession, tokenizer_path: str | None = None) -> Column:
    """Return a column that counts the tokens in ``text`` using a byte-level BPE tokenizer file.

    Null and empty texts count as 0. Each text is tokenised whole, which takes tens of times its size in memory.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    ship_package(spark)
    configure_arrow_batch_size(spark)

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return with_memory_release(_token_counts(batches, tokenizer_broadcast.value))

    return count_tokens(text_bytes())


def measure_documents(
    documents: DataFrame, group: Column | None = None, tokens: Column | None = None
) -> DataFrame:
    """Add or replace the columns required by :func:`assign_shards`: ``group``, ``size`` and ``n_tokens``.

    ``size`` is the UTF-8 byte length of the text (0 for null) plus 1 for a separator. By default, identical texts
    form a group, with null treated as empty, and tokens are whitespace-separated words; pass
    :func:`text_token_count` to use a tokenizer instead. Null token counts are treated as 0.
    """
    require_columns(documents, ["doc_id", "text"])
    group_key = text_bytes() if group is None else F.to_json(F.struct(group))
    tokens = (
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
        if tokens is None
        else tokens
    )
    return spread(documents, "doc_id").withColumns(
        {
            "group": F.unhex(F.md5(group_key)),
            "size": F.octet_length(text_bytes()).cast("bigint") + 1,
            "n_tokens": F.coalesce(tokens.cast("bigint"), F.lit(0)),
        }
    )


def assign_shards(
    measured_df: DataFrame, n_shards: int, lane_groups: int = GROUPS_PER_LANE
) -> DataFrame:
    """Add or replace ``shard`` (zero-based) and ``slot`` (a consecutive zero-based row number within each shard).

    Groups are never split, so a group that exceeds the per-shard target produces an oversized shard and logs a
    warning; its rows are still processed by many tasks. Slots are ordered by a hash of ``doc_id``, which interleaves
    sources and duplicates; null and duplicate ids are allowed. Shard assignment depends only on the rows, not on
    their order or partitioning.
    """
    require_columns(measured_df, ["doc_id", "group", "size", "n_tokens"])
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    passthrough_columns = [
        name for name in measured_df.columns if name.lower() not in ("shard", "slot")
    ]
    with workspace(measured_df.sparkSession, "sharding") as tables:
        record = F.struct(*map(column, passthrough_columns)).alias("record")
        sort_keys = F.xxhash64("doc_id").alias(
            "mix"
        ), F.monotonically_increasing_id().alias("arrival")
        rows = tables.save(measured_df.select("group", *sort_keys, record))
        sums = F.sum("record.size"), F.sum("record.n_tokens"), F.count("*")
        groups = tables.save(
            rows.groupBy("group").agg(
                *[total.alias(name) for total, name in zip(sums, DIMENSIONS)]
            )
        )
        assignments = tables.save(
            _assign_groups_to_shards(groups, n_shards, lane_groups)
        )

        row_counts = dict(assignments.groupBy("shard").sum("rows").collect())
        shard_offsets = np.cumsum(
            [0] + [row_counts.get(shard, 0) for shard in range(n_shards)]
        ).tolist()
        assigned_df = rows.join(broadcast_if_small(assignments.drop("rows")), "group")
        numbered_df = add_row_number(
            assigned_df, ["shard", "mix", "group", "arrival"], "number", start=0
        )
    slot = (
        F.col("number")
        - collection_literal(shard_offsets, "array<bigint>")[F.col("shard")]
    )
    return numbered_df.select("record.*", "shard", slot.alias("slot"))


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def assign_vectors_to_bins(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign demand vectors to bins in input order and return their bin indices.

    ``capacity`` has one row per bin and is decremented in place. Each dimension is normalised by its total remaining
    capacity, so none becomes negligible as the demands get smaller. The first dimension is a hard limit as long as
    any bin can satisfy it; otherwise, the bin with the most capacity in that dimension is chosen.
    """
    bins = np.empty(len(demands), np.int32)
    for i, demand in enumerate(demands):
        available = np.maximum(capacity, 0)
        fits = capacity[:, 0] >= demand[0]
        scores = available @ (
            demand
            * DIMENSION_WEIGHTS
            / np.square(available.sum(axis=0) + CAPACITY_EPSILON)
        )
        best_bin = (
            np.where(fits, scores, -np.inf) if fits.any() else capacity[:, 0]
        ).argmax()
        capacity[best_bin] -= demand
        bins[i] = best_bin
    return bins


def _token_counts(
    batches: Iterator[pa.Array], tokenizer_definition: str
) -> Iterator[pa.Array]:
    encoder = None
    for texts in filter(len, batches):
        encoder = encoder or ChunkEncoder(tokenizer_definition, end_id=0)
        slices = text_slices([pa.record_batch({"text": texts})])
        counts_with_eos = np.concatenate(
            [encoder.encode(batch["text"].to_pylist())[1] for batch in slices]
        )
        yield pa.array(counts_with_eos - 1, pa.int64())


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, lane_groups: int
) -> DataFrame:
    n_groups, *totals = groups.agg(F.count("*"), *map(F.sum, DIMENSIONS)).first()
    n_lanes = max(math.ceil(n_groups / lane_groups), 1)
    targets = np.array([max(total or 0, 1) / n_shards for total in totals])
    sized_df = groups.withColumn(
        "share",
        sum(F.col(name) / target for name, target in zip(DIMENSIONS, targets.tolist())),
    )

    def get_demands(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[name].to_numpy() for name in DIMENSIONS]) / targets
        )

    def assign_groups(
        table: pa.Table, capacity: np.ndarray, shard_offset: int = 0
    ) -> pa.Table:
        table = table.sort_by(
            [("share", "descending"), ("bytes", "descending"), ("group", "ascending")]
        )
        shards = (
            assign_vectors_to_bins(get_demands(table), capacity) + shard_offset
        ) % n_shards
        return table.select(["group", "rows"]).append_column("shard", pa.array(shards))

    capacity = np.ones((n_shards, len(DIMENSIONS)))
    large_groups = sized_df.where(
        F.col("share") > LARGE_GROUP_FRACTION / n_lanes
    ).orderBy(F.desc("share"), "group")
    large_groups = large_groups.limit(MAX_LARGE_GROUPS).toArrow()
    if (max_share := get_demands(large_groups)[:, 0].max(initial=0)) > 1:
        logger.warning(
            "One group has %.2f times a shard's share of the bytes, so the shards cannot be equal",
            max_share,
        )
    assignments = assign_groups(large_groups, capacity)
    large_df = groups.sparkSession.createDataFrame(assignments, PLACEMENT_SCHEMA)
    remaining = _rebalance_capacity(capacity)
    capacity_fractions = remaining / (remaining.sum(axis=0) + CAPACITY_EPSILON)

    def assign_lane_groups(lane: int, table: pa.Table) -> pa.Table:
        lane_demand = (
            np.array([table[name].to_numpy().sum() for name in DIMENSIONS]) / targets
        )
        # Rotate the shard order per lane so ties break differently and rounding errors do not accumulate.
        return assign_groups(
            table,
            np.roll(capacity_fractions * lane_demand, -lane, axis=0),
            lane % n_shards,
        )

    unassigned_df = sized_df.join(F.broadcast(large_df), "group", "left_anti")
    tiled_df = unassigned_df.withColumn(
        "tile", F.pmod(F.xxhash64("group"), F.lit(n_lanes))
    )
    return apply_to_tiles(
        tiled_df, n_lanes, assign_lane_groups, PLACEMENT_SCHEMA
    ).unionByName(large_df)


def _rebalance_capacity(capacity: np.ndarray) -> np.ndarray:
    """Return the remaining capacity after deducting any overflow evenly from the bins that are not yet full."""
    capacity = capacity.copy()
    for available in capacity.T:
        while (available < 0).any():
            overflow = -available[available < 0].sum()
            has_capacity = available > 0
            available[:] = np.where(
                has_capacity, available - overflow / max(has_capacity.sum(), 1), 0
            )
    return capacity
