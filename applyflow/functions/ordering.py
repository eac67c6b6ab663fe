"""Global positions and in-group ranks without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row to a single
task. These helpers number rows of a total order the way a distributed
``zipWithIndex`` does: range-partition and sort on the order keys, count the
rows of each partition, and add each partition's offset. Only one row per
partition is aggregated and broadcast, so the broadcast side is bounded by
the partition count, not by the data. Callers should select only the
columns they need before asking for positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``pos``, the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    position of every row is well defined. The range-partitioned, tagged rows
    are checkpointed (written once to the shared checkpoint folder) before
    they are counted and numbered: the per-partition counts and the rows
    must come from the same partitioning, and a second evaluation of the
    range shuffle could sample different bounds. The checkpoint also keeps
    positions stable when executors are lost.
    """
    # Without a fixed count, adaptive execution may merge neighbouring ranges
    # into fewer partitions; order is kept and the checkpoint fixes the result.
    shuffled = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (
        shuffled
        .sortWithinPartitions(*order)
        .withColumn("__wp_part", F.spark_partition_id())
        .withColumn("__wp_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("__wp_part").agg(
        F.count(F.lit(1)).alias("__wp_n"), F.min("__wp_mid").alias("__wp_first")
    )
    # One row per partition: an unpartitioned window here is bounded by n.
    before = Window.orderBy("__wp_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__wp_part",
        "__wp_first",
        F.coalesce(F.sum("__wp_n").over(before), F.lit(0)).alias("__wp_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "__wp_part")
        .withColumn(pos_col, F.col("__wp_offset") + F.col("__wp_mid") - F.col("__wp_first") + F.lit(1))
        .drop("__wp_part", "__wp_mid", "__wp_first", "__wp_offset")
    )


def running_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    last: Sequence[str] = (),
    highest: Sequence[str] = (),
    chunk: int = 1_000_000,
) -> DataFrame:
    """Carry values forward inside each group, in the order of a whole number.

    Adds, for each column of ``last``, ``last_<column>``: its last non-NULL value in
    the group's earlier rows; and for each of ``highest``, ``highest_<column>``: its
    largest non-NULL value up to and including the row. Rows that are equal in the
    number follow each other; rows with a NULL number or group are left out.

    A group may hold a large share of all rows, so one of more than ``chunk`` rows
    is cut: each window covers at most ``chunk`` consecutive numbers of it, and each
    chunk passes one row on to later ones. All other groups are shuffled once, whole.
    """
    keys = [*group_cols, "_chunk"]
    for c in [*group_cols, order_col]:
        df = df.where(F.col(c).isNotNull())
    # At most one group for each ``chunk`` rows of the table, so this side stays small.
    large = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_large")).where(F.col("_large") > chunk)
    number = F.when(F.col("_large").isNotNull(), F.floor(F.col(order_col) / F.lit(chunk)))
    chunked = df.join(F.broadcast(large), [*group_cols], "left").withColumn("_chunk", F.coalesce(number, F.lit(0)))
    ends = chunked.where(F.col("_large").isNotNull()).groupBy(*keys).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order_col))).alias(f"_end_{c}") for c in last],
        *[F.max(c).alias(f"_top_{c}") for c in highest],
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = ends.select(
        *keys,
        *[F.last(f"_end_{c}", ignorenulls=True).over(earlier).alias(f"_end_{c}") for c in last],
        *[F.max(f"_top_{c}").over(earlier).alias(f"_top_{c}") for c in highest],
    )
    in_chunk = Window.partitionBy(*keys).orderBy(order_col)
    before, so_far = (in_chunk.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.currentRow))
    return (
        chunked.drop("_large")
        .join(passed_on, keys, "left")
        .withColumns(
            {f"last_{c}": F.coalesce(F.last(c, ignorenulls=True).over(before), F.col(f"_end_{c}")) for c in last}
            | {f"highest_{c}": F.greatest(F.max(c).over(so_far), F.col(f"_top_{c}")) for c in highest}
        )
        .drop("_chunk", *[f"_end_{c}" for c in last], *[f"_top_{c}" for c in highest])
    )


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    pos_col: str = "pos",
    chunk_rows: int = 1_000_000,
    rank_col: str = "pos_in_group",
    size_col: str = "group_size",
    first_col: str = "group_first_pos",
) -> DataFrame:
    """Rank rows inside their group by an existing unique global position.

    A group may hold a large share of all rows, so no window covers a whole
    group: rows are cut into chunks of ``chunk_rows`` consecutive positions,
    ranked inside (group, chunk), and shifted by the count of the group's rows
    in earlier chunks. Adds ``rank_col`` (from 1), ``size_col`` and
    ``first_col`` (the smallest position in the group).
    """
    chunked = df.withColumn("_chunk", F.floor((F.col(pos_col) - 1) / F.lit(chunk_rows)))
    keys = [*group_cols, "_chunk"]
    per_chunk = chunked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(pos_col).alias("_chunk_first")
    )
    in_group = Window.partitionBy(*group_cols)
    earlier = in_group.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(
        *keys,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(in_group).alias(size_col),
        F.min("_chunk_first").over(in_group).alias(first_col),
    )
    # Group keys may be NULL, so the join back is null-safe.
    renamed = per_chunk.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], "_before", size_col, first_col
    )
    on = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    in_chunk = Window.partitionBy(*keys).orderBy(pos_col)
    return (
        chunked.withColumn("_rn", F.row_number().over(in_chunk))
        .join(renamed, on)
        .withColumn(rank_col, (F.col("_before") + F.col("_rn")).cast("int"))
        .drop("_chunk", "_rn", "_before", *[f"_k_{k}" for k in keys])
    )
