"""Skew-resistant joins, grouping and ranking for tables with hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from martforge.functions.names import make_unique_column_name
from martforge.llm.support.arrays import lengths_to_offsets
from martforge.llm.support.columns import expand_struct
from martforge.llm.support.scratch import store
from martforge.operators.skew import salted_join
from martforge.workspace import Stage

_BROADCAST_ROWS = 100_000


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    counts: DataFrame,
    spread_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``table`` if it is small enough, to avoid shuffling ``rows``; otherwise use ``salted_join``.

    ``table`` should be narrow and already materialised.
    """
    if table.count() <= _BROADCAST_ROWS:
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, counts, spread_by, how)


def lookup_join(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    join_fn: Callable[..., DataFrame] = salted_join,
) -> DataFrame:
    """Left join the lookup ``table`` to ``rows``, leaving its columns null for unmatched rows.

    ``table`` must have one row per ``key`` and a ``count`` column with that key's frequency in ``rows``. Neither of
    these two columns is added to the result.
    """
    key_col = make_unique_column_name("key", rows)
    match_col = make_unique_column_name("found", rows)
    values = struct(*table.drop("key", "count").columns)
    lookup_df = table.select(
        col("key").alias(key_col), "count", values.alias(match_col)
    )
    joined_df = join_fn(
        rows.withColumn(key_col, key),
        lookup_df.drop("count"),
        key_col,
        lookup_df,
        how="left",
    )
    return expand_struct(joined_df, col(match_col)).drop(key_col, match_col)


def with_global_index(rows: DataFrame, order: Column, name: str) -> DataFrame:
    """Add a zero-based global row index, sorted by ``order``, as column ``name``.

    Each range partition is numbered separately, and only the partition sizes are collected to the driver.
    """
    partition_col = make_unique_column_name("part", rows)
    partitioned_df = store(
        rows.repartitionByRange(order).withColumn(partition_col, spark_partition_id())
    )
    sizes = dict(partitioned_df.groupBy(partition_col).count().collect())
    offset = lit(
        lengths_to_offsets([sizes.get(i, 0) for i in range(max(sizes, default=0))])
    )[col(partition_col)]
    return partitioned_df.withColumn(
        name,
        offset
        + row_number().over(Window.partitionBy(partition_col).orderBy(order))
        - 1,
    ).drop(partition_col)


def assign_tiles(rows: DataFrame, capacity: int, stage: Stage) -> DataFrame:
    """Assign ``rows`` to tiles so that each member/non-member pair in a ``group`` occurs in exactly one tile.

    ``rows`` has ``group``, ``node``, ``is_member`` and ``weight``. The total weight on each side of a tile is limited
    to roughly ``capacity``. Larger groups are split into a grid of tiles, with members replicated along a grid column
    and non-members along a grid row.
    """
    is_member = col("is_member")

    def count_buckets(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight"))) / capacity)

    sizes_df = rows.groupBy("group").agg(
        count("*").alias("count"),
        count_buckets(is_member).alias("member_parts"),
        count_buckets(~is_member).alias("visitor_parts"),
    )
    large_groups_df = stage(
        sizes_df.where(greatest("member_parts", "visitor_parts") > 1)
    )
    joined_df = salted_join(
        rows, large_groups_df.drop("count"), "group", large_groups_df, ["node"], "left"
    )
    n_cols = coalesce("member_parts", lit(1))
    n_rows = coalesce("visitor_parts", lit(1))
    grid_col = pmod(xxhash64("node"), n_cols)
    grid_row = pmod(xxhash64("node"), n_rows)
    tile_ids = when(
        is_member, sequence(grid_col, n_cols * n_rows - 1, n_cols)
    ).otherwise(sequence(grid_row * n_cols, (grid_row + 1) * n_cols - 1))
    return joined_df.withColumn("tile", explode(tile_ids)).drop(
        "weight", "member_parts", "visitor_parts"
    )


def group_by_tile(tiled_df: DataFrame) -> GroupedData:
    return tiled_df.groupBy("group", "tile")
