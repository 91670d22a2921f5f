"""Filter large tables to a set of IDs while minimizing scans and shuffles."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from martforge.functions.names import quoted_col, quote_identifier
from martforge.operators import joins
from martforge.sources.tables import RangeFilter

_NUM_BUCKETS = 4096
_MAX_RANGES = 32
# A scope is rebroadcast for every table in every load, so cap the broadcast IDs and Bloom filter at this many rows.
_BLOOM_WORDS = 1 << 17
# Each ID sets three bits in one word. The false positive rate is about 1/6 at 16 IDs per word, then rises quickly.
_BLOOM_CAPACITY = 16 * _BLOOM_WORDS


def _bloom_word(id_value: Column) -> Column:
    return pmod(xxhash64(id_value), lit(_BLOOM_WORDS))


def _bloom_bits(name: str) -> Column:
    positions = (
        f"int(shiftrightunsigned(xxhash64(bigint({quote_identifier(name)})), {shift}) & 63)"
        for shift in (40, 46, 52)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))


class IdScope:
    """A set of integer IDs to filter by. They are read several times, so ``df`` should be a direct file scan.

    ``ranges`` covers every ID. IDs increase over time, so filtering on these ranges skips most files. Using multiple
    ranges prevents a few late-arriving IDs from widening the scan to the full history.
    """

    def __init__(self, df: DataFrame, id_column: str):
        self._ids = df.select(
            quoted_col(id_column).cast("bigint").alias("_scope_id")
        ).dropna()
        count, min_id, max_id = self._ids.selectExpr(
            "count(*)", "min(_scope_id)", "max(_scope_id)"
        ).first()
        self._is_small = count <= min(joins.BROADCAST_ID_LIMIT, _BLOOM_WORDS)
        self._fits_filter = count <= _BLOOM_CAPACITY
        self.ranges = self._split_at_widest_gaps(min_id, max_id) if count else []

    def spans(self, id_column: str) -> list[RangeFilter]:
        """Return the ID ranges as filters to push down to a source."""
        return [
            RangeFilter(id_column, min_id, max_id) for min_id, max_id in self.ranges
        ]

    def nearby(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the rows whose ID falls within any of the ranges."""
        name = quote_identifier(id_column)
        predicate = " OR ".join(
            f"({name} >= {min_id}L AND {name} <= {max_id}L)"
            for min_id, max_id in self.ranges
        )
        return df.where(predicate or "false")

    def keep(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return only the rows whose ID is in the scope.

        ID sets too large to broadcast use a shuffle join. A small Bloom filter drops most non-matching rows first,
        unless the IDs would saturate it. This bounds the broadcast size regardless of the number of IDs.
        """
        in_range_df = self.nearby(df, id_column)
        id_value = quoted_col(id_column).cast("bigint")
        if self._is_small:
            return in_range_df.join(
                broadcast(self._ids), id_value == col("_scope_id"), "left_semi"
            )
        candidates_df = (
            self._passing_filter(in_range_df, id_column)
            if self._fits_filter
            else in_range_df
        )
        # Spark underestimates one column of a wide Parquet table, and would broadcast millions of IDs without the hint.
        ids_df = self._ids.toDF(id_column).distinct().hint("merge")
        return joins.join_lookup(
            candidates_df, ids_df, id_column, "left_semi"
        ).selectExpr(*map(quote_identifier, df.columns))

    def _passing_filter(self, df: DataFrame, id_column: str) -> DataFrame:
        id_value = quoted_col(id_column).cast("bigint")
        by_word = self._ids.groupBy(_bloom_word(col("_scope_id")).alias("_word"))
        bloom_df = by_word.agg(bit_or(_bloom_bits("_scope_id")).alias("_bits"))
        bitmask = _bloom_bits(id_column)
        might_contain = (_bloom_word(id_value) == col("_word")) & (
            col("_bits").bitwiseAND(bitmask) == bitmask
        )
        return df.join(broadcast(bloom_df), might_contain, "left_semi")

    def _split_at_widest_gaps(self, min_id: int, max_id: int) -> list[tuple[int, int]]:
        by_bucket = self._ids.groupBy(
            expr(f"_scope_id DIV {(max_id - min_id) // _NUM_BUCKETS + 1}")
        )
        buckets = sorted(
            (low, high)
            for _, low, high in by_bucket.agg(
                F.min("_scope_id"), F.max("_scope_id")
            ).collect()
        )
        splits = sorted(
            range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
        )[: _MAX_RANGES - 1]
        return [
            (buckets[start][0], buckets[end - 1][1])
            for start, end in pairwise([0, *sorted(splits), len(buckets)])
        ]
