"""Mart family definitions: one fact table, plus rollups that each aggregate an upstream layer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, month, year
from pyspark.sql.types import DecimalType

from martforge.functions.numbers import TOTAL_TYPE
from martforge.marts.transactions import Transactions
from martforge.operators.merge import LoadMode
from martforge.periods import LOCAL_ZONE, Grain
from martforge.sources.schemas import MERCHANT, OUTLET

OWNER_KEYS = (MERCHANT, OUTLET)


@dataclass(frozen=True, kw_only=True)
class Layer:
    """A persisted mart table.

    ``day`` is a SQL expression for a row's date or period start date. ``zone`` is the time zone of its timestamps.
    """

    job: str
    table: str
    prefix: str
    day: str
    grain: Grain = Grain.DAY
    zone: str = LOCAL_ZONE

    def plain(self, df: DataFrame) -> DataFrame:
        """Strip the layer's prefix from the column names."""
        return df.toDF(*(name.removeprefix(self.prefix) for name in df.columns))

    def prefixed(self, df: DataFrame) -> DataFrame:
        return df.toDF(
            *(name if name in OWNER_KEYS else self.prefix + name for name in df.columns)
        )


@dataclass(frozen=True, kw_only=True)
class Fact(Layer):
    """A fact table with one row per transaction, loaded in ``mode`` using the id column ``key``.

    ``header_rule`` filters to eligible headers and returns the columns derived from the header alone. These include
    every column a correction can change, so a corrected fact keeps its other columns. ``sold_at`` is a SQL
    expression for a row's local sale timestamp.
    """

    key: str
    sold_at: str
    mode: LoadMode = LoadMode.REPLACE
    child_tables: Sequence[str]
    rule: Callable[[Transactions], DataFrame]
    header_rule: Callable[[DataFrame], DataFrame]

    def compute(self, transactions: Transactions) -> DataFrame:
        transactions.require(self.child_tables)
        return self.prefixed(self.rule(transactions))


@dataclass(frozen=True, kw_only=True)
class Rollup(Layer):
    """A mart that aggregates the upstream layer ``below``."""

    below: "Fact | Rollup"
    rule: Callable[[DataFrame], DataFrame]

    def sum_up(self, upstream_df: DataFrame) -> DataFrame:
        return self.prefixed(self.rule(self.below.plain(upstream_df)))

    def compute(self, transactions: Transactions) -> DataFrame:
        """Compute the mart from the source tables in a single query plan, without persisting any layer."""
        return self.sum_up(self.below.compute(transactions))


@dataclass(frozen=True)
class MartFamily:
    """A fact table and its rollups, in dependency order.

    ``control_totals`` returns a layer's reconciliation aggregates, which must match across all layers.
    """

    name: str
    fact: Fact
    rollups: Sequence[Rollup]
    control_totals: Callable[[Layer], Sequence[Column]]

    @property
    def layers(self) -> tuple[Layer, ...]:
        return (self.fact, *self.rollups)


def sum_measures(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Build a sum for each additive measure. Decimals are cast so that their precision is the same in every layer."""
    types = {
        name: (
            TOTAL_TYPE
            if isinstance(df.schema[name].dataType, DecimalType)
            else "bigint"
        )
        for name in measures
    }
    return [
        expr(f"CAST(sum(`{name}`) AS {sql_type}) AS `{name}`")
        for name, sql_type in types.items()
    ]


def aggregate_to_grain(
    df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Sum additive measures by merchant, outlet and ``keys``. An all-null group sums to null."""
    return df.groupBy(*OWNER_KEYS, *keys).agg(*sum_measures(df, measures))


def month_and_year() -> list[Column]:
    return [month("date").alias("month"), year("date").alias("year")]
