"""Transaction headers together with their child tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from martforge.operators.id_scope import IdScope
from martforge.sources.schemas import SOLD_AT, TRANSACTION_ID
from martforge.sources.tables import Source
from martforge.workspace import Stage

# Codes defined by the point-of-sale system.
VALID_STATUS = "1"
SALE_PURPOSES = ("5", "9")
CASH_METHOD = 1

LINE_ID = "id_transaction_detail"

# Each child table's foreign key, and the header or line item id that it references.
FOREIGN_KEYS = {
    "transaction_detail": ("transactions_id_transaction", TRANSACTION_ID),
    "transaction_addon_detail": ("transaction_detail_id_transaction_detail", LINE_ID),
    "transaction_detail_extend": ("transaction_detail_id_transaction_detail", LINE_ID),
    "transaction_commission": ("transactions_id_transaction", TRANSACTION_ID),
    "transaction_has_payment_method": ("transaction_id_transaction", TRANSACTION_ID),
    "transaction_has_promo": ("transactions_id_transaction", TRANSACTION_ID),
}


def is_sale() -> Column:
    """Return whether a header is a non-voided sale. Codes are compared exactly, so padded values do not match."""
    return (col("status") == VALID_STATUS) & col("transaction_purpose").isin(
        *SALE_PURPOSES
    )


def is_refund() -> Column:
    """Return whether a header has a non-zero refund, positive or negative."""
    return expr("coalesce(transaction_refund, 0) != 0")


def valid_sales(headers: DataFrame) -> DataFrame:
    """Filter to the headers included in the sales marts: sales with a non-null timestamp."""
    return headers.where(is_sale() & col(SOLD_AT).isNotNull())


def unrefunded_sales(headers: DataFrame) -> DataFrame:
    return valid_sales(headers).where(~is_refund())


class Transactions:
    """A source's transactions, optionally restricted to the given ``headers``.

    Child tables have no date column, so a filter on the headers cannot prune them. When headers are given, each
    child table is filtered by their ids before aggregation, unless ``are_all`` marks the headers as complete. Line
    items are used several times; with a ``stage``, their source table is scanned only once.
    """

    def __init__(
        self,
        source: Source,
        headers: DataFrame | None = None,
        stage: Stage | None = None,
        are_all: bool = False,
    ):
        self._source, self._stage = source, stage
        self._is_whole = headers is None or are_all
        self._children: dict[str, DataFrame] = {}
        self.headers = source.table("pos_transactions") if headers is None else headers

    def require(self, child_tables: Sequence[str]) -> None:
        self._source.check(child_tables)

    def children(self, table: str) -> DataFrame:
        """Return a child table with its foreign key renamed to the parent's id. Orphans may remain until joined."""
        if table not in self._children:
            self._children[table] = self._read(table).withColumnRenamed(
                *FOREIGN_KEYS[table]
            )
        return self._children[table]

    def _read(self, table: str) -> DataFrame:
        if self._is_whole:
            return self._source.table(table)
        foreign_key, parent_key = FOREIGN_KEYS[table]
        parent_ids = self.header_ids if parent_key == TRANSACTION_ID else self._line_ids
        df = parent_ids.keep(
            self._source.table(table, parent_ids.spans(foreign_key)), foreign_key
        )
        return self._stage(df) if self._stage and table == "transaction_detail" else df

    @cached_property
    def header_ids(self) -> IdScope:
        return IdScope(self.headers, TRANSACTION_ID)

    @cached_property
    def _line_ids(self) -> IdScope:
        return IdScope(self.children("transaction_detail"), LINE_ID)
