"""Streaming jobs that incrementally update the data marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_date
from pyspark.sql.streaming import StreamingQuery

from martforge.marts import compliments
from martforge.marts.layers import MartFamily, Rollup
from martforge.marts.transactions import FOREIGN_KEYS
from martforge.operators.id_scope import IdScope
from martforge.operators.merge import deduplicate_by_key, find_duplicate_key
from martforge.plans.corrections import corrections_table, with_corrections
from martforge.plans.refresh import apply_corrections, apply_headers
from martforge.plans.warehouse import Warehouse
from martforge.sinks.loads import replace_keys
from martforge.sources.schemas import TRANSACTION_ID
from martforge.sources.tables import Source
from martforge.streaming.runner import StreamRun
from martforge.workspace import staged


def deduplicate_headers(df: DataFrame) -> DataFrame:
    """Keep the latest header per transaction. Duplicates are rare, so check first to avoid shuffling wide rows."""
    return (
        deduplicate_by_key(df, TRANSACTION_ID, "updatedate")
        if find_duplicate_key(df, TRANSACTION_ID)
        else df
    )


def stream_headers(
    family: MartFamily,
    headers: DataFrame,
    source: Source,
    warehouse: Warehouse,
    run: StreamRun,
    rollups: Sequence[Rollup] | None = None,
) -> StreamingQuery:
    """Build facts from incoming headers and recompute the affected periods of ``rollups`` (default: all).

    Child tables are read from ``source`` and must be complete when a header arrives. The fact table replaces
    streaming state, so there is no watermark: each sale is counted exactly once in its own period, however
    late it arrives, and redelivery is idempotent.
    """

    def load_batch(batch_df: DataFrame, _: str) -> None:
        apply_headers(family, source, warehouse, deduplicate_headers(batch_df), rollups)
        warehouse.mart(family.fact).compact()

    return run.start(headers, load_batch)


def stream_header_corrections(
    family: MartFamily,
    corrections: DataFrame,
    source: Source,
    warehouse: Warehouse,
    run: StreamRun,
    rollups: Sequence[Rollup] | None = None,
) -> StreamingQuery:
    """Apply a possibly out-of-order stream of voids, refunds and moved sales to the fact table and its rollups."""

    def load_batch(batch_df: DataFrame, _: str) -> None:
        apply_corrections(family, source, warehouse, batch_df, rollups)
        warehouse.mart(family.fact).compact()
        corrections_table(warehouse).compact()

    return run.start(corrections, load_batch)


def stream_compliments(
    headers: DataFrame, promos: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Build the compliment mart by joining the header and promotion streams, either of which may arrive first.

    Both sides are buffered in stored tables because no watermark can bound the delay between them. Each batch
    rebuilds the facts for its transactions from the latest header, its stored correction and all promotions.
    """
    fact = compliments.FACT
    mart = warehouse.mart(compliments.FACT)
    orders_table, promos_table = (
        warehouse.dated_table(name, "received")
        for name in ("compliment_orders", "compliment_promos")
    )
    promos = compliments.compliment_promos(promos).withColumnRenamed(
        *FOREIGN_KEYS["transaction_has_promo"]
    )
    is_header = col("promo_id").isNull()
    received_date = current_date().alias("received")

    def load_batch(batch_df: DataFrame, _: str) -> None:
        promos_table.append(
            batch_df.where(~is_header).select(*promos.columns, received_date)
        )
        # Keep authorised orders and their later versions even if voided, as a correction may restore them.
        candidate_ids = batch_df.where("transaction_otoritas IS NOT NULL").select(
            TRANSACTION_ID
        )
        if orders_table.is_loaded():
            existing_orders = IdScope(batch_df, TRANSACTION_ID).keep(
                orders_table.read(), TRANSACTION_ID
            )
            candidate_ids = candidate_ids.union(existing_orders.select(TRANSACTION_ID))
        with staged(candidate_ids.distinct()) as affected_ids:
            scope = IdScope(affected_ids, TRANSACTION_ID)
            orders_table.append(
                scope.keep(batch_df.where(is_header), TRANSACTION_ID).select(
                    *headers.columns, received_date
                )
            )
            latest_headers = deduplicate_by_key(
                scope.keep(orders_table.read(), TRANSACTION_ID),
                TRANSACTION_ID,
                "updatedate",
            )
            matching_promos = scope.keep(promos_table.read(), TRANSACTION_ID)
            facts = compliments.match_compliments(
                with_corrections(latest_headers, warehouse), matching_promos
            )
            replace_keys(mart, affected_ids.toDF(fact.key), fact.prefixed(facts))
        for table in (orders_table, promos_table, mart):
            table.compact()

    return run.start(headers.unionByName(promos, allowMissingColumns=True), load_batch)
