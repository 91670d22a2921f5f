"""Daily sales aggregates that are finalized after an allowed lateness."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from martforge.functions.times import timestamp_ntz_literal
from martforge.marts import sales
from martforge.marts.transactions import Transactions
from martforge.operators.id_scope import IdScope
from martforge.operators.merge import anti_join
from martforge.operators.projection import union_with_label
from martforge.periods import local_now
from martforge.plans.refresh import RefreshResult, apply_headers
from martforge.plans.warehouse import Warehouse
from martforge.sinks.loads import track_unprocessed_rows
from martforge.sinks.table import StoredTable
from martforge.sources.schemas import TRANSACTION_ID
from martforge.sources.tables import Source
from martforge.streaming.marts import deduplicate_headers
from martforge.streaming.runner import LAST_BATCH, StreamRun
from martforge.workspace import staged

_FIRST_OPEN_DAY = "first_open_day"


@dataclass(frozen=True)
class DailySalesFinalizer:
    """Emits each day's sales aggregates exactly once, for consumers that cannot handle restatements.

    A day closes when a header reaches the database more than ``lateness`` after the end of that day. Progress is
    tracked by the database's ``updatedate`` rather than event time, so clock skew on one POS terminal cannot close
    days early. An ``updatedate`` in the future is treated as null. A watermark would drop late-arriving sales;
    instead, they are stored in ``late_sales`` for ``absorb_late_sales`` to process.
    """

    warehouse: Warehouse
    lateness: timedelta = timedelta(days=1)

    @property
    def closed_days(self) -> StoredTable:
        """The append-only table of finalized daily aggregates."""
        return self.warehouse.dated_table("sales_closed_days", "date")

    @property
    def late_sales(self) -> StoredTable:
        """The table of late-arriving facts that are excluded from the daily aggregates."""
        return self.warehouse.dated_table("sales_late", "date")

    @property
    def _timely_sales(self) -> StoredTable:
        return self.warehouse.dated_table("sales_timely", "date")

    def start(
        self, headers: DataFrame, source: Source, run: StreamRun
    ) -> StreamingQuery:
        return run.start(
            headers,
            lambda batch_df, batch_id: self._load(
                Transactions(source, deduplicate_headers(batch_df)), batch_id
            ),
        )

    def balance(self) -> DataFrame:
        """Return daily aggregates of all sales received so far, with a ``state`` of 'closed', 'open' or 'late'."""
        sales_by_state = {
            "closed": self.closed_days.read(),
            "open": self._buckets(self._first_open_day(), date.max),
            "late": sales.daily_sales(self.late_sales.read()),
        }
        return union_with_label("state", sales_by_state)

    def absorb_late_sales(self, source: Source) -> RefreshResult:
        """Apply unprocessed late sales to the sales fact table and its marts."""
        processed_table = self.warehouse.plain_table("sales_late_absorbed")
        with track_unprocessed_rows(
            self.late_sales.read().select(TRANSACTION_ID),
            TRANSACTION_ID,
            processed_table,
        ) as late_ids:
            scope = IdScope(late_ids, TRANSACTION_ID)
            headers = scope.keep(
                source.table("pos_transactions", scope.spans(TRANSACTION_ID)),
                TRANSACTION_ID,
            )
            return apply_headers(
                sales.FAMILY, source, self.warehouse, headers, rollups=[]
            )

    def _first_open_day(self) -> date:
        return date.fromisoformat(
            self.closed_days.version().notes.get(_FIRST_OPEN_DAY, date.min.isoformat())
        )

    def _load(self, transactions: Transactions, batch_id: str) -> None:
        base_version = self.closed_days.version()
        first_open_day = self._first_open_day()
        if base_version.notes.get(LAST_BATCH) == batch_id:
            return
        arrived_at = when(
            col("updatedate") <= timestamp_ntz_literal(local_now()), col("updatedate")
        )
        cutoff_date = to_date(arrived_at - self.lateness)
        cutoffs_df = transactions.headers.select(
            TRANSACTION_ID, cutoff_date.alias("cut")
        )
        self._sort_sales(
            sales.sales_facts(transactions).join(cutoffs_df, TRANSACTION_ID),
            transactions,
            first_open_day,
        )
        new_first_open_day = max(
            cutoffs_df.agg(F.max("cut")).first()[0] or first_open_day, first_open_day
        )
        metadata = {
            LAST_BATCH: batch_id,
            _FIRST_OPEN_DAY: new_first_open_day.isoformat(),
        }
        self.closed_days.write(
            self._buckets(first_open_day, new_first_open_day),
            base=base_version,
            notes=metadata,
        )

    def _sort_sales(
        self, facts: DataFrame, transactions: Transactions, first_open_day: date
    ) -> None:
        """Route each new fact to the on-time or late table, skipping facts already stored in either."""
        for table in (self._timely_sales, self.late_sales):
            if table.is_loaded():
                existing_df = transactions.header_ids.keep(table.read(), TRANSACTION_ID)
                facts = anti_join(facts, existing_df, TRANSACTION_ID)
        is_late = col("date") < greatest(
            "cut", lit(first_open_day.isoformat()).cast("date")
        )
        with staged(facts) as new_df:
            for table, df in (
                (self._timely_sales, new_df.where(~is_late)),
                (self.late_sales, new_df.where(is_late)),
            ):
                table.append(df.drop("cut"))
                table.compact()

    def _buckets(self, start_date: date, end_date: date) -> DataFrame:
        """Aggregate on-time sales by day, from ``start_date`` (inclusive) to ``end_date`` (exclusive)."""
        version = self._timely_sales.version()
        min_partition = version.layout.grain.first_day(start_date).isoformat()
        facts = self._timely_sales.read(
            [name for name in version.partitions if name >= min_partition], version
        )
        return sales.daily_sales(
            facts.where(f"date >= DATE '{start_date}' AND date < DATE '{end_date}'")
        )
