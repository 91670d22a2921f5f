"""Extract definitions: the columns and rows a job reads from a source table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from martforge.functions.names import quoted_col
from martforge.functions.times import timestamp_ntz_literal
from martforge.operators.id_scope import IdScope
from martforge.operators.joins import filter_by_key_list, key_columns
from martforge.operators.windows import in_window
from martforge.periods import ALL_TIME, TimeWindow
from martforge.sources.tables import Source, RangeFilter


@dataclass(frozen=True)
class Extract:
    """Selects ``columns`` (default: all) from the rows of a table whose ``time_column`` is in the run's window.

    ``parameters`` defines equality filters. ``key_lists`` maps a column, or a tuple of columns, to its allowed
    keys. For database sources, the time window, column projection, non-string parameters and ID ranges of the
    key lists are pushed down to avoid transferring unneeded data.
    """

    table: str
    time_column: str
    columns: Sequence[str] = ()
    parameters: Mapping[str, int | date | str] = field(default_factory=dict)
    key_lists: Mapping[str | tuple[str, ...], DataFrame] = field(default_factory=dict)

    def read(self, source: Source, window: TimeWindow | None = ALL_TIME) -> DataFrame:
        """Read the rows in ``window``. Rows with a null timestamp are included only if ``window`` is None."""
        pushdown_filters = [
            RangeFilter(name, value, value) for name, value in self.parameters.items()
        ]
        if window:
            pushdown_filters.append(
                RangeFilter(self.time_column, window.start, window.end)
            )
        for key, keys_df in self.key_lists.items():
            if isinstance(keys_df.schema[0].dataType, IntegralType):
                pushdown_filters.append(
                    IdScope(keys_df, keys_df.columns[0]).spans(key_columns(key)[0])
                )
        filter_cols = [
            self.time_column,
            *self.parameters,
            *(name for key in self.key_lists for name in key_columns(key)),
        ]
        df = source.table(
            self.table,
            *pushdown_filters,
            columns=self.columns and list(dict.fromkeys([*self.columns, *filter_cols]))
        )

        df = df.where(in_window(self.time_column, window)) if window else df
        for name, value in self.parameters.items():
            df = df.where(
                quoted_col(name)
                == (
                    timestamp_ntz_literal(value)
                    if isinstance(value, datetime)
                    else value
                )
            )
        for key, keys_df in self.key_lists.items():
            df = filter_by_key_list(df, key, keys_df)
        return df.select(*map(quoted_col, self.columns)) if self.columns else df
