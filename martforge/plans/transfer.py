"""Generic transfer jobs: clean an extract and load or export it, with optional audit logging."""

import time
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at, lit, split

from martforge.functions.names import quote_identifier
from martforge.operators import cleaning
from martforge.operators.joins import key_columns
from martforge.operators.merge import LoadMode
from martforge.operators.projection import drop_columns
from martforge.periods import ALL_TIME, TimeWindow, local_now
from martforge.session import create_small_dataframe
from martforge.sinks.exports import export_days
from martforge.sinks.formats import Csv, file_format
from martforge.sinks.loads import Key, load
from martforge.sinks.table import StoredTable
from martforge.sources.extract import Extract
from martforge.sources.tables import Source
from martforge.workspace import staged

_AUDIT_SCHEMA = (
    "table_name string, num_row long, actdate timestamp_ntz, duration double"
)


@dataclass(frozen=True)
class CleaningSteps:
    """Cleaning steps applied to an extract, in field order, before it is loaded or exported.

    Missing-value markers and NaN are always converted to null, after ``text_pattern`` and before ``defaults``.
    """

    drop: Sequence[str] = ()
    text_pattern: str | None = None
    """Regex applied to all string columns. Each match and each NUL character is replaced with one space."""
    defaults: Mapping[str, str] = field(default_factory=dict)
    """SQL expression used to fill nulls, per column."""
    narrow_floats: bool = False
    """Whether to cast float columns that hold nullable integers to integers. Requires an extra scan."""
    casts: Mapping[str, str] = field(default_factory=dict)
    """Target integer or boolean type per column. The transfer fails if a value would be truncated."""
    stringify: bool = False
    """Whether to convert columns to strings when simple loaders do not support their type."""

    def apply(self, df: DataFrame) -> DataFrame:
        df = drop_columns(df, self.drop)
        if self.text_pattern:
            df = cleaning.clean_text(df, cleaning.TextRule.FLATTEN, self.text_pattern)
        df = cleaning.fill_defaults(cleaning.nullify_markers(df), self.defaults)
        if self.narrow_floats:
            df = cleaning.narrow_floats(df)
        df = cleaning.cast_columns(df, self.casts)
        return cleaning.stringify_unsupported_types(df) if self.stringify else df


def transfer(
    source_df: DataFrame,
    target: StoredTable,
    mode: LoadMode,
    key: Key | None = None,
    steps: CleaningSteps | None = None,
    order_by: Key | None = None,
) -> DataFrame:
    """Clean an extract, align it with the target schema, load it, and return the stored table.

    Unlike ``load``, this drops columns that are not in the target schema.
    """
    df = (steps or CleaningSteps()).apply(source_df)
    target_schema = target.version().schema or df.schema
    required_columns = {
        *target_schema.names,
        *(key_columns(order_by) if order_by else ()),
    }
    load(
        target,
        df.selectExpr(
            *(quote_identifier(name) for name in df.columns if name in required_columns)
        ),
        mode,
        key,
        order_by,
    )
    return target.read()


def transfer_to_files(
    source: Source,
    extract: Extract,
    prefix: str,
    steps: CleaningSteps | None = None,
    days: Collection[date] | None = None,
    format: str = "csv",
    delimiter: str = ",",
    replace: bool = False,
) -> DataFrame:
    """Clean an extract and export ``days`` (all by default) using ``export_days``. CSV files have no header.

    The export must include the extract's time column. Returns the exported rows with a ``destination`` column.
    """
    output_format = (
        Csv(delimiter, header=False)
        if file_format(format) == Csv()
        else file_format(format)
    )
    window = TimeWindow.of_days(min(days), max(days)) if days else ALL_TIME
    cleaned_df = (steps or CleaningSteps()).apply(extract.read(source, window))
    destinations = export_days(
        cleaned_df, extract.time_column, prefix, days, output_format, replace
    )
    if not destinations:
        return cleaned_df.select(lit("").alias("destination"), "*").where("false")
    folder_name = element_at(split("_metadata.file_path", "/"), -2).alias("destination")
    return output_format.read(
        source.spark, list(destinations.values()), cleaned_df.schema
    ).select(folder_name, "*")


def audited_load(
    table_name: str,
    source_df: DataFrame,
    target: StoredTable,
    audit_table: StoredTable,
    mode: LoadMode = LoadMode.APPEND,
    key: Key | None = None,
    order_by: Key | None = None,
) -> int:
    """Load an extract, then append its row count, local start time and duration (ms) to ``audit_table``.

    Returns the row count, which is computed from the written files so it is exact even if tasks were retried.
    """
    started_at = local_now()
    timer_start = time.monotonic()
    if mode == LoadMode.APPEND:
        row_counts: list[int] = []
        target.write(
            source_df, check=lambda written_df: row_counts.append(written_df.count())
        )
        (row_count,) = row_counts
    else:
        with staged(source_df) as staged_df:
            row_count = staged_df.count()
            load(target, staged_df, mode, key, order_by)
    audit_table.append(
        create_small_dataframe(
            audit_table.spark,
            [
                (
                    table_name,
                    row_count,
                    started_at,
                    (time.monotonic() - timer_start) * 1000,
                )
            ],
            _AUDIT_SCHEMA,
        )
    )
    return row_count
