"""Validation checks that quarantine invalid source rows before they reach a mart."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    split,
    when,
)

from martforge.functions import strict_json
from martforge.marts.tax import HAS_VALID_TIMESTAMP
from martforge.marts.transactions import FOREIGN_KEYS, LINE_ID, is_sale
from martforge.operators.projection import union_with_label
from martforge.operators.skew import salted_join
from martforge.plans.warehouse import Warehouse
from martforge.session import run_concurrently
from martforge.sinks.table import StoredTable
from martforge.sources.schemas import MERCHANT, OUTLET, TRANSACTION_ID
from martforge.sources.tables import Source
from martforge.workspace import staged

log = logging.getLogger(__name__)

_PARENT_TABLES = {TRANSACTION_ID: "pos_transactions", LINE_ID: "transaction_detail"}


@dataclass(frozen=True)
class ValidationResult:
    """Stored header validation results. Quarantined rows keep all columns, plus an array of violated ``rules``."""

    accepted: DataFrame
    quarantined: DataFrame
    count_per_rule: Mapping[str, int]

    def violations(self) -> DataFrame:
        """Return one row per header and violated rule."""
        return self.quarantined.select(TRANSACTION_ID, explode("rules").alias("rule"))


def header_rules() -> dict[str, Column]:
    """Return the violation condition for each header rule. A null result does not count as a violation."""
    type_detail = col("transaction_type_detail")
    return {
        "no_owner": expr(f"{MERCHANT} IS NULL OR {OUTLET} IS NULL"),
        "no_time": expr(f"({HAS_VALID_TIMESTAMP}) IS NOT TRUE"),
        "no_total": expr("transaction_total IS NULL"),
        "null_refund": expr("transaction_refund IS NULL"),
        "negative_amount": expr("transaction_total < 0 OR transaction_refund < 0"),
        "no_receipt": expr("coalesce(transaction_no_nota, '') = ''"),
        "null_change": expr(
            "transaction_kembalian IS NULL AND transaction_tgl_payment IS NOT NULL"
        ),
        "bad_json": (type_detail != "") & ~strict_json.is_object(type_detail),
    }


def validate_headers(headers: DataFrame, warehouse: Warehouse) -> ValidationResult:
    """Write valid sale headers to ``headers_accepted`` and those that violate a rule to ``headers_quarantine``."""
    rules = header_rules()
    sales_df = headers.where(is_sale())
    violated_rules = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    accepted_table = warehouse.plain_table("headers_accepted")
    quarantine = warehouse.plain_table("headers_quarantine")
    run_concurrently(
        warehouse.spark,
        [
            partial(accepted_table.overwrite, sales_df.where(violated_rules == "")),
            partial(
                quarantine.overwrite,
                sales_df.where(violated_rules != "").withColumn(
                    "rules", split(violated_rules, ",")
                ),
            ),
        ],
    )
    quarantined_df = quarantine.read()
    count_rows = (
        quarantined_df.select(explode("rules").alias("rule"))
        .groupBy("rule")
        .count()
        .collect()
    )
    violation_counts = dict.fromkeys(rules, 0) | dict(count_rows)
    log.info("headers per broken rule: %s", violation_counts)
    return ValidationResult(accepted_table.read(), quarantined_df, violation_counts)


def quarantine_orphans(
    child_df: DataFrame,
    foreign_key: str,
    parent_ids: DataFrame,
    quarantine: StoredTable,
) -> None:
    """Overwrite ``quarantine`` with the child rows whose foreign key is null or has no matching parent.

    Unmatched keys are computed from the key columns alone and staged so that Spark has size statistics for them.
    They are usually few enough to broadcast, which avoids shuffling the wide child rows.
    """
    is_null_key = col(foreign_key).isNull()
    key_counts = child_df.where(~is_null_key).groupBy(foreign_key).count()
    with staged(
        key_counts.join(parent_ids.toDF(foreign_key), foreign_key, "left_anti")
    ) as unmatched_keys:
        orphans_df = salted_join(
            child_df.where(~is_null_key),
            unmatched_keys.drop("count"),
            foreign_key,
            unmatched_keys,
            how="left_semi",
        )
        quarantine.overwrite(child_df.where(is_null_key).unionByName(orphans_df))


def check_foreign_keys(source: Source, warehouse: Warehouse) -> DataFrame:
    """Write rows with null or unmatched foreign keys to ``<table>_quarantine`` and return counts per child table."""
    parent_dfs = {
        parent_key: source.table(table).select(parent_key)
        for parent_key, table in _PARENT_TABLES.items()
    }

    def check_table(table: str) -> DataFrame:
        foreign_key, parent_key = FOREIGN_KEYS[table]
        child_df = source.table(table)
        quarantine = warehouse.plain_table(f"{table}_quarantine")
        quarantine_orphans(child_df, foreign_key, parent_dfs[parent_key], quarantine)
        return quarantine.read().agg(
            lit(child_df.count()).cast("bigint").alias("row_count"),
            count_if(col(foreign_key).isNull()).alias("null_keys"),
            count(foreign_key).alias("orphans"),
            count_distinct(foreign_key).alias("missing_parents"),
        )

    count_dfs = run_concurrently(
        warehouse.spark, [partial(check_table, table) for table in FOREIGN_KEYS]
    )
    return union_with_label(
        "child_table", dict(zip(FOREIGN_KEYS, count_dfs, strict=True))
    )
