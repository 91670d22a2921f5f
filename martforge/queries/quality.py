"""Data quality checks on the source tables and reconciliation between marts."""

from pyspark.sql import DataFrame, SparkSession

from martforge.marts import sales, tax
from martforge.marts.transactions import Transactions
from martforge.quality import anomalies, tax_audit, validation
from martforge.queries.trial import create_source_and_warehouse
from martforge.sources.tables import ParquetSource


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate sale headers, write valid and invalid rows separately, and return all rule violations."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    return validation.validate_headers(
        source.table("pos_transactions"), warehouse
    ).violations()


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphan rows and return their counts per child table."""
    return validation.check_foreign_keys(*create_source_and_warehouse(spark, data_dir))


def duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate receipts and the amount by which they inflate the marts."""
    return anomalies.find_duplicate_receipts(
        ParquetSource(spark, data_dir).table("pos_transactions")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales that arrived after the nightly load, by merchant and sale date."""
    return anomalies.find_late_arrivals(
        ParquetSource(spark, data_dir).table("pos_transactions")
    )


def payment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid sales whose payments, net of change, do not match the sale total."""
    return anomalies.find_payment_mismatches(
        Transactions(ParquetSource(spark, data_dir))
    )


def tax_header_vs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare header tax, line-item tax and the amount shown in the tax report."""
    return tax_audit.compare_header_and_line_tax(
        Transactions(ParquetSource(spark, data_dir))
    )


def sales_tax_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each outlet's monthly sales with its taxable value, breaking down the difference by cause."""
    transactions = Transactions(ParquetSource(spark, data_dir))
    monthly_sales = sales.MONTHLY.compute(transactions)
    monthly_tax = tax.MONTHLY.compute(transactions)
    return tax_audit.reconcile_sales_with_tax(
        monthly_sales, monthly_tax, transactions.headers
    )
