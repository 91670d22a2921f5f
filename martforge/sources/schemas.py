"""Schema definitions for the point-of-sale tables.

Column names come from the source database and are partly Indonesian: tgl (date), cabang (outlet), nota (receipt),
pisah (split bill), kembalian (change given), jumlah (quantity), pesanan (order), harga (price), modal (cost),
bahan (ingredient), pajak (tax), kasir (cashier), otoritas (authoriser), catatan (note), mdr (payment fee).
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MERCHANT = "m_user_id_user"
OUTLET = "m_cabang_id_cabang"
TRANSACTION_ID = "id_transaction"
SOLD_AT = "transaction_tgl"

# Field metadata key for database types with no Spark equivalent: BIT (stored as bytes) and TIME (as seconds).
SOURCE_TYPE = "source_type"

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_FLOAT = DoubleType()
_MONEY = DecimalType(18, 2)
_TIME = TimestampNTZType()
_DATE = DateType()


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


def _table(
    *required: str, source_types: dict[str, str] | None = None, **columns: DataType
) -> StructType:
    metadata = {
        name: {SOURCE_TYPE: source_type}
        for name, source_type in (source_types or {}).items()
    }
    return StructType(
        [
            StructField(name, dtype, name not in required, metadata.get(name))
            for name, dtype in columns.items()
        ]
    )


_HEADERS = _table(
    "id_transaction",
    id_transaction=_ID,
    m_user_id_user=_ID,
    m_cabang_id_cabang=_ID,
    transaction_tgl=_TIME,
    transaction_tgl_payment=_TIME,
    status=_TEXT,
    transaction_purpose=_TEXT,
    transaction_type=_INT,
    transaction_type_detail=_TEXT,
    transaction_total=_MONEY,
    transaction_tax_nominal=_MONEY,
    transaction_refund=_MONEY,
    transaction_refund_reason=_TEXT,
    transaction_kembalian=_MONEY,
    transaction_pisah=_INT,
    transaction_no_payment=_INT,
    transaction_no_nota=_TEXT,
    transaction_no_nota_parent=_TEXT,
    transaction_id_kasir_bayar=_ID,
    transaction_otoritas=_ID,
    transaction_jumlah_pesanan=_INT,
    transaction_catatan=_TEXT,
    updatedate=_TIME,
)

_ITEM_ATTRIBUTES = _table(
    "id",
    source_types={"flags": "BIT", "serve_from": "TIME"},
    id=_ID,
    m_item_id_item=_ID,
    name=_TEXT,
    description=_TEXT,
    barcode=_TEXT,
    sort_order=_TEXT,
    extra_price=_MONEY,
    stock=_FLOAT,
    weight=_FLOAT,
    pack_size=_FLOAT,
    is_active=ByteType(),
    flags=BinaryType(),
    icon=BinaryType(),
    serve_from=_INT,
    valid_from=_DATE,
    created_at=_TIME,
    updated_at=_TIME,
)

SCHEMAS = {
    "pos_transactions": _HEADERS,
    "transaction_detail": _table(
        "id_transaction_detail",
        id_transaction_detail=_ID,
        transactions_id_transaction=_ID,
        m_item_id_item=_ID,
        transaction_detail_jumlah=_INT,
        transaction_detail_price_modal=_MONEY,
        transaction_detail_total_price=_MONEY,
        transaction_detail_pajak_produk=_MONEY,
        transaction_detail_total_pajak_produk=_MONEY,
    ),
    "transaction_addon_detail": _table(
        transaction_detail_id_transaction_detail=_ID,
        transaction_addon_detail_quantity=_INT,
        transaction_addon_detail_quantity_bahan=_INT,
        transaction_addon_detail_harga_modal=_MONEY,
    ),
    "transaction_detail_extend": _table(
        "id_transaction_detail_extend",
        id_transaction_detail_extend=_ID,
        transaction_detail_id_transaction_detail=_ID,
    ),
    "transaction_commission": _table(
        transactions_id_transaction=_ID, commission_total_nominal=_MONEY
    ),
    "transaction_has_payment_method": _table(
        "payment_id",
        payment_id=_ID,
        transaction_id_transaction=_ID,
        payment_method_id_payment_method=_INT,
        transaction_has_payment_method_value=_MONEY,
        transaction_has_payment_method_mdr=_MONEY,
    ),
    "transaction_has_promo": _table(
        "promo_id",
        promo_id=_ID,
        transactions_id_transaction=_ID,
        m_category_promo_id_category_promo=_INT,
        transaction_promo_value=_MONEY,
    ),
    "transaction_updates": _table(
        "update_id",
        "id_transaction",
        update_id=_ID,
        id_transaction=_ID,
        m_user_id_user=_ID,
        m_cabang_id_cabang=_ID,
        transaction_tgl=_TIME,
        status=_TEXT,
        transaction_purpose=_TEXT,
        transaction_total=_MONEY,
        transaction_refund=_MONEY,
        transaction_catatan=_TEXT,
        updatedate=_TIME,
    ),
    "m_item_attribute": _ITEM_ATTRIBUTES,
    "m_item_attribute_replica": StructType(
        [*_ITEM_ATTRIBUTES, StructField("synced_at", _TIME)]
    ),
    "product_documents": _table("line_no", line_no=_ID, doc=_TEXT),
    "load_history": _table(
        "attempt_id",
        "job_name",
        "data_date",
        "try_number",
        attempt_id=_ID,
        job_name=_TEXT,
        data_date=_DATE,
        try_number=_INT,
        run_state=_TEXT,
        actdate=_TIME,
        duration_ms=_FLOAT,
    ),
}

# Schema of the product JSON documents stored in ``product_documents.doc``.
PRODUCT_DOCUMENT = _table(
    name=_TEXT,
    has_active_status=BooleanType(),
    qty=_FLOAT,
    created_at=_TIME,
    updated_at=_TIME,
    tags=ArrayType(_TEXT),
    items=ArrayType(_table(sku=_TEXT, qty=_INT, at=_TIME)),
    attrs=MapType(_TEXT, _TEXT),
)


def select_product_fields(*names: str) -> StructType:
    """Return the product document schema pruned to the given fields, so that parsing skips the rest."""
    return StructType([PRODUCT_DOCUMENT[name] for name in names])


def require_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Validate that every expected column is present with the expected type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, declared {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
