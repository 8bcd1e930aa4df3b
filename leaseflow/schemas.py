"""Spark schemas of the portfolio tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
EXPOSURE = T.DecimalType(22, 2)
ANNUAL_COST = T.DecimalType(20, 4)
ANNUAL_COST_TOTAL = T.DecimalType(24, 4)

# The eight business fields of an agreement, in their stored order.
AGREEMENT_FIELDS = (
    "agreement_id",
    "customer_id",
    "asset_type",
    "start_date",
    "end_date",
    "monthly_payment",
    "currency",
    "status",
)

# Bookkeeping columns every exported line carries next to the business fields.
EXPORT_LINEAGE_FIELDS = ("export_file", "line_no", "exported_at")

FLAG_COLUMNS = ("has_date_error", "has_date_logic_error", "has_payment_error")

AGREEMENTS = T.StructType(
    [
        T.StructField("agreement_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("asset_type", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("monthly_payment", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

RAW_EXPORT = T.StructType(
    [T.StructField(name, T.StringType()) for name in AGREEMENT_FIELDS]
    + [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

# Export lines after missing tokens are nulled and payment text is read as money.
EXPORT = T.StructType(
    [
        T.StructField(f.name, MONEY if f.name == "monthly_payment" else f.dataType)
        for f in RAW_EXPORT.fields
    ]
)

BORROWERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("balance", T.StringType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("agreement_id", T.StringType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("amount_paid", MONEY),
        T.StructField("is_late", T.BooleanType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "borrowers": BORROWERS,
    "loan_agreements": AGREEMENTS,
    "agreement_export": RAW_EXPORT,
    "loan_payments": PAYMENTS,
}

# Export lines after cleaning: dates parsed and the three error flags appended.
CLEANED_EXPORT = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name in ("start_date", "end_date") else f.dataType)
        for f in EXPORT.fields
    ]
    + [T.StructField(c, T.BooleanType()) for c in FLAG_COLUMNS]
)
