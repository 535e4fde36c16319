"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from paysift import columns as c

TRANSACTIONS = "payment_transactions"
REQUESTS = "payment_requests"
PROMOTIONS = "promotions"
COMPANIES = "companies"
EXPORT_LINES = "export_lines"

PAYMENT_TABLES = (TRANSACTIONS, REQUESTS, PROMOTIONS, COMPANIES)

SCHEMAS = {
    TRANSACTIONS: (
        StructType()
        .add(c.PAYMENT_ID, StringType())
        .add(c.BUYER, StringType())
        .add(c.SELLER, StringType())
        .add(c.AMOUNT, DoubleType())
        .add(c.METHOD, StringType())
        .add(c.PROVIDER, StringType())
        .add(c.CREATED_AT, TimestampNTZType())
        .add(c.UPDATED_AT, TimestampNTZType())
        .add(c.PROMOTION, StringType())
    ),
    REQUESTS: (
        StructType()
        .add(c.PAYMENT_ID, StringType())
        .add(c.FEE, DoubleType())
        .add(c.DOCUMENT_TYPE, StringType())
    ),
    PROMOTIONS: (
        StructType()
        .add(c.PROMOTION, StringType())
        .add(c.PROMOTION_CODE, StringType())
        .add(c.PROMOTION_NAME, StringType())
        .add(c.CASHBACK, DoubleType())
    ),
    COMPANIES: (
        StructType()
        .add(c.COMPANY, StringType())
        .add(c.COMPANY_TYPE, StringType())
        .add(c.KYC_STATUS, StringType())
        .add(c.KYB_STATUS, StringType())
        .add(c.PHONE_FLAG, IntegerType())
        .add(c.EMAIL_FLAG, IntegerType())
        .add(c.FRAUD_FLAG, IntegerType())
        .add(c.BLACKLIST_FLAG, IntegerType())
        .add(c.TESTING_FLAG, IntegerType())
        .add(c.REGISTERED_AT, TimestampNTZType())
    ),
    EXPORT_LINES: (
        StructType()
        .add("line_id", LongType())
        .add("source_table", StringType())
        .add("file_name", StringType())
        .add("line_no", IntegerType())
        .add("line_text", StringType())
    ),
}

# The intended primary key of each table. The platform does not enforce these constraints.
ID_COLUMNS = {
    TRANSACTIONS: c.PAYMENT_ID,
    REQUESTS: c.PAYMENT_ID,
    PROMOTIONS: c.PROMOTION,
    COMPANIES: c.COMPANY,
}
