"""Declared schemas of the inputs.

Columns are bound by name. Spreadsheet-style CSV extracts use the header
names listed in the ``*_CSV_NAMES`` maps; they are renamed to the snake_case
names below on read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

LEDGER = StructType(
    [
        StructField("ref_nbr", StringType()),
        StructField("company", StringType()),
        StructField("company_id", StringType()),
        StructField("cust_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("bu_leader", StringType()),
        StructField("collection_agent", StringType()),
        StructField("doc_type", StringType()),
        StructField("doc_date", DoubleType()),
        StructField("collection_date", DoubleType()),
        StructField("due_date", DoubleType()),
        StructField("amount", MONEY),
        StructField("status", StringType()),
        StructField("dso_days", DoubleType()),
        StructField("extracted_at", TimestampType()),
    ]
)

REVENUE_PLAN = StructType(
    [
        StructField("unique_id", LongType()),
        StructField("bfc", StringType()),
        StructField("sfc", StringType()),
        StructField("billing_customer_id", LongType()),
        StructField("billing_name", StringType()),
        StructField("fcst_2024_07", MONEY),
        StructField("fcst_2024_08", MONEY),
        StructField("fcst_2024_09", MONEY),
        StructField("fcst_2024_10", MONEY),
    ]
)

CUSTOMER_MAP = StructType(
    [
        StructField("unique_id", LongType()),
        StructField("billing_customer_id", LongType()),
        StructField("bfc", StringType()),
        StructField("sfc", StringType()),
        StructField("billing_name", StringType()),
        StructField("ext_ref", StringType()),
        StructField("customer_name", StringType()),
    ]
)

OWNER_MAP = StructType(
    [
        StructField("cust_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("company", StringType()),
        StructField("company_id", StringType()),
        StructField("bu_leader", StringType()),
        StructField("collection_agent", StringType()),
    ]
)

HOLIDAY_CALENDAR = StructType(
    [
        StructField("holiday_date", DateType()),
        StructField("holiday_name", StringType()),
        StructField("kind", StringType()),
        StructField("country", StringType()),
    ]
)

# Declared columns that an input may lack.
OPTIONAL = {"doc_type", "extracted_at"}

# Header names of spreadsheet extracts, mapped to the column names above.
LEDGER_CSV_NAMES = {
    "Ref Nbr": "ref_nbr",
    "Company": "company",
    "Company ID": "company_id",
    "Cust ID": "cust_id",
    "Customer Name": "customer_name",
    "BU Leader": "bu_leader",
    "Collection Agent": "collection_agent",
    "Doc Type": "doc_type",
    "Doc Date": "doc_date",
    "Collection Date": "collection_date",
    "Due Date": "due_date",
    "Collection Amount": "amount",
    "Data": "status",
    "DSO (days)": "dso_days",
}

PLAN_CSV_NAMES = {
    "Unique ID": "unique_id",
    "BFC": "bfc",
    "SFC": "sfc",
    "Billing Customer ID": "billing_customer_id",
    "Customer Name1": "billing_name",
}

CUSTOMER_MAP_CSV_NAMES = {
    **PLAN_CSV_NAMES,
    "Ext. Ref.": "ext_ref",
    "Customer Name": "customer_name",
}

OWNER_MAP_CSV_NAMES = {
    "Cust ID": "cust_id",
    "Customer Name": "customer_name",
    "Company": "company",
    "Company ID": "company_id",
    "BU Leader": "bu_leader",
    "Collection Agent": "collection_agent",
}
