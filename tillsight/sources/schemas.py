"""Declared schemas of the input tables.

Tables are read with these schemas rather than inferred ones, so a column that
changes type upstream fails loudly at the scan instead of deep in a plan.
"""

from pyspark.sql import types as T

STATES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
])

LOYALTY = T.StructType([
    T.StructField("account_no", T.LongType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
])

TRX_LINES = T.StructType([
    T.StructField("loyalty_account", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("trx_type", T.StringType()),
    T.StructField("sale_value", T.DoubleType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("branch", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

BRANCHES = T.StructType([
    T.StructField("no", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

FIRST_NAMES = T.StructType([
    T.StructField("first_name", T.StringType()),
    T.StructField("gender", T.StringType()),
])

SCHEMAS = {
    "states": STATES,
    "loyalty": LOYALTY,
    "trx_lines": TRX_LINES,
    "branches": BRANCHES,
    "first_names": FIRST_NAMES,
}

# The seven till columns that identify a line; loaded_at is delivery metadata.
LINE_IDENTITY = ("loyalty_account", "date", "trx_type", "sale_value", "qty", "transaction_id", "branch")

# Columns a job cannot run without.
REQUIRED_COLUMNS = {
    "states": ("customer_id", "name", "createdAt"),
    "trx_lines": ("loyalty_account", "date", "trx_type", "sale_value", "qty", "transaction_id"),
    "loyalty": ("account_no", "createdAt"),
    "branches": ("no", "name"),
    "first_names": ("first_name", "gender"),
}
