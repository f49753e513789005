"""Column names, types and length limits for the feeds and warehouse tables."""

CUSTOMER_FIELDS = ("customer_id", "customer_name", "mobile_number", "region")
LINE_FIELDS = (
    "order_id",
    "mobile_number",
    "order_date_time",
    "sku_id",
    "sku_count",
    "total_amount",
)

# Columns overwritten on update.
CUSTOMER_VALUE_COLUMNS = ("customer_name", "mobile_number", "region")
ORDER_VALUE_COLUMNS = ("mobile_number", "order_date_time", "order_total")

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"

# Maximum string length of each warehouse column, in code points.
MAX_LENGTH = {
    "customer_id": 64,
    "customer_name": 200,
    "mobile_number": 32,
    "region": 100,
    "order_id": 64,
    "sku_id": 64,
}


def string_columns_ddl(names: tuple[str, ...]) -> str:
    """Build a DDL schema with one string column per name."""
    return ", ".join(f"{name} string" for name in names)


_DELIVERY_METADATA = "seq bigint, file_id bigint, received_at timestamp_ntz"
CUSTOMER_FEED = f"{_DELIVERY_METADATA}, {string_columns_ddl(CUSTOMER_FIELDS)}"
ORDER_FEED = f"{_DELIVERY_METADATA}, {string_columns_ddl(LINE_FIELDS)}"
FILE_ARCHIVE = "file_id bigint, source_file string, received_at timestamp_ntz, feed string, content string"
DELETE_REQUESTS = "customer_id string, requested_at timestamp_ntz"
REKEY_REQUESTS = "old_id string, new_id string, requested_at timestamp_ntz"

CUSTOMERS = string_columns_ddl(CUSTOMER_FIELDS)
ORDERS = (
    "order_id string, mobile_number string, customer_id string, "
    f"order_date_time timestamp_ntz, order_total {MONEY}, created_at timestamp_ntz"
)
ORDER_ITEMS = (
    "id bigint, order_id string, sku_id string, sku_count int, "
    f"line_amount {MONEY}, created_at timestamp_ntz"
)
INGESTION_LOG = (
    "id bigint, source_file string, file_checksum string, rows_int int, "
    "status string, run_at timestamp_ntz"
)
DEAD_LETTER = "id bigint, source string, raw_data string, error_message string, created_at timestamp_ntz"

WAREHOUSE = {
    "customers": CUSTOMERS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "ingestion_log": INGESTION_LOG,
    "dead_letter": DEAD_LETTER,
}

# Optional tables derived from the five above.
MONTHLY_TOTALS = f"month string, orders_count bigint, revenue {MONEY_TOTAL}"
CUSTOMER_HISTORY = (
    f"customer_id string, version int, {string_columns_ddl(CUSTOMER_VALUE_COLUMNS)}, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)
