"""Expected data types of result columns, by column name. Unlisted columns default to string."""

_COLUMNS_BY_TYPE = {
    "array<string>": "sku_ids",
    "bigint": (
        "active_customers actual_orders ambiguous_lines amount_count applied_rows "
        "approx_customers approx_lines approx_orders approx_phones attempts candidate_count "
        "cohort_size customers_count delivery_count distinct_rows example_id file_count file_id "
        "first_orders gap_seconds hops id id_count invalid_count item_count late_lines "
        "leading_zero_count letter_count line_count lines_rejected lines_written loads "
        "matched_lines missing_count missing_files moved_in moved_out on_time_lines "
        "on_time_orders order_number orders_after orders_before orders_count orders_new "
        "orders_now orders_then phone_count place record_count repeat_buyers repeat_of "
        "repeat_orders row_count row_no rowless_files rows_accepted rows_after_reset "
        "rows_created rows_kept rows_loaded rows_read rows_rejected seq size_bytes "
        "spelling_count time_count too_long_count total_lines total_orders units "
        "unmatched_lines value_count variant_count wait_seconds waiting_orders"
    ),
    "boolean": (
        "backfilled changed is_cyclic is_linked is_repeat is_stored ordered_again "
        "too_many_fields"
    ),
    "date": "day period_end",
    "decimal(12,2)": (
        "items_total line_amount max_amount median_total min_amount order_total p50 p90 p99 "
        "total_amount"
    ),
    "decimal(22,2)": (
        "amount cumulative_spent first_revenue line_revenue order_revenue overcount "
        "recent_spent repeat_revenue revenue_after revenue_before revenue_now revenue_then "
        "spent_so_far total_revenue total_spent"
    ),
    "double": (
        "amount_double cumulative_share forecast_orders probability retention score support "
        "unit_price"
    ),
    "int": (
        "max_length months_since name_distance phone_distance place recency_days rows_int "
        "segment set_size sku_count version"
    ),
    "string": "month order_date_time sku_count total_amount",
    "timestamp_ntz": (
        "became_repeat_at coerced_time created_at first_at first_order_at last_at last_order_at "
        "last_run_at month order_date_time order_time run_at stored_time valid_from valid_to"
    ),
}


def get_expected_types(column: str) -> set[str]:
    return {
        dtype for dtype, names in _COLUMNS_BY_TYPE.items() if column in names.split()
    } or {"string"}
