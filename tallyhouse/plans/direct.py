"""Build the four reports directly from input files, bypassing the warehouse."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.orders import RECENT_DAYS
from tallyhouse.reports import lines as line_reports
from tallyhouse.schemas import CUSTOMER_FIELDS, LINE_FIELDS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.customer_csv import discover_customer_csv, read_customer_csv
from tallyhouse.sources.order_xml import discover_order_xml, read_order_xml
from tallyhouse.storage.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DirectRun:
    """The four reports, keyed by name, and their input record counts."""

    reports: dict[str, DataFrame]
    customer_records: int
    order_lines: int


def direct_reports(
    files: DataFrame, as_of: datetime | None = None, days: int = RECENT_DAYS
) -> DirectRun:
    """Build the line-level reports, excluding malformed records and invalid or unmatched lines."""
    is_readable = F.isnull("read_error")
    customers, lines = _stage_inputs(
        line_reports.normalize_customers(read_customer_csv(files).filter(is_readable)),
        line_reports.normalize_lines(read_order_xml(files).filter(is_readable)),
    )
    reports = {
        "repeat_customers": line_reports.repeat_customers(customers, lines),
        "monthly_trends": line_reports.monthly_trends(lines),
        "regional_revenue": line_reports.regional_revenue(customers, lines),
        "top_spenders": line_reports.top_spenders(customers, lines, as_of, days),
    }
    return _finalize_run(reports, customers, lines)


def exploratory_reports(
    files: DataFrame, as_of: datetime | None = None, days: int = RECENT_DAYS
) -> DirectRun:
    """Build the line-level reports from discovered columns without rejecting any records.

    Timestamps are parsed leniently, and lines with no customer or timestamp appear as null groups.
    """

    def select_fields(records: DataFrame, names: tuple[str, ...]) -> DataFrame:
        return records.select(*(F.col("fields")[name].alias(name) for name in names))

    customers, lines = _stage_inputs(
        line_reports.normalize_customers_lenient(
            select_fields(discover_customer_csv(files), CUSTOMER_FIELDS)
        ),
        line_reports.parse_lines_lenient(
            select_fields(discover_order_xml(files), LINE_FIELDS)
        ),
    )
    report_kwargs = {"customers": customers, "lines": lines, "keep_unmatched": True}
    repeat_customers, regional_revenue, top_spenders = run_concurrently(
        lines.sparkSession,
        lambda: line_reports.repeat_customers(**report_kwargs),
        lambda: line_reports.regional_revenue(**report_kwargs),
        lambda: line_reports.top_spenders(**report_kwargs, as_of=as_of, days=days),
    )
    reports = {
        "repeat_customers": repeat_customers,
        "monthly_trends": line_reports.orders_by_month_start(lines),
        "regional_revenue": regional_revenue,
        "top_spenders": top_spenders,
    }
    return _finalize_run(reports, customers, lines)


def _stage_inputs(customers: DataFrame, lines: DataFrame) -> list[DataFrame]:
    """Materialize both inputs so that the files are parsed only once for all four reports."""
    return run_concurrently(
        lines.sparkSession, lambda: materialize(customers), lambda: materialize(lines)
    )


def _finalize_run(
    reports: dict[str, DataFrame], customers: DataFrame, lines: DataFrame
) -> DirectRun:
    run = DirectRun(reports, customers.count(), lines.count())
    logger.info(
        "Read %d customer records and %d order lines",
        run.customer_records,
        run.order_lines,
    )
    return run
