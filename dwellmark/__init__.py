"""Session analytics for click events on Apache Spark."""

from dwellmark.columns import CATEGORY_KEYS, GAP_SECONDS, PRODUCT_KEYS, VISIT_KEYS
from dwellmark.operators.sessions import (
    hard_borders,
    merge_sessions,
    sessionize,
    sessionized_events,
    sessionized_events_with_uuid,
    with_session_bounds,
    with_session_id,
)
from dwellmark.operators.validation import usable_events, with_rejection_reason
from dwellmark.plans.report_job import build_report, run_report
from dwellmark.reports.categories import (
    approximate_median_duration,
    duration_histogram,
    median_duration,
    top_products,
)
from dwellmark.sources.event_files import read_events
from dwellmark.sources.report_files import read_report, write_report

__all__ = [
    "CATEGORY_KEYS",
    "GAP_SECONDS",
    "PRODUCT_KEYS",
    "VISIT_KEYS",
    "approximate_median_duration",
    "build_report",
    "duration_histogram",
    "hard_borders",
    "median_duration",
    "merge_sessions",
    "read_events",
    "read_report",
    "run_report",
    "sessionize",
    "sessionized_events",
    "sessionized_events_with_uuid",
    "top_products",
    "usable_events",
    "with_rejection_reason",
    "with_session_bounds",
    "with_session_id",
    "write_report",
]
