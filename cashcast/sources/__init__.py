"""Readers and writers for the forecasting inputs and outputs."""

from cashcast.sources.readers import (
    read_customer_map,
    read_holiday_calendar,
    read_ledger,
    read_owner_map,
    read_revenue_plan,
    read_table,
)
from cashcast.sources.sinks import record_run, run_is_complete, write_output

__all__ = [
    "read_customer_map",
    "read_holiday_calendar",
    "read_ledger",
    "read_owner_map",
    "read_revenue_plan",
    "read_table",
    "write_output",
    "record_run",
    "run_is_complete",
]
