"""Structured Streaming jobs."""

from starmart.streaming.monthly_totals import monthly_totals_stream, run_monthly_totals

__all__ = ["monthly_totals_stream", "run_monthly_totals"]
