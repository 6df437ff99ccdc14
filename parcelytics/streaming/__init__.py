"""Structured Streaming versions of the incremental jobs.

Each job reads its input as a stream, keeps its progress in a checkpoint
folder so a restart resumes where it stopped, and writes through
``foreachBatch`` into month-partitioned tables, replacing only the months a
batch changes. Every write is idempotent, so a batch replayed after a
failure leaves the same table.
"""

from .alerts import OverdueAlerts, overdue_alerts_stream
from .jobs import (
    late_share_by_month_stream, orders_transformed_stream, review_dedup_stream, run_to_completion,
)

__all__ = ["OverdueAlerts", "late_share_by_month_stream", "orders_transformed_stream", "overdue_alerts_stream",
           "review_dedup_stream", "run_to_completion"]
