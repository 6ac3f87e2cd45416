"""Column expressions over the download log, where each row records one attempt."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deduplication key: log rows that match on these columns are duplicates.
ATTEMPT_KEY = ["batch_id", "url", "attempt"]

FIRST_ERROR_STATUS = 400
THROTTLED_STATUS = 429
# Non-retryable client errors.
PERMANENT_STATUSES = frozenset(range(400, 500)) - {THROTTLED_STATUS}


def is_good() -> Column:
    """Check whether the attempt downloaded a file. Never null."""
    has_ok_status = F.coalesce(F.col("http_status") < FIRST_ERROR_STATUS, F.lit(False))
    return has_ok_status & F.col("error").isNull() & F.col("content").isNotNull()


def is_permanent() -> Column:
    """Check whether the attempt failed with a non-retryable HTTP status. Never null."""
    status = F.coalesce("http_status", F.lit(0))
    return status.between(min(PERMANENT_STATUSES), max(PERMANENT_STATUSES)) & (
        status != THROTTLED_STATUS
    )


def downloaded_bytes() -> Column:
    """Return the size of the downloaded file, or 0 for a failed attempt."""
    return F.when(is_good(), F.octet_length("content")).otherwise(0).cast("bigint")


def repository() -> Column:
    return F.coalesce("repo_slug", F.lit("unknown"))
