"""Task predicates: in progress, time registration, undated, unstarted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseaudit.functions.text import contains_any, equals_any

# The two spellings of the status "in progress".
ACTIVE_STATUSES = ("Igang", "I gang")
# A task whose title contains this text is time registration.
TIME_REGISTRATION_TEXT = "Tidsreg"


def is_active(status: Column | None = None, case_sensitive: bool = False) -> Column:
    """The task is in progress: status, trailing spaces removed, is either spelling.

    A leading space, a doubled inner space or a NULL status is not active.
    """
    status = F.col("status") if status is None else status
    return F.coalesce(equals_any(status, ACTIVE_STATUSES, case_sensitive), F.lit(False))


def is_time_registration(title: Column | None = None, case_sensitive: bool = False) -> Column:
    """The title contains the time-registration text; NULL when the title is NULL."""
    title = F.col("title") if title is None else title
    return contains_any(title, [TIME_REGISTRATION_TEXT], case_sensitive)


def time_registration_flag(title: Column | None = None, case_sensitive: bool = False) -> Column:
    """1 for a time-registration title, else 0; a NULL title gives 0."""
    return F.when(is_time_registration(title, case_sensitive), 1).otherwise(0)


def is_undated() -> Column:
    """Neither finished nor time-limited: finished_date and due_date are NULL."""
    return F.col("finished_date").isNull() & F.col("due_date").isNull()


def is_unstarted() -> Column:
    """Unfinished and never started: finished_date and start_date are NULL."""
    return F.col("finished_date").isNull() & F.col("start_date").isNull()


def is_unfinished() -> Column:
    """Not finished: finished_date is NULL."""
    return F.col("finished_date").isNull()
