"""Shared column expressions used by the operators."""

from tijara.functions.common import (
    CANCELLED, COMPLETED_STATUSES, MONEY, date_filter, in_date_range, is_cancelled,
    is_completed, money, round_half_even, strip_text, title_case,
)
