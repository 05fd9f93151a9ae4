"""Column helpers shared by all operators.

Status predicates are exact text comparisons: a line is completed only when its
status is exactly ``completed`` or ``delivered`` and cancelled only when it is
exactly ``cancelled``; case and surrounding spaces matter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Order statuses that count as a completed sale, and the one cancelled status.
COMPLETED_STATUSES = ("completed", "delivered")
CANCELLED = "cancelled"

MONEY = DecimalType(18, 2)
# Exact type for quantity x price: halves of a unit times cents.
EXACT_VALUE = DecimalType(38, 5)


#: A table this long, with narrow rows, is still small enough to send to every executor (a few MB).
BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialized table of narrow rows for a broadcast join if it has at most ``max_rows``."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def is_completed(status: str | Column = "status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col.isin(*COMPLETED_STATUSES)


def is_cancelled(status: str | Column = "status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col == F.lit(CANCELLED)


def money(c: Column) -> Column:
    """Round an exact amount to cents (half up, as a decimal cast does)."""
    return c.cast(MONEY)


def round_half_even(c: Column, places: int) -> Column:
    """Round a double to ``places`` decimals with ties to even: rint(x*10^d)/10^d."""
    scale = float(10 ** places)
    return (F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)).cast("double")


def percent(part: Column, whole: Column, places: int) -> Column:
    """``100 x part / whole`` rounded half-even; 0 when ``whole`` is 0 or null.

    Everything is multiplied before the one division, so that a tie such as
    23 of 160 (14.375) is seen as a tie.
    """
    scale = float(10 ** places)
    shifted = F.try_divide(part.cast("double") * F.lit(100.0 * scale), whole.cast("double"))
    return F.coalesce(F.rint(shifted) / F.lit(scale), F.lit(0.0))


def _as_date(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(str(value)))


def in_date_range(date_col: str | Column, start_date=None, end_date=None) -> Column:
    """Inclusive optional bounds; with any bound a null date is outside.

    The condition is a plain comparison (null for a null date), so inside
    ``where`` it reaches the Parquet scan as pushed filters, and inside
    ``when``/``count_if`` a null counts as outside.
    """
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    cond = F.lit(True)
    start, end = _as_date(start_date), _as_date(end_date)
    if start is not None:
        cond = cond & (col >= start)
    if end is not None:
        cond = cond & (col <= end)
    return cond


def date_filter(df: DataFrame, date_col: str, start_date=None, end_date=None) -> DataFrame:
    if start_date is None and end_date is None:
        return df
    return df.where(in_date_range(date_col, start_date, end_date))


# White space at both ends, Unicode-aware, plus the byte-order mark.
_EDGE_SPACE = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"


def strip_text(c: Column) -> Column:
    """Remove white space (tabs, newlines, Unicode spaces, U+FEFF) at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_case(c: Column) -> Column:
    """Title-case text: each run of letters starts upper case, the rest lower.

    ``AL-KHOBAR`` gives ``Al-Khobar``; letters without case (Arabic) are kept.
    The text is cut after every non-letter, and each piece gets an upper-case
    first character and a lower-case rest.
    """
    pieces = F.split(c, r"(?<=\P{L})")
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                   F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def sql_date(value) -> str:
    """A date literal for the SQL texts kept beside the operators."""
    if value is None:
        return "NULL"
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return f"DATE '{value}'"
