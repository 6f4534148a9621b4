"""Batch stamps: `yyyyMMdd_HHmmss` text, always read and written in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tavola.schemas import STAMP_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stamp(c: Column | str) -> Column:
    """The UTC instant of a batch stamp, or NULL if the text is not a valid stamp.

    The text is read with an explicit UTC offset, so the result does not depend
    on the session time zone (no daylight-saving gaps).
    """
    text = _col(c)
    return F.when(
        text.rlike("^[0-9]{8}_[0-9]{6}$"),
        F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(STAMP_FORMAT + "Z")),
    )


def valid_stamp_text(c: Column | str) -> Column:
    """The stamp text where it parses, else NULL; its text order is its time order."""
    text = _col(c)
    return F.when(parse_stamp(text).isNotNull(), text)


def format_utc(ts: Column | str, fmt: str, session_tz: str) -> Column:
    """Render an instant as text in UTC, whatever the session time zone is."""
    value = _col(ts)
    if session_tz.upper() not in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        value = F.to_utc_timestamp(value, session_tz)
    return F.date_format(value, fmt)


def stamp_from_filename(name: Column | str, extension: str = ".csv") -> Column:
    """The fifteen characters just before `extension` at the end of a file name."""
    n = _col(name)
    end = F.length(n) - F.lit(len(extension))
    return F.when(
        n.endswith(extension) & (end >= 15), F.substring(n, end - 14, 15)
    ).when(n.endswith(extension), F.substring(n, 1, end))
