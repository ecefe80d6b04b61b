"""Time expressions: ISO-8601 instants, UTC days and day folders.

None of these depend on the session time zone: instants are parsed with an
explicit offset and UTC days are computed from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlake.functions.util import as_col

# ISO-8601 reading time: date, 'T', hh:mm:ss, optional fraction, optional offset
# (Z, +hh:mm or -hh:mm). Without an offset the time is UTC.
ISO_INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
# Bronze keys and folders end in .../YYYY/MM/DD/<file>.
_KEY_DAY = r"(\d{4})/(\d{2})/(\d{2})/[^/]*$"
MICROS_PER_DAY = 86_400_000_000


def is_iso_instant_text(text) -> Column:
    """True when ``text`` is spelled as an ISO-8601 instant (NULL for NULL)."""
    return as_col(text).rlike(ISO_INSTANT_TEXT)


def iso_instant(text, strict: bool = False) -> Column:
    """Parse ISO-8601 text with an offset into a TIMESTAMP instant.

    Lenient: NULL for NULL or any other text. Strict: NULL stays NULL and any
    other unparseable text fails the task with the offending value.
    """
    t = as_col(text)
    # Once the pattern matched, an offset is present exactly when the text ends
    # in Z or has a sign six characters from its end (cheaper than a second regex).
    has_offset = (F.substring(t, -1, 1) == "Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_offset, t).otherwise(F.concat(t, F.lit("Z")))
    parsed = F.when(t.rlike(ISO_INSTANT_TEXT), zoned.try_cast("timestamp"))
    if not strict:
        return parsed
    return F.when(t.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable reading time: "), t))
    ).cast("timestamp")


def utc_date(ts) -> Column:
    """The UTC calendar date of a TIMESTAMP instant."""
    micros = F.unix_micros(as_col(ts))
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(F.call_function("div", midnight, F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(day) -> Column:
    """Midnight UTC at the start of a DATE, as a TIMESTAMP instant."""
    return F.timestamp_micros(F.unix_date(as_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def key_date(key) -> Column:
    """The logical day named by the ``YYYY/MM/DD`` folders of a Bronze key or path."""
    k = as_col(key)
    text = F.concat_ws(
        "-",
        F.regexp_extract(k, _KEY_DAY, 1),
        F.regexp_extract(k, _KEY_DAY, 2),
        F.regexp_extract(k, _KEY_DAY, 3),
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def day_folders(day) -> dict[str, Column]:
    """Zero-padded ``year``, ``month`` and ``day`` strings of a DATE, for partition folders."""
    d = as_col(day)
    return {
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MM"),
        "day": F.date_format(d, "dd"),
    }
