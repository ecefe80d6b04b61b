"""Measure text to rounded doubles.

A measure is the number its text spells: optional white space, an optional
sign, digits with an optional fraction and an optional exponent, or one of the
special values NaN and infinity. It is rounded half away from zero on its
written decimal value, so ``100.004`` gives 100.0 and ``82.125`` gives 82.13.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from emberlake.functions.util import as_col

# Plain or exponent form, white space around allowed.
NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# NaN and infinities, any case, white space around allowed.
SPECIAL_NUMBER_TEXT = r"^\s*(?i:[+-]?(nan|inf|infinity))\s*$"
# Plain decimals that fit a compact (long-backed) decimal exactly: the fast path.
_COMPACT_TEXT = r"^[+-]?\d{1,12}(\.\d{0,6})?$"
_COMPACT = DecimalType(18, 6)
# Exact decimal carrier for other spellings; wider values round as doubles.
_EXACT = DecimalType(38, 18)


def is_number_text(text) -> Column:
    """True when ``text`` spells a number (NULL for NULL)."""
    t = as_col(text)
    return t.rlike(NUMBER_TEXT) | t.rlike(SPECIAL_NUMBER_TEXT)


def parse_measure(text, decimals: int, strict: bool = False) -> Column:
    """Parse measure text and round it half away from zero to ``decimals``.

    Lenient: NULL, empty or other text gives NULL. Strict: NULL stays NULL and
    any other text that is not a number fails the task with the value.
    """
    t = as_col(text)
    # Spark's text-to-number casts ignore surrounding white space.
    exact = t.try_cast(_EXACT)
    as_double = t.try_cast("double")
    value = (
        F.when(t.rlike(_COMPACT_TEXT), F.round(t.try_cast(_COMPACT), decimals).cast("double"))
        .when(t.rlike(NUMBER_TEXT), F.coalesce(F.round(exact, decimals).cast("double"), F.round(as_double, decimals)))
        .when(t.rlike(SPECIAL_NUMBER_TEXT), as_double)
    )
    if not strict:
        return value
    return F.when(t.isNull() | value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("unparseable measure: "), t))
    ).cast("double")
