"""Lenient parsing of delivered review text into typed values.

Spark 4 runs with ANSI casts, which raise on junk. Review dumps hold plenty
of junk (``n/a``, ``1e3``, ``12,000``), so every parse here is written to
give NULL instead of failing, and to give the same answer on every engine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, ASCII digits, then optionally a dot and more digits.
# Group 1 is the signed integer part. \z anchors at the very end of the text.
_LENIENT_INT_PATTERN = r"^([+-]?[0-9]+)(?:[.][0-9]*)?\z"

# Exactly yyyy-MM-dd: four digits, hyphen, two digits, hyphen, two digits.
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(_col(c))


def lenient_int(c) -> Column:
    """Integer part of a decimal-looking string, else NULL.

    Spaces around the value are ignored; ``4.7`` gives 4 and ``-0.5`` gives 0;
    values outside the 32-bit range, exponents, separators and words give NULL.
    """
    digits = F.regexp_extract(F.trim(_col(c)), _LENIENT_INT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def rating_from_text(c) -> Column:
    """Star rating clamped to 1..5; NULL when the text is not a number.

    The clamp is a ``when`` chain rather than ``least``/``greatest``, which
    would skip a NULL and turn junk into a bound.
    """
    v = lenient_int(c)
    return (
        F.when(v.isNull(), F.lit(None).cast("int"))
        .when(v < 1, F.lit(1))
        .when(v > 5, F.lit(5))
        .otherwise(v)
    )


def default_votes(c) -> Column:
    """Vote count: 0 when missing, the lenient integer otherwise (junk -> NULL).

    The NULL test comes before the parse, so only a missing value becomes 0.
    """
    col = _col(c)
    return F.when(col.isNull(), F.lit(0)).otherwise(lenient_int(col))


def strict_date(c) -> Column:
    """Calendar date from exactly ``yyyy-MM-dd``; any other shape or an impossible day is NULL."""
    col = _col(c)
    return F.when(
        col.rlike(_ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd")
    )


def bucket_marketplace(c, keep: str = "US") -> Column:
    """``keep`` when the value is exactly ``keep``; every other value, NULL included, is OTHER."""
    return F.when(_col(c) == F.lit(keep), F.lit(keep)).otherwise(F.lit("OTHER"))


def default_category(c, default: str = "unknown") -> Column:
    """Category trimmed of spaces; a missing category becomes ``default``."""
    return F.coalesce(F.trim(_col(c)), F.lit(default))
