"""Column expressions for the text fields of account and repost exports.

Every helper returns a Spark ``Column`` built from built-in functions, so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters removed from both ends of every field: U+0000 through U+0020,
# which covers spaces, tabs, carriage returns and the other control codes.
TRIMMED_CHARS = "".join(chr(code) for code in range(0x00, 0x21))

# An optional sign followed by ASCII decimal digits; range is checked separately.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

UNKNOWN_ID = "0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_field(c: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(TRIMMED_CHARS))


def clean_name(c: Column | str) -> Column:
    """Trimmed name, with NULL read as the empty name."""
    return F.coalesce(trim_field(c), F.lit(""))


def clean_id(c: Column | str) -> Column:
    """Trimmed id, with NULL read as the unknown id ``"0"``."""
    return F.coalesce(trim_field(c), F.lit(UNKNOWN_ID))


def name_key(c: Column | str) -> Column:
    """Identity of an account: its trimmed name lower-cased, U+0020 removed.

    The id plays no part in identity; two spellings that differ only in case
    or in ordinary spaces are one account. A no-break space is kept.
    """
    return F.replace(F.lower(clean_name(c)), F.lit(" "), F.lit(""))


def parse_int64(c: Column | str) -> Column:
    """Signed 64-bit integer from decimal text, or NULL if it is not one.

    Accepts an optional sign and ASCII digits only; values that do not fit
    64 bits give NULL.
    """
    s = _col(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def is_int64_text(c: Column | str) -> Column:
    """True when the text is a valid signed 64-bit decimal integer."""
    return F.coalesce(parse_int64(c).isNotNull(), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for a NULL, empty or all-control-character field."""
    return clean_name(c) == F.lit("")


def is_known_id(c: Column | str) -> Column:
    """An id that is present: anything but the unknown id ``"0"``."""
    return _col(c) != F.lit(UNKNOWN_ID)


def is_digit_id(c: Column | str) -> Column:
    """True when a trimmed id is ``"0"`` or made only of digits 0-9."""
    return _col(c).rlike(r"^[0-9]+$")
