"""The 32-bit name hash used as a vertex id by hash-keyed graph jobs.

``hash32(k)`` is Java's ``String.hashCode`` of the name key ``k``: fold the
UTF-16 code units with ``h = 31 * h + unit``, wrapping at 32 bits, and read
the result as a signed integer. Characters above U+FFFF count as two units.
Distinct keys can share a hash (``"an"`` and ``"c0"`` both give 3117); the
hash-keyed jobs merge them on purpose, to reproduce the ids of systems that
key vertices this way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _add_character(h: Column, c: Column) -> Column:
    """The hash after one more character: one code unit, or two above U+FFFF."""
    above = F.ascii(c) - 65536
    pair = (h * 31 + 55296 + F.shiftright(above, 10)) * 31 + 56320 + above.bitwiseAND(1023)
    return F.when(F.octet_length(c) < 4, h * 31 + F.ascii(c)).otherwise(pair).bitwiseAND(F.lit(_TWO_32 - 1))


def hash32(key: Column | str) -> Column:
    """Signed 32-bit ``String.hashCode`` of a key column, as ``bigint``.

    The characters of the key are folded once by a higher-order
    ``aggregate``, whose last step reads the result as signed; everything
    runs in the JVM.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.aggregate(
        F.split(k, ""),
        F.lit(0).cast("bigint"),
        _add_character,
        lambda h: F.when(h >= _TWO_31, h - _TWO_32).otherwise(h),
    )
