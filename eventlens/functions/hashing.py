"""Java's String.hashCode as a Spark column expression.

Key-value keys order their columns by the signed 32-bit Java hash of the
column name.  ``F.hash`` is Murmur3 and gives different numbers, so the
polynomial h = 31*h + c over UTF-16 code units is spelled out with
``aggregate``; it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash(col: Column | str) -> Column:
    """Signed 32-bit ``String.hashCode`` of a string column (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    units = F.encode(c, "UTF-16BE")
    n_units = F.octet_length(units) / 2
    idx = F.sequence(F.lit(0), (n_units - 1).cast("int"))

    def step(h, i):
        unit = F.conv(F.hex(F.substring(units, i * 2 + 1, 2)), 16, 10).cast("bigint")
        return F.pmod(h * 31 + unit, F.lit(_TWO_32))

    unsigned = F.when(n_units == 0, F.lit(0).cast("bigint")).otherwise(
        F.aggregate(idx, F.lit(0).cast("bigint"), step))
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(signed.cast("int"))
