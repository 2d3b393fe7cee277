"""Big-endian two's-complement byte encodings of integers.

A wide-column store keeps numbers as raw bytes: an int is 4 bytes and a
long 8 bytes, most significant byte first.  ``hex`` of a negative int
already yields 16 hex digits (it widens to long), so both encodings take the
low-order digits of a 16-digit padding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def int_to_be_bytes(value: Column) -> Column:
    """A 32-bit int as its 4 big-endian bytes (21 -> 00000015, -5 -> FFFFFFFB)."""
    return F.unhex(F.right(F.lpad(F.hex(value.cast("int")), 16, "0"), F.lit(8)))


def long_to_be_bytes(value: Column) -> Column:
    """A 64-bit long as its 8 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(value.cast("long")), 16, "0"))


def be_bytes_to_int(value: Column) -> Column:
    """4 big-endian bytes as a signed int; null for any other length."""
    unsigned = F.conv(F.hex(value), 16, 10).cast("long")
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(F.octet_length(value) == 4, signed.cast("int"))


def be_bytes_to_long(value: Column) -> Column:
    """8 big-endian bytes as a signed long; null for any other length."""
    return F.when(F.octet_length(value) == 8, F.conv(F.hex(value), 16, -10).cast("long"))
