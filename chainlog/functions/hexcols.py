"""Column expressions for hex text: case folding, validation, 32-byte words, quantities.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_DIGITS = 64

BYTES32_PATTERN = r"^0x[0-9a-f]{64}\z"
EVEN_HEX_PATTERN = r"^0x([0-9a-f]{2})*\z"
ADDRESS_PATTERN = r"^0x[0-9a-f]{40}\z"
QUANTITY_PATTERN = r"^0x[0-9a-f]+\z"


def col_(c: str | Column) -> Column:
    """A column given by name or as a column."""
    return F.col(c) if isinstance(c, str) else c


def lower_hex(c: str | Column) -> Column:
    """Hex text in lower case; null stays null."""
    return F.lower(col_(c))


def lower_topics(c: str | Column) -> Column:
    """Every topic of a topics array in lower case; a null array stays null."""
    return F.transform(col_(c), lambda t: F.lower(t))


def data_word(data_lower: Column, i: int) -> Column:
    """Word ``i`` (1-based) of lower-case data text, as '0x' + 64 digits."""
    return F.concat(F.lit("0x"), F.substring(data_lower, 3 + WORD_DIGITS * (i - 1), WORD_DIGITS))


def address_of_word(word_lower: Column) -> Column:
    """The address in the low 20 bytes of a 32-byte word: '0x' + its last 40 digits."""
    return F.concat(F.lit("0x"), F.substring(word_lower, -40, 40))


def low_byte_of_word(data_lower: Column, i: int) -> Column:
    """The last byte of data word ``i`` as a small integer (0 to 255)."""
    start = 3 + WORD_DIGITS * i - 2
    return F.conv(F.substring(data_lower, start, 2), 16, 10).cast("smallint")


def hex_quantity(c: str | Column) -> Column:
    """A JSON-RPC quantity ('0x' + hex digits, any case) as bigint; null if unreadable.

    Values that do not fit a signed 64-bit integer count as missing.
    """
    text = F.lower(col_(c))
    digits = F.regexp_replace(F.substr(text, F.lit(3)), r"^0+", "")
    ok = text.rlike(QUANTITY_PATTERN) & (F.length(digits) <= 16)
    value = F.when(F.length(digits) == 0, F.lit("0")).otherwise(F.conv(digits, 16, 10))
    return F.when(ok, value.try_cast("bigint"))
