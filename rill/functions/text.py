"""String helpers with the line-splitting and number-parsing rules of the feeds.

The feeds were produced by, and are read by, code that splits lines the way
``java.lang.String.split`` does and parses integers the way
``Integer.parseInt`` does.  Spark's own ``split``, ``trim`` and casts differ in
small ways (they keep trailing empty fields, leave tabs, accept a trailing
tab); these helpers restore the feed's rules with built-in expressions.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters that java.lang.String.trim removes: every code point up to U+0020.
_TRIM_SET = "".join(chr(c) for c in range(0x21))


def java_trim(col: Column) -> Column:
    """Remove every character up to U+0020 (spaces, tabs, CR, LF, controls) at both ends."""
    return F.trim(col, F.lit(_TRIM_SET))


def split_fields(col: Column, delimiter: str) -> Column:
    """Split on a one-character delimiter, dropping trailing empty fields.

    Trailing delimiters are removed before the split, so ``"a 1 "`` gives
    ``["a", "1"]`` while leading and inner empty fields stay.  A string made only
    of delimiters gives ``[""]``: one field, never zero, which is the same for
    every field-count rule used here (the count is compared to 2 or 4).
    """
    return F.split(F.rtrim(col, F.lit(delimiter)), re.escape(delimiter))


def field(arr: Column, index: int) -> Column:
    """Zero-based element of an array, null when the array is shorter (never throws)."""
    return F.try_element_at(arr, F.lit(index + 1))


def _decimal_digit_table() -> tuple[str, str]:
    """Every decimal digit of the Basic Multilingual Plane and its ASCII value.

    ``Integer.parseInt`` reads one UTF-16 unit at a time and accepts any
    character that is a decimal digit (Unicode category Nd), so digits outside
    the BMP (surrogate pairs) are not numbers to it.  The table is built from
    the Unicode database by rule rather than written out.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()
# Optional sign then ASCII digits, nothing else: "\z" rather than "$", because
# Java's "$" also matches before a final line terminator such as "\r".
_INT_TEXT = r"\A[+-]?[0-9]+\z"


def parse_int32(col: Column) -> Column:
    """Parse text as a 32-bit integer by ``Integer.parseInt`` rules, null when it is not one.

    Accepts an optional ``+`` or ``-`` and decimal digits of any script; rejects
    spaces, tabs, CR, decimals, letters and values outside the 32-bit range.
    """
    ascii_text = F.translate(col, _DIGITS_FROM, _DIGITS_TO)
    return F.when(ascii_text.rlike(_INT_TEXT), ascii_text.try_cast("int"))
