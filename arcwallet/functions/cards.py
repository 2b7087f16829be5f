"""Column expressions for reader messages, scanner text and reader replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Card id: from the first '{' through the first '}', braces kept, when that
# '}' comes after the '{'.  Reader MAC: the non-empty text strictly between
# the first '<' and the first '>', when that '>' comes after the '<'.
RFID_PATTERN = r"^[^{}]*(\{[^}]*\})"
MAC_PATTERN = r"^[^<>]*<([^>]+)>"
MAX_CARD_DIGITS_VALUE = 9223372036854775807


def _extract(col: Column, pattern: str) -> Column:
    hit = F.regexp_extract(col, pattern, 1)
    return F.when(hit != F.lit(""), hit)


def rfid_of(message: Column) -> Column:
    """Card id inside a reader message, braces kept; null if malformed."""
    return _extract(message, RFID_PATTERN)


def mac_of(message: Column) -> Column:
    """Reader MAC inside a reader message; null if missing or empty."""
    return _extract(message, MAC_PATTERN)


def card_number(scan: Column) -> Column:
    """ASCII digits of scanner text read as a signed 64-bit number.

    Null when the text is null, has no digits, or the number does not fit.
    """
    digits = F.regexp_replace(scan, r"[^0-9]", "")
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def card_key(number: Column) -> Column:
    """``{HEX}``: the card number in upper-case hex without padding."""
    return F.when(number.isNotNull(), F.concat(F.lit("{"), F.upper(F.hex(number)), F.lit("}")))


def card_low32(number: Column) -> Column:
    """Low 32 bits of the card number as 8 upper-case hex digits."""
    return F.when(number.isNotNull(),
                  F.lpad(F.upper(F.hex(number.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0"))


def reader_reply(decision: Column, balance: Column) -> Column:
    """Reply sent back to a reader.

    ``(@0NNN)`` when approved, ``<@NNN>`` when declined and ``@ERROR``
    otherwise; NNN is the balance before the charge, a sign followed by at
    least three digits, so -5 is ``-005`` and 1500 is ``1500``.
    """
    digits = F.format_string("%03d", F.abs(balance))
    signed = F.concat(F.when(balance < 0, F.lit("-")).otherwise(F.lit("")), digits)
    return (F.when(decision == "APPROVED", F.concat(F.lit("(@0"), signed, F.lit(")")))
            .when(decision == "DECLINED", F.concat(F.lit("<@"), signed, F.lit(">")))
            .otherwise(F.lit("@ERROR")))
