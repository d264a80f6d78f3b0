"""Decoding of raw Bronze line bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8 = "UTF-8"


def is_valid_utf8_bytes(line: Column) -> Column:
    """True if the bytes form valid UTF-8."""
    return F.is_valid_utf8(line.cast("string"))


def is_blank_line(line: Column) -> Column:
    """True for an empty line or one holding only a carriage return."""
    return (F.octet_length(line) == 0) | (line == F.lit(bytearray(b"\r")))


def decode_line(line: Column, charset: str | Column = UTF8) -> Column:
    """Decode line bytes and drop one trailing carriage return.

    UTF-8 replaces each invalid sequence with U+FFFD, as the CSV reader does;
    ISO-8859-1 maps every byte to one character, so nothing is replaced. A column
    as charset names each line's own.
    """
    if isinstance(charset, Column):
        other = F.call_function("decode", line, charset)
        text = F.when(F.upper(charset).isin("UTF-8", "UTF8"), F.make_valid_utf8(line.cast("string"))).otherwise(other)
        return F.regexp_replace(text, F.lit("\r\\z"), F.lit(""))
    if charset.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        text = F.make_valid_utf8(line.cast("string"))
    else:
        text = F.decode(line, charset)
    return F.regexp_replace(text, F.lit("\r\\z"), F.lit(""))
