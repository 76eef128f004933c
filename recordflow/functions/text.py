"""Column functions for text, bytes and tokens.

All of these are built-in Spark expressions that stay inside whole-stage
code generation, except the two charset helpers at the end, which run as
Arrow-batched pandas UDFs on the few rows that need them.
"""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six ASCII whitespace characters that separate tokens: space, tab, line
# feed, vertical tab, form feed and carriage return. Other spaces such as
# U+00A0, U+3000, U+0085 or U+2028 are part of a token.
WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# MD5 of zero bytes.
EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_to_tab(c: Column | str) -> Column:
    """The text with each of the six whitespace characters replaced by a tab.

    Splitting at one literal character is much cheaper than splitting at a
    character class, and the token boundaries stay the same.
    """
    return F.translate(_col(c), WHITESPACE.replace("\t", ""), "\t" * (len(WHITESPACE) - 1))


def split_whitespace(c: Column | str) -> Column:
    """Split text at every single whitespace character.

    Each separator ends a token, so two separators in a row give an empty
    token and a leading separator gives a leading empty token. Trailing empty
    tokens are dropped. The empty string gives one empty token and text made
    only of whitespace gives none.
    """
    text = _col(c)
    trimmed = F.rtrim(whitespace_to_tab(text), F.lit("\t"))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast(T.ArrayType(T.StringType())))
        .otherwise(F.split(trimmed, "\t", -1))
    )


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subsequence by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (empty input is valid)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def checksum(c: Column | str) -> Column:
    """Lower-case hex MD5 of the raw bytes, taken before any decoding."""
    return F.md5(_col(c))


def _count_replacement_chars(text: Column) -> Column:
    # U+FFFD is three bytes in UTF-8; the byte length drops by three per occurrence.
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit("�"), F.lit("")))) / 3).cast("long")


def replacement_count(c: Column | str) -> Column:
    """Number of U+FFFD characters that UTF-8 repair inserts.

    Replacement characters already encoded in the input (bytes EF BF BD) are
    not counted: that byte sequence always decodes to itself, so it is
    counted in the raw bytes and subtracted.
    """
    raw = _col(c).cast("string")
    return _count_replacement_chars(F.make_valid_utf8(raw)) - _count_replacement_chars(raw)


def _first_bad_utf8_offset(values: pd.Series) -> pd.Series:
    out = []
    for value in values:
        if value is None:
            out.append(None)
            continue
        try:
            bytes(value).decode("utf-8")
            out.append(None)
        except UnicodeDecodeError as err:
            out.append(err.start)
    return pd.Series(out, dtype="Int64")


first_bad_utf8_offset = F.pandas_udf(_first_bad_utf8_offset, T.LongType())
first_bad_utf8_offset.__doc__ = "0-based byte offset of the first ill-formed UTF-8 subsequence, null if valid."


def _decoder(charset: str):
    codecs.lookup(charset)

    def decode(values: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else bytes(v).decode(charset, "replace") for v in values], dtype=object)

    return decode


def decode_text(c: Column | str, charset: str = "utf-8") -> Column:
    """Bytes to text in ``charset``, replacing undecodable bytes with U+FFFD.

    UTF-8 is decoded by Spark itself. Other charsets (GBK for files written by
    Chinese Windows systems, for example) use Python's codec in an
    Arrow-batched UDF, because Spark's own decoder either rejects those
    charsets or fails on the first bad byte.
    """
    if codecs.lookup(charset).name == "utf-8":
        return decode_utf8(c)
    return F.pandas_udf(_decoder(charset), T.StringType())(_col(c))


# GBK text in practice: ASCII and pairs of the blocks for punctuation, full-width forms and common characters.
_GBK_TEXT = r"^(?:[\x00-\x7F]|[\xA1\xA3\xB0-\xD6\xD8-\xF7][\xA1-\xFE]|\xD7[\xA1-\xF9])*+\z"


def detect_charset(c: Column | str) -> Column:
    """'UTF-8' for well-formed UTF-8, 'GBK' for bytes that read as GBK text from start to end, else 'unknown'.

    Both tests run over the bytes inside Spark; nothing is decoded by guess.
    """
    one_character_a_byte = F.decode(_col(c), "ISO-8859-1")
    return F.when(is_valid_utf8(c), "UTF-8").when(one_character_a_byte.rlike(_GBK_TEXT), "GBK").otherwise("unknown")
