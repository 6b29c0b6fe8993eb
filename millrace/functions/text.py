"""Text, byte and record expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text; every invalid UTF-8 sequence becomes U+FFFD and null stays null."""
    return F.make_valid_utf8(_c(c).cast("string"))


def encode_utf8(c: Column | str) -> Column:
    """Text (or anything castable to text) to its UTF-8 bytes; null stays null."""
    return F.encode(_c(c).cast("string"), "UTF-8")


def split_tokens(c: Column | str, sep: str = " ") -> Column:
    """Split on every single ``sep`` character the way Java's ``String.split`` does.

    Leading and inner empty tokens stay, trailing empty tokens go, ``""`` gives ``[""]`` and a value made only of
    separators gives ``[]``. Nothing is trimmed or case-folded; other white space is ordinary text.
    """
    v = _c(c)
    stripped = F.regexp_replace(v, f"[{sep}]+$", "") if sep != " " else F.rtrim(v)
    pattern = "\\" + sep if not sep.isalnum() else sep
    return (
        F.when(v.isNull(), F.lit(None))
        .when(v == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


# ASCII white space as Java's \s matches it: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \\t\\n\\x0B\\f\\r"


def last_token(c: Column | str) -> Column:
    """The last run of non-white-space characters (ASCII white space only); ``""`` for a blank value."""
    return F.regexp_extract(_c(c), f"([^{ASCII_SPACE}]+)[{ASCII_SPACE}]*$", 1)


def format_record(parts: list[tuple[str, Column | str]], null_text: str = "null", sep: str = ", ") -> Column:
    """``label=value`` pairs joined by ``sep``; a null value is written as ``null_text``."""
    pieces = []
    for i, (label, col) in enumerate(parts):
        prefix = ("" if i == 0 else sep) + f"{label}="
        pieces += [F.lit(prefix), F.coalesce(_c(col).cast("string"), F.lit(null_text))]
    return F.concat(*pieces)


def file_name(path: Column | str) -> Column:
    """The last path component."""
    return F.substring_index(_c(path), "/", -1)


def file_stem(path: Column | str) -> Column:
    """File name up to its first dot (``a.b.jpg`` gives ``a``)."""
    return F.substring_index(file_name(path), ".", 1)


def blob_to_base64(c: Column | str) -> Column:
    """Standard Base64 with ``=`` padding and no line breaks; an empty blob gives ``""``."""
    return F.translate(F.base64(_c(c)), "\r\n", "")
