"""Column expressions shared by the jobs. All run inside the JVM (no Python per row)."""

from millrace.functions.text import (
    blob_to_base64,
    decode_utf8,
    encode_utf8,
    file_name,
    file_stem,
    format_record,
    last_token,
    split_tokens,
)
from millrace.functions.numbers import parse_int32, parse_int64, strict_integer_text
from millrace.functions.timefmt import format_millis

__all__ = [
    "blob_to_base64", "decode_utf8", "encode_utf8", "file_name", "file_stem", "format_millis", "format_record",
    "last_token", "parse_int32", "parse_int64", "split_tokens", "strict_integer_text",
]
