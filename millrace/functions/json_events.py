"""Wafer event batches: one JSON array of event objects per message body.

Bodies are parsed once into Spark's ``VARIANT`` type, which keeps each value's JSON type, so a field holding a
number where text is expected (or a decimal where an integer is expected) reads as null instead of being converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Element fields as they appear in the JSON, with their output names and JSON kinds.
WAFER_FIELDS = [
    ("fWaferID", "f_wafer_id", "integer"),
    ("moduleName", "module_name", "text"),
    ("deviceName", "device_name", "text"),
    ("lotId", "lot_id", "text"),
    ("recipe", "recipe", "text"),
    ("waferId", "wafer_id", "text"),
    ("startTime", "start_time", "time"),
    ("endTime", "end_time", "time"),
]
# Event times look like "Mar 5, 2024 8:05:06 PM": English month, 12-hour clock, read as UTC.
EVENT_TIME_FORMAT = "MMM d, yyyy h:mm:ss a"
# JSON integers that fit a signed 64-bit long come back as one of these variant types.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Each element is read with every known field as a VARIANT, which keeps the value's JSON type; unknown fields are
# ignored and a non-object element makes the whole array unreadable.
_ELEMENT = "array<struct<" + ", ".join(f"`{src}`: variant" for src, _, _ in WAFER_FIELDS) + ">>"


def parse_event_array(text: Column) -> Column:
    """The array of event objects, or null unless the text is a JSON array whose elements are all objects.

    Spark's JSON reader wraps a lone object into an array, so the text must start with ``[``. It also stops at the end
    of the array and ignores what follows; put into an array with a zero behind it, only sound text gives two elements.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    outer = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<variant>", strict)
    is_array = text.rlike(r"^[ \t\r\n]*\[")
    # The array is both checked and returned: as a lambda's argument it is parsed once for both.
    parsed = F.array(F.from_json(text, _ELEMENT))
    objects = F.get(F.transform(parsed, lambda es: F.when(F.forall(es, lambda e: e.isNotNull()), es)), F.lit(0))
    return F.when(is_array & F.coalesce(F.size(outer) == 2, F.lit(False)), objects)


def event_columns(elem: Column) -> list[Column]:
    """Typed output columns of one event object; a missing, null or differently typed field gives null.

    A text value's JSON form starts with a quote; an integer's variant type is one of the integer types.
    """
    out = []
    for src, name, kind in WAFER_FIELDS:
        v = elem.getField(src)
        raw = F.to_json(v)
        if kind == "integer":
            value = F.when(F.schema_of_variant(v).isin(_INTEGER_TYPES), F.variant_get(v, "$", "long"))
        else:
            value = F.when(raw.startswith('"'), F.variant_get(v, "$", "string"))
            if kind == "time":
                value = F.try_to_timestamp(value, F.lit(EVENT_TIME_FORMAT))
        out.append(value.alias(name))
    return out
