"""Clip manifest bodies: JSON objects ``{"clip_number": k, "clips": [{"start_time", "end_time"}, ...]}``.

Bodies come from earlier runs and editors, so they may be truncated, empty,
pretty-printed, carry extra keys, or hold a string ``clip_number``. Every
check here is a built-in JSON expression; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The clips array is read element by element as raw JSON text, so that one odd
# element (a number, a null) does not void its neighbours.
_CLIPS_AS_TEXT = "clips array<string>"


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object (false for arrays, scalars, bad text, null).

    ``json_object_keys`` alone stops at the closing brace and accepts single quotes. Strict parsing
    rejects the quotes; as an element of an array, text after the brace makes a second element or an error.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.coalesce(F.json_object_keys(body).isNotNull() & F.try_parse_json(body).isNotNull() & alone, F.lit(False))


def clips_length(body: Column) -> Column:
    """Number of elements of the body's ``clips`` array; null when it is not an array."""
    return F.json_array_length(F.get_json_object(body, "$.clips"))


def clip_texts(body: Column) -> Column:
    """The ``clips`` array as an array of element JSON texts (null when not an array)."""
    return F.from_json(body, _CLIPS_AS_TEXT).getField("clips")


def clip_number(body: Column) -> Column:
    """``clip_number`` as int when it is a JSON number or numeric text, else null."""
    return F.get_json_object(body, "$.clip_number").try_cast("decimal(20,6)").try_cast("int")


def element_field(element_text: Column, field: str) -> Column:
    """A string field of one clip element, null when absent or when the element is no object."""
    return F.get_json_object(element_text, "$." + field)


def content_id_from_path(path: Column) -> Column:
    """The title id of a manifest path: its last segment minus a trailing '.json'."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.json$", "")
