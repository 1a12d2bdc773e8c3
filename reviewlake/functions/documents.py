"""Strict parsing of JSON response bodies.

``from_json`` stops after the first value and keeps partial results on error, so it accepts text
that only starts like an object. To detect this, the text is parsed inside an array, between two
sentinels containing its hash. The text cannot forge the sentinels, and both are parsed in their
expected positions only if it is a single well-formed value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if it is reused."""
    return F.get(F.transform(F.array(value), func), 0)


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON object; false for null."""
    return _parse_with_integrity_check(text, "_unused: STRING")["intact"]


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a ``fields_ddl`` struct, or null unless it is one complete JSON object.

    A field that does not match the schema becomes null without invalidating the object.
    """

    def extract_content(parsed: Column) -> Column:
        is_valid = parsed["intact"] | is_json_object(text)
        empty_struct = F.from_json(F.lit("{}"), f"STRUCT<{fields_ddl}>")
        return F.when(is_valid, F.coalesce(parsed["content"], empty_struct))

    return evaluate_once(_parse_with_integrity_check(text, fields_ddl), extract_content)


def _parse_with_integrity_check(text: Column, fields_ddl: str) -> Column:
    """Return the parsed ``content`` of ``text`` and an ``intact`` flag for the integrity check."""
    schema = f"values ARRAY<STRUCT<{fields_ddl}, _seal: STRING>>, error STRING"

    def parse_with_sentinels(digest: Column) -> Column:
        def validate_envelope(envelope: Column) -> Column:
            values = envelope["values"]
            content = F.get(envelope["values"], 1)
            start_matches, end_matches = (
                F.get(values, i)["_seal"] == digest for i in (0, 2)
            )
            is_single = (
                (F.size(values) == 3)
                & start_matches
                & end_matches
                & content.isNotNull()
            )
            is_intact = (is_single & envelope["error"].isNull()).eqNullSafe(True)
            return F.struct(
                is_intact.alias("intact"), content.dropFields("_seal").alias("content")
            )

        sentinel = F.concat(F.lit('{"_seal":"'), digest, F.lit('"}'))
        wrapped = F.concat(
            F.lit('{"values":['),
            F.concat_ws(",", sentinel, text, sentinel),
            F.lit("]}"),
        )
        return evaluate_once(
            F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), validate_envelope
        )

    return evaluate_once(F.sha2(text, 256), parse_with_sentinels)
