"""Strict parsing and serialization of JSON arrays of bars and other flat records.

Quoted digits are not accepted as numbers, ``2.0`` is not accepted as an integer, and trailing
content is rejected. For duplicate keys, the last value is used. Each document is parsed once with a
typed schema. Only if that fails is it reparsed as strings, one nesting level at a time, to
distinguish malformed JSON from a type mismatch in a single field.
"""

import secrets
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)

from tickerflow import schemas
from tickerflow.functions.numeric import (
    ColumnOrName,
    all_of,
    any_of,
    as_column,
    finite_or_null,
)

_BAR_TYPES = {
    name: "bigint" if name in schemas.INTEGER_BAR_FIELDS else "double"
    for name in schemas.BAR_FIELDS
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Marks both ends of an envelope. It is random so that input text cannot forge it.
_SENTINEL = secrets.randbits(62)
# Match each JSON string value (not keys), along with everything since the previous match.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_BODY_PATTERN}"(?=\s*+:))*+)"({_STRING_BODY_PATTERN})"'
)


def parse_bars(text: ColumnOrName, field: str | None = None) -> Column:
    """Parse a JSON array of bars, top-level or under ``field``, into ``(is_json, bars)``.

    ``bars`` is null if there is no such array. Otherwise it has one struct per element, with
    missing or wrongly typed fields set to null.
    """
    return parse_records(text, _BAR_TYPES, field, "bars")


def parse_records(
    text: ColumnOrName, types: Mapping[str, str], field: str | None, output_name: str
) -> Column:
    """Like ``parse_bars``, for records with string, double and at least one bigint field."""
    sentinel_field = next(name for name, dtype in types.items() if dtype == "bigint")
    document_type = f"array<{_struct_ddl(types)}>"
    sentinel = f'[{{"{sentinel_field}":{_SENTINEL}}}]'
    if field:
        document_type = _struct_ddl({field: document_type})
        sentinel = f'{{"{field}":{sentinel}}}'

    def get_records(document: Column) -> Column:
        return document[field] if field else document

    def build_result(is_json: Column, records: Column) -> Column:
        return struct(
            is_json.alias("is_json"), when(is_json, records).alias(output_name)
        )

    def parse_fallback(untyped_envelope: Column) -> Column:
        is_valid = _is_valid_envelope(
            untyped_envelope, lambda doc: doc == str(_SENTINEL)
        )
        return build_result(
            is_valid, _parse_typed_records(as_column(text), types, field)
        )

    def unwrap_or_reparse(envelope: Column) -> Column:
        is_valid = _is_valid_envelope(
            envelope, lambda doc: get(get_records(doc), 0)[sentinel_field] == _SENTINEL
        )
        typed_result = build_result(
            lit(True), get_records(get(envelope["documents"], 1))
        )
        return when(is_valid, typed_result).otherwise(
            _let(_parse_with_sentinels(text, "string", _SENTINEL), parse_fallback)
        )

    return _let(_parse_with_sentinels(text, document_type, sentinel), unwrap_or_reparse)


def starts_with_json_object(text: ColumnOrName) -> Column:
    """Return whether the first JSON token in the text opens an object."""
    return as_column(text).rlike(r"^[ \t\r\n]*\{")


def extract_json_field(text: ColumnOrName, field: str) -> Column:
    """Extract a top-level field as JSON text, including any nested content."""
    return from_json(text, f"{field} string", _STRICT_JSON_OPTIONS)[field]


def incomplete_flags(bars: ColumnOrName, required_fields: Iterable[str]) -> Column:
    """Return a boolean array marking the bars that are missing a required field."""
    return transform(
        bars, lambda bar: any_of(bar[name].isNull() for name in required_fields)
    )


def json_safe_bar() -> Column:
    """Build a bar struct for ``to_json``, nulling NaN and infinity as JSON can't represent them."""
    return struct(
        *(
            (
                col(name)
                if name in schemas.INTEGER_BAR_FIELDS
                else finite_or_null(name).alias(name)
            )
            for name in schemas.BAR_FIELDS
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), body)[0]


def _struct_ddl(types: Mapping[str, str]) -> str:
    return f"struct<{', '.join(f'`{name}`: {dtype}' for name, dtype in types.items())}>"


def _parse_with_sentinels(
    text: ColumnOrName, document_type: str, sentinel: str | int
) -> Column:
    """Parse the text wrapped in two sentinels, since ``from_json`` ignores trailing content."""
    envelope = concat(lit(f'{{"documents":[{sentinel},'), text, lit(f",{sentinel}]}}"))
    return from_json(
        envelope,
        f"documents array<{document_type}>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(
    envelope: Column, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Return whether exactly one document was parsed, without errors, between the sentinels."""
    documents = envelope["documents"]
    has_sentinels = all_of(is_sentinel(get(documents, index)) for index in (0, 2))
    return coalesce(
        envelope["fault"].isNull() & (size(documents) == 3) & has_sentinels, lit(False)
    )


def _parse_typed_records(
    document: Column, types: Mapping[str, str], field: str | None
) -> Column:
    """Parse the records of a valid JSON document, setting wrongly typed fields to null.

    With a string schema, a quoted number or array is indistinguishable from an unquoted one. Each
    string value is therefore prefixed with an apostrophe, which no other JSON value can start with.
    """
    tagged = regexp_replace(document, _STRING_VALUE_PATTERN, '$1"\'$2"')
    array_json = (
        extract_json_field(tagged, field) if field else btrim(tagged, lit(" \t\r\n"))
    )

    def cast_value(value: Column, dtype: str) -> Column:
        if dtype == "string":
            return when(value.startswith("'"), substr(value, lit(2)))
        # A number that overflows a double is parsed as a quoted infinity.
        return btrim(value, lit('"')).try_cast(dtype)

    def cast_record(record: Column) -> Column:
        return struct(
            *(
                cast_value(record[name], dtype).alias(name)
                for name, dtype in types.items()
            )
        )

    def parse_array(array_json: Column) -> Column:
        string_schema = _struct_ddl(dict.fromkeys(types, "string"))
        elements = when(
            array_json.startswith("["),
            from_json(array_json, "array<string>", _STRICT_JSON_OPTIONS),
        )
        parsed = transform(
            elements,
            lambda element: from_json(element, string_schema, _STRICT_JSON_OPTIONS),
        )
        return transform(parsed, cast_record)

    return _let(array_json, parse_array)
