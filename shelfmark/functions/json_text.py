"""Strict JSON object parsing on top of Spark's built-in parser.

By default, ``from_json`` ignores text after the first value, tolerates some errors, and reformats
numbers, turning ``12345678.0`` into ``1.2345678E7``. Each would alter the input to data contract validation,
so any value that the parser would rewrite or reject is quoted as a string before parsing.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    struct,
    when,
    xxhash64,
)

from shelfmark.functions.json_nesting import bind, stringify_nested_values

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_SENTINEL_FIELD = "_seal"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Numbers with a fraction or an exponent, integers too long for 64 bits, and negative zero.
_NON_ROUNDTRIP_NUMBER = r"(?:-?(?:(?:0|[1-9]\d*+)(?=[.eE])|[1-9]\d{19,}+)(?:\.\d+)?(?:[eE][+-]?\d+)?|-0)(?=\s*[,}])"
# In a flat object, group 2 captures the next such number and group 1 the text before it.
_NEXT_NUMBER = rf'\G((?:[^":]++|{_STRING}|:(?!\s*+{_NON_ROUNDTRIP_NUMBER}))*+:\s*)({_NON_ROUNDTRIP_NUMBER})'


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named top-level members into a struct of strings, or null unless ``text`` is one strict JSON object.

    Duplicate keys resolve to the last value. Select the result as a top-level expression: it is a single-row
    generator, which prevents the optimizer from inlining the parse into every downstream filter.
    """
    fields_ddl = ", ".join(f"{name} string" for name in (*field_names, _SENTINEL_FIELD))
    return _parse_object(text, f"struct<{fields_ddl}>", lambda parsed: parsed)


def parse_json_object(text: Column, with_literals: bool = False) -> Column:
    """Parse an object like `parse_json_fields`, for member names that are not known in advance.

    Returns a struct of parallel arrays for `member_text`, in reverse member order. With
    ``with_literals``, a second parse adds the ``literals`` array required by `member_literal`.
    """

    def unpack(members: Column) -> Column:
        arrays = {"names": map_keys(members), "texts": map_values(members)}
        if with_literals:
            without_strings = regexp_replace(
                _stringify_if_nested(text), rf"{_STRING}|[-+.\deE]{{21,}}", '""'
            )
            arrays["literals"] = map_values(
                from_json(without_strings, "map<string,string>", _STRICT_JSON_OPTIONS)
            )
        return struct(*(reverse(array).alias(name) for name, array in arrays.items()))

    return _parse_object(text, "map<string,string>", unpack)


def member_text(members: Column, name: Column | str) -> Column:
    """Return a string member's content or any other value's JSON text; null if the member is null or missing."""
    return get(members["texts"], _find_member_index(members, name))


def member_literal(members: Column, name: Column | str) -> Column:
    """Return a member's literal text, to distinguish ``12`` from ``"12"``.

    Like `member_text`, but returns an empty string for strings, nested values and very long numbers.
    """
    return get(members["literals"], _find_member_index(members, name))


def member_integer(members: Column, name: Column | str, data_type: str) -> Column:
    """Return the member if it is a JSON integer that fits ``data_type``, otherwise null."""
    literal = member_literal(members, name)
    return when(literal.rlike(r"\A-?[0-9]+\z"), literal.try_cast(data_type))


def member_boolean(members: Column, name: Column | str) -> Column:
    """Return the member if it is a JSON boolean, otherwise null."""
    literal = member_literal(members, name)
    return when(literal == "true", True).when(literal == "false", False)


def _parse_object(
    text: Column, data_type: str, unpack: Callable[[Column], Column]
) -> Column:
    # Nested values and numbers that do not round-trip are rare, and matching is cheaper than replacing.
    needs_quoting = text.rlike(rf":\s*+(?:[\[{{]|(?=[-\d]){_NON_ROUNDTRIP_NUMBER})")
    quoted = when(
        needs_quoting,
        regexp_replace(_stringify_if_nested(text), _NEXT_NUMBER, '$1"$2"'),
    ).otherwise(text)
    # Parse the text as an array element between two sentinels containing its hash. Both sentinels
    # end up at their expected indices only if the text is exactly one value.
    digest = xxhash64(text).cast("string")
    sentinel = (lit(f'{{"{_SENTINEL_FIELD}":"'), digest, lit('"}'))
    envelope = concat(
        lit('{"parts":['), *sentinel, lit(","), quoted, lit(","), *sentinel, lit("]}")
    )
    schema = f"parts array<{data_type}>, corrupt string"

    def extract_payload(parsed: Column) -> Column:
        opening, payload, closing = (get(parsed["parts"], index) for index in range(3))
        is_valid = (
            parsed["corrupt"].isNull()
            & (opening[_SENTINEL_FIELD] == digest)
            & (closing[_SENTINEL_FIELD] == opening[_SENTINEL_FIELD])
        )
        return when(is_valid & payload.isNotNull(), unpack(payload))

    parsed_envelope = from_json(
        envelope,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"},
    )
    return explode(F.array(bind(parsed_envelope, extract_payload)))


def _stringify_if_nested(text: Column) -> Column:
    return when(text.rlike(r":\s*+[\[{]"), stringify_nested_values(text)).otherwise(
        text
    )


def _find_member_index(members: Column, name: Column | str) -> Column:
    return (array_position(members["names"], name) - 1).cast("int")
