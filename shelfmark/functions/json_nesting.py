"""Flatten a JSON object by replacing each nested array or object with a string of its raw JSON text.

Spark's parser re-serializes nested values and rejects deeply nested ones. They are validated here
instead, using an unbounded stack, so the parser only sees the top level.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    expr,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    str_to_map,
    struct,
    substr,
    to_json,
    transform,
    when,
)

_JSON_WHITESPACE = " \t\r\n"
# Matches a token with its leading whitespace: a string, number, keyword or any single character.
_TOKEN = (
    rf"(?s)\G[{_JSON_WHITESPACE}]*+"
    r'(?:"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null|.)"
)

# The JSON grammar as a pushdown automaton. Each stack symbol encodes what an open container expects next:
# "{" and "[" any valid first token, "k" a key, ":" a colon, "v" a member value, "e" an array element, and "o"
# and "a" a comma or the end of an object or array. Each transition is <stack top><token type>=<replacement
# for the top>, where the token type is "s" for a string, "l" for a literal, or the punctuation character.
_STATE_TRANSITIONS = (
    "^{={ {s=: {}= ks=: ::=v vs=o vl=o v{={o v[=[o o,=k o}= "
    "[]= [s=a [l=a [{={a [[=[a es=a el=a e{={a e[=[a a,=e a]="
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def stringify_nested_values(text: Column) -> Column:
    """Encode an object's nested values as strings. Return null unless ``text`` is exactly one strict JSON object."""
    return bind(regexp_extract_all(text, lit(_TOKEN), 0), _flatten_tokens)


def _flatten_tokens(tokens: Column) -> Column:
    def consume_token(state: Column, token: Column) -> Column:
        stack = state["stack"]
        position = state["place"]
        splits = state["cuts"]
        new_top = str_to_map(lit(_STATE_TRANSITIONS), lit(" "), lit("="))[
            concat(left(stack, lit(1)), _classify_token(token))
        ]

        def build_next_state(new_stack: Column) -> Column:
            # A nested value starts where the stack grows from depth 1 to 2, and ends where it shrinks back.
            is_boundary = length(stack) + length(new_stack) == 3
            new_splits = when(
                is_boundary, array_append(splits, position + length(stack) - 1)
            ).otherwise(splits)
            return struct(
                new_stack.alias("stack"),
                (position + 1).alias("place"),
                new_splits.alias("cuts"),
            )

        return bind(concat(new_top, substr(stack, lit(2))), build_next_state)

    def build_json(state: Column) -> Column:
        def render_segment(start: Column, index: Column) -> Column:
            end = coalesce(get(state["cuts"], index + 1), state["place"])
            raw_text = btrim(
                array_join(F.slice(tokens, start, end - start), ""),
                lit(_JSON_WHITESPACE),
            )
            return when(index % 2 == 0, raw_text).otherwise(
                btrim(to_json(array(raw_text)), lit("[]"))
            )

        return when(
            state["stack"] == "",
            array_join(transform(state["cuts"], render_segment), ""),
        )

    return aggregate(
        tokens,
        expr("struct('^' AS stack, 1 AS place, array(1) AS cuts)"),
        consume_token,
        build_json,
    )


def _classify_token(token: Column) -> Column:
    return (
        when(token.rlike(rf'(?s)\A[{_JSON_WHITESPACE}]*".'), "s")
        .when(token.rlike(r"\d|true|false|null"), "l")
        .otherwise(regexp_extract(token, r"[\[\]{}:,]", 0))
    )
