"""Standards-compliant JSON parsing on top of `from_json`.

By default, `from_json` ignores content after the first value, accepts single quotes and NaN,
parses the string "3" and the number 3 to the same string, and reformats 1.10 as "1.1". These
expressions handle those cases without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    map_entries,
    regexp_replace,
    size,
    substr,
    try_element_at,
    when,
)

from footfall.functions.logic import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"
_NUMBER = r"-?[0-9][-+.0-9eE]*+"
_UP_TO_NEXT_NUMBER = rf'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})'
# Matches a number with a fraction or an exponent, or a negative zero. Colons in a time of day are
# ignored.
_REFORMATTED_NUMBER = r"[:,\[](?<![0-9]:)\s*+(?:-0|-?[0-9]++[.eE])"
# A Unicode noncharacter, reserved for internal use.
_NUMBER_TAG = "\ufdd0"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _parse_wrapped(prefix: str, text: Column, suffix: str, value_type: str) -> Column:
    wrapped_json = concat(lit('{"value":' + prefix), text, lit(suffix + "}"))
    return from_json(
        wrapped_json, f"value {value_type}, error string", _STRICT_JSON_OPTIONS
    )


def parse_single_value(text: Column, value_type: str) -> Column:
    """Parse `text` as exactly one JSON value of `value_type`, returned in a one-element array.

    Return null for any other input. The text is wrapped in an array, so trailing content becomes
    a syntax error or a second element. Only a `]` can close that array early, so text containing
    one must also parse as an object member, where an unmatched `]` is an error.
    """

    def validate(parsed: Column) -> Column:
        brackets_balanced = (
            ~text.contains("]") | _parse_wrapped("", text, "", "string").error.isNull()
        )
        is_valid = parsed.error.isNull() & (size(parsed.value) == 1) & brackets_balanced
        return when(is_valid, parsed.value)

    return let(_parse_wrapped("[", text, "]", f"array<{value_type}>"), validate)


def preserve_number_literals(
    parsed: Column, text: Column, fields: Sequence[str]
) -> Column:
    """Restore the original number literals from `text` in the string `fields` of `parsed`.

    The few rows with a number that the parser may have reformatted are reparsed with all numbers
    quoted. A field that differs between the two parses contains a number, possibly nested.
    """
    quoted_json = regexp_replace(text, _UP_TO_NEXT_NUMBER, f'$1"{_NUMBER_TAG}$2"')
    reparsed = from_json(
        quoted_json,
        ", ".join(f"`{name}` string" for name in fields),
        _STRICT_JSON_OPTIONS,
    )
    tag_pattern = rf'\A{_NUMBER_TAG}|"{_NUMBER_TAG}({_NUMBER})"'

    def restore_literals(untagged: Column, tagged: Column) -> Column:
        result = untagged
        for name in fields:
            restored_value = when(
                tagged[name] != untagged[name],
                regexp_replace(tagged[name], tag_pattern, "$1"),
            )
            result = result.withField(name, restored_value.otherwise(untagged[name]))
        return result

    return let(
        parsed,
        lambda untagged: when(
            untagged.isNotNull() & text.rlike(_REFORMATTED_NUMBER),
            let(reparsed, lambda tagged: restore_literals(untagged, tagged)),
        ).otherwise(untagged),
    )


def parse_members(text: Column) -> Column:
    """Return a JSON object's top-level (key, value) pairs in order, or null for any other input.

    Keys and values are tokens: strings are tagged to distinguish them from numbers and booleans.
    Read them with `get_member`, `token_type`, `token_string` and `token_integer`.
    """
    tagged_json = regexp_replace(text, _STRING_LITERAL, f'"{_STRING_TAG}$1')
    return map_entries(
        let(tagged_json, lambda x: parse_single_value(x, "map<string,string>")[0])
    )


def get_member(members: Column, name: str) -> Column:
    """Return the value token of the last member called `name`, or null if absent or JSON null."""
    matches = F.filter(members, lambda member: member.key == _STRING_TAG + name)
    return try_element_at(matches, lit(-1)).value


def token_type(token: Column) -> Column:
    """Determine a token's JSON type from its first character."""
    json_type = when(token.isNull(), "null")
    for first_character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(token.startswith(first_character), type_name)
    return json_type.otherwise("number")


def token_string(token: Column) -> Column:
    """Return the value of a string token, or null for any other token."""
    return when(token.startswith(_STRING_TAG), substr(token, lit(len(_STRING_TAG) + 1)))


def token_integer(token: Column, integer_type: str = "int") -> Column:
    """Cast an unquoted integer token to `integer_type`; return null for overflow or other tokens."""
    return when(token.rlike(r"\A-?[0-9]+\z"), token.try_cast(integer_type))
