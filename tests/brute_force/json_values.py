"""Parse JSON objects, preserving the exact text and JSON type of each field's value."""

import json
import re
from typing import NamedTuple

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]|\\.)*+"|[{}\[\],:]|[^ \t\r\n{}\[\],:]+')


class JsonValue(NamedTuple):
    text: str | None
    type: str


NULL = JsonValue(None, "null")


def parse_object(document: str | None) -> dict[str, JsonValue] | None:
    """Return the fields of ``document``, or None if it is not exactly one JSON object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        if not isinstance(
            json.loads(document or "", parse_constant=reject_constant, parse_int=str),
            dict,
        ):
            return None
    except ValueError:
        return None

    fields, member_tokens, depth = {}, [], 0
    for token in [*_TOKEN_PATTERN.findall(document)[1:-1], ","]:
        if token == "," and depth == 0:
            if member_tokens:
                fields[json.loads(member_tokens[0])] = _parse_value(
                    "".join(member_tokens[2:])
                )
            member_tokens = []
        else:
            depth += (token in ("{", "[")) - (token in ("}", "]"))
            member_tokens.append(token)
    return fields


def to_text_map(fields: dict[str, JsonValue] | None) -> dict[str, str | None] | None:
    return (
        None if fields is None else {name: value.text for name, value in fields.items()}
    )


def parse_nested_object(
    fields: dict[str, JsonValue], name: str
) -> dict[str, JsonValue] | None:
    value = fields.get(name, NULL)
    return parse_object(value.text) if value.type == "object" else None


def _parse_value(raw: str) -> JsonValue:
    if raw == "null":
        return NULL
    if raw[0] == '"':
        return JsonValue(json.loads(raw), "string")
    if raw[0] in "{[tf":
        return JsonValue(raw, {"{": "object", "[": "array"}.get(raw[0], "boolean"))
    return JsonValue(raw, "decimal" if set(raw) & set(".eE") else "integer")
