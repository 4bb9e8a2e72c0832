r"""Strict JSON parsing that preserves each value's original text and runs entirely in the JVM.

The *text* of a value is the unescaped content of a string, the literal of a number or boolean, or
the source of an object or array without whitespace between tokens. ``from_json`` alone is lossy: it
turns ``1.50`` into ``1.5``, rounds long decimals, normalizes escapes inside nested values, ignores
content after the first object, and keeps the first of two duplicate keys.

To avoid this, a document is *encoded* before it is passed to ``from_json``:

- Escape sequences are doubled, so that parsing returns them unchanged.
- A number that parsing would alter is quoted and prefixed with ``\#``.
- A sentinel field ``\#`` is appended, which the parser reaches only if nothing follows the object.
- When types are needed, a string that could be mistaken for another type is prefixed with ``\!``.

For example, ``{"a":1.50,"b":"\n"}`` is parsed as ``{"a":"\\#1.50","b":"\\n","\\#":""}``. Neither
``\#`` nor ``\!`` is a valid JSON escape, so the markers cannot collide with data.

The parser also has non-configurable limits on field name length and nesting depth. The rare
documents with very long names or very deep nesting are *reshaped* using additional markers: ``\+``
links the chunks of a name, and ``\(``, ``\<``, ``\>`` and ``\)`` flatten deeply nested containers.

:func:`field_as_text` and :func:`object_to_text_map` reverse the encoding. They accept and return
SQL expressions for use in the ``outputs`` of the ``with_*`` functions, where the parsed document is
available as ``doc``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

# Schemas for an object field: parse it as a map, or only validate that it is an object.
MAP_SCHEMA = "map<string,string>"
SKIPPED_OBJECT_SCHEMA = "struct<unread:string>"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNumLen', '2147483647', 'maxStringLen', '2147483647',
    'columnNameOfCorruptRecord', 'corrupt')"""

_UP_TO_LAST_BRACE = r"(?s)\A(.*)\}[ \t\n\r]*\z"
# Invalid escapes are not doubled, so that the parser still rejects them.
_VALID_ESCAPE = r'(\\["\\])|\\(?=[/bfnrt]|u[0-9a-fA-F]{4})'

_BETWEEN_TOKENS = r'[^"0123456789-]*'
_STRING = r'"[^"\\]*(?:"|(?:\\.[^"\\]*)++")'
_SAFE_INTEGER = r"(?!-0)-?\d+(?![\d.eE])"
_NUMBER = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
# Anchors at the previous match and skips whole tokens, so a match never starts inside a string.
_LOSSY_NUMBER = rf"\G((?:{_BETWEEN_TOKENS}(?:{_STRING}|{_SAFE_INTEGER}))*+{_BETWEEN_TOKENS})({_NUMBER})(?!\s*:)"

_AMBIGUOUS_STRING_START = r'"(?<!\\")(?=[-0-9\[{]|true"|false")'
_MARKER_PATTERN = (
    r'\A\\!|"\\\\#([^"\\]*)"|(?<!\\)(")\\\\!|\\\\\+":"\\\\\+","'
    r'|\["\\\\\(",|,"\\\\\)"\]|"\\\\<"[\]}],|,\["\\\\>"|,\{"\\\\>":0'
)

# Both are well within the parser's fixed limits of 1,000 levels and 50,000 bytes.
_MAX_NESTING_DEPTH = 400
_NAME_CHUNK_LENGTH = 8000
_BRACKET_TEXT_OR_REST = rf'{_STRING}(?:\s*:)?|[^"\[\]{{}}]+|.'
_NAME_CHAR = r'(?:\\.|[^"\\])'
_LONG_NAME_CHUNK = rf'(?:\A"|\G){_NAME_CHAR}{{{_NAME_CHUNK_LENGTH}}}+(?={_NAME_CHAR})'


def with_json_struct(
    df: DataFrame,
    source: str,
    text_fields: Sequence[str],
    objects: Sequence[str],
    outputs: Mapping[str, str],
    *,
    object_type: str = MAP_SCHEMA,
    keep_types: bool = False,
) -> DataFrame:
    """Add ``outputs`` columns computed from the named fields of the JSON column ``source``.

    ``doc`` is a struct of those fields. It is null unless ``source`` is exactly one JSON object in
    which each field in ``objects`` is an object, null or absent. :func:`object_to_type_map`
    requires ``keep_types``.
    """
    field_types = dict.fromkeys(text_fields, "string") | dict.fromkeys(
        objects, object_type
    )
    encoded = _escape_and_add_sentinel(source)
    fully_encoded = "_json"

    # A single-pass fast path handles nearly every document. Fall back if a field of the wrong type
    # may be overridden by a later duplicate, or if a field name may contain an escaped letter.
    fast_path_condition = r"""doc.corrupt IS NULL AND doc.`\#` IS NOT NULL
        AND NOT contains(_json, r'\u006') AND NOT contains(_json, r'\u007')"""
    if object_type == SKIPPED_OBJECT_SCHEMA:
        # Numbers only need quoting here if a text field has a fraction, a zero or a nested string.
        text_columns = ", ".join(f"doc.`{name}`" for name in text_fields)
        fast_path_condition += (
            rf""" AND concat_ws(' ', {text_columns}) NOT RLIKE r'[."0](?<!\d0)'"""
        )
        fully_encoded = _quote_lossy_numbers(fully_encoded)
    else:
        encoded = _quote_lossy_numbers(encoded)
    if keep_types:
        encoded = _mark_strings(encoded)

    objects_valid = " AND ".join(
        f"coalesce(left(top['{name}'], 1) = '{{', true)" for name in objects
    )
    fields = [f"top['{name}'] AS `{name}`" for name in text_fields]
    for name in objects:
        fields.append(
            f"from_json(top['{name}'], '{object_type}', {_STRICT_JSON_OPTIONS}) AS `{name}`"
        )
    fallback_expr = _let(
        "top",
        _parse_top_level_fields(_mark_strings(fully_encoded)),
        rf"""IF(top IS NOT NULL AND {objects_valid},
                struct({", ".join(fields)}, '' AS `\#`, '' AS corrupt), NULL)""",
    )
    document = _let(
        "doc",
        _parse("_json", field_types),
        f"IF({fast_path_condition}, doc, {fallback_expr})",
    )
    return _add_parsed_columns(df, encoded, document, outputs)


def with_json_map(df: DataFrame, source: str, outputs: Mapping[str, str]) -> DataFrame:
    """Like :func:`with_json_struct`, but ``doc`` maps all field names to values of any type."""
    return _add_parsed_columns(
        df,
        _mark_strings(_quote_lossy_numbers(_escape_and_add_sentinel(source))),
        _parse_top_level_fields("_json"),
        outputs,
    )


def field_as_text(value: str) -> str:
    """Return SQL that decodes a field to its exact text."""
    unmarked = f"regexp_replace({value}, r'{_MARKER_PATTERN}', '$1$2')"
    escaped = rf"""regexp_replace({unmarked}, r'\\(.)|(")', r'\\$1$2')"""
    return rf"""IF(contains({value}, r'\'),
        IF(startswith({value}, r'\#'), substr({value}, 3),
           from_json(concat('["', {escaped}, '"]'), 'array<string>', {_STRICT_JSON_OPTIONS})[0]),
        {value})"""


def field_as_object(value: str) -> str:
    """Return SQL that parses a field as a map, or yields null if it is not a JSON object."""
    return f"IF(startswith({value}, '{{'), from_json({value}, '{MAP_SCHEMA}', {_STRICT_JSON_OPTIONS}), NULL)"


def object_to_text_map(json_object: str) -> str:
    """Return SQL that maps each key of an object field to the text of its value."""
    return document_to_text_map(_deduplicate_keys(json_object))


def document_to_text_map(document: str) -> str:
    """Return SQL that decodes every value in the ``doc`` of :func:`with_json_map` to its text."""
    return f"transform_values({document}, (name, value) -> {field_as_text('value')})"


def object_to_type_map(json_object: str) -> str:
    """Return SQL that maps each key of an object field to the JSON type of its value."""
    return rf"""transform_values({_deduplicate_keys(json_object)}, (name, value) -> CASE
        WHEN value IS NULL THEN 'null'
        WHEN value IN ('true', 'false') THEN 'boolean'
        WHEN startswith(value, '{{') THEN 'object'
        WHEN startswith(value, '[') THEN 'array'
        WHEN value = r'\#-0' OR value RLIKE r'\A[-0-9]' THEN 'integer'
        WHEN startswith(value, r'\#') THEN 'decimal'
        ELSE 'string' END)"""


def sorted_pairs(text_map: str) -> str:
    """Return SQL that converts a text map to an array of ``(name, value)`` structs sorted by name."""
    return f"CAST(sort_array(map_entries({text_map})) AS array<struct<name:string,value:string>>)"


def _add_parsed_columns(
    df: DataFrame, encoded: str, document: str, outputs: Mapping[str, str]
) -> DataFrame:
    """Add ``outputs`` via a generator, as Catalyst would inline a projection into later filters."""
    columns = ", ".join(f"{sql} AS {name}" for name, sql in outputs.items())
    return df.selectExpr("*", f"{encoded} AS _json").selectExpr(
        "* EXCEPT (_json)",
        f"inline(array({_let('doc', document, f'struct({columns})')}))",
    )


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body`` by aggregating an empty array."""
    return f"aggregate(array(), {value}, (kept, nothing) -> kept, {name} -> {body})"


def _escape_and_add_sentinel(text: str) -> str:
    """Return SQL that doubles escape sequences and appends the end-of-document sentinel field."""
    without_closing_brace = f"regexp_extract({text}, r'{_UP_TO_LAST_BRACE}')"
    body = rf"""IF(endswith({text}, '}}') AND NOT contains({text}, r'\'),
        string(substr(binary({text}), 1, octet_length({text}) - 1)),
        regexp_replace({without_closing_brace}, r'{_VALID_ESCAPE}', r'\\\\$1'))"""
    return rf"""concat({body}, IF(contains({text}, '"'), ',', ''), r'"\\#":""}}')"""


def _quote_lossy_numbers(text: str) -> str:
    return rf"""regexp_replace({text}, r'{_LOSSY_NUMBER}', r'$1"\\\\#$2"')"""


def _mark_strings(text: str) -> str:
    return rf"""regexp_replace({text}, r'{_AMBIGUOUS_STRING_START}', r'"\\\\!')"""


def _parse(text: str, field_types: Mapping[str, str]) -> str:
    fields_ddl = "".join(
        f"`{name}` {field_type}, " for name, field_type in field_types.items()
    )
    return rf"from_json({text}, r'{fields_ddl}`\#` string, corrupt string', {_STRICT_JSON_OPTIONS})"


def _parse_top_level_fields(encoded: str) -> str:
    """Return SQL for a map of fields by decoded name, or null unless the input is one object."""
    # Spark only reports parse errors for structs, so wrap the object in a single-field struct.
    wrapped = _let(
        "json",
        encoded,
        rf"""concat(r'{{"\\!":', {_reshape_for_parser_limits("json")}, '}}')""",
    )
    parsed = _parse(wrapped, {r"\!": MAP_SCHEMA})
    without_sentinel = r"""IF(whole.corrupt IS NULL AND map_contains_key(whole.`\!`, r'\#'),
        map_filter(whole.`\!`, (name, value) -> name != r'\#'), NULL)"""
    return _deduplicate_keys(_let("whole", parsed, without_sentinel))


def _reshape_for_parser_limits(encoded: str) -> str:
    """Return SQL that rewrites a document to fit the parser's limits without changing its validity.

    A deeply nested container is closed before each child container and reopened after it. ``open``
    is the stack of unclosed brackets, innermost first.
    """
    brackets = rf"""regexp_replace({encoded}, r'{_STRING}|[^"\[\]{{}}]+', '')"""
    is_deep = f"""octet_length({encoded}) > {2 * _MAX_NESTING_DEPTH} AND aggregate(split({brackets}, ''), 0,
        (depth, c) -> IF(depth > {_MAX_NESTING_DEPTH}, depth, depth + IF(c IN ('[', '{{'), 1, -1))
    ) > {_MAX_NESTING_DEPTH}"""
    tokens = rf"""transform(regexp_extract_all({encoded}, r'{_BRACKET_TEXT_OR_REST}', 0),
        token -> IF(startswith(token, '"') AND endswith(token, ':'),
            regexp_replace(token, r'{_LONG_NAME_CHUNK}', r'$0\\\\+":"\\\\+","'), token))"""
    is_opening = "token IN ('[', '{')"
    is_closing = "token IN (']', '}')"
    flattened = rf"""aggregate(tokens, struct('' AS text, '' AS open), (done, token) -> struct(
        concat(done.text, CASE
            WHEN {is_opening} AND length(done.open) = {_MAX_NESTING_DEPTH} THEN concat(r'["\\(",', token)
            WHEN {is_opening} AND length(done.open) > {_MAX_NESTING_DEPTH}
                THEN concat(r'"\\<"', IF(startswith(done.open, '['), '],', '}},'), token)
            WHEN {is_closing} AND length(done.open) = {_MAX_NESTING_DEPTH + 1} THEN concat(token, r',"\\)"]')
            WHEN {is_closing} AND length(done.open) > {_MAX_NESTING_DEPTH + 1}
                THEN concat(token, IF(substr(done.open, 2, 1) = '[', r',["\\>"', r',{{"\\>":0 '))
            ELSE token END) AS text,
        CASE WHEN {is_opening} THEN concat(token, done.open) WHEN {is_closing} THEN substr(done.open, 2)
            ELSE done.open END AS open), done -> done.text)"""
    rewritten = _let("tokens", tokens, f"IF(deep, {flattened}, array_join(tokens, ''))")
    is_long = f"octet_length({encoded}) > {_NAME_CHUNK_LENGTH}"
    return _let("deep", is_deep, f"IF(deep OR {is_long}, {rewritten}, {encoded})")


def _deduplicate_keys(json_object: str) -> str:
    has_unique_unescaped_keys = r"""size(array_distinct(map_keys(object))) = size(object)
        AND NOT contains(concat_ws('', map_keys(object)), r'\')"""
    reassembled_entries = r"""aggregate(map_entries(object), slice(map_entries(object), 1, 0),
        (before, entry) -> IF(try_element_at(before, -1).value <=> r'\+',
            array_append(slice(before, 1, size(before) - 1), struct(
                concat(regexp_replace(element_at(before, -1).key, r'\\\+\z', ''), entry.key) AS key,
                entry.value)),
            array_append(before, entry)))"""
    deduplicated = f"""aggregate(
        transform({reassembled_entries}, entry -> map({field_as_text("entry.key")}, entry.value)),
        CAST(map() AS {MAP_SCHEMA}),
        (kept, field) -> map_concat(
            map_filter(kept, (name, value) -> NOT map_contains_key(field, name)), field))"""
    return _let(
        "object",
        json_object,
        f"IF({has_unique_unescaped_keys}, object, {deduplicated})",
    )
