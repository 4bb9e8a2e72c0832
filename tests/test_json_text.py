"""Parsers preserve exact value text and accept only strict JSON. Malformed inputs are synthetic."""

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimweave.operators import changes, dumps
from dimweave.plans.constants import create_literal_df
from tests.brute_force.json_values import parse_object, to_text_map
from tests.brute_force.world import Change

JSON_TO_TEXT_CASES = [
    ("1.50", "1.50"),
    ("10000000.00", "10000000.00"),
    ("12345678901234567.89", "12345678901234567.89"),
    ("123456789012345678901234", "123456789012345678901234"),
    ("7" * 3000, "7" * 3000),
    ("-0", "-0"),
    ("1e3", "1e3"),
    ("-2.0E-400", "-2.0E-400"),
    ("true", "true"),
    ("null", None),
    ('""', ""),
    (r'"a\"1.0\\ \u00e9\n\ud83d\ude9c"', 'a"1.0\\ é\n🚜'),
    (r'"\\#1.5"', r"\#1.5"),
    (r'"\\!1"', r"\!1"),
    ('"x:1.50,"', "x:1.50,"),
    ('[ 1.10 , {"k" : "a b", "k":-0} ]', '[1.10,{"k":"a b","k":-0}]'),
    (r'["\u00e9\/", "🚜", "\\#1.5", "\"\\!"]', r'["\u00e9\/","🚜","\\#1.5","\"\\!"]'),
    ("[" * 200 + "1.0" + "]" * 200, "[" * 200 + "1.0" + "]" * 200),
    (json.dumps('1.5,"\\' * 40_000), '1.5,"\\' * 40_000),
    ("[" + "1," * 100_000 + "1.0]", "[" + "1," * 100_000 + "1.0]"),
]

INVALID_CHANGE_PAYLOADS = [
    *(
        " ",
        "null",
        "42",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        "}",
        "{oops",
        "{,}",
        '{"a":1,}',
        "{'a':1}",
    ),
    *(
        "{} x",
        "{}{}",
        "{},{}",
        '{"a":1}}',
        '{"a":1},"b":{}',
        '{"a":1}\0',
        "\ufeff{}",
        "{}\f",
    ),
    *(
        '{"a":01}',
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":.5}',
        '{"a":+1}',
        '{"a":1.5.2}',
        '{"a":NaN}',
    ),
    *(
        "{1.5:2}",
        '{"a":"\t"}',
        r'{"a":"\x"}',
        r'{"a":"\u12"}',
        r'{"a":"\#"}',
        '{"a":1/**/}',
    ),
    *(
        '{"data":3}',
        '{"data":""}',
        '{"data":"{}"}',
        '{"old":[]}',
        '{"data":{},"data":1.5}',
    ),
    r'{"\\#":""} {}',
]

EDGE_CASE_CHANGE_PAYLOADS = [
    *("{}", " { } \r\n", '{"data":5,"data":{"a":1.0}}', '{"data":{"a":1},"data":null}'),
    *(
        '{"table":1.50,"type":-0,"database":[1e1, "🚜"]}',
        '{"table":1e999,"ts":"1741000000"}',
    ),
    *(
        '{"ts":1741000000.0}',
        '{"ts":"1741000000\\n"}',
        '{"table":"a","table":"b","corrupt":1}',
    ),
    *(
        r'{"data":{"a":1,"\u0061":2,"A":3,"1":4,"\\":5}}',
        '{"Table":"a","x":{"table":"b"}}',
    ),
    r'{"type":"\u0064elete","data":{"a":1},"old":{}}',
    r'{"t\u0061ble":"a","d\u0061ta":{"a":1.0}}',
]


def _create_payload_df(spark, payloads):
    return create_literal_df(spark, enumerate(payloads), "place int, payload string")


def _collect_sorted_rows(parsed):
    return sorted(parsed.drop("payload").collect())


def assert_parsed_exactly(spark, payloads):
    payload_df = _create_payload_df(spark, payloads)
    expected = [Change(payload) for payload in payloads]
    parsers = (
        changes.parse_headers,
        changes.parse_changes,
        changes.parse_both_images,
        changes.parse_field_types,
    )
    dump_df = dumps.parse_dump(payload_df.withColumnRenamed("payload", "row_json"))
    results = [
        *(parse(payload_df) for parse in parsers),
        dump_df,
        changes.with_named_table(payload_df),
    ]

    for change, *parsed, dump_row, table_row in zip(
        expected, *map(_collect_sorted_rows, results), strict=True
    ):
        for row in parsed:
            header = (
                row.kind,
                row.source_db,
                row.source_table,
                row.change_type,
                bool(row.source_time),
            )
            expected_header = (
                change.kind,
                change.db,
                change.table,
                change.type,
                bool(change.time),
            )
            assert header == expected_header, change.payload
        _, single_image_row, both_images_row, field_types_row = parsed
        assert (single_image_row.image, both_images_row.image) == (
            change.image,
            change.image,
        ), change.payload
        assert (both_images_row.data, both_images_row.old) == (
            change.data,
            change.old,
        ), change.payload
        expected_types = change.typed_data and {
            name: value.type for name, value in change.typed_data.items()
        }
        assert field_types_row.field_types == expected_types, change.payload
        assert dump_row.image == to_text_map(
            parse_object(change.payload)
        ), change.payload
        assert (
            None in (table_row.named_table, change.table)
            or table_row.named_table == change.table
        )


def test_parsing_preserves_exact_value_text(spark):
    payloads = [f'{{"data":{{"v":{raw_json}}}}}' for raw_json, _ in JSON_TO_TEXT_CASES]
    parsed = _collect_sorted_rows(
        changes.parse_changes(_create_payload_df(spark, payloads))
    )
    assert [row.image["v"] for row in parsed] == [
        text for _, text in JSON_TO_TEXT_CASES
    ]
    assert_parsed_exactly(spark, payloads)


@pytest.mark.parametrize("parse", [changes.parse_headers, changes.parse_changes])
def test_invalid_payloads_are_classified_as_bad_json(spark, parse):
    parsed = _collect_sorted_rows(
        parse(_create_payload_df(spark, INVALID_CHANGE_PAYLOADS))
    )
    assert [
        text
        for text, row in zip(INVALID_CHANGE_PAYLOADS, parsed)
        if row.kind != "bad_json"
    ] == []


def test_documents_exceeding_parser_limits(spark):
    nested_json = '[1.50,{"k":' * 550 + '"\\"]"' + ',"z":[]},2]' * 550
    long_key = "é\\n" * 30_000
    fields = [
        ("v", '"' + "x" * 21_000_000 + '\\n"'),
        ("v", nested_json),
        (long_key, "1.0"),
    ]
    fields.append(("v", f'{{"{long_key}":[{nested_json}]}}'))
    payloads = [
        f'{{"table":"t","data":{{"{key}":{value},"id":1}}}}' for key, value in fields
    ]
    malformed = [
        payloads[1].replace('"z":[]}', new, 1)
        for new in ('"z":[}}', '"z":[]1}', "[]:1}")
    ]

    parsed = _collect_sorted_rows(
        changes.parse_changes(_create_payload_df(spark, payloads + malformed))
    )
    assert [row.kind for row in parsed] == ["put"] * len(payloads) + ["bad_json"] * len(
        malformed
    )
    for (key, value), row in zip(fields, parsed):
        expected_text = json.loads(value) if value.startswith('"') else value
        is_exact = row.image == {json.loads(f'"{key}"'): expected_text, "id": "1"}
        assert is_exact, row.place


def test_edge_case_payloads(spark):
    assert_parsed_exactly(
        spark, [None, "", *INVALID_CHANGE_PAYLOADS, *EDGE_CASE_CHANGE_PAYLOADS]
    )


def test_fuzzed_payloads(spark):
    rng = random.Random(7)
    values = [raw_json for raw_json, _ in JSON_TO_TEXT_CASES if len(raw_json) < 100]
    payloads = []
    for _ in range(4000):
        a, b, c = rng.choices(values, k=3)
        chars = list(
            f'{{"table":{a},"type":"delete","data":{{"x":{b},"y":1}},"old":{{"x":{c}}}}}'
        )
        for _ in range(rng.randint(0, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                [*'{}[]",:\\#!-0.e \n', ""]
            )
        payloads.append("".join(chars))
    # Unpaired surrogates cannot be encoded in UTF-8, so they have no expected value to compare.
    encodable_payloads = [
        text for text in payloads if r"\ud" not in text.replace(r"\n\ud83d\ude9c", "")
    ]
    assert_parsed_exactly(spark, encodable_payloads)


_TEXT = st.text(
    st.characters(codec="utf-8") | st.sampled_from('"\\#!{[01.'), max_size=6
)
_SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | _TEXT
_VALUES = st.recursive(
    _SCALARS, lambda v: st.lists(v) | st.dictionaries(_TEXT, v), max_leaves=4
)
_PAYLOADS = st.builds(
    json.dumps,
    st.fixed_dictionaries(
        {"table": _VALUES, "data": st.dictionaries(_TEXT, _VALUES, max_size=3)}
    ),
    ensure_ascii=st.booleans(),
    indent=st.sampled_from([None, 1]),
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_PAYLOADS, min_size=25, max_size=25))
def test_arbitrary_json_payloads(spark, payloads):
    assert_parsed_exactly(spark, payloads)
