"""Tests for payload parsing. The malformed payloads are synthetic."""

import json
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally import schemas
from airtally.functions.payload import has_canonical_layout
from airtally.operators.parse import parse_events, with_event_fields
from airtally.plans.audits.topic import profile_payload_fields
from tests.compare import collect_rows
from tests.samples import at, make_df

NULL_EVENT = (None,) * 5
BRACKET_INJECTION_PAYLOADS = [
    template.replace("@", '{"id":"u1","bytes":5}')
    for template in (
        '@],"x":[1',
        '@],"finished":true}',
        '],"items":[@',
        '@,@],"x":[1',
        "@,@]}",
        '@,null],"x":[@',
    )
]


def parse_payloads(spark, payloads, *columns):
    encoded = [text.encode() if isinstance(text, str) else text for text in payloads]
    messages = make_df(
        spark,
        schemas.MESSAGE,
        *((n, 0, at("00:00"), value) for n, value in enumerate(encoded)),
    )
    return [
        row[1:]
        for row in collect_rows(
            with_event_fields(messages), "offset_no", *(columns or schemas.EVENT.names)
        )
    ]


def check_field(spark, field, expected):
    payloads = [
        f'{{"antenna_id":"before","{field}":{value},"app":"after"}}'
        for value in expected
    ]
    rows = parse_payloads(spark, payloads, "antenna_id", field, "app")
    assert dict(zip(expected, rows, strict=True)) == {
        k: ("before", v, "after") for k, v in expected.items()
    }


def test_parses_supported_timestamp_formats(spark):
    check_field(
        spark,
        "timestamp",
        {
            '"2024-03-05T10:00:00Z"': at("10:00"),
            '"2024-03-05T10:00:00.123456Z"': at("10:00:00.123456"),
            '"2024-03-05T10:00:00.123456789Z"': at("10:00:00.123456"),
            '"2024-03-05T15:30:00.5+05:30"': at("10:00:00.5"),
            '"2024-03-04T23:00:00-0300"': at("02:00"),
            '"2024-03-05T11:00:00+01"': at("10:00"),
            '"2024-03-05T10:00:00,25Z"': at("10:00:00.25"),
            '"2024-03-05T11:07+01:00"': at("10:07"),
            '"20240305T100001Z"': at("10:00:01"),
            '"2024-03-05 10:00:00"': at("10:00"),
            '"2024-03-10 02:30:00"': at("2024-03-10 02:30"),
            "1709632800": at("10:00"),
            "-1": at("1969-12-31 23:59:59"),
            "-62135596800": datetime.min,
            "253402300799": at("9999-12-31 23:59:59"),
        },
    )


def test_invalid_timestamps_become_null_without_affecting_other_fields(spark):
    quoted_numbers = ['"1709632800"', '"2024"']
    out_of_range = [
        "1709632800000",
        "253402300800",
        "-62135596801",
        "18446744073710",
        "1" + "0" * 40,
    ]
    invalid_dates = [
        '"unset"',
        '""',
        '"now"',
        '"2024-02-30T10:00:00Z"',
        '"0001-01-01T00:00:00+01:00"',
    ]
    other_types = ["null", "true", "[1709632800]", '{"seconds":1709632800}']
    check_field(
        spark,
        "timestamp",
        dict.fromkeys(quoted_numbers + out_of_range + invalid_dates + other_types),
    )


def test_bytes_must_be_a_64_bit_json_integer(spark):
    valid = {str(value): value for value in (0, 7, -7, 2**32, 2**63 - 1, -(2**63))}
    invalid = [
        '"5"',
        "5.5",
        "5.0",
        "1e3",
        "1e999",
        str(2**63),
        "true",
        "null",
        "[5]",
        '{"bytes":5}',
    ]
    check_field(spark, "bytes", valid | dict.fromkeys(invalid))


def test_strings_are_unescaped_and_otherwise_unchanged(spark):
    expected = {
        '" U1 "': " U1 ",
        '""': "",
        r'"a\"b\\é😀"': 'a"b\\é😀',
        "-42": "-42",
        "null": None,
    }
    check_field(spark, "id", expected | {"9" * 45: "9" * 45})


def test_only_exact_top_level_keys_are_parsed(spark):
    text = ' { "radio": {"bytes": 8, "id": "inner"}, "Bytes": 9, "antennaId": "A", "app": "CHAT", "id": "u1" }\n'
    assert parse_payloads(spark, [text]) == [(None, "u1", None, None, "CHAT")]


def test_malformed_or_non_object_payloads_yield_nulls(spark):
    valid = '{"id":"u1","bytes":5}'
    truncated = [valid[:length] for length in range(len(valid))]
    with_trailing_data = [
        valid + suffix for suffix in ("x", "}", "]", "]}", ",", valid, f",{valid}")
    ]
    others = [
        None,
        "null",
        "5",
        '"text"',
        "[]",
        f"[{valid}]",
        b"\x8f\xc0",
        b'{"id":"\xff"}',
        r'{"id":"\q"}',
    ]
    payloads = truncated + with_trailing_data + others + BRACKET_INJECTION_PAYLOADS
    assert parse_payloads(spark, payloads, *schemas.EVENT.names, "is_object") == [
        (*NULL_EVENT, False)
    ] * len(payloads)
    assert parse_payloads(spark, ["{}"], *schemas.EVENT.names, "is_object") == [
        (*NULL_EVENT, True)
    ]


def test_field_profile_ignores_bracket_injection_payloads(spark):
    payloads = [*BRACKET_INJECTION_PAYLOADS, f'{{"big":{"7" * 1200}}}']
    messages = make_df(
        spark,
        schemas.MESSAGE,
        *((0, 0, at("00:00"), text.encode()) for text in payloads),
    )
    assert collect_rows(
        profile_payload_fields(messages), "field", "kind", "messages"
    ) == [("big", "number", 1)]


@pytest.mark.parametrize("digits", [400, 999, 1000, 1001, 50_000])
def test_oversized_number_affects_only_its_own_field(spark, digits):
    number = "7" * digits
    check_field(
        spark,
        "bytes",
        dict.fromkeys(
            [number, f"-{number}", f"0.{number}e5", f"[1, {number} ,{number}]"]
        ),
    )
    check_field(spark, "timestamp", {number: None})
    check_field(spark, "id", {number: number, rf'"\":{number},"': f'":{number},'})
    assert parse_payloads(
        spark, [f'{{"bytes":0{number}}}', f"{{{number}:1}}"], "is_object"
    ) == [(False,), (False,)]


def test_canonical_and_non_canonical_layouts_parse_identically(spark):
    timestamps = [
        '"2024-03-05T10:00:00.5+01:00"',
        '"2024-03-05 10:00:00"',
        '"1709632800"',
        '""',
        '":"',
        "1709632800",
        "-5",
    ]
    timestamps += ["1709632800000", "01", "null"]
    texts = ['"u1"', '""', '" :,{}[]"', '"é"', r'"a\"b"', '"tab\t"', "7"]
    byte_counts = [
        "0",
        "-0",
        "-7",
        "007",
        "9" * 18,
        str(2**63 - 1),
        str(2**63),
        "1.0",
        '"5"',
    ]
    template = '{{"timestamp":{0},"id":{1},"antenna_id":"A","bytes":{2},"app":{1}}}{3}'
    payloads = [
        template.format(*values)
        for values in product(timestamps, texts, byte_counts, ["", "\n", "}"])
    ]
    columns = [*schemas.EVENT.names, "is_object"]
    assert parse_payloads(spark, payloads, *columns) == parse_payloads(
        spark, [f" {text}" for text in payloads], *columns
    )
    assert (
        parse_payloads(spark, payloads, has_canonical_layout("value")).count((True,))
        == 8 * 3 * 3
    )


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=4,
)
json_objects = st.fixed_dictionaries(
    {}, optional={"id": st.text(), "bytes": json_values, "extra": json_values}
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(json_objects, min_size=10, max_size=20), st.booleans())
def test_parsed_fields_match_stdlib_json(spark, records, ensure_ascii):
    def int64_or_none(value):
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    payloads = [json.dumps(record, ensure_ascii=ensure_ascii) for record in records]
    expected = [
        (record.get("id"), int64_or_none(record.get("bytes"))) for record in records
    ]
    assert parse_payloads(spark, payloads, "id", "bytes") == expected


@pytest.mark.parametrize(
    "condition",
    ["id IS NOT NULL AND timestamp IS NOT NULL", "bytes > 0 OR app = 'CHAT'"],
)
def test_filters_do_not_reparse_json(inbox, condition, capsys):
    inbox.send(b"{}")
    parse_events(inbox.source.read()).filter(condition).explain()
    assert capsys.readouterr().out.count("from_json(") == 1
