import pytest
from pyspark.sql.functions import parse_json

from areascore.frames import create_local_df
from areascore.llm.json_schema import find_violations


def collect_violations(spark, schema, json_strings):
    df = create_local_df(spark, zip(json_strings), "text string").repartition(1)
    return dict(
        df.select("text", find_violations(parse_json("text"), schema)).collect()
    )


def test_validates_nested_schemas(spark):
    stop_schema = {
        "properties": {"city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"}}
    }
    schema = {
        "type": "object",
        "properties": {
            "seats": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "class": {"enum": ["first", 2]},
            "stops": {
                "type": "array",
                "maxItems": 2,
                "items": stop_schema | {"required": ["city"]},
            },
        },
        "required": ["seats"],
        "additionalProperties": False,
    }
    cases = {
        '{"seats": 2.0, "class": 2, "stops": [{"city": "Ur"}]}': [],
        '{"seats": null}': [],
        "[]": ["$: not of type object"],
        '{"pets": true}': ["$.seats: missing", "$.pets: not allowed"],
        '{"seats": 9.5}': [
            "$.seats: not of type integer or null",
            "$.seats: above maximum 9",
        ],
        '{"seats": 1, "class": "2"}': ["$.class: not an allowed value"],
        '{"seats": 1, "stops": null}': ["$.stops: not of type array"],
        '{"seats": 1, "stops": [{}, {}, {"city": "u"}]}': [
            "$.stops: above maxItems 2",
            "$.stops[].city: missing",
            "$.stops[].city: does not match the pattern",
            "$.stops[].city: below minLength 2",
        ],
    }
    assert collect_violations(spark, schema, cases) == cases


def test_supports_defs_and_optional_fields(spark):
    unit_ref = {"$ref": "#/$defs/Unit"}
    schema = {
        "$defs": {
            "Unit": {"enum": ["km", "mi"]},
            "Leg": {
                "type": "object",
                "properties": {"unit": unit_ref},
                "required": ["unit"],
            },
        },
        "properties": {
            "legs": {"items": {"$ref": "#/$defs/Leg", "maxProperties": 1}},
            "unit": {"anyOf": [unit_ref, {"type": "null"}]},
            "$ref": {"const": {"b": 1, "a": None}},
        },
    }
    cases = {
        '{"legs": [{"unit": "km"}], "unit": null, "$ref": {"a": null, "b": 1.0}}': [],
        '{"unit": "mi"}': [],
        None: [],
        '{"unit": "ft"}': ["$.unit: fits no alternative"],
        '{"$ref": {"b": 1}}': ["$.$ref: not the allowed value"],
        '{"legs": [{}, {"unit": 1, "n": 2}]}': [
            "$.legs[].unit: missing",
            "$.legs[]: above maxProperties 1",
            "$.legs[].unit: not an allowed value",
        ],
    }
    assert collect_violations(spark, schema, cases) == cases


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        (
            {"oneOf": [{"type": "integer"}, {"minimum": 2}]},
            ["1", "2.5", '"x"'],
            ["3", "1.5"],
        ),
        (
            {"allOf": [{"minLength": 2}, {"pattern": "a"}]},
            ['"ba"', "7"],
            ['"a"', '"bb"'],
        ),
        ({"not": {"type": "null"}}, ["0", '""', "[]"], ["null"]),
        (
            {"exclusiveMinimum": 0, "exclusiveMaximum": 1},
            ["0.5", '"2"'],
            ["0", "1.0", "-3"],
        ),
        (
            {"uniqueItems": True},
            ['[1, "1", true]', "[]", "3"],
            ["[1, 1.0]", "[null, null]"],
        ),
        (
            {"additionalProperties": {"type": "number"}},
            ['{"a": 1}', "[]"],
            ['{"a": 1, "b": null}'],
        ),
        ({"minProperties": 1}, ['{"a": null}', "[]"], ["{}"]),
        ({"properties": {"a": False, "b": True}}, ['{"b": 1}'], ['{"a": null}']),
        ({"items": False}, ["[]", "{}"], ["[0]"]),
    ],
)
def test_each_keyword_flags_only_invalid_values(spark, schema, valid, invalid):
    violations = collect_violations(spark, schema, valid + invalid)
    assert {text for text, messages in violations.items() if messages} == set(invalid)


@pytest.mark.parametrize(
    ("schema", "reason"),
    [
        ({"anyOf": [{"items": {"contains": {}}}]}, "contains"),
        ({"properties": {"child": {"$ref": "#"}}}, "refers to itself"),
        ({"$ref": "other.json#/$defs/Unit"}, "out of its schema"),
        ({"$ref": "#/$defs/Unit"}, "not defined"),
    ],
)
def test_rejects_unsupported_schemas(spark, schema, reason):
    with pytest.raises(ValueError, match=reason):
        find_violations(parse_json("text"), schema)
