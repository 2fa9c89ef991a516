"""Validate VARIANT values against a JSON Schema using Spark SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    parse_json,
    to_json,
    transform,
    when,
)

# Keywords that take a single subschema, and keywords that take a list of subschemas.
_SUBSCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
_COMPOSITION_KEYWORDS = ("allOf", "anyOf", "oneOf")
KEYWORDS = frozenset(
    "type enum const minimum maximum exclusiveMinimum exclusiveMaximum minLength maxLength pattern "
    "minItems maxItems uniqueItems minProperties maxProperties properties required $ref".split()
).union(_SUBSCHEMA_KEYWORDS, _COMPOSITION_KEYWORDS)
ANNOTATIONS = frozenset(
    "$schema $comment $defs definitions title description default examples format "
    "deprecated readOnly writeOnly".split()
)
# Patterns that identify each type by the first character of its serialised JSON.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
}

Schema = Mapping[str, Any] | bool


def _resolve_ref(root: Schema, reference: str) -> Schema:
    document, *segments = reference.split("/")
    if document != "#":
        raise ValueError(f"cannot follow {reference} out of its schema")
    target = root
    for segment in segments:
        name = segment.replace("~1", "/").replace("~0", "~")
        if not isinstance(target, Mapping) or name not in target:
            raise ValueError(f"{reference} is not defined")
        target = target[name]
    return target


def _inline_refs(
    schema: Schema, root: Schema, ref_stack: tuple[str, ...] = ()
) -> Schema:
    """Return the schema with every $ref inlined as an additional allOf entry."""
    if isinstance(schema, bool):
        return schema
    if unsupported := set(schema) - KEYWORDS - ANNOTATIONS:
        raise ValueError(f"cannot check {sorted(unsupported)}")
    inlined = dict(schema)
    for keyword, value in schema.items():
        if keyword in _SUBSCHEMA_KEYWORDS:
            inlined[keyword] = _inline_refs(value, root, ref_stack)
        elif keyword in _COMPOSITION_KEYWORDS:
            inlined[keyword] = [
                _inline_refs(subschema, root, ref_stack) for subschema in value
            ]
        elif keyword == "properties":
            inlined[keyword] = {
                name: _inline_refs(value[name], root, ref_stack) for name in value
            }
    if reference := inlined.pop("$ref", None):
        if reference in ref_stack:
            raise ValueError(f"cannot check {reference}, which refers to itself")
        target = _inline_refs(
            _resolve_ref(root, reference), root, (*ref_stack, reference)
        )
        inlined["allOf"] = [target, *inlined.get("allOf", ())]
    return inlined


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return coalesce(_cast_if_type(value, "number", "double") % 1 == 0, lit(False))
    return to_json(value).rlike(_TYPE_PATTERNS[json_type])


def _cast_if_type(value: Column, json_type: str, sql_type: str) -> Column:
    """Cast the value if it has ``json_type``, else return null. A plain cast coerces "1" to 1."""
    return when(_has_type(value, json_type), value.try_cast(sql_type))


def _is_in_enum(value: Column, allowed: list) -> Column:
    allowed_json = [to_json(parse_json(lit(json.dumps(item)))) for item in allowed]
    return to_json(value).isin(allowed_json)


def _count_matching_schemas(value: Column, schemas: list[Schema]) -> Column:
    """Count the schemas that the value satisfies."""
    valid_flags = (
        array_size(_validate_value(value, schema, "")) == 0 for schema in schemas
    )
    return sum((is_valid.cast("int") for is_valid in valid_flags), lit(0))


def _check_bounds(
    value: Column, schema: Mapping[str, Any]
) -> Iterator[tuple[Column, str]]:
    number = _cast_if_type(value, "number", "double")
    fields = _cast_if_type(value, "object", "map<string, variant>")
    measures = {
        ("minimum", "maximum"): number,
        ("minLength", "maxLength"): length(_cast_if_type(value, "string", "string")),
        ("minItems", "maxItems"): array_size(
            _cast_if_type(value, "array", "array<variant>")
        ),
        ("minProperties", "maxProperties"): array_size(map_keys(fields)),
    }
    for (min_keyword, max_keyword), measure in measures.items():
        if min_keyword in schema:
            yield measure < schema[
                min_keyword
            ], f"below {min_keyword} {schema[min_keyword]}"
        if max_keyword in schema:
            yield measure > schema[
                max_keyword
            ], f"above {max_keyword} {schema[max_keyword]}"
    if (bound := schema.get("exclusiveMinimum")) is not None:
        yield number <= bound, f"not above {bound}"
    if (bound := schema.get("exclusiveMaximum")) is not None:
        yield number >= bound, f"not below {bound}"


def _check_constraints(
    value: Column, schema: Mapping[str, Any]
) -> Iterator[tuple[Column, str]]:
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        type_matches = array(*(_has_type(value, json_type) for json_type in types))
        yield ~array_contains(type_matches, True), f"not of type {' or '.join(types)}"
    if "enum" in schema:
        yield ~_is_in_enum(value, schema["enum"]), "not an allowed value"
    if "const" in schema:
        yield ~_is_in_enum(value, [schema["const"]]), "not the allowed value"
    if "pattern" in schema:
        yield ~_cast_if_type(value, "string", "string").rlike(
            schema["pattern"]
        ), "does not match the pattern"
    yield from _check_bounds(value, schema)
    if schema.get("uniqueItems"):
        items_json = transform(
            _cast_if_type(value, "array", "array<variant>"), lambda item: to_json(item)
        )
        yield array_size(array_distinct(items_json)) < array_size(
            items_json
        ), "has repeated items"
    if "anyOf" in schema:
        yield _count_matching_schemas(
            value, schema["anyOf"]
        ) == 0, "fits no alternative"
    if "oneOf" in schema:
        yield _count_matching_schemas(
            value, schema["oneOf"]
        ) != 1, "does not fit exactly one alternative"
    if "not" in schema:
        yield _count_matching_schemas(
            value, [schema["not"]]
        ) == 1, "fits an excluded schema"


def _validate_subschemas(
    value: Column, schema: Mapping[str, Any], path: str
) -> Iterator[Column]:
    fields = _cast_if_type(value, "object", "map<string, variant>")
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield when(
            ~map_contains_key(fields, name), array(lit(f"{path}.{name}: missing"))
        )
    for name, subschema in properties.items():
        yield _validate_value(fields[name], subschema, f"{path}.{name}")
    additional_schema = schema.get("additionalProperties", True)
    extra_fields = map_filter(fields, lambda name, _: ~name.isin(list(properties)))
    if additional_schema is False:
        prefix = lit(f"{path}.")
        suffix = lit(": not allowed")
        yield transform(
            map_keys(extra_fields), lambda name: concat(prefix, name, suffix)
        )
    elif additional_schema is not True:
        yield _validate_elements(
            map_values(extra_fields), additional_schema, f"{path}.*"
        )
    if "items" in schema:
        yield _validate_elements(
            _cast_if_type(value, "array", "array<variant>"),
            schema["items"],
            f"{path}[]",
        )
    for subschema in schema.get("allOf", ()):
        yield _validate_value(value, subschema, path)


def _validate_elements(values: Column, schema: Schema, path: str) -> Column:
    violations = transform(values, lambda value: _validate_value(value, schema, path))
    return array_distinct(flatten(violations))


def _validate_value(value: Column, schema: Schema, path: str) -> Column:
    empty_array = array().cast("array<string>")
    if isinstance(schema, bool):
        violations = [] if schema else [array(lit(f"{path}: not allowed"))]
    else:
        violations = [
            when(is_violated, array(lit(f"{path}: {message}")))
            for is_violated, message in _check_constraints(value, schema)
        ]
        violations += _validate_subschemas(value, schema, path)
    all_violations = concat(
        empty_array, *(coalesce(col, empty_array) for col in violations)
    )
    return when(value.isNull(), empty_array).otherwise(all_violations)


def find_violations(value: Column, schema: Schema) -> Column:
    """Return an array of validation errors, such as "$.limit: above maximum 10".

    The array is empty if the value is valid or SQL NULL.

    A $ref may point to any named part of the same schema, such as $defs in generated schemas. To
    avoid partial validation, a ValueError is raised if the schema has a keyword outside KEYWORDS
    and ANNOTATIONS, or a recursive or external $ref.
    """
    return _validate_value(value, _inline_refs(schema, schema), "$")
