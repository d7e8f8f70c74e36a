"""Validate JSON values against per-row JSON Schemas using native Spark expressions.

The following keywords are validated at every nesting level. All others are ignored.

- any value: `type`, `enum`, `const`, `allOf`
- numbers: `minimum`, `maximum`, `exclusiveMinimum`, `exclusiveMaximum`
- strings: `minLength`, `maxLength`
- arrays: `items`, `minItems`, `maxItems`, `uniqueItems`
- objects: `required`, `properties`, `additionalProperties`
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoprec.llm.expressions import indices, let, collect_matching

OBJECT = "map<string,variant>"
ARRAY = "array<variant>"
STATE_TYPE = "struct<open:array<struct<path:string,value:variant,schema:variant>>,found:array<string>>"
# The first character of serialized JSON determines its type. Anything not listed is a number.
TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_violations(value: Column, schema: Column) -> Column:
    """Return a JSON string's violations as sorted `keyword:path` entries, e.g. `type:$.tags[1]`.

    The value is traversed breadth-first, to a depth bounded by the schema's opening brace count.
    """
    root = _make_node(F.lit("$"), F.try_parse_json(value), F.try_parse_json(schema))
    initial_state = F.struct(F.array(root), F.array()).cast(STATE_TYPE)

    def validate_level(state: Column, _: Column) -> Column:
        children = F.flatten(F.transform(state["open"], _child_nodes))
        violations = F.concat(
            state["found"], F.flatten(F.transform(state["open"], _node_violations))
        )
        return F.struct(children, violations).cast(STATE_TYPE)

    n_levels = F.regexp_count(schema, F.lit(r"\{")) + 1
    return F.sort_array(
        F.array_distinct(
            F.aggregate(indices(n_levels), initial_state, validate_level)["found"]
        )
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(node: Column, name: str, as_type: str) -> Column:
    return F.try_variant_get(node["schema"], f"$.{name}", as_type)


def _or_empty(array: Column) -> Column:
    return F.coalesce(array, F.array())


def _child_nodes(node: Column) -> Column:
    """Return a node for each property or element with a subschema, and for each `allOf` entry."""

    def make_property_node(entry: Column) -> Column:
        declared_schema = F.try_element_at(
            _get_keyword(node, "properties", OBJECT), entry["key"]
        )
        schema = F.coalesce(
            declared_schema, _get_keyword(node, "additionalProperties", "variant")
        )
        return _make_node(
            F.concat_ws(".", node["path"], entry["key"]), entry["value"], schema
        )

    def make_element_node(value: Column, i: Column) -> Column:
        path = F.concat(node["path"], F.lit("["), i.cast("string"), F.lit("]"))
        return _make_node(path, value, _get_keyword(node, "items", "variant"))

    def make_all_of_node(schema: Column) -> Column:
        return _make_node(node["path"], node["value"], schema)

    property_nodes = F.transform(
        F.map_entries(F.try_variant_get(node["value"], "$", OBJECT)), make_property_node
    )
    element_nodes = F.transform(
        F.try_variant_get(node["value"], "$", ARRAY), make_element_node
    )
    all_of_nodes = F.transform(_get_keyword(node, "allOf", ARRAY), make_all_of_node)
    children = F.concat(*map(_or_empty, [property_nodes, element_nodes, all_of_nodes]))
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _node_violations(node: Column) -> Column:
    value, path = node["value"], node["path"]
    type_map = F.create_map(
        *(F.lit(part) for entry in TYPE_BY_FIRST_CHAR.items() for part in entry)
    )

    def find_violated_keywords(json_text: Column) -> Column:
        json_type = F.coalesce(
            F.try_element_at(type_map, F.left(json_text, F.lit(1))), F.lit("number")
        )
        number = F.when(json_type == "number", F.try_variant_get(value, "$", "double"))
        actual_types = F.array(
            json_type, F.when(number % 1 == 0, "integer").otherwise(json_type)
        )
        single_type = F.split(_get_keyword(node, "type", "string"), ",")
        allowed_types = F.coalesce(
            _get_keyword(node, "type", "array<string>"), single_type
        )
        enum_values = F.transform(
            _get_keyword(node, "enum", ARRAY), lambda item: F.to_json(item)
        )
        generic_violations = collect_matching(
            (~F.try_variant_get(node["schema"], "$", "boolean"), "unexpected"),
            (~F.arrays_overlap(actual_types, allowed_types), "type"),
            (~F.array_contains(enum_values, json_text), "enum"),
            (F.to_json(_get_keyword(node, "const", "variant")) != json_text, "const"),
        )
        type_specific_violations = (
            F.when(json_type == "number", _number_violations(node))
            .when(json_type == "string", _string_violations(node))
            .when(json_type == "array", _array_violations(node))
        )
        return F.concat(generic_violations, _or_empty(type_specific_violations))

    property_names = F.map_keys(F.try_variant_get(value, "$", OBJECT))
    missing = _or_empty(
        F.array_except(_get_keyword(node, "required", "array<string>"), property_names)
    )
    return F.concat(
        F.transform(
            let(F.to_json(value), find_violated_keywords),
            lambda k: F.concat_ws(":", k, path),
        ),
        F.transform(
            missing, lambda name: F.format_string("required:%s.%s", path, name)
        ),
    )


def _number_violations(node: Column) -> Column:
    def get_exclusive_bound(keyword: str, inclusive_keyword: str) -> Column:
        # Older JSON Schema drafts use a boolean here that makes `minimum` or `maximum` exclusive.
        raw_value = _get_keyword(node, keyword, "string")
        bound = F.when(
            raw_value == "true", _get_keyword(node, inclusive_keyword, "double")
        )
        return bound.when(raw_value != "false", _get_keyword(node, keyword, "double"))

    number = F.try_variant_get(node["value"], "$", "double")
    return collect_matching(
        (_get_keyword(node, "minimum", "double") > number, "minimum"),
        (_get_keyword(node, "maximum", "double") < number, "maximum"),
        (
            get_exclusive_bound("exclusiveMinimum", "minimum") >= number,
            "exclusiveMinimum",
        ),
        (
            get_exclusive_bound("exclusiveMaximum", "maximum") <= number,
            "exclusiveMaximum",
        ),
    )


def _string_violations(node: Column) -> Column:
    n_chars = F.length(F.try_variant_get(node["value"], "$", "string"))
    return collect_matching(
        (_get_keyword(node, "minLength", "bigint") > n_chars, "minLength"),
        (_get_keyword(node, "maxLength", "bigint") < n_chars, "maxLength"),
    )


def _array_violations(node: Column) -> Column:
    items = F.try_variant_get(node["value"], "$", ARRAY)
    n_distinct = F.size(
        F.array_distinct(F.transform(items, lambda item: F.to_json(item)))
    )
    return collect_matching(
        (_get_keyword(node, "minItems", "bigint") > F.size(items), "minItems"),
        (_get_keyword(node, "maxItems", "bigint") < F.size(items), "maxItems"),
        (
            _get_keyword(node, "uniqueItems", "boolean") & (n_distinct < F.size(items)),
            "uniqueItems",
        ),
    )
