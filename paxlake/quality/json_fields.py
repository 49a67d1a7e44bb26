"""Column expressions that extract field paths and types from arbitrarily nested JSON objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxlake.functions.values import evaluate_once

_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"]++'


def extract_json_fields(text: Column) -> Column:
    """Return ``<type>:<path>`` for every value below the root of a well-formed JSON object.

    The object is parsed into a variant and traversed breadth-first. Variants do not allow duplicate keys, so
    if the object has any, its keys are first made unique with an index prefix.
    """
    tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0)
    indexed_tokens = F.transform(
        tokens,
        lambda token, i: F.regexp_replace(token, '^"', F.format_string('"%d:', i)),
    )

    def traverse(variant: Column) -> Column:
        def get_key(member: Column) -> Column:
            return F.when(
                variant.isNull(), F.regexp_replace(member["key"], r"^\d+:", "")
            ).otherwise(member["key"])

        def get_children(node: Column) -> Column:
            members = F.transform(
                node["members"],
                lambda member: _make_node(
                    F.concat_ws(".", node["path"], get_key(member)), member["value"]
                ),
            )
            elements = F.transform(
                node["elements"],
                lambda item: _make_node(F.concat(node["path"], F.lit("[]")), item),
            )
            return F.coalesce(members, elements, F.array())

        def visit_next_level(state: Column, _: Column) -> Column:
            def build_next_state(level: Column) -> Column:
                typed_paths = F.concat(
                    state["found"], F.transform(level, _format_typed_path)
                )
                return F.struct(level.alias("level"), typed_paths.alias("found"))

            next_level = F.flatten(F.transform(state["level"], get_children))
            return F.when(F.size(state["level"]) == 0, state).otherwise(
                evaluate_once(next_level, build_next_state)
            )

        root = _make_node(
            F.lit(None).cast("string"),
            F.coalesce(variant, F.parse_json(F.array_join(indexed_tokens, ""))),
        )
        initial_state = F.struct(
            F.array(root).alias("level"), F.array().cast("array<string>").alias("found")
        )
        # The number of opening brackets is an upper bound on the nesting depth.
        return F.aggregate(
            F.regexp_extract_all(text, F.lit(r"[\[{]"), 0),
            initial_state,
            visit_next_level,
        )["found"]

    return evaluate_once(F.try_parse_json(text), traverse)


def _make_node(path: Column, value: Column) -> Column:
    members = F.map_entries(value.try_cast("map<string, variant>"))
    elements = value.try_cast("array<variant>")
    return F.struct(
        path.alias("path"),
        value.alias("value"),
        members.alias("members"),
        elements.alias("elements"),
    )


def _format_typed_path(node: Column) -> Column:
    scalar_type_map = F.map_from_arrays(
        F.lit(["STRING", "BOOLEAN", "VOID"]), F.lit(["string", "boolean", "null"])
    )
    scalar_type = F.coalesce(
        F.try_element_at(scalar_type_map, F.schema_of_variant(node["value"])),
        F.lit("number"),
    )
    json_type = (
        F.when(node["members"].isNotNull(), "object")
        .when(node["elements"].isNotNull(), "array")
        .otherwise(scalar_type)
    )
    return F.concat(json_type, F.lit(":"), node["path"])
