"""Extract known fields from columns that hold one JSON object per row ("cells").

A cell is *malformed* if it is null or is not exactly one valid JSON object.
"""

from __future__ import annotations

import secrets
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from sessioncast.naming import quote

IS_MALFORMED = "is_broken"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Sentinel key, randomized so that input data cannot spoof it.
_END_MARKER = secrets.token_hex(8)

type _KeyTree = dict[str, _KeyTree | DataType]


@dataclass(frozen=True)
class JsonField:
    """A JSON field identified by its column and key path. Parsed as a boolean if ``is_flag``, otherwise as a string."""

    path: tuple[str, ...]
    is_flag: bool = False

    @classmethod
    def at(cls, dotted_path: str, is_flag: bool = False) -> JsonField:
        return cls(tuple(dotted_path.split(".")), is_flag)

    @property
    def cell(self) -> str:
        return self.path[0]

    @property
    def last_key(self) -> str:
        return self.path[-1]

    @property
    def dotted_path(self) -> str:
        return ".".join(self.path)


def with_json_fields(
    df: DataFrame, fields: Mapping[str, JsonField], check: Sequence[str] = ()
) -> DataFrame:
    """Add one column per field, parsing each JSON column once and skipping unrequested keys.

    A field is null if it is missing, JSON null or in malformed JSON. Flags are also null for non-boolean values.
    Numbers, arrays and objects are returned as JSON strings. If ``check`` is given, the added struct column
    ``is_broken`` indicates whether each listed column is malformed.
    """
    paths = {field.path for field in fields.values()}
    parse_groups: dict[tuple[str, int], dict[str, JsonField]] = defaultdict(
        dict, {(column, 0): {} for column in check}
    )
    for name, field in fields.items():
        # A schema cannot read the same key as both a scalar and a struct, so such a key needs an extra parse.
        num_requested_ancestors = sum(
            field.path[:end] in paths for end in range(2, len(field.path))
        )
        parse_groups[field.cell, num_requested_ancestors][name] = field

    parse_specs, field_exprs = {}, {}
    for i, ((column, _), group_fields) in enumerate(parse_groups.items()):
        tree = _build_key_tree(group_fields.values())
        parse_specs[f"_object_{i}"] = (column, _build_struct_type(tree))
        field_exprs |= {
            name: f"_object_{i}{_positional_path(tree, field)}"
            for name, field in group_fields.items()
        }

    select_exprs = [f"{field_exprs[name]} AS {quote(name)}" for name in fields]
    if check:
        malformed_flags = ", ".join(
            f"_object_{i} IS NULL AS {quote(column)}" for i, column in enumerate(check)
        )
        select_exprs.append(f"struct({malformed_flags}) AS {IS_MALFORMED}")
    return with_parsed_objects(df, parse_specs).selectExpr(
        *map(quote, df.columns), *select_exprs
    )


def drop_malformed_rows(df: DataFrame, json_columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given JSON columns is malformed."""
    is_valid = (
        " AND ".join(f"NOT {IS_MALFORMED}.{quote(column)}" for column in json_columns)
        or "true"
    )
    return (
        with_json_fields(df, {}, check=json_columns).filter(is_valid).drop(IS_MALFORMED)
    )


def with_parsed_objects(
    df: DataFrame, parse_specs: Mapping[str, tuple[str, StructType | MapType]]
) -> DataFrame:
    """Add a parsed column for each (JSON column, schema) pair, with null for malformed input.

    JSON keys are case-sensitive but column names are not, so struct fields are renamed ``_0``, ``_1``, etc.
    """
    if not parse_specs:
        return df
    parse_exprs, unwrap_exprs = [], []
    for name, (column, schema) in parse_specs.items():
        # Spark ignores trailing text after a top-level value, but not inside an array. The end marker is the
        # second element only if the input is exactly one complete value and does not close the array early.
        wrapped_json = F.expr(
            f"""concat('[', {quote(column)}, ',{{"{_END_MARKER}":true}}]')"""
        )
        if isinstance(schema, StructType):
            marker = f"get({name}, 1)._{len(schema)}"
            schema = StructType([*schema, StructField(_END_MARKER, BooleanType())])
        else:
            marker = f"get({name}, 1)['{_END_MARKER}']"
        parsed = F.from_json(wrapped_json, ArrayType(schema), _STRICT_JSON_OPTIONS)
        parse_exprs.append(
            parsed.cast(ArrayType(_with_positional_names(schema))).alias(name)
        )
        unwrap_exprs.append(
            f"if(array_size({name}) = 2 AND {marker} IS NOT NULL, {name}[0], NULL) AS {name}"
        )
    # The generator makes downstream filters reuse the parsed value instead of parsing the JSON again.
    parsed_df = df.select("*", F.inline(F.array(F.struct(*parse_exprs))))
    return parsed_df.selectExpr(*map(quote, df.columns), *unwrap_exprs)


def _build_key_tree(fields: Iterable[JsonField]) -> _KeyTree:
    tree: _KeyTree = {}
    for field in fields:
        node = tree
        for key in field.path[1:-1]:
            node = node.setdefault(key, {})
        node[field.last_key] = BooleanType() if field.is_flag else StringType()
    return tree


def _build_struct_type(tree: _KeyTree) -> StructType:
    struct_type = StructType()
    for key, value in tree.items():
        struct_type.add(
            key, _build_struct_type(value) if isinstance(value, dict) else value
        )
    return struct_type


def _with_positional_names(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(f"_{i}", _with_positional_names(field.dataType))
            for i, field in enumerate(data_type)
        ]
    )


def _positional_path(tree: _KeyTree, field: JsonField) -> str:
    path = ""
    for key in field.path[1:]:
        path += f"._{list(tree).index(key)}"
        tree = tree[key]
    return path
