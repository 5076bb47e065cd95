"""Discover leaf values in JSON columns with an unknown schema.

A *leaf* is any non-object value, so arrays and JSON nulls are leaves and an empty object has none.
Discovery starts from a *values* DataFrame with the column ``name``, the ``entries`` of one of its values, and
the number of ``rows`` it represents. A scalar column's value is a single keyless entry, and so is itself a leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from sessioncast.naming import quote
from sessioncast.runtime import materialize, create_small_dataframe
from sessioncast.sources.json_cells import with_parsed_objects

_JSON_OBJECT_TYPE = MapType(StringType(), VariantType())
_DEFAULT_DEPTH = 2
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array"}


def distinct_values(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Return each column's distinct values and row counts, parsing the columns in ``cells`` as JSON.

    JSON strings repeat often, so deduplicating them first avoids most of the parsing. Each valid JSON
    object also gets an entry with a null key and value, which is used to count the column's valid rows.
    """
    strings_df = df.selectExpr(
        *[f"string({name}) AS {name}" for name in map(quote, df.columns)]
    )
    counts_df = (
        strings_df.unpivot([], None, "name", "text")
        .groupBy("name", "text")
        .agg(F.count("*").alias("rows"))
    )
    is_json = F.col("name").isin(*cells)
    json_df = counts_df.withColumn("cell", F.when(is_json, F.col("text")))
    parsed_df = with_parsed_objects(json_df, {"object": ("cell", _JSON_OBJECT_TYPE)})
    entries = F.when(
        is_json, F.concat(F.map_entries("object"), _as_keyless_entries("NULL"))
    ).otherwise(_as_keyless_entries("text"))
    return parsed_df.select("name", entries.alias("entries"), "rows").union(
        _scalar_column_placeholders(df, cells)
    )


def explode_row_values(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Explode each row into one row per column without a shuffle, skipping rows with malformed JSON."""
    aliases = {column: f"_object_{i}" for i, column in enumerate(cells)}
    entries = {
        name: (
            F.map_entries(aliases[name])
            if name in cells
            else _as_keyless_entries(quote(name))
        )
        for name in df.columns
    }
    structs = [
        F.struct(F.lit(name).alias("name"), expr.alias("entries"))
        for name, expr in entries.items()
    ]
    parsed_df = with_parsed_objects(
        df, {alias: (column, _JSON_OBJECT_TYPE) for column, alias in aliases.items()}
    )
    valid_df = parsed_df.dropna(subset=list(aliases.values()))
    return valid_df.select(F.inline(F.array(*structs)), F.lit(1).alias("rows")).union(
        _scalar_column_placeholders(df, cells)
    )


def summarize_leaves(
    values_df: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate all leaves in ``values_df``, at any nesting depth.

    ``summarize`` receives each leaf as ``column_name`` (the dot-separated column and keys), ``path`` (the
    same as an array), ``value_type``, ``text`` and ``rows``, and must group by ``column_name``.
    Objects beyond the current depth limit get a null name, which triggers another pass at twice the depth.
    """
    # JSON allows duplicate keys in an object, which Spark would otherwise treat as malformed.
    values_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    depth = _DEFAULT_DEPTH
    while True:
        summary_df = materialize(summarize(_extract_leaves(values_df, depth)))
        if summary_df.filter("column_name IS NULL").isEmpty():
            return summary_df
        depth *= 2


def json_type(value_types: Iterable[str]) -> str:
    """Return the JSON type for the given variant types: ``mixed`` if they differ, ``null`` if all are null."""
    types = {_JSON_TYPES.get(name, "number") for name in value_types if name != "VOID"}
    return "mixed" if len(types) > 1 else next(iter(types), "null")


def _scalar_column_placeholders(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Return a zero-count null placeholder per scalar column, so the columns appear even for empty input."""
    names_df = create_small_dataframe(
        df.sparkSession,
        [(name,) for name in df.columns if name not in cells],
        "name string",
    )
    return names_df.select("name", _as_keyless_entries("NULL"), F.lit(0))


def _as_keyless_entries(value_expr: str) -> Column:
    return F.expr(
        f"array(struct(string(NULL) AS key, CAST({value_expr} AS variant) AS value))"
    )


def _extract_leaves(values_df: DataFrame, depth: int) -> DataFrame:
    leaves = "transform(entries, top -> struct(array_compact(array(name, top.key)) AS path, top.value AS value))"
    for _ in range(1, depth):
        child_lambda = "child -> struct(array_append(node.path, child.key) AS path, child.value AS value)"
        children = f"transform(map_entries({_as_object('node.value')}), {child_lambda})"
        leaves = (
            f"flatten(transform({leaves}, node -> coalesce({children}, array(node))))"
        )
    exploded_df = (
        values_df.selectExpr("rows", f"{leaves} AS leaves")
        .withColumn(
            "names", F.expr("transform(leaves, leaf -> array_join(leaf.path, '.'))")
        )
        .selectExpr(
            "rows",
            "leaves",
            "if(size(array_distinct(names)) < size(names), names, NULL) AS clashing",
        )
        .selectExpr("rows", "clashing", "posexplode_outer(leaves) AS (place, leaf)")
        .filter("leaf IS NOT NULL")
    )
    # When leaves in one JSON object share a name (e.g. duplicate keys), only the last is counted.
    is_shadowed = "array_contains(slice(clashing, place + 2, array_size(clashing)), clashing[place])"
    resolved_df = exploded_df.selectExpr(
        "leaf.path",
        f"if({is_shadowed}, NULL, leaf.value) AS value",
        f"if({is_shadowed}, 0, rows) AS rows",
    )
    object_expr = _as_object("value")
    typed_df = resolved_df.filter(
        f"coalesce(array_size(map_keys({object_expr})) > 0, true)"
    ).selectExpr("*", "substring_index(schema_of_variant(value), '<', 1) AS value_type")
    # A variant distinguishes 1.0 from 1 only by type. Keep their strings distinct, as a flattened table does.
    has_fraction = f"startswith(value_type, 'DECIMAL') AND abs(try_cast(value AS double)) < {2.0**63}D"
    return typed_df.selectExpr(
        f"if({object_expr} IS NULL, array_join(path, '.'), NULL) AS column_name",
        "path",
        "value_type",
        f"if({has_fraction}, string(try_cast(value AS double)), CAST(value AS string)) AS text",
        "rows",
    )


def _as_object(value_expr: str) -> str:
    return f"try_cast({value_expr} AS map<string, variant>)"
