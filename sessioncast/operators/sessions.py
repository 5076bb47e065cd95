"""Parsing, validation and cleaning of raw sessions. All transforms are row-wise and support batch and streaming."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.functions.dates import parse_compact_date
from sessioncast.functions.numeric import is_count, parse_count
from sessioncast.naming import quote
from sessioncast.operators.cleaning import cast_columns, fill_defaults
from sessioncast.operators.flattening import name_fields
from sessioncast.presets import (
    JSON_COLUMNS,
    COUNT_FIELDS,
    DEFAULTS,
    JSON_FIELDS,
    REQUIRED_VALUES,
)
from sessioncast.runtime import resolve_output_folder
from sessioncast.sources.json_cells import IS_MALFORMED, JsonField, with_json_fields
from sessioncast.sources.parquet import parquet_sink

PROBLEMS = "problems"


def with_session_fields(
    raw_df: DataFrame, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Extract JSON fields and parse counts as numbers. No rows are dropped: unparseable values become null."""
    count_columns = {
        name: parse_count(F.col(name)) for name in fields if name in COUNT_FIELDS
    }
    return with_json_fields(raw_df, fields).withColumns(count_columns)


def name_extra_fields(
    fields: Iterable[JsonField], reserved_names: Collection[str]
) -> dict[str, JsonField]:
    """Assign column names to non-standard fields, reserving ``<name>_code`` for their encoded columns."""
    standard_paths = {field.path for field in JSON_FIELDS.values()}
    extra_fields, reserved_names = [
        field for field in fields if field.path not in standard_paths
    ], [*reserved_names, *JSON_FIELDS]
    return name_fields(
        extra_fields,
        [
            *reserved_names,
            *(f"{name}_code" for name in name_fields(extra_fields, reserved_names)),
        ],
    )


class _Check(NamedTuple):
    column: str
    problem: str
    fails: Column


@dataclass(frozen=True)
class ValidatedSessions:
    """Raw sessions split into valid and rejected records. A session is rejected for any of these problems:

    * ``missing``: a JSON column or a required value is null;
    * ``bad_json``: a JSON column is not a single valid JSON object (its fields are then not checked);
    * ``bad_number``: a count is not 1 to 18 digits;
    * ``bad_date``: the visit date is not a valid calendar date.
    """

    raw_columns: Sequence[str]
    parsed: DataFrame
    checks: Sequence[_Check]

    @classmethod
    def of(
        cls, raw_df: DataFrame, fields: Mapping[str, JsonField] | None = None
    ) -> ValidatedSessions:
        """Validate the sessions and extract the ``fields`` for ``cleaned`` in the same parsing pass."""
        count_fields = {name: JSON_FIELDS[name] for name in COUNT_FIELDS}
        parsed = with_json_fields(
            raw_df, {**(fields or {}), **count_fields}, check=JSON_COLUMNS
        )
        checks = _build_checks()
        is_valid = ~reduce(or_, [check.fails for check in checks])
        return cls(raw_df.columns, parsed.withColumn("_is_valid", is_valid), checks)

    def stored(self) -> ValidatedSessions:
        """Write a batch of parsed sessions to the shared folder, so downstream queries do not reparse the JSON."""
        rejected_json = {
            column: F.expr(f"if(_is_valid, NULL, {column})") for column in JSON_COLUMNS
        }
        path = resolve_output_folder(self.parsed.sparkSession, None)
        return replace(
            self, parsed=parquet_sink(self.parsed.withColumns(rejected_json), path)
        )

    def valid(self) -> DataFrame:
        """Return the valid sessions with their fields as extracted."""
        return self.parsed.filter("_is_valid").drop(
            "_is_valid", IS_MALFORMED, *JSON_COLUMNS
        )

    def cleaned(self) -> DataFrame:
        """Return the valid sessions, flattened and typed, with defaults for missing fields."""
        return fill_defaults(
            cast_columns(self.valid(), dict.fromkeys(COUNT_FIELDS, "long")), DEFAULTS
        )

    def rejected(self) -> DataFrame:
        """Return the raw rejected sessions with ``problems``: an array of (column name, problem, raw value)."""
        problems = F.array_compact(F.array(*map(_describe_failure, self.checks))).alias(
            PROBLEMS
        )
        return self.parsed.filter("NOT _is_valid").select(
            *map(quote, self.raw_columns), problems
        )


def _build_checks() -> list[_Check]:
    checks = [
        _Check(
            "visit_date", "bad_date", parse_compact_date(F.col("visit_date")).isNull()
        )
    ]
    for column in JSON_COLUMNS:
        checks.append(_Check(column, "missing", F.expr(f"{column} IS NULL")))
        checks.append(
            _Check(
                column,
                "bad_json",
                F.expr(f"{column} IS NOT NULL AND {IS_MALFORMED}.{column}"),
            )
        )
    for name in REQUIRED_VALUES:
        is_parseable = (
            f"NOT {IS_MALFORMED}.{JSON_FIELDS[name].cell}"
            if name in JSON_FIELDS
            else "true"
        )
        checks.append(
            _Check(name, "missing", F.expr(f"{name} IS NULL AND {is_parseable}"))
        )
    checks += [
        _Check(name, "bad_number", is_count(F.col(name)).eqNullSafe(False))
        for name in COUNT_FIELDS
    ]
    return checks


def _describe_failure(check: _Check) -> Column:
    name = (
        JSON_FIELDS[check.column].dotted_path
        if check.column in JSON_FIELDS
        else check.column
    )
    details = f"struct('{name}' AS column_name, '{check.problem}' AS problem, string({check.column}) AS raw_value)"
    return F.when(check.fails, F.expr(details))
