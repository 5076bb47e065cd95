"""Jobs that ingest raw sessions and split them into working datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast import presets
from sessioncast.functions.dates import date_to_int, parse_compact_date
from sessioncast.operators.ordering import limit_rows, sort_by_date
from sessioncast.operators.sessions import PROBLEMS
from sessioncast.operators.splits import (
    DEV,
    SPLIT,
    VALID,
    date_holdout_split,
    holdout_subset,
)
from sessioncast.plans.cleaning import RAW_COLUMNS, Cleaning
from sessioncast.plans.inputs import TARGETS, read_table, read_train_columns
from sessioncast.plans.stages import STAGE_COMPRESSION
from sessioncast.presets import JSON_FIELDS, VISITOR_ID
from sessioncast.runtime import cached, resolve_output_folder
from sessioncast.sources.csv_files import (
    MALFORMED_LINE,
    SOURCE_FILE,
    CsvColumns,
    tolerant_csv_scan,
)
from sessioncast.sources.json_cells import IS_MALFORMED
from sessioncast.sources.parquet import write_tables

# Columns that downstream steps add to raw sessions.
_RESERVED_NAMES = (*JSON_FIELDS, *TARGETS, SPLIT, IS_MALFORMED, PROBLEMS)


def load_exports(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    table: str = "train_sessions",
    columns: CsvColumns = presets.EXPORT_COLUMNS,
) -> DataFrame:
    """Load a folder of CSV session exports into the raw table ``<table>.parquet`` for downstream jobs.

    Columns are matched by each file's header, and extra columns are kept as strings. A session's ``row_id`` is its
    line position in the export, with files sorted by name. Lines that do not match the ``columns`` schema are
    quarantined in ``<table>_malformed``. The result contains both valid and malformed rows with their
    ``source_file``: either the session columns or ``malformed_line`` are null.
    """
    with cached(tolerant_csv_scan(spark, csv_dir, columns, _RESERVED_NAMES)) as lines:
        tables = dict(
            zip(
                [f"{table}.parquet", f"{table}_malformed"],
                _split_valid_and_malformed(lines),
                strict=True,
            )
        )
        sessions, malformed_df = write_tables(
            resolve_output_folder(spark, output_dir), tables
        ).values()
    return sessions.unionByName(malformed_df, allowMissingColumns=True)


def ingest_exports(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of CSV session exports, in any column order, into one cleaned table and return it.

    Files are read as in ``load_exports`` and cleaned like train sessions. Writes three tables under ``ingested``,
    all with ``source_file``: valid ``sessions``, ``rejected`` sessions with their validation errors, and
    ``malformed`` lines.
    """
    with cached(
        tolerant_csv_scan(spark, csv_dir, presets.EXPORT_COLUMNS, _RESERVED_NAMES)
    ) as lines:
        raw, malformed_df = _split_valid_and_malformed(lines)
        cleaning = Cleaning.of(raw)
        tables = {
            "sessions": cleaning.cleaned[0],
            "rejected": cleaning.rejected[0],
            "malformed": malformed_df,
        }
        return write_tables(
            f"{resolve_output_folder(spark, output_dir)}/ingested",
            tables,
            STAGE_COMPRESSION,
        )["sessions"]


def _split_valid_and_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_valid = F.isnull(MALFORMED_LINE)
    ordered_columns = dict.fromkeys([*RAW_COLUMNS, *lines.drop(MALFORMED_LINE).columns])
    return lines.filter(is_valid).select(*ordered_columns), lines.filter(
        ~is_valid
    ).select(SOURCE_FILE, MALFORMED_LINE)


def split_at_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = presets.TRAINING_END_DATE,
) -> DataFrame:
    """Write train sessions on or before the cutoff to ``dev`` and later sessions to ``valid``.

    Returns each session's assigned subset. Sessions with an invalid date are excluded from both tables.
    """
    train = read_table(spark, data_dir, "train_sessions")
    session_date = parse_compact_date(F.col("visit_date"))
    # Filter on the stored integer rather than the parsed date so predicate pushdown can skip the other subset's files.
    dev, valid = date_holdout_split(
        train.filter(session_date.isNotNull()), F.col("visit_date"), date_to_int(cutoff)
    )
    write_tables(
        f"{resolve_output_folder(spark, output_dir)}/holdout", {DEV: dev, VALID: valid}
    )
    return train.select(
        "row_id",
        VISITOR_ID,
        session_date.alias("session_date"),
        holdout_subset(session_date, cutoff).alias("subset"),
    )


def sessions_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all train sessions by ascending date, breaking ties by ``row_id``. Dates are compared numerically."""
    train = read_table(spark, data_dir, "train_sessions")
    return sort_by_date(train.select("row_id", "visit_date"), "visit_date", "row_id")


def first_rows_extract(
    spark: SparkSession, data_dir: str, rows: int = 500
) -> DataFrame:
    """Return the first rows of the raw train export, unchanged, for a quick, reproducible trial run."""
    return limit_rows(
        read_table(spark, data_dir, "train_sessions"), rows, order_by=["row_id"]
    )


def revenue_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets for each train session: revenue, log revenue and a purchase flag (revenue > 0)."""
    return read_train_columns(spark, data_dir, "row_id", VISITOR_ID, *TARGETS)
