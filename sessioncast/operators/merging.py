"""Incremental upserts of late-arriving and restated sessions into stored tables.

A session is keyed by ``session_id`` and ``visit_date``. Its current version is the latest delivery, with ties
broken by the highest ``update_id``; without a delivery it is the export row with the highest ``row_id``.
Because this is a maximum, applying deliveries is idempotent and order-independent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.runtime import materialize
from sessioncast.sources.parquet import parquet_sink
from sessioncast.sources.versioned import VersionedTable

SESSION_KEY = ("session_id", "visit_date")
_DATE_FIRST_KEY = ("visit_date", "session_id")
_DELIVERY_ORDER = ("delivered_at", "update_id")
_VERSION_COLUMN_TYPES = {
    "delivered_at": "timestamp",
    "update_id": "bigint",
    "row_id": "bigint",
}


def current_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate export rows, deliveries or both to the latest version of each session.

    ``delivered_at`` and ``update_id`` are null if the export row is current. ``row_id`` is preserved
    after a restatement, and is null only for sessions that are not in the export.
    """
    missing_columns = {
        name: F.lit(None)
        for name in _VERSION_COLUMN_TYPES
        if name not in versions.columns
    }
    versions = versions.withColumns(
        {
            name: missing_columns.get(name, F.col(name)).cast(dtype)
            for name, dtype in _VERSION_COLUMN_TYPES.items()
        }
    )
    payload = F.struct(
        *[name for name in versions.columns if name not in (*SESSION_KEY, "row_id")]
    )
    latest = F.max_by(payload, F.struct(*_VERSION_COLUMN_TYPES)).alias("newest")
    sessions = versions.groupBy(*SESSION_KEY).agg(
        latest, F.max("row_id").alias("row_id")
    )
    return sessions.select(*SESSION_KEY, "newest.*", "row_id")


def store_sessions(export: DataFrame, path: str) -> VersionedTable:
    """Initialize a table of current sessions from an export, with files range-partitioned by visit date."""
    table = VersionedTable.open(export.sparkSession, path)
    return table.replace_all(
        current_versions(export).repartitionByRange(*_DATE_FIRST_KEY), _DATE_FIRST_KEY
    )


def upsert_deliveries(deliveries: DataFrame, path: str) -> VersionedTable:
    """Upsert deliveries into a table created by ``store_sessions``.

    Reads only the key and version columns of stored sessions, and writes only new or more recent versions.
    """
    table = VersionedTable.open(deliveries.sparkSession, path)
    incoming = materialize(current_versions(deliveries))
    return table.upsert(
        _select_upserts(
            incoming, table.read_keys(incoming, list(_VERSION_COLUMN_TYPES))
        )
    )


@dataclass(frozen=True)
class TargetTotals:
    """Persisted count and mean of the target per key, updated incrementally from deliveries without a refit.

    A narrow ledger records each session's contribution, so a superseded version can be retracted.
    Sums use decimals to keep retractions exact. Totals are written first and become visible only when
    the matching ledger version is committed, so the two are always consistent.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    target: str

    def is_fitted(self) -> bool:
        return self._ledger().version > 0

    def fit(self, export: DataFrame) -> None:
        ledger = self._ledger()
        sessions = materialize(
            current_versions(
                export.select(*SESSION_KEY, "row_id", *self.keys, self.target)
            )
        )
        self._write_totals(self._contributions(sessions, 1), ledger.version + 1)
        ledger.replace_all(
            sessions.repartitionByRange(*_DATE_FIRST_KEY),
            _DATE_FIRST_KEY,
            fitted=ledger.version + 1,
        )

    def update(self, deliveries: DataFrame) -> None:
        ledger = self._ledger()
        payload_columns = [*self.keys, self.target]
        incoming = materialize(
            current_versions(
                deliveries.select(*SESSION_KEY, *_DELIVERY_ORDER, *payload_columns)
            )
        )
        existing = materialize(
            ledger.read_keys(incoming, [*_VERSION_COLUMN_TYPES, *payload_columns])
        )
        upserts = _select_upserts(incoming, existing)
        superseded = existing.join(upserts, list(SESSION_KEY), "semi")
        deltas = self._contributions(upserts, 1).unionByName(
            self._contributions(superseded, -1)
        )
        self._write_totals(
            self._totals(ledger.version).unionByName(deltas), ledger.version + 1
        )
        ledger.upsert(upserts)

    def read(self, as_fitted: bool = False) -> DataFrame:
        """Return ``sessions`` and ``mean`` for each key with sessions, as of the last fit if ``as_fitted``.

        Null keys are excluded.
        """
        ledger = self._ledger()
        totals = self._totals(ledger.notes["fitted"] if as_fitted else ledger.version)
        return totals.selectExpr(
            *self.keys, "sessions", "double(total) / sessions AS mean"
        )

    def _ledger(self) -> VersionedTable:
        return VersionedTable.open(self.spark, f"{self.path}/ledger")

    def _totals(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/totals/{version}")

    def _contributions(self, sessions: DataFrame, sign: int) -> DataFrame:
        total_expr = f"CAST({sign} * {self.target} AS decimal(38, 18)) AS total"
        return sessions.dropna(subset=[*self.keys, self.target]).selectExpr(
            *self.keys, f"{sign}L AS sessions", total_expr
        )

    def _write_totals(self, partial_totals: DataFrame, version: int) -> None:
        totals = partial_totals.groupBy(*self.keys).agg(
            F.sum("sessions").alias("sessions"), F.sum("total").alias("total")
        )
        parquet_sink(totals.filter("sessions > 0"), f"{self.path}/totals/{version}")


def _select_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming sessions that are new or more recent than the existing version, keeping its ``row_id``."""
    version = F.struct(*_DELIVERY_ORDER)
    existing_versions = existing.select(
        *SESSION_KEY, version.alias("_stored"), "row_id"
    )
    joined = incoming.drop("row_id").join(existing_versions, list(SESSION_KEY), "left")
    return joined.filter(F.isnull("_stored") | (version > F.col("_stored"))).drop(
        "_stored"
    )
