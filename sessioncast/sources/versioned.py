"""A versioned Parquet table that stays readable during writes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessioncast.operators.joins import lookup, measure
from sessioncast.sources.folders import Journal

_AGE = "_age"
_LISTED = "_listed"


class TablePart(NamedTuple):
    folder: str
    rows: int


@dataclass(frozen=True)
class VersionedTable:
    """A table snapshot made up of ``parts``, oldest first, each a directory of Parquet files.

    Each write adds a part and then commits the new part list. Readers see the previous version until the commit,
    so an interrupted job never exposes a partial write. Files are never deleted. If the table has ``keys``, which
    must be non-null, a row supersedes rows with the same key in older parts. ``notes`` holds metadata that is
    committed with the data.
    """

    spark: SparkSession
    path: str
    version: int = 0
    schema: StructType | None = None
    parts: Sequence[TablePart] = ()
    keys: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Load the latest snapshot, which has version 0 if nothing has been committed yet."""
        version, record = Journal(spark, f"{path}/versions").latest()
        if record is None:
            return cls(spark, path)
        parts = [TablePart(*part) for part in record["parts"]]
        return cls(
            spark,
            path,
            version,
            StructType.fromJson(record["schema"]),
            parts,
            record["keys"],
            record["notes"],
        )

    def read(self) -> DataFrame:
        """Return the current rows. The base part holds most of them and is not shuffled if the deltas are small."""
        if not self.keys or len(self.parts) == 1:
            return self._scan(self.parts)
        base, *deltas = self.parts
        unchanged_df = (
            self._marked(self._scan([base]), self._scan(deltas))
            .filter(F.isnull(_LISTED))
            .drop(_LISTED)
        )
        return unchanged_df.unionByName(self._newest(self._with_ages(deltas)))

    def read_keys(self, keys_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Read ``columns`` of the current rows matching ``keys_df``, pruning files by the first key's range."""
        key_range = keys_df.agg(F.min(self.keys[0]), F.max(self.keys[0])).first()
        candidates_df = self._with_ages(self.parts).filter(
            F.col(self.keys[0]).between(*key_range)
        )
        flagged_df = self._marked(
            candidates_df.select(*self.keys, *columns, _AGE), keys_df
        )
        return self._newest(flagged_df.filter(_LISTED).drop(_LISTED))

    def replace_all(
        self, rows: DataFrame, keys: Sequence[str] = (), **notes: Any
    ) -> VersionedTable:
        """Commit a version that overwrites the table with ``rows``."""
        return replace(self, parts=(), keys=keys).append(rows, **notes)

    def append(self, rows: DataFrame, **notes: Any) -> VersionedTable:
        """Commit a version that appends ``rows`` as a new part."""
        table = replace(self, schema=rows.schema)
        return table._commit([*self.parts, table._write(rows)], notes)

    def upsert(self, rows: DataFrame) -> VersionedTable:
        """Commit a version that upserts ``rows``, which must be unique by key.

        Only the incoming rows are written until the newer parts together have as many rows as an older part,
        at which point those parts are compacted. This keeps both the part count and write amplification logarithmic.
        """
        new_part = self._write(
            rows.select(
                *[F.col(column.name).cast(column.dataType) for column in self.schema]
            )
        )
        parts = [*self.parts, new_part] if new_part.rows else self.parts
        for start in range(len(parts) - 1):
            if parts[start].rows <= sum(part.rows for part in parts[start + 1 :]):
                compacted_df = self._newest(
                    self._with_ages(parts[start:]).repartitionByRange(*self.keys)
                )
                return self._commit(
                    [*parts[:start], self._write(compacted_df)], self.notes
                )
        return self._commit(parts, self.notes)

    def _scan(self, parts: Sequence[TablePart]) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{part.folder}" for part in parts]
        )

    def _with_ages(self, parts: Sequence[TablePart]) -> DataFrame:
        part_dfs = [
            self._scan([part]).withColumn(_AGE, F.lit(age))
            for age, part in enumerate(reversed(parts))
        ]
        return reduce(DataFrame.union, part_dfs)

    def _newest(self, rows: DataFrame) -> DataFrame:
        payload = F.struct(*rows.drop(*self.keys, _AGE).columns)
        return (
            rows.groupBy(*self.keys)
            .agg(F.min_by(payload, _AGE).alias("newest"))
            .select(*self.keys, "newest.*")
        )

    def _marked(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        flags_df = keys_df.select(*self.keys, F.lit(True).alias(_LISTED))
        return lookup(rows, flags_df, self.keys, table_bytes=measure(flags_df))

    def _write(self, rows: DataFrame) -> TablePart:
        folder = f"data/{self.version + 1}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        return TablePart(folder, self._scan([TablePart(folder, 0)]).count())

    def _commit(
        self, parts: Sequence[TablePart], notes: dict[str, Any]
    ) -> VersionedTable:
        record = {
            "schema": self.schema.jsonValue(),
            "parts": parts,
            "keys": self.keys,
            "notes": notes,
        }
        Journal(self.spark, f"{self.path}/versions").write(self.version + 1, record)
        return replace(self, version=self.version + 1, parts=parts, notes=notes)
