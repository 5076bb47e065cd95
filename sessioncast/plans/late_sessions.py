"""Jobs that merge late-arriving and restated sessions into the tables built from the train export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators.merging import (
    SESSION_KEY,
    TargetTotals,
    upsert_deliveries,
    store_sessions,
)
from sessioncast.plans.inputs import (
    TARGET,
    select_session_columns,
    read_table,
    read_train_columns,
)
from sessioncast.presets import JSON_COLUMNS, SCALAR_COLUMNS
from sessioncast.runtime import resolve_output_folder
from sessioncast.sources.versioned import VersionedTable


def upsert_late_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving sessions into ``current_sessions``, initializing it from the train export if needed.

    Returns the current version of every session. Its ``change_type`` is ``kept`` if the session is only in
    the export, ``inserted`` if it is only in the updates, and ``updated`` if it is in both.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/current_sessions"
    if not VersionedTable.open(spark, path).version:
        store_sessions(
            read_table(spark, data_dir, "train_sessions").select(
                "row_id", *SCALAR_COLUMNS, *JSON_COLUMNS
            ),
            path,
        )
    updates = read_table(spark, data_dir, "late_sessions")
    current = upsert_deliveries(
        updates.select("delivered_at", "update_id", *SCALAR_COLUMNS, *JSON_COLUMNS),
        path,
    ).read()
    change_type = (
        F.when(F.isnull("update_id"), "kept")
        .when(F.isnull("row_id"), "inserted")
        .otherwise("updated")
    )
    non_key_columns = [
        name for name in (*SCALAR_COLUMNS, *JSON_COLUMNS) if name not in SESSION_KEY
    ]
    return current.select(
        *SESSION_KEY, change_type.alias("change_type"), "update_id", *non_key_columns
    )


def refresh_target_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply late-arriving sessions to ``domain_revenue``, the session count and mean log revenue per network domain.

    The table is first fitted on the train export if needed. Returns both the initial and the current statistics.
    """
    domain = "network_domain"
    totals = TargetTotals(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/domain_revenue",
        [domain],
        TARGET,
    )
    if not totals.is_fitted():
        totals.fit(
            read_train_columns(spark, data_dir, *SESSION_KEY, "row_id", domain, TARGET)
        )
    initial_stats = totals.read(as_fitted=True).toDF(
        domain, "old_sessions", "old_mean_y"
    )
    updates = read_table(spark, data_dir, "late_sessions")
    totals.update(
        select_session_columns(
            updates, [*SESSION_KEY, "delivered_at", "update_id", domain, TARGET]
        )
    )
    current_stats = totals.read().toDF(domain, "new_sessions", "new_mean_y")
    return initial_stats.join(current_stats, domain, "full").fillna(
        0, ["old_sessions", "new_sessions"]
    )
