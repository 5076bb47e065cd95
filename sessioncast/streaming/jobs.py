"""Streaming jobs. Each returns a snapshot of its output table when the query terminates.

No job uses a watermark, because sessions can arrive months late and must still be counted. Results do not
depend on batch size, arrival order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.functions.dates import parse_compact_date
from sessioncast.functions.numeric import predicted_amount
from sessioncast.operators.forecasts import rollup_log_of_sum
from sessioncast.operators.group_features import statistic
from sessioncast.operators.joins import lookup, measure
from sessioncast.operators.sessions import ValidatedSessions
from sessioncast.operators.target_stats import group_target_stats
from sessioncast.operators.visitor_counts import by_calendar_unit
from sessioncast.plans.features import with_log_measures
from sessioncast.plans.inputs import (
    TARGET,
    select_session_columns,
    table_path,
    read_train_columns,
)
from sessioncast.presets import JSON_FIELDS, SESSION_SCHEMA, VISITOR_ID
from sessioncast.runtime import cached, resolve_output_folder
from sessioncast.sources.versioned import VersionedTable
from sessioncast.streaming.runner import (
    TriggerConfig,
    read_file_stream,
    read_latest_files,
    write_stream_to_table,
    make_upsert_writer,
)

EXPORT_SCHEMA = f"row_id bigint, {SESSION_SCHEMA}"
DELIVERY_SCHEMA = f"update_id bigint, delivered_at timestamp, {SESSION_SCHEMA}"

# JSON fields included in a cleaned delivery.
DELIVERY_FIELDS = (
    "browser",
    "country",
    "network_domain",
    "source",
    "medium",
    "keyword",
    "hits",
    "pageviews",
    "transaction_revenue",
    "bounces",
    "new_visits",
    "is_video_ad",
    "is_true_direct",
)


def stream_clean_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Flatten, validate and append late-arriving deliveries, deduplicating on ``update_id``.

    Valid rows go to ``cleaned_deliveries``. Invalid rows go to ``rejected_deliveries`` with their rejection reasons.
    """
    folder = resolve_output_folder(spark, output_dir)
    fields = {name: JSON_FIELDS[name] for name in DELIVERY_FIELDS}

    def write_batch(
        cleaned_table: VersionedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        validated = ValidatedSessions.of(batch_df, fields)
        with cached(validated.parsed) as parsed_df:
            id_range = parsed_df.agg(F.min("update_id"), F.max("update_id")).first()
            valid_df = validated.cleaned().select(
                "update_id", "session_id", VISITOR_ID, "visit_date", *fields
            )
            _append_new_deliveries(cleaned_table, valid_df, id_range)
            rejected_table = VersionedTable.open(
                cleaned_table.spark, f"{folder}/rejected_deliveries"
            )
            _append_new_deliveries(rejected_table, validated.rejected(), id_range)

    deliveries_df = read_file_stream(
        spark, table_path(data_dir, "late_sessions"), DELIVERY_SCHEMA, pace
    )
    return write_stream_to_table(
        deliveries_df, f"{folder}/cleaned_deliveries", write_batch, pace
    ).read()


def stream_calendar_visitors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``calendar_visitors``: session and exact distinct visitor counts per month, day and weekday.

    Streaming deduplication would shuffle all rows of a hot visitor key to one task. An aggregation combines
    them map-side instead, and flags a visitor as new when their first and latest batch timestamps match.
    """
    unit_keys = ["unit", "unit_value"]
    sessions_df = read_file_stream(
        spark, table_path(data_dir, "train_sessions"), EXPORT_SCHEMA, pace
    )
    dated_df = sessions_df.select(
        VISITOR_ID, parse_compact_date(F.col("visit_date")).alias("date")
    )
    # Also count each session under a null visitor ID, whose state holds the running session total.
    visits_df = by_calendar_unit(dated_df, "date").select(
        *unit_keys, F.explode(F.array(VISITOR_ID, F.lit(None))).alias(VISITOR_ID)
    )
    state_df = (
        visits_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*unit_keys, VISITOR_ID)
        .agg(
            F.count("*").alias("sessions"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def write_batch(table: VersionedTable, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.selectExpr(
            *unit_keys,
            "sessions",
            f"bigint(is_new AND {VISITOR_ID} IS NOT NULL) AS visitors",
        )
        # A replayed batch must still be consumed to commit its state, but its visitors were already counted.
        if table.notes.get("batch") == batch_id:
            counts_df = counts_df.withColumn("visitors", F.lit(0))
        if table.version:
            counts_df = counts_df.unionByName(table.read())
        totals_df = counts_df.groupBy(*unit_keys).agg(
            F.max("sessions").alias("sessions"), F.sum("visitors").alias("visitors")
        )
        table.replace_all(totals_df, batch=batch_id)

    return write_stream_to_table(
        state_df,
        f"{resolve_output_folder(spark, output_dir)}/calendar_visitors",
        write_batch,
        pace,
    ).read()


def stream_domain_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``domain_stats``: count, sum, mean and maximum of log hits and log page views per domain."""
    domain_key = "network_domain"
    sessions_df = read_file_stream(
        spark, table_path(data_dir, "train_sessions"), EXPORT_SCHEMA, pace
    )
    measures_df = with_log_measures(
        select_session_columns(sessions_df, [domain_key, "hits", "pageviews"])
    ).dropna(subset=[domain_key])
    agg_exprs = [
        statistic(stat, f"log_{column}").alias(f"{stat}_{column}")
        for column in ("hits", "pageviews")
        for stat in ("count", "sum", "mean", "max")
    ]
    path = f"{resolve_output_folder(spark, output_dir)}/domain_stats"
    return write_stream_to_table(
        measures_df.groupBy(domain_key).agg(*agg_exprs),
        path,
        make_upsert_writer([domain_key]),
        pace,
    ).read()


def stream_visitor_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``visitor_forecast``, scoring each incoming test session by its source and country.

    The target encodings are the mean log revenue per pair in the training set. They are saved before the first
    run and reused on restart. Pairs that are unseen or contain a null fall back to the encodings' unweighted mean.

    If the encodings are too large to broadcast, hot keys in the latest files are spread across all tasks to avoid skew.
    """
    folder = resolve_output_folder(spark, output_dir)
    join_keys = ["source", "country"]
    encodings_table = VersionedTable.open(spark, f"{folder}/source_country_codes")
    if not encodings_table.version:
        stats_df = group_target_stats(
            read_train_columns(spark, data_dir, *join_keys, TARGET),
            join_keys,
            TARGET,
            median=False,
        )
        encodings_table = encodings_table.replace_all(stats_df)
    encodings_df = encodings_table.read()
    fallback = encodings_df.agg(F.avg("mean")).first()[0] or 0.0

    source_path = table_path(data_dir, "test_sessions")
    latest_df = read_latest_files(spark, source_path, EXPORT_SCHEMA, pace)
    key_counts_df = (
        select_session_columns(latest_df, join_keys).groupBy(*join_keys).count()
        if latest_df.inputFiles()
        else encodings_df
    )
    sessions_df = select_session_columns(
        read_file_stream(spark, source_path, EXPORT_SCHEMA, pace),
        ["row_id", VISITOR_ID, *join_keys],
    )
    scored_df = lookup(
        sessions_df,
        encodings_df,
        join_keys,
        measure(encodings_df),
        key_counts=key_counts_df,
        fallback={"mean": fallback},
    )
    amount = predicted_amount(F.col("mean"))
    forecast_df = rollup_log_of_sum(
        scored_df,
        [VISITOR_ID],
        amount,
        F.count_if(F.isnull("count")).alias("fallback_sessions"),
    )
    return write_stream_to_table(
        forecast_df,
        f"{folder}/visitor_forecast",
        make_upsert_writer([VISITOR_ID]),
        pace,
    ).read()


def _append_new_deliveries(
    table: VersionedTable, deliveries_df: DataFrame, id_range: tuple[int, int]
) -> None:
    """Append only deliveries not already in the table, making redeliveries and batch replays idempotent.

    IDs roughly increase over time, so filtering on the batch's ID range prunes most existing files.
    """
    deliveries_df = deliveries_df.dropDuplicates(["update_id"])
    if table.version:
        existing_ids_df = (
            table.read()
            .select("update_id")
            .filter(F.col("update_id").between(*id_range))
        )
        deliveries_df = deliveries_df.join(existing_ids_df, "update_id", "left_anti")
    table.append(deliveries_df)
