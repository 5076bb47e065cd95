import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from sessioncast.sources.versioned import VersionedTable
from sessioncast.streaming import jobs, jobs_sql
from sessioncast.streaming.runner import TriggerConfig, read_latest_files
from tests import made_up
from tests.support import assert_matches_sql, settings


def test_stream_with_trigger_interval_runs_until_stopped(spark, awkward):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_domain_stats,
            spark,
            awkward,
            pace=TriggerConfig(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            was_still_running = query.isActive
            query.stop()
    assert_matches_sql(future.result(), jobs_sql.STREAM_DOMAIN_STATS_SQL, awkward)
    assert was_still_running


def test_each_delivery_is_cleaned_or_rejected_exactly_once(spark, awkward, tmp_path):
    cleaned = jobs.stream_clean_sessions(spark, awkward, str(tmp_path)).collect()
    rejected = (
        VersionedTable.open(spark, f"{tmp_path}/rejected_deliveries").read().collect()
    )
    delivered_ids = {
        row["update_id"] for row in made_up.make_edge_case_tables()["late_sessions"]
    }
    assert sorted(row.update_id for row in cleaned + rejected) == sorted(delivered_ids)
    assert rejected and all(row.problems for row in rejected)


def test_lookup_handles_join_key_skewed_only_in_stream(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    tables = made_up.make_edge_case_tables()
    del tables["test_sessions"]
    data_dir = made_up.write_tables(tmp_path / "a b", **tables)
    source_dir = tmp_path / "a b" / "test_sessions.parquet"
    source_dir.mkdir()
    top_sources = []

    def lookup_spy(*args, key_counts, lookup=jobs.lookup, **kwargs):
        top_sources.append(
            key_counts.orderBy("count", ascending=False).first()["source"]
        )
        return lookup(*args, key_counts=key_counts, **kwargs)

    monkeypatch.setattr(jobs, "lookup", lookup_spy)
    assert (
        read_latest_files(
            spark, str(source_dir), jobs.EXPORT_SCHEMA, TriggerConfig()
        ).inputFiles()
        == []
    )
    rows = [
        made_up.session(
            n, traffic_source={"source": "viral"}, geo_network={"country": "Peru"}
        )
        for n in range(300)
    ]
    made_up.write_file(source_dir / "day[1].parquet", "test_sessions", rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        forecast_df = jobs.stream_visitor_forecast(spark, data_dir)
    assert top_sources == ["viral"]
    assert_matches_sql(forecast_df, jobs_sql.STREAM_VISITOR_FORECAST_SQL, data_dir)


def test_small_batch_writes_only_changed_rows(spark, tmp_path):
    (tmp_path / "train_sessions.parquet").mkdir()
    for batch_id, row_ids in enumerate([range(400), [5, 6, 999]]):
        rows = [
            made_up.session(n, geo_network={"networkDomain": f"n{n}.example"})
            for n in row_ids
        ]
        made_up.write_file(
            tmp_path / f"train_sessions.parquet/{batch_id}.parquet",
            "train_sessions",
            rows,
        )
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            stats_df = jobs.stream_domain_stats(spark, str(tmp_path), str(tmp_path))
    assert dict(stats_df.groupBy("count_hits").count().collect()) == {1: 399, 2: 2}
    assert (
        spark.read.parquet(
            f"{tmp_path}/domain_stats/data", recursiveFileLookup=True
        ).count()
        == 400 + 3
    )
