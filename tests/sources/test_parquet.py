import pytest

from sessioncast.sources.parquet import read_parquet, parquet_sink, write_tables
from tests.support import physical_plan


def test_sink_overwrites_existing_table(spark, tmp_path):
    write_tables(str(tmp_path), {"a": spark.range(5), "b": spark.range(2)})
    assert (
        parquet_sink(spark.range(3), str(tmp_path / "a"), compression="gzip").count()
        == 3
    )
    assert [read_parquet(spark, str(tmp_path / name)).count() for name in "ab"] == [
        3,
        2,
    ]
    assert all(
        file.name.endswith(".gz.parquet") for file in (tmp_path / "a").glob("part-*")
    )


def test_sink_does_not_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            parquet_sink(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_repartitions_only_tables_with_too_few_files(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    tables = {
        "one": spark.range(999, numPartitions=1),
        "many": spark.range(999, numPartitions=parallelism),
    }
    write_tables(str(tmp_path), tables)
    assert (
        read_parquet(
            spark, str(tmp_path / "one"), spread_by="id"
        ).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in physical_plan(
        read_parquet(spark, str(tmp_path / "many"), spread_by="id")
    )
