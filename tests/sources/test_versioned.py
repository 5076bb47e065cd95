import pytest
from pyspark.errors import SparkRuntimeException

from sessioncast.sources.folders import Journal
from sessioncast.sources.versioned import VersionedTable
from tests.support import assert_rows, make_df

SCHEMA = "month int, value string"


@pytest.fixture
def table(spark, tmp_path):
    df = make_df(spark, SCHEMA, (1, "a"), (2, "b"), (3, "c"))
    return VersionedTable.open(spark, str(tmp_path)).replace_all(
        df, ["month"], reason="start"
    )


def test_upsert_writes_only_changed_rows(spark, table, at_either_size):
    table.upsert(make_df(spark, SCHEMA, (2, "new"), (4, "more")))

    current = VersionedTable.open(spark, table.path)
    assert (current.version, current.notes) == (2, {"reason": "start"})
    assert current.parts[0] == table.parts[0] and [
        part.rows for part in current.parts
    ] == [3, 2]
    assert_rows(current.read(), [(1, "a"), (2, "new"), (3, "c"), (4, "more")])
    assert_rows(
        current.read_keys(make_df(spark, "month int", (2,), (3,), (5,)), ["value"]),
        [(2, "new"), (3, "c")],
    )
    assert_rows(table.read(), [(1, "a"), (2, "b"), (3, "c")])


def test_parts_are_compacted_when_newer_parts_reach_same_size(spark, table):
    part_sizes = []
    for rows in ([(1, "x")], [(1, "y")], [], [(2, "z"), (5, "e")]):
        table = table.upsert(make_df(spark, SCHEMA, *rows))
        part_sizes.append([part.rows for part in table.parts])
    assert part_sizes == [[3, 1], [3, 1], [3, 1], [4]]
    assert_rows(table.read(), [(1, "y"), (2, "z"), (3, "c"), (5, "e")])


def test_failed_upsert_leaves_table_unchanged(spark, table):
    failing_df = spark.range(4).selectExpr(
        "2 AS month", "if(id = 3, raise_error('stop'), 'x') AS value"
    )
    with pytest.raises(SparkRuntimeException, match="stop"):
        table.upsert(failing_df)
    assert_rows(
        VersionedTable.open(spark, table.path).read(), [(1, "a"), (2, "b"), (3, "c")]
    )


def test_write_to_stale_version_raises_conflict(spark, table):
    table.append(make_df(spark, SCHEMA, (9, "first")))
    with pytest.raises(RuntimeError, match="another job"):
        table.append(make_df(spark, SCHEMA, (9, "second")))
    assert VersionedTable.open(spark, table.path).read().count() == 4


def test_read_distinguishes_empty_from_missing_table(spark, tmp_path):
    missing_table = VersionedTable.open(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        missing_table.read()
    empty_df = missing_table.replace_all(make_df(spark, SCHEMA)).read()
    assert (empty_df.columns, empty_df.count()) == (["month", "value"], 0)


def test_commit_log_returns_latest_entry(spark, tmp_path):
    commit_log = Journal(spark, str(tmp_path))
    assert commit_log.latest() == (0, None)
    for version in range(1, 12):
        commit_log.append({"number": version})
        assert commit_log.latest() == (version, {"number": version})
