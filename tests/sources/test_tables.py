import random
from pathlib import Path

import pytest

from tests.support.rows import make_df, ids, collect_by_key, get_physical_plan
from tests.support.sessions import create_session
from tests.support.shuffles import (
    BITMAP_ONLY_BROADCAST,
    get_shuffle_id_columns,
    capture_writes,
)
from tillmark.errors import (
    JOB_ERRORS,
    ConcurrentWriteError,
    MergeError,
    MissingTableError,
    SchemaError,
)
from tillmark.operators.bitmaps import Bitmap
from tillmark.sources.files import FileSystem, CommitLog
from tillmark.sources.tables import (
    MAX_PARTITIONS,
    RANGE_BITS,
    RANGE_BITS_SETTING,
    MicroBatchId,
    Table,
)

RECENT_ID = 5 << RANGE_BITS
INITIAL_ROWS = {n: f"first {n}" for n in (*range(1000), RECENT_ID, RECENT_ID + 1)}


@pytest.fixture
def rows(spark):
    return lambda values: make_df(
        spark, "id bigint, text string", dict(values).items()
    ).coalesce(1)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table("layer", "things", "id", "Some things.")
    table.replace(rows(INITIAL_ROWS))
    return table


def test_layers_are_prefixed_with_target(warehouse):
    assert warehouse.layer_path(" marts ") == f"{warehouse.root}/test_marts"
    assert warehouse.layer_path(None) == f"{warehouse.root}/test"


def test_table_cannot_be_read_before_creation(warehouse, rows):
    table = warehouse.table("layer", "new", "id")
    with pytest.raises(MissingTableError):
        table.read()
    table.create(rows({}).schema)
    assert ids(table.read()) == []
    table.merge(rows({1: "a"}))
    table.create(rows({}).schema)
    assert ids(table.read()) == [1]


def test_merges_of_any_size_match_dict_update(table, rows):
    rng = random.Random(1)
    expected = dict(INITIAL_ROWS)
    keys = [
        *range(-100, 1100),
        *range(RECENT_ID - 50, RECENT_ID + 50),
        -(2**63),
        2**63 - 1,
    ]
    for run, size in enumerate([300, 1, 0, 2, len(keys), 3]):
        changes = {
            key: rng.choice([None, f"run {run} {key}"])
            for key in rng.sample(keys, size)
        }
        table.merge(rows(changes))
        expected |= changes
        assert collect_by_key(table.read(), "text") == expected


def test_recent_ids_read_and_rewrite_only_their_own_partition(table, rows):
    (old_partition, recent_partition), batch_df = table.version().folders, rows(
        {RECENT_ID: "changed", RECENT_ID + 2: "new"}
    )
    matching_df = table.read_matching(batch_df)
    assert collect_by_key(matching_df, "text") == {RECENT_ID: f"first {RECENT_ID}"}
    assert [recent_partition in file for file in matching_df.inputFiles()] == [True]

    table.merge(batch_df)

    assert old_partition in table.version().folders
    assert [row.id for row in table.read().filter(f"id >= {RECENT_ID}").collect()] == [
        RECENT_ID,
        RECENT_ID + 1,
        RECENT_ID + 2,
    ]
    assert f"{table.path}/data/{recent_partition}" in table.unused_folders()


def test_partially_filled_partition_is_written_by_multiple_tasks_as_sorted_files(
    spark, configure, warehouse
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = warehouse.table("layer", "newest", "id")
    stored_df = table.replace(spark.range(RECENT_ID, RECENT_ID + 40_000))
    keys_per_file = [
        [row.id for row in spark.read.parquet(file).collect()]
        for file in stored_df.inputFiles()
    ]

    assert len(table.version().folders) == 1 < len(keys_per_file) <= 8
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert sorted(key for keys in keys_per_file for key in keys) == list(
        range(RECENT_ID, RECENT_ID + 40_000)
    )


def test_table_keeps_partition_ranges_from_last_replace(spark, table, rows):
    session = create_session(spark, {RANGE_BITS_SETTING: "8"})
    Table(session, table.path).compact()
    table.merge(rows({300: "changed"}))
    assert len(table.version().folders) == 4
    assert collect_by_key(table.read(), "text") == INITIAL_ROWS | {300: "changed"}


@pytest.mark.parametrize("keys", [(1, 1), (None,)])
def test_merge_rejects_duplicate_or_null_keys(spark, table, keys):
    with pytest.raises(MergeError):
        table.merge(
            make_df(spark, "id bigint, text string", [(key, "x") for key in keys])
        )
    assert collect_by_key(table.read(), "text") == INITIAL_ROWS


def test_schema_change_requires_replace_and_keyed_table_rejects_append(
    spark, table, rows
):
    with pytest.raises(SchemaError):
        table.merge(spark.range(1))
    with pytest.raises(SchemaError):
        table.append(rows({1: "again"}))
    assert table.replace(spark.range(1)).columns == ["id"]


@pytest.mark.parametrize("write", [Table.replace, Table.merge])
def test_failed_write_preserves_existing_rows(spark, table, write):
    failing_df = spark.range(100).selectExpr(
        "id", "if(id < 90, 'x', raise_error('lost')) AS text"
    )
    with pytest.raises(JOB_ERRORS):
        write(table, failing_df)
    assert collect_by_key(table.read(), "text") == INITIAL_ROWS


def test_draft_is_invisible_until_published_and_earlier_snapshots_stay_valid(
    table, rows
):
    snapshot_df = table.read()
    draft = table.draft_merge(rows({1: "changed"}))
    assert collect_by_key(draft.after, "text")[1] == "changed"
    assert collect_by_key(table.read(), "text") == INITIAL_ROWS
    draft.publish()
    assert collect_by_key(table.read(), "text")[1] == "changed"
    assert (
        collect_by_key(snapshot_df, "text")
        == collect_by_key(draft.before, "text")
        == INITIAL_ROWS
    )


def test_concurrent_write_rejects_later_commit(table, rows):
    stale_draft = table.draft_merge(rows({1: "slow"}))
    table.merge(rows({2: "fast"}))
    with pytest.raises(ConcurrentWriteError):
        stale_draft.publish()
    assert collect_by_key(table.read(), "text") == INITIAL_ROWS | {2: "fast"}


def test_micro_batch_is_committed_once_per_stream(warehouse, rows):
    log_table = warehouse.table("layer", "log")
    for key, batch_id in enumerate(
        [
            MicroBatchId("a", 0),
            MicroBatchId("a", 0),
            MicroBatchId("b", 0),
            MicroBatchId("a", 1),
        ]
    ):
        log_table.append(rows({key: "x"}), batch_id)
    log_table.compact()
    log_table.append(rows({9: "x"}), MicroBatchId("a", 1))
    assert ids(log_table.read()) == [0, 2, 3]


def test_table_location_is_readable_as_plain_parquet(spark, table, rows):
    table.merge(rows({1: "changed"}))
    stored_df = spark.read.parquet(table.location())
    assert stored_df.columns == ["id", "text"]
    assert collect_by_key(stored_df, "text") == INITIAL_ROWS | {1: "changed"}


def test_read_is_plain_scan_and_leaves_catalog_unchanged(
    spark, no_broadcast, table, rows
):
    tables_before = spark.sql("SHOW TABLES").collect()
    table.merge(rows({1: "second"}))
    table.merge(rows({2: "third", 5000: "new"}))

    stored_df = table.read()

    assert not [
        operator
        for operator in ("Join", "Exchange")
        if operator in get_physical_plan(stored_df)
    ]
    assert collect_by_key(stored_df, "text") == INITIAL_ROWS | {
        1: "second",
        2: "third",
        5000: "new",
    }
    assert spark.sql("SHOW TABLES").collect() == tables_before


def test_compaction_combines_appended_folders_keeps_partitions_and_deletes_nothing(
    spark, warehouse, table, rows
):
    log_table = warehouse.table("layer", "log")
    for key in range(3):
        log_table.append(rows({key: "x"}))
    assert log_table.unused_folders() == []

    assert ids(spark.read.parquet(log_table.compact())) == [0, 1, 2]
    assert [Path(path).is_dir() for path in log_table.unused_folders()] == [True] * 3
    assert (
        collect_by_key(spark.read.parquet(Table(spark, table.path).compact()), "text")
        == INITIAL_ROWS
    )
    version = table.version()
    assert (version.key, version.description, len(version.folders)) == (
        "id",
        "Some things.",
        2,
    )


def test_commit_log_finds_latest_entry_at_any_length(spark, tmp_path):
    commit_log = CommitLog(FileSystem(spark, str(tmp_path)), str(tmp_path))
    assert commit_log.latest() is None
    for number in range(1, 19):
        commit_log.publish(number, {"number": number})
        assert commit_log.latest() == {"number": number}


def test_merge_into_large_table_shuffles_only_merged_rows(
    configure, monkeypatch, table, rows
):
    configure(*BITMAP_ONLY_BROADCAST)
    written_dfs = capture_writes(monkeypatch)
    expected = dict(INITIAL_ROWS)
    for run, keys in enumerate(
        [[*range(0, 1100, 7), -1, RECENT_ID], range(0, 1000, 5)]
    ):
        written_dfs.clear()
        table.merge(rows(changes := dict.fromkeys(keys, f"run {run}")))
        expected |= changes
        assert (
            collect_by_key(table.read(), "text")
            == collect_by_key(table.spark.read.parquet(table.location()), "text")
            == expected
        )
        shuffled_dfs = [
            df
            for df in written_dfs
            if get_shuffle_id_columns(df) or "REBALANCE" in get_physical_plan(df)
        ]
        assert sum(df.count() for df in shuffled_dfs) == len(changes)
    assert len(table.version().folders) == 5


def test_sequential_ids_and_timestamps_compress_below_one_byte_per_row(
    spark, warehouse
):
    table = warehouse.table("layer", "rising", "id")
    table.replace(
        spark.range(RECENT_ID, RECENT_ID + 50_000).selectExpr(
            "id", "timestamp_seconds(id) AS stamp"
        )
    )
    assert (
        sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))
        < 50_000
    )


@pytest.mark.parametrize(
    "key, is_shuffled", [("id", False), ("id * 1031 % 4096", True)]
)
def test_load_shuffles_only_rows_not_clustered_by_key(
    spark, monkeypatch, tmp_path, key, is_shuffled
):
    session = create_session(
        spark, dict([BITMAP_ONLY_BROADCAST, (RANGE_BITS_SETTING, "10")])
    )
    table = Table(session, str(tmp_path / "loaded"), "id")
    written_dfs = capture_writes(monkeypatch)

    stored_df = table.load(
        session.range(0, 4096, numPartitions=30).selectExpr(f"{key} AS id")
    )

    assert ids(stored_df) == list(range(4096)) and len(table.version().folders) == 4
    assert ["REBALANCE" in get_physical_plan(df) for df in written_dfs] == [is_shuffled]
    assert ids(table.read_matching(session.range(1023, 1025))) == [1023, 1024]


def test_bulk_merge_into_large_table_writes_each_row_once(
    configure, monkeypatch, table, rows
):
    configure(*BITMAP_ONLY_BROADCAST)
    written_dfs = capture_writes(monkeypatch)
    changes = dict.fromkeys([*range(-50, 1100, 2), RECENT_ID], "changed")

    merge_result = table.draft_merge(rows(changes)).publish()

    assert collect_by_key(merge_result.written, "text") == changes
    assert collect_by_key(table.read(), "text") == INITIAL_ROWS | changes
    assert sum(df.count() for df in written_dfs) == len(INITIAL_ROWS | changes)
    for key in 0, None:
        with pytest.raises(MergeError):
            table.merge(rows(changes).union(rows({key: "again"})))


@pytest.mark.parametrize(
    "last_key, measurements", [(1100, 0), (MAX_PARTITIONS << RANGE_BITS, 1)]
)
def test_merge_computes_bitmap_size_only_for_wide_key_range(
    configure, monkeypatch, table, rows, last_key, measurements
):
    configure(*BITMAP_ONLY_BROADCAST)
    size_calls, get_size = [], Bitmap.size.fget
    monkeypatch.setattr(
        Bitmap,
        "size",
        property(lambda bitmap: size_calls.append(bitmap) or get_size(bitmap)),
    )

    table.merge(
        rows(
            changes := dict.fromkeys(
                [*range(0, 1000, 3), last_key, RECENT_ID], "changed"
            )
        )
    )

    assert len(size_calls) == measurements
    assert collect_by_key(table.read(), "text") == INITIAL_ROWS | changes


def test_merge_into_large_table_supports_string_keys(spark, configure, warehouse):
    configure(*BITMAP_ONLY_BROADCAST)
    table = warehouse.table("layer", "coded", "code")
    for run, ids_df in enumerate(
        [spark.range(500), spark.range(400, 600), spark.range(0)]
    ):
        table.merge(ids_df.selectExpr("string(id) AS code", f"{run} AS run"))
    assert collect_by_key(table.read(), "run") == {
        str(n): int(n >= 400) for n in range(600)
    }
