import random
import re
from datetime import timedelta

import pytest

from tests.support import sports_shop
from tests.support.rows import (
    collect_row_counts,
    make_df,
    collect_by_key,
    get_physical_plan,
    sale,
    make_snapshot,
)
from tests.support.sports_shop import ENDS, STARTS, WINDOWS
from tillmark.errors import WatermarkError
from tillmark.functions import utc
from tillmark.operators.changes import ChangeWindow
from tillmark.operators.watermarks import pending_rows
from tillmark.plans.control import ControlTable, pipeline_name
from tillmark.sources.schemas import CONTROL_SCHEMA, SALES

PIPELINE_ROWS = [("shop", name, start) for name, start in STARTS.items()]
OTHER_ROWS = [
    ("Shop", "sales", None),
    ("shop", "stores", None),
    ("shop", None, None),
    *[(None, "sales", None)] * 2,
]


@pytest.fixture
def control_with(spark, warehouse):
    def create_control_table(rows):
        control = ControlTable(warehouse)
        control.table.replace(make_df(spark, CONTROL_SCHEMA, rows).coalesce(1))
        return control

    return create_control_table


@pytest.mark.parametrize("name", ["", "  ", "two words", "quote'", "ünï", "a/b"])
def test_invalid_pipeline_names_are_rejected(name):
    with pytest.raises(WatermarkError, match="bad pipeline name"):
        pipeline_name(name)


def test_repeated_bootstrap_replaces_only_pipeline_rows(spark, control_with):
    control = control_with([*PIPELINE_ROWS, *PIPELINE_ROWS, *OTHER_ROWS])
    stored_df = control.bootstrap("shop", sports_shop.snapshot_after_delivery(spark))
    assert collect_row_counts(stored_df) == collect_row_counts(
        make_df(
            spark,
            CONTROL_SCHEMA,
            [*(("shop", *end) for end in ENDS.items()), *OTHER_ROWS],
        )
    )


def test_capture_trims_pipeline_name_and_is_read_only(
    spark, foreign_session, control_with
):
    control = control_with([*PIPELINE_ROWS, *OTHER_ROWS])
    assert (
        control.capture(" shop ", sports_shop.snapshot_after_delivery(spark)) == WINDOWS
    )
    assert control.table.version().number == 1


def test_source_without_timestamps_gets_empty_window(spark, control_with):
    windows = control_with(PIPELINE_ROWS).capture(
        "shop", make_snapshot(spark, [sale(1, stamp=None)], (), ())
    )
    assert windows == {
        name: ChangeWindow(start, start) for name, start in STARTS.items()
    }


@pytest.mark.parametrize(
    "watermarks, cause",
    [
        ([], "no control row"),
        (["2026-01-01", "2026-01-01"], "several control rows"),
        ([None], "a null watermark"),
        (["2026-07-07 09:10:00.000001"], "a watermark later than its newest row"),
    ],
)
def test_capture_error_reports_cause(spark, control_with, watermarks, cause):
    control = control_with(
        [
            *PIPELINE_ROWS[1:],
            *(("shop", "sales", watermark) for watermark in watermarks),
        ]
    )
    with pytest.raises(WatermarkError, match=f"windows: sales has {cause}$"):
        control.capture("shop", sports_shop.snapshot_after_delivery(spark))


def test_advance_stores_window_ends_and_is_idempotent(spark, control_with):
    control = control_with([*PIPELINE_ROWS, *OTHER_ROWS])
    expected = collect_row_counts(
        make_df(
            spark,
            CONTROL_SCHEMA,
            [*(("shop", *end) for end in ENDS.items()), *OTHER_ROWS],
        )
    )
    assert [collect_row_counts(control.advance("shop", WINDOWS)) for _ in range(2)] == [
        expected
    ] * 2


@pytest.mark.parametrize(
    "sales_window",
    [
        None,
        ChangeWindow("2026-07-07", "2026-07-08"),
        ChangeWindow("2026-07-01", "2026-07-02"),
    ],
    ids=["absent", "leaves a gap", "moves back"],
)
def test_watermarks_advance_atomically(control_with, sales_window):
    control = control_with(PIPELINE_ROWS)
    with pytest.raises(WatermarkError, match="sales"):
        control.advance(
            "shop",
            {name: w for name, w in (WINDOWS | {"sales": sales_window}).items() if w},
        )
    assert control.watermarks("shop") == STARTS


def test_pending_rows_match_brute_force_count(spark):
    rng = random.Random(3)
    epoch = utc.instant("1970-01-01")
    candidate_times = [
        epoch + timedelta(minutes=20 * n, microseconds=offset)
        for n in range(-12, 12)
        for offset in (-1, 0, 1)
    ]
    timestamps = rng.choices(candidate_times, k=300)
    watermarks = [
        *rng.sample(candidate_times, 12),
        epoch - timedelta(days=9),
        epoch + timedelta(days=9),
    ]
    sales_df = make_df(
        spark,
        SALES.schema,
        [sale(n, stamp=ts) for n, ts in enumerate([*timestamps, None])],
    )
    control_df = make_df(
        spark,
        CONTROL_SCHEMA,
        [
            ("job", name, watermark)
            for name in ("sales", "none")
            for watermark in watermarks * 2
        ],
    )

    pending_df = pending_rows(
        control_df, {"sales": sales_df, "none": sales_df.filter("false")}
    )

    expected = [
        ("sales", watermark, sum(ts > watermark for ts in timestamps))
        for watermark in watermarks
    ]
    assert collect_row_counts(pending_df) == dict.fromkeys(
        [*expected, *(("none", watermark, 0) for watermark in watermarks)], 1
    )


def test_bulk_load_within_one_hour_is_partially_aggregated_before_shuffle(spark):
    sales_df = spark.range(100_000).selectExpr(
        "timestamp_micros(id) AS source_updated_at"
    )
    expected_by_watermark = {
        utc.from_micros(micros): 99_999 - micros for micros in (0, 40_000, 99_999)
    }
    control_df = make_df(
        spark,
        CONTROL_SCHEMA,
        [("shop", "sales", watermark) for watermark in expected_by_watermark],
    )

    pending_df = pending_rows(control_df, {"sales": sales_df})

    assert (
        collect_by_key(pending_df.drop("source_name"), "pending_rows")
        == expected_by_watermark
    )
    window_subplan = get_physical_plan(pending_df).partition("Window")[2]
    assert re.search(
        r"keys=\[source_name#\d+, watermark_start#\d+\], functions=\[partial_sum",
        window_subplan,
    )
