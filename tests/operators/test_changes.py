import pytest

from tests.support.rows import ids, get_physical_plan, sale, write_parquet
from tillmark.errors import WatermarkError
from tillmark.operators.changes import (
    ChangeWindow,
    get_changed_keys,
    parse_windows,
    require_windows,
    serialize_windows,
)
from tillmark.sources.parquet import read_extract
from tillmark.sources.schemas import MUTABLE_SOURCES, SALES

WINDOW = ChangeWindow("2025-01-01 10:00", "2025-01-01 13:00+02:00")


def test_window_filter_excludes_start_includes_end_and_is_pushed_down(
    spark, foreign_session, configure, tmp_path
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    times = ["10:00:00", "10:00:00.000001", "11:00:00", "11:00:00.000001"]
    sales = [sale(n, stamp=f"2025-01-01 {time}") for n, time in enumerate(times)] + [
        sale(9, stamp=None)
    ]
    write_parquet(tmp_path / "sales_source.parquet", SALES.schema, sales)

    changed_df = get_changed_keys(
        read_extract(spark, str(tmp_path), SALES), SALES.key, WINDOW
    )

    assert ids(changed_df) == [1, 2]
    assert "GreaterThan(source_updated_at" in get_physical_plan(changed_df)
    assert (
        "ReadSchema: struct<sales_id:bigint,source_updated_at:timestamp>"
        in get_physical_plan(changed_df)
    )


@pytest.mark.parametrize(
    "start, end",
    [("2025-01-02", "2025-01-01"), (None, "2025-01-01"), ("2025-01-01", None)],
)
def test_window_rejects_missing_or_reversed_bounds(start, end):
    with pytest.raises(WatermarkError):
        ChangeWindow(start, end)


def test_error_lists_sources_with_missing_windows():
    with pytest.raises(WatermarkError, match="customer, product"):
        require_windows({"sales": WINDOW}, MUTABLE_SOURCES)


def test_window_serialization_round_trip():
    serialized = serialize_windows({"sales": WINDOW})
    assert serialized == {
        "sales_watermark_start": "2025-01-01T10:00:00.000000+00:00",
        "sales_watermark_end": "2025-01-01T11:00:00.000000+00:00",
    }
    assert parse_windows(serialized) == {"sales": WINDOW}
