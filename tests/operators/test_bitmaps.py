import pytest

from tests.support.rows import collect_row_counts, make_df
from tests.support.shuffles import BITMAP_ONLY_BROADCAST, get_shuffle_id_columns
from tillmark.operators.bitmaps import Bitmap, max_bitmap_size
from tillmark.operators.joins import with_keys, without_keys


@pytest.mark.parametrize(
    "spacing, shuffled", [(3, set()), (3000, {"id"})], ids=["dense", "sparse"]
)
def test_key_filters_match_semi_and_anti_joins_and_avoid_shuffle_for_dense_keys(
    spark, configure, spacing, shuffled
):
    configure(*BITMAP_ONLY_BROADCAST)
    edge_cases = [None, 0, 0, -(2**63), 2**63 - 1]
    df = make_df(spark, "id bigint", zip([*range(-3100, 3100), *edge_cases, 2**63 - 2]))
    keys_df = make_df(
        spark,
        "id bigint",
        zip([*range(-700 * spacing, 700 * spacing, spacing), *edge_cases]),
    )

    for filter_fn, how in (with_keys, "left_semi"), (without_keys, "left_anti"):
        filtered_df = filter_fn(df, keys_df, "id")
        assert get_shuffle_id_columns(filtered_df) == shuffled
        assert collect_row_counts(filtered_df) == collect_row_counts(
            df.join(keys_df, "id", how)
        )


@pytest.mark.parametrize("lowest, highest", [(5, 5), (-1, 0), (1023, 2048)])
def test_bitmap_size_is_bounded_by_id_range(spark, lowest, highest):
    assert Bitmap(spark.range(lowest, highest + 1), "id").size <= max_bitmap_size(
        highest - lowest
    )
