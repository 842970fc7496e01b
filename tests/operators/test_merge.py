import pytest

from tests.support.rows import collect_row_counts, make_df
from tests.support.shuffles import BITMAP_ONLY_BROADCAST
from tillmark.errors import MergeError
from tillmark.operators.merge import apply_updates, require_one_version_per_batch


def test_large_batch_validation_compares_only_duplicate_keys(spark, configure):
    configure(*BITMAP_ONLY_BROADCAST)
    text_expr = "if(id % 990 < 10, 'copy', raise_error('compared a lone row')) AS text"
    require_one_version_per_batch(
        spark.range(1000).selectExpr("id % 990 AS key", text_expr, "1 AS batch_no"),
        "key",
        "t",
    )


@pytest.mark.parametrize("key", [7, None])
def test_large_batch_validation_rejects_conflicting_rows(spark, configure, key):
    configure(*BITMAP_ONLY_BROADCAST)
    rows = [
        *((n, "a", 1) for n in range(1000)),
        (3, "a", 1),
        (5, "b", 2),
        (key, "a", 2),
        (key, "b", 2),
    ]
    with pytest.raises(MergeError, match=f"batch 2 has differing rows for id {key}"):
        require_one_version_per_batch(
            make_df(spark, "id bigint, text string, batch_no int", rows), "id", "t"
        )


@pytest.mark.parametrize(
    "key_type, again",
    [
        (
            "bigint",
            [5, 70, 70, 200, 200, 200, -1, -(2**63), -(2**63), 2**63 - 1, 2**63 - 1],
        ),
        ("bigint", [*range(5000, 500_000, 5000)] * 2),
        ("int", [None]),
        ("int", [None, None]),
        ("string", [5, 70, 70]),
    ],
    ids=["dense", "sparse", "one null", "two nulls", "text"],
)
def test_large_upsert_keeps_latest_batch_per_key(spark, configure, key_type, again):
    def make_keyed_df(schema, rows):
        df = make_df(spark, f"id bigint, {schema}", rows)
        return df.withColumn("id", df.id.cast(key_type))

    configure(*BITMAP_ONLY_BROADCAST)
    existing_rows = [(key, -1) for key in range(400, 600)]
    incoming_rows = [
        (key, batch_no) for batch_no, key in enumerate((*range(-500, 500), *again))
    ]
    updates_df = make_keyed_df(
        "value int, batch_no int",
        [(key, n, n) for key, n in (*incoming_rows, incoming_rows[3])],
    )

    merged_df = apply_updates(
        make_keyed_df("value int", existing_rows), updates_df, "id"
    )

    assert collect_row_counts(merged_df) == collect_row_counts(
        make_keyed_df("value int", dict(existing_rows + incoming_rows).items())
    )
