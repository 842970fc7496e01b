import pytest

from tests.support.rows import (
    collect_row_counts,
    customer,
    ids,
    collect_by_key,
    product,
    sale,
    make_snapshot,
)
from tillmark.sources.export import export_sample
from tillmark.sources.parquet import read_source
from tillmark.sources.schemas import CUSTOMER, PRODUCT, SALES

NAMES = ("Ada", "ada", "Ada ", "", None)


@pytest.fixture
def export(spark, tmp_path):
    """Export data where customer n has sales 10n and 10n + 1 of product n. Half the buyers have no customer record."""
    snapshot = make_snapshot(
        spark,
        [sale(10 * n + line, n, n) for n in range(200) for line in (0, 1)]
        + [sale(-1, None)],
        [customer(n, first_name=NAMES[n % len(NAMES)]) for n in range(100)],
        [product(n) for n in range(200)],
    )
    source_dfs = [snapshot.raw(source) for source in (SALES, CUSTOMER, PRODUCT)]
    return lambda name, **options: export_sample(
        *source_dfs, str(tmp_path / name), share=0.5, **options
    )


def test_sample_is_readable_as_source_with_all_sales_of_pseudonymized_customers(
    spark, tmp_path, export
):
    export("sample")
    customers_df, sales_df, products_df = (
        read_source(spark, str(tmp_path / "sample"), s)
        for s in (CUSTOMER, SALES, PRODUCT)
    )

    sampled_ids = ids(customers_df)
    assert 35 <= len(sampled_ids) <= 65
    assert ids(sales_df) == [10 * n + line for n in sampled_ids for line in (0, 1)]
    assert ids(products_df) == sampled_ids
    name_pairs = {
        (NAMES[n % len(NAMES)], pseudonym)
        for n, pseudonym in collect_by_key(customers_df, "first_name").items()
    }
    assert (
        len(name_pairs) == len({pseudonym for _, pseudonym in name_pairs}) == len(NAMES)
    )
    assert [original for original, pseudonym in name_pairs if pseudonym in NAMES] == [
        None
    ]


def test_sample_is_deterministic_and_secret_changes_only_pseudonyms(export):
    first_df = export("a")[CUSTOMER]
    rerun_df = export("b")[CUSTOMER]
    with_secret_df = export("c", secret="made up")[CUSTOMER]
    assert collect_row_counts(first_df) == collect_row_counts(rerun_df)
    assert ids(first_df) == ids(with_secret_df) and not collect_row_counts(
        first_df, "email"
    ) & collect_row_counts(with_secret_df, "email")
