import pytest

from tests.support.extract_files import MALFORMED, WELL_FORMED, write_extract
from tests.support.rows import collect_row_counts, collect_by_key
from tillmark.errors import TillmarkError
from tillmark.sources.extracts import (
    ingest_folder,
    ingest_source,
    quarantine_table,
    raw_table,
)
from tillmark.sources.schemas import PRODUCT, SALES


def test_ingest_preserves_text_and_quarantines_malformed_lines_verbatim(
    foreign_session, warehouse, tmp_path
):
    write_extract(
        tmp_path / "in" / "product" / "a b+c%.csv",
        [*WELL_FORMED, "", " ", *MALFORMED],
        line_end="\r\n",
    )

    loaded_df = ingest_source(str(tmp_path / "in"), PRODUCT, warehouse)

    assert collect_by_key(loaded_df, "product_name") == dict(
        enumerate(WELL_FORMED.values(), start=1)
    )
    assert collect_row_counts(
        quarantine_table(warehouse, PRODUCT).read(), "file_name", "line_text", "problem"
    ) == {("a b+c%.csv", line, reason): 1 for line, reason in MALFORMED.items()}


def test_file_split_across_tasks_skips_only_header(configure, warehouse, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    write_extract(
        tmp_path / "in" / "product" / "big.csv", ["1,P,again,Tools,1.50,1,"] * 300
    )
    assert collect_row_counts(
        ingest_source(str(tmp_path / "in"), PRODUCT, warehouse), "product_name"
    ) == {("again",): 300}


def test_ingest_folder_accounts_for_every_line_and_is_idempotent(warehouse, tmp_path):
    write_extract(tmp_path / "in" / "product" / "a.csv", [*WELL_FORMED, "", *MALFORMED])
    write_extract(tmp_path / "in" / "source_name=sales" / "2022" / "a.csv", [])
    write_extract(tmp_path / "in" / "Product" / "a.csv", WELL_FORMED)

    ingest_source(str(tmp_path / "in"), PRODUCT, warehouse)
    audit_df = ingest_folder(str(tmp_path / "in"), warehouse)

    assert set(collect_row_counts(audit_df)) == {
        ("product", "a.csv", 15, 2, 6, 7),
        ("sales", "2022/a.csv", 1, 1, 0, 0),
        ("Product", "a.csv", 7, 1, 0, 6),
    }
    assert [
        raw_table(warehouse, source).read().count() for source in (PRODUCT, SALES)
    ] == [6, 0]


def test_blank_first_line_does_not_drop_rows(configure, warehouse, tmp_path):
    configure("spark.sql.files.minPartitionNum", "1")
    (tmp_path / "in" / "product").mkdir(parents=True)
    for name in "abc":
        (tmp_path / "in" / "product" / name).write_text(
            "\n1,P,first,Tools,1.50,1,\n\n2,P,second,Tools,1.50,1,\n"
        )
    assert set(collect_row_counts(ingest_folder(str(tmp_path / "in"), warehouse))) == {
        ("product", name, 4, 2, 2, 0) for name in "abc"
    }


@pytest.mark.parametrize("name", ["_b.csv", "2022/.b.csv", "_old/b.csv"])
def test_ingest_rejects_files_spark_treats_as_hidden(warehouse, tmp_path, name):
    write_extract(tmp_path / "in" / "product" / "a.csv", WELL_FORMED)
    write_extract(tmp_path / "in" / "product" / name, WELL_FORMED)
    with pytest.raises(TillmarkError, match=name.removesuffix("/b.csv")):
        ingest_folder(str(tmp_path / "in"), warehouse)
    assert not raw_table(warehouse, PRODUCT).exists()
