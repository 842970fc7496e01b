from collections import Counter

import pytest

from tests.support.rows import collect_row_counts, ids, sale, make_snapshot
from tests.support.sports_shop import FIRST_RUN, SECOND_RUN, THIRD_RUN
from tillmark.errors import SelectionError
from tillmark.operators.checks import NotNull
from tillmark.plans.audit import ERROR, FAIL, PASS, audit, failures_table, results_table
from tillmark.plans.suite import CHECK_SUITE, integrity_checks, select_checks


def test_suite_has_151_uniquely_named_checks():
    assert len({check.name for check in CHECK_SUITE}) == len(CHECK_SUITE) == 151
    kind_counts = Counter(check.kind for check in CHECK_SUITE)
    assert kind_counts == {
        "not_null": 111,
        "unique": 17,
        "relationships": 11,
        "accepted_values": 8,
        "rule": 4,
    }
    assert Counter(check.kind for check in CHECK_SUITE if integrity_checks(check)) == {
        "unique": 15,
        "rule": 2,
    }


def test_checks_are_selected_by_kind_relation_and_name():
    selected = select_checks(kinds=["unique"], relations=["stg_product_source"])
    assert [check.column for check in selected] == ["product_id", "product_code"]
    (optional_check,) = select_checks(names=["product_parking_state"])
    assert optional_check.relation == "park_sales_missing_product"


@pytest.mark.parametrize("criterion", ["kinds", "names", "relations"])
def test_unknown_selector_raises_selection_error(criterion):
    with pytest.raises(SelectionError, match="misspelled"):
        select_checks(**{criterion: ["misspelled"]})


def test_audit_continues_after_check_failures_and_errors(spark, warehouse):
    checks = [
        NotNull("stg_sales_source", "quantity"),
        NotNull("stg_sales_source", "no_such_column"),
        NotNull("stg_customer_sales", "sales_id"),
        NotNull("stg_sales_source", "store_id"),
    ]
    results = audit(
        make_snapshot(spark, [sale(1, quantity=None)]), warehouse, FIRST_RUN, checks
    )

    assert [(result.status, result.failures) for result in results] == [
        (FAIL, 1),
        *[(ERROR, None)] * 2,
        (PASS, 0),
    ]
    assert "no table has been written" in results[2].message


def test_rerun_overwrites_stored_violations_and_appends_results(spark, warehouse):
    (check,) = select_checks(names=["sale_rules"])
    table = failures_table(warehouse, check)

    def run_audit(run_time, *sales):
        (result,) = audit(
            make_snapshot(spark, sales),
            warehouse,
            run_time,
            [check],
            keep_failures=True,
        )
        return result.failures_path, ids(table.read())

    assert run_audit(FIRST_RUN, sale(1, quantity=0), sale(2, quantity=-1), sale(3)) == (
        table.path,
        [1, 2],
    )
    assert run_audit(SECOND_RUN, sale(1), sale(3, quantity=0)) == (table.path, [3])
    assert run_audit(THIRD_RUN, sale(1)) == (None, [])
    stored_results = collect_row_counts(
        results_table(warehouse).read(), "run_time", "failures"
    )
    assert sorted(stored_results) == [(FIRST_RUN, 2), (SECOND_RUN, 1), (THIRD_RUN, 0)]
