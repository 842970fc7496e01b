"""The 151 data quality checks on the sources and models, and the policies that decide which ones block a build."""

from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial

from tillmark.errors import SelectionError
from tillmark.operators.checks import (
    KINDS,
    AcceptedValues,
    Check,
    CrossCheck,
    NotNull,
    Relationship,
    Rules,
    Unique,
)
from tillmark.operators.summaries import summary_mismatches
from tillmark.plans import catalog
from tillmark.plans.catalog import (
    STAGED_CUSTOMERS,
    STAGED_PRODUCTS,
    STAGED_SALES,
    STATUS,
    TRACKS,
)
from tillmark.sources.schemas import REGION, SOURCES, STORE

# Conditions that make a sale invalid. A zero price and a 100% discount are allowed.
SALE_RULES = {
    "bad_quantity": "quantity <= 0",
    "bad_price": "unit_price < 0",
    "negative_discount": "discount_amount < 0",
    "excess_discount": "discount_amount > quantity * unit_price",
}

# Conditions that indicate a parked row is in an inconsistent state.
PARKING_RULES = {
    "resolved_without_time": "is_resolved AND resolved_at IS NULL",
    "open_with_time": "NOT is_resolved AND resolved_at IS NOT NULL",
    "resolved_before_parked": "resolved_at < parked_at",
}

_BOOLEAN = (True, False)
_STATUS_FLAGS = ("is_missing_customer", "is_missing_product")
_KEYS = {source.table: source.key for source in SOURCES} | {
    m.name: m.key for m in catalog.MODELS.values()
}


def _key_checks(relation: str, not_null_columns: Iterable[str]) -> Iterator[Check]:
    yield Unique(relation, _KEYS[relation])
    yield from (NotNull(relation, column) for column in not_null_columns)


def _source_checks() -> Iterator[Check]:
    for source in SOURCES:
        yield from _key_checks(source.table, source.columns)


def _view_checks() -> Iterator[Check]:
    for view in catalog.STAGING_VIEWS:
        yield from _key_checks(view.name, view.columns)
    for view, code_column in (STAGED_CUSTOMERS, "customer_code"), (
        STAGED_PRODUCTS,
        "product_code",
    ):
        yield Unique(view.name, code_column)
        yield AcceptedValues(view.name, "is_active", _BOOLEAN)
    yield Relationship(STAGED_CUSTOMERS.name, REGION.key, REGION.table)
    yield Rules(STAGED_SALES.name, "sale_rules", SALE_RULES)

    yield from _key_checks(STATUS.name, (STATUS.key, *_STATUS_FLAGS))
    yield from (AcceptedValues(STATUS.name, flag, _BOOLEAN) for flag in _STATUS_FLAGS)
    yield Relationship(STATUS.name, STATUS.key, STAGED_SALES.name)


def _table_checks() -> Iterator[Check]:
    for track, staged_lookup in zip(TRACKS, (STAGED_CUSTOMERS, STAGED_PRODUCTS)):
        parking = track.parking.name
        sales = track.sales.name
        summary = track.summary.name
        key = track.lookup.key

        yield from _key_checks(
            parking, ("sales_id", "rejection_reason", "parked_at", "is_resolved")
        )
        yield AcceptedValues(parking, "rejection_reason", (track.rejection_reason,))
        yield AcceptedValues(parking, "is_resolved", _BOOLEAN)
        yield Relationship(parking, "sales_id", STAGED_SALES.name)

        yield from _key_checks(
            sales,
            (column for column in track.sales.columns if column != "order_number"),
        )
        yield Relationship(sales, key, staged_lookup.name)

        yield from _key_checks(summary, track.summary.columns)
        yield Relationship(summary, key, staged_lookup.name)
        find_mismatches = partial(summary_mismatches, key=key)
        yield CrossCheck(
            summary,
            f"{track.lookup.name}_summary_totals",
            sales,
            find_mismatches,
            takes_unique_columns=True,
        )

    yield Rules(catalog.CUSTOMER_PARKING.name, "customer_parking_state", PARKING_RULES)
    yield Relationship(catalog.CUSTOMER_SALES.name, "sales_id", STAGED_SALES.name)
    yield Relationship(
        catalog.PRODUCT_SALES.name, "sales_id", catalog.CUSTOMER_SALES.name
    )
    yield Relationship(catalog.PRODUCT_SALES.name, STORE.key, STORE.table)


CHECK_SUITE = (*_source_checks(), *_view_checks(), *_table_checks())

# Checks that run only when selected by name.
OPTIONAL_CHECKS = (
    Rules(catalog.PRODUCT_PARKING.name, "product_parking_state", PARKING_RULES),
)

# Decides whether a failed check blocks the models downstream of its relation.
Policy = Callable[[Check], bool]


def every_check(check: Check) -> bool:
    """Strict policy: every failed check blocks downstream models."""
    return True


def integrity_checks(check: Check) -> bool:
    """Lenient policy: only duplicate keys and summary reconciliation failures block; other failures warn."""
    return isinstance(check, CrossCheck) or (
        isinstance(check, Unique) and check.column == _KEYS.get(check.relation)
    )


POLICIES: dict[str, Policy] = {"all": every_check, "integrity": integrity_checks}
DEFAULT_POLICY = "integrity"


def select_checks(
    kinds: Collection[str] = (),
    names: Collection[str] = (),
    relations: Collection[str] = (),
) -> list[Check]:
    """Return the checks matching all given filters. Unknown values raise rather than pass with no checks run."""
    checks = (*CHECK_SUITE, *OPTIONAL_CHECKS) if names else CHECK_SUITE
    unknown = (
        {*kinds} - {*KINDS}
        | {*names} - {check.name for check in checks}
        | {*relations} - {*_KEYS}
    )
    if unknown:
        raise SelectionError(
            f"no such check, kind or relation: {', '.join(sorted(unknown))}"
        )
    return [
        check
        for check in checks
        if (not kinds or check.kind in kinds)
        and (not names or check.name in names)
        and (not relations or check.relation in relations)
    ]
