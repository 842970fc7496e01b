import time

import pytest

from tillmark.session import map_concurrently, once_per_item


def test_map_concurrently_waits_for_all_actions_before_raising(spark):
    results = []

    def invert(number):
        time.sleep(number / 20)
        results.append(1 / number)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, invert, [0, 1, 2])
    assert sorted(results) == [0.5, 1]


def test_once_per_item_shares_cached_result_across_threads(spark):
    @once_per_item
    def load_with_delay(name):
        time.sleep(0.1)
        return object()

    first, other, second = map_concurrently(spark, load_with_delay, "aba")
    assert first is second and first is not other
