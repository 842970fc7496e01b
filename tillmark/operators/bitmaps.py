"""Bitmap sets of integer ids, which can be broadcast even when the raw ids would be far too large.

Each page covers 1,024 consecutive ids in 16 blocks. Sparse ids need a page each, so pages are counted before use.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, broadcast, coalesce, expr, isnotnull, lit

from tillmark.functions.id_blocks import bit_mask_sql, block_index_sql, decode_ids_sql

_PAGE_BITS = 4
_BLOCKS = 1 << _PAGE_BITS


class Bitmap:
    """A bitmap of the non-null values in column ``key``, broadcast-joined to other DataFrames on the same column."""

    def __init__(self, ids: DataFrame, key: str):
        self._page = f"({block_index_sql(key)}) >> {_PAGE_BITS}"
        self._bit = bit_mask_sql(key)
        self._block = f"int(({block_index_sql(key)}) & {_BLOCKS - 1})"
        blocks = (
            expr(f"bit_or(if({self._block} = {index}, {self._bit}, 0L))")
            for index in range(_BLOCKS)
        )
        by_page = ids.filter(isnotnull(key)).groupBy(expr(self._page).alias("_page"))
        self._pages = by_page.agg(
            array(*blocks).alias("_blocks"), expr("count(*) AS _rows")
        )

    @property
    def size(self) -> int:
        """The total size of all pages, in bytes."""
        return self._figures.pages * _BLOCKS * 8

    @property
    def has_repeats(self) -> bool:
        """Whether the input contains duplicate ids."""
        return self._figures.repeats > 0

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row's id is in the set. Null ids yield false."""
        joined_df = df.join(self._broadcast, expr(f"_page = {self._page}"), "left")
        return joined_df.withColumn(
            flag_column, coalesce(self._is_set, lit(False))
        ).drop("_page", "_blocks")

    def select_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set (semi join)."""
        return df.join(
            self._broadcast, expr(f"_page = {self._page}") & self._is_set, "left_semi"
        )

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is null or not in the set (anti join)."""
        return df.join(
            self._broadcast, expr(f"_page = {self._page}") & self._is_set, "left_anti"
        )

    @property
    def _broadcast(self) -> DataFrame:
        return broadcast(self._pages.drop("_rows"))

    @property
    def _is_set(self) -> Column:
        return expr(f"(_blocks[{self._block}] & ({self._bit})) != 0")

    @cached_property
    def _figures(self) -> Row:
        cardinality_sql = " + ".join(
            f"bit_count(_blocks[{index}])" for index in range(_BLOCKS)
        )
        return self._pages.selectExpr(
            "count(*) AS pages", f"count_if(_rows > {cardinality_sql}) AS repeats"
        ).first()


def max_bitmap_size(span: int) -> int:
    """Return an upper bound on :attr:`Bitmap.size` for ids whose minimum and maximum differ by ``span``."""
    return (span // (64 * _BLOCKS) + 2) * _BLOCKS * 8


def find_duplicate_candidates(ids: DataFrame, key: str) -> DataFrame:
    """Return a superset of the duplicate ids. If an id occurs more than twice, every id seen in its block is included.

    Shuffles one row per block instead of one per id.
    """
    seen_bits = f"bit_or({bit_mask_sql(key)})"
    odd_count_bits = f"bit_xor({bit_mask_sql(key)})"
    even_count_bits = f"{seen_bits} & ~{odd_count_bits}"
    at_most_twice = f"count(*) = bit_count({seen_bits}) + bit_count({even_count_bits})"
    by_block = ids.filter(isnotnull(key)).groupBy(
        expr(block_index_sql(key)).alias("_block")
    )
    blocks_df = by_block.agg(
        expr(f"if({at_most_twice}, {even_count_bits}, {seen_bits}) AS _bits")
    ).filter("_bits != 0")
    return blocks_df.selectExpr(
        f"explode({decode_ids_sql('_block', '_bits')}) AS {key}"
    )
