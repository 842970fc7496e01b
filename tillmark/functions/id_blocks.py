"""SQL expressions for bitmaps of integer IDs. Each block covers 64 consecutive IDs, one bit per ID.

Grouping by ID shuffles one row per ID. Grouping by block and aggregating the bit masks with ``bit_or``
preserves the same information and shuffles as little as one row per 64 IDs.
"""


def block_index_sql(column: str) -> str:
    return f"bigint({column}) >> 6"


def bit_mask_sql(column: str) -> str:
    return f"1L << int({column} & 63)"


def decode_ids_sql(block: str, bitmap: str) -> str:
    return f"filter(sequence({block} << 6, ({block} << 6) + 63), _each -> ({bitmap} & ({bit_mask_sql('_each')})) != 0)"
