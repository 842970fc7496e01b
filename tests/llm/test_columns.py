import random

from pyspark.sql.functions import col

from tillmark.llm.columns import replace_spans
from tillmark.operators.frames import from_records

SCHEMA = "text string, spans array<struct<start: int, end: int, replacement: string>>"


def reference_replace_spans(text, spans):
    parts, cursor = [], 0
    for start, end, replacement in sorted(
        spans, key=lambda span: (span[0], -span[1], span[2])
    ):
        parts += (text[cursor:start], replacement) if start >= cursor else ()
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def test_replace_spans_handles_nested_overlapping_adjacent_and_many_spans(spark):
    rng = random.Random(0)
    cases = [
        (None, []),
        ("", []),
        ("é " * 500_000, [(start, start + 1, "x") for start in range(0, 10**6, 20)]),
    ]
    for _ in range(300):
        spans = [
            (*sorted(rng.sample(range(21), 2)), f"<{i}>")
            for i in range(rng.randint(0, 4))
        ]
        cases.append(("".join(rng.choices("aé🙂\ufeff\ufffe\x00", k=20)), spans))
    df = from_records(
        spark, ({"text": text, "spans": spans} for text, spans in cases), SCHEMA
    )
    replaced = df.select(replace_spans(col("text"), col("spans"))).collect()
    assert [row[0] for row in replaced] == [
        reference_replace_spans(*case) for case in cases
    ]
