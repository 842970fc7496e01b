"""Column expressions shared by the text operators."""

import codecs
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    decode,
    element_at,
    encode,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)


def sanitize_utf8(text: Column | str) -> Column:
    """Cast the column to string and replace invalid UTF-8 with U+FFFD so that Python can decode it."""
    return make_valid_utf8(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def nest_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items())
    )


def unnest_row(nested_df: DataFrame, **output_cols: Column) -> DataFrame:
    """Restore the columns nested by :func:`nest_row`. ``output_cols`` replace same-named columns or are appended."""
    pending_cols = {
        name.lower(): value.alias(name) for name, value in output_cols.items()
    }
    field_names = nested_df.schema["row"].dataType.names
    restored_cols = [
        pending_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in field_names
    ]
    return nested_df.select(*restored_cols, *pending_cols.values())


def other_columns_as_strings(documents: DataFrame, text_col: str) -> list[Column]:
    """Cast all ``row`` fields except ``text_col`` to strings so they can be hashed and sorted regardless of type."""
    return [
        col("row")[name].cast("string")
        for name in documents.columns
        if name != text_col
    ]


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace the given ``spans``, structs of ``start``, ``end`` and ``replacement``, in the text.

    Overlapping spans are merged and use the first span's replacement. Null text returns null.
    """
    sorted_spans = sort_array(
        transform(spans, lambda s: struct(s["start"], -s["end"], s.alias("span")))
    )["span"]
    # With starts and ends sorted independently, the retained text lies between each start and the previous end.
    ends = concat(array(lit(0)), sort_array(spans["end"]))
    # UTF-32 is fixed-width, so substrings are located by offset without rescanning a long text for each span.
    context = struct(
        encode(sanitize_utf8(text), "UTF-32").alias("wide"), ends.alias("ends")
    )

    def apply_replacements(ctx: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = ctx["ends"][index]
            prefix = _utf32_substring(ctx["wide"], prev_end, span["start"])
            return when(span["start"] >= prev_end, concat(prefix, span["replacement"]))

        suffix = _utf32_substring(
            ctx["wide"], element_at(ctx["ends"], -1), octet_length(text)
        )
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    return when(
        size(spans) > 0, transform(array(context), apply_replacements)[0]
    ).otherwise(text)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given ``spans``, structs with a ``start`` and an ``end``, from the text."""
    empty = lit("").alias("replacement")
    deletions = transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"), span["end"].alias("end"), empty
        ),
    )
    return replace_spans(text, deletions)


def _utf32_substring(encoded: Column, start: Column, end: Column) -> Column:
    """Decode a code point range from UTF-32 bytes. Prepend a BOM so the decoder doesn't strip one from the text."""
    return decode(
        concat(
            lit(codecs.BOM_UTF32_BE),
            substring(encoded, 4 * start + 1, 4 * (end - start)),
        ),
        "UTF-32",
    )
