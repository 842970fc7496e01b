"""Normalization and masking of names and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, lower, sha2, trim, when


def clean_email(email: Column | str) -> Column:
    """Trim and lowercase an email address. Tabs and non-breaking spaces are not trimmed."""
    return lower(trim(email))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def null_if_blank(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty or contains only spaces."""
    return when(trim(text) != "", text)


def quote_sql_string(text: str) -> str:
    """Escape and quote the text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def pseudonymize(column: str, secret: str) -> Column:
    """Hash a column into deterministic pseudonyms, preserving equality, distinctness and nulls.

    The hash is keyed to prevent dictionary attacks by anyone without the secret.
    """
    return sha2(concat(lit(f"{secret}|{column}|"), col(column)), 224)
