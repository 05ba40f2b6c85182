"""String expressions and SQL quoting helpers."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, nullif, translate, trim, when


def usable_email(email: Column) -> Column:
    """Trim and lowercase an email address; return null if it has no ``@`` or is a placeholder.

    Only ASCII letters are lowercased, so distinct international addresses stay distinct.
    Addresses ending in ``.invalid`` are placeholders shared by unrelated people.
    """
    normalized = translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)
    return when(normalized.contains("@") & ~normalized.endswith(".invalid"), normalized)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, comma-separated in order; null if none is true."""
    names = (when(condition, name) for name, condition in conditions.items())
    return nullif(concat_ws(",", *names), lit(""))


def sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_column_names(columns: Iterable[str]) -> str:
    """Quote column names for Spark SQL and join them with commas."""
    return ", ".join(f"`{column}`" for column in columns)
