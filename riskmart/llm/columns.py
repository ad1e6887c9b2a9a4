"""Column expressions over the words of a text, evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[ \t\n\x0B\f\r]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row and build an expression on it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column, separators: str = SPACES) -> Column:
    """The words between ``separators``; none for a NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")
