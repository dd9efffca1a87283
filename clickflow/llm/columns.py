"""Column expressions on words, shared by the operators that run wholly on built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column, separator: str = r"[\x20\x09-\x0D]") -> Column:
    """The words of a text between runs of separators; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator + "+"), "")


def bare_words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and non-ASCII characters."""
    return words(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def window_ids(items: Column, length: int) -> Column:
    """An identifier for each run of ``length`` neighbours in an array; none if the array is shorter.

    Runs double in length from step to step, so the cost grows with the logarithm of ``length``.
    """
    def joined(ids: Column, other: Column, offset: int) -> Column:
        later = F.slice(other, F.lit(offset + 1), F.greatest(F.size(other), F.lit(1)))
        return F.zip_with(ids, later, lambda a, b: F.xxhash64(a, b))

    def grow(ids: Column, single: Column, have: int) -> Column:
        if have == length:
            return F.slice(ids, F.lit(1), F.greatest(F.size(ids) - (length - 1), F.lit(0)))
        if 2 * have <= length:
            return let(joined(ids, ids, have), lambda x: grow(x, single, 2 * have))
        return let(joined(ids, single, have), lambda x: grow(x, single, have + 1))

    return let(F.transform(items, lambda w: F.xxhash64(w)), lambda x: grow(x, x, 1))


def row_keys(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Column to join results back by: the id, or for a null id a hash of the text (64 bits if ids are integers), so equal texts share it."""
    text = F.col(text_col).cast("string")
    if docs.schema[id_col].dataType.typeName() in ("byte", "short", "integer", "long"):
        return F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text))
    return F.coalesce(F.col(id_col).cast("string"), F.sha2(text, 256))
