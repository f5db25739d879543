"""Text helpers: literal splitting, trimming of control characters, words."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code point 0 to 32: control characters and the space.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove leading and trailing characters with code point at most 32.

    Spark's ``trim`` removes spaces only; line files also carry tabs and stray
    newlines at their edges, which this removes too.
    """
    return F.regexp_replace(_col(c), _CONTROL_EDGES, "")


def split_literal(c: Column | str, sep: str) -> Column:
    """Split on the literal separator ``sep``, keeping every empty piece.

    ``split`` takes a regular expression, so the separator is escaped: a pipe or a
    dot stays a plain character. A limit of -1 keeps trailing empty pieces, so
    ``'a,,'`` gives three fields.
    """
    return F.split(_col(c), re.escape(sep), -1)


def fields(c: Column | str, sep: str = ",", trim: bool = True) -> Column:
    """Positional fields of a delimited line, each optionally stripped of spaces."""
    parts = split_literal(c, sep)
    return F.transform(parts, lambda x: F.trim(x)) if trim else parts


def words(c: Column | str) -> Column:
    """The words of a line: the non-empty pieces of a split on every single space.

    Case, punctuation, tabs and non-ASCII letters stay inside the words.
    """
    return F.filter(F.split(_col(c), " ", -1), lambda w: w != F.lit(""))


def explode_words(c: Column | str, name: str = "word") -> tuple[Column, Column]:
    """A generator column of every piece of a split on single spaces, and the test that
    keeps words (non-empty pieces).

    Use as ``df.select(gen).where(keep)``: exploding the plain split and dropping empty
    pieces afterwards stays in generated code, where filtering the array with a
    lambda first would run the lambda interpreted for every piece.
    """
    return F.explode(F.split(_col(c), " ", -1)).alias(name), F.col(name) != F.lit("")


def explode_search_words(c: Column | str, name: str = "word") -> tuple[Column, Column]:
    """A generator column of a text's runs of letters and digits of any script, and the test that keeps them.

    Use as ``df.select(gen).where(keep)``, like ``explode_words``. Case stays as it is.
    """
    return F.explode(F.split(_col(c), r"[^\p{L}\p{N}]+", -1)).alias(name), F.col(name) != F.lit("")
