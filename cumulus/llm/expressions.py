"""Column expressions shared by the text operators.

White space is always the six characters space, tab, line feed, vertical tab,
form feed and carriage return, and only A-Z are lower-cased, so results do not
depend on a locale or a Unicode version.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row and use it many times in ``body``."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def strip_blanks(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANKS))


def words_of(text: Column) -> Column:
    """The runs of non-blank characters, in order; none for a blank text."""
    return let(strip_blanks(text), lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.split(t, BLANK_RUN)))


def text_or_empty(frame: DataFrame, text: str) -> Column:
    return F.coalesce(frame[text].cast("string"), F.lit(""))
