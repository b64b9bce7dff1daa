"""Cut a catalogue title into the report's title and year parts.

Titles arrive as ``Name (1999)``. The report groups on the title with its
double quotes removed (the *key*), shows the key without its last six
characters, and takes the year from the last five characters of the key with
whitespace stripped and ``)`` removed. The cuts are positional on purpose, so a
title without a year gives ``Night`` / ``Shift`` for ``Night Shift`` and a
title of under five characters gives an empty year.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cinelake.functions.text import WHITESPACE


def clean_title(title: Column | str) -> Column:
    return F.replace(_col(title), F.lit('"'), F.lit(""))


def short_title(key: Column | str) -> Column:
    k = _col(key)
    return F.substring(k, F.lit(1), F.greatest(F.length(k) - 6, F.lit(0)))


def title_year(key: Column | str) -> Column:
    stripped = F.btrim(_col(key), F.lit(WHITESPACE))
    return (
        F.when(F.length(stripped) < 5, F.lit(""))
        .otherwise(F.replace(F.substring(stripped, -5, 5), F.lit(")"), F.lit("")))
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
