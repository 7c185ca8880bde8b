"""Text handling with the matching rules of the source database.

The source collation is assumed case-insensitive with pad-space equality:

* every comparison lower-cases both sides, unless ``case_sensitive`` is set;
* an equality test ignores trailing U+0020 spaces, nothing else;
* containment and prefix tests see the raw text: a leading space, tab,
  no-break space, full-width or decomposed letter is compared as stored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c: Column, case_sensitive: bool = False) -> Column:
    """The text as compared: lower-cased unless ``case_sensitive``."""
    return c if case_sensitive else F.lower(c)


def fold_literal(value: str, case_sensitive: bool = False) -> Column:
    """A literal folded exactly as ``fold`` folds column values (constant-folded by Catalyst)."""
    return fold(F.lit(value), case_sensitive)


def equals_any(c: Column, values: Iterable[str], case_sensitive: bool = False) -> Column:
    """``c`` equals one of ``values``, ignoring case and trailing U+0020 spaces.

    NULL when ``c`` is NULL, as in SQL.
    """
    folded = F.rtrim(fold(c, case_sensitive))
    return folded.isin([F.rtrim(fold_literal(v, case_sensitive)) for v in values])


def contains_any(c: Column, values: Iterable[str], case_sensitive: bool = False) -> Column:
    """``c`` contains one of ``values`` as a substring, ignoring case only."""
    folded = fold(c, case_sensitive)
    tests = [folded.contains(fold_literal(v, case_sensitive)) for v in values]
    return _any(tests)


def starts_with_any(c: Column, values: Iterable[str], case_sensitive: bool = False) -> Column:
    """``c`` starts with one of ``values``, ignoring case only."""
    folded = fold(c, case_sensitive)
    tests = [folded.startswith(fold_literal(v, case_sensitive)) for v in values]
    return _any(tests)


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(c)


def rendered_length(c: Column) -> Column:
    """Number of Unicode code points of the value shown as text; NULL stays NULL."""
    return F.char_length(c.cast("string"))


def _any(tests: list[Column]) -> Column:
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
