"""Rules for recognising internal (test or demo) accounts by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark an account as internal, matched after lower-casing only.
INTERNAL_NAME_PATTERNS = ("test", "demo")


def internal_name(name: Column, patterns: Sequence[str] = INTERNAL_NAME_PATTERNS) -> Column:
    """TRUE when the lower-cased name contains one of ``patterns`` as a substring.

    The match is a plain substring test after ``lower()``: 'Contest' and
    'Greatest' match, while accented, full-width or Cyrillic look-alikes and names
    split by zero-width spaces do not. NULL for a NULL name.
    """
    lowered = F.lower(name)
    cond = None
    for p in patterns:
        hit = lowered.contains(p.lower())
        cond = hit if cond is None else (cond | hit)
    return cond


def customer_name(name: Column, patterns: Sequence[str] = INTERNAL_NAME_PATTERNS) -> Column:
    """TRUE for a non-NULL name that matches none of ``patterns``; never NULL."""
    return F.coalesce(~internal_name(name, patterns), F.lit(False))
