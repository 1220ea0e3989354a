"""String functions for surrogate keys, slugs and labels."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.columns import ColumnOrName, as_column

NULL_MARKER = "_null_"

# (pattern, replacement) pairs applied in order to slugify lower-case text. They behave the same in Java and Python.
SLUG_STEPS = ((r"[ -]+", "_"), (r"[^a-z0-9_]", ""), (r"\A(?=[0-9])", "_"))


def surrogate_key(
    columns: Sequence[ColumnOrName], null_marker: str = NULL_MARKER
) -> Column:
    """Return the MD5 hash of the columns cast to strings and joined by '-', with nulls replaced by ``null_marker``.

    Keys built from strings, integers and dates are portable across systems; the string form of a double is not.
    """
    key_parts = [
        F.coalesce(as_column(column).cast("string"), F.lit(null_marker))
        for column in columns
    ]
    return F.md5(F.concat_ws("-", *key_parts))


def slugify(text: ColumnOrName) -> Column:
    """Convert text to a safe identifier: lower-case letters, digits and '_', never starting with a digit."""
    slug = F.lower(F.coalesce(as_column(text), F.lit("")))
    for pattern, replacement in SLUG_STEPS:
        slug = F.regexp_replace(slug, pattern, replacement)
    return slug


def slugify_name(name: str) -> str:
    """Apply the :func:`slugify` rules to a Python string, for naming generated columns."""
    slug = name.lower()
    for pattern, replacement in SLUG_STEPS:
        slug = re.sub(pattern, replacement, slug)
    return slug


def ordinal_encode(text: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the 0-based index of the text in ``levels``, or null for any other value."""
    text = as_column(text)
    return F.coalesce(
        *[F.when(text == level, index) for index, level in enumerate(levels)]
    )


def itemset_label(items: ColumnOrName) -> Column:
    """Sort an array in code point order and join its items with commas."""
    return F.array_join(F.sort_array(items), ", ")
