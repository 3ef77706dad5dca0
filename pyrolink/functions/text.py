"""Text rules: keys, slugs, display names and published ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fire_key(value: Column) -> Column:
    """Identity key of a fire: trimmed and upper-cased, null as ''."""
    return F.coalesce(F.upper(F.trim(value)), F.lit(""))


def name_key(value: Column) -> Column:
    """Lookup key of a source name: trimmed and lower-cased."""
    return F.lower(F.trim(value))


def stream_slug(value: Column) -> Column:
    """Stream slug: lower-cased, trimmed, each run of white space as '-'."""
    return F.regexp_replace(F.lower(F.trim(value)), r"\s+", "-")


def source_slug(value: Column) -> Column:
    """Source slug: lower-cased, trimmed, each run of white space as '_'."""
    return F.regexp_replace(F.lower(F.trim(value)), r"\s+", "_")


def title_case(value: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    Other letters are lower-cased (``o'neil fire`` -> ``O'Neil Fire``),
    unlike ``initcap``, which only looks at white space.
    """
    chars = F.split(value, "(?!^)")
    out = F.transform(
        chars,
        lambda c, i: F.when(
            (i == 0) | ~F.element_at(chars, F.greatest(i, F.lit(1))).rlike(r"^\p{L}$"),
            F.upper(c),
        ).otherwise(F.lower(c)),
    )
    return F.when(value.isNull(), value).otherwise(F.array_join(out, ""))


def text_id(prefix: str, number: Column) -> Column:
    """Published id: prefix and the number zero-padded to at least 8 digits."""
    return F.concat(F.lit(prefix), F.format_string("%08d", number))
