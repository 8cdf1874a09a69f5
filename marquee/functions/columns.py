"""Column expressions used across jobs.

All of them compile to JVM expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space in the Unicode sense (tabs, newlines, no-break spaces, ...).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove outer white space of any kind (``trim`` only removes blanks)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def decimal_id(c: Column | str) -> Column:
    """Text read as a 64-bit id when, stripped, it is ASCII digits only; else null."""
    s = strip_space(c)
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("bigint"))


def normalise_tag(c: Column | str) -> Column:
    """Tag text folded to one form: outer space removed, inner runs to one space, lower case."""
    return F.lower(F.regexp_replace(strip_space(c), _INNER_SPACE, " "))


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round half up on doubles as floor(x * 10^d + 0.5) / 10^d (``round`` differs between engines)."""
    scale = float(10 ** digits)
    return F.floor(_col(c) * scale + 0.5) / scale


def clamp(c: Column | str, lo: float = 0.5, hi: float = 5.0) -> Column:
    """Raise to ``lo`` and cut to ``hi``; null stays null."""
    c = _col(c)
    return F.when(c.isNull(), None).when(c < lo, lo).when(c > hi, hi).otherwise(c)


def keyed_uniform(seed: int | Column, *keys: Column | str) -> Column:
    """A reproducible uniform in [0, 1) keyed by ``seed`` and ``keys``.

    The first 8 hex digits of md5('seed:key1:key2...') read as an integer and
    divided by 2^32. Unlike ``rand(seed)`` it does not depend on partitioning,
    and any SQL engine with md5 can recompute it.
    """
    parts = [F.lit(str(seed)) if isinstance(seed, int) else seed.cast("string")]
    parts += [_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def parse_posted(c: Column | str) -> Column:
    """Read a mixed time text as a UTC timestamp, or null when it is not one of the layouts.

    Accepted after removing outer white space: 'YYYY-MM-DD HH:MM:SS' or
    'YYYY-MM-DDTHH:MM:SS', either optionally followed by 'Z'; exactly 10 digits
    (epoch seconds); exactly 13 digits (epoch milliseconds). The session time
    zone must be UTC (``marquee.session.prepare``).
    """
    s = strip_space(c)
    layout = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})Z?$"
    stamp = F.concat_ws(" ", F.regexp_extract(s, layout, 1), F.regexp_extract(s, layout, 2))
    return (
        F.when(s.rlike(r"^[0-9]{10}$"), F.timestamp_seconds(s.try_cast("bigint")))
        .when(s.rlike(r"^[0-9]{13}$"), F.timestamp_millis(s.try_cast("bigint")))
        .when(s.rlike(layout), F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")))
    )
