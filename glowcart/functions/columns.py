"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Implicit-feedback weight of each behaviour event type; other types carry no weight.
EVENT_WEIGHTS = {"view": 1, "click": 2, "purchase": 5}

# Event types a valid behaviour or click message may carry.
KNOWN_EVENT_TYPES = ("view", "click", "cart", "purchase", "search", "signup", "error")

# A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


# All Unicode white space: tab to carriage return, space, next line, and the wider and narrower spaces.
WHITE_SPACE = ("\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def clean_text(col: Column | str) -> Column:
    """Remove surrounding white space and lower-case, so case and padding do not split groups."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c, F.lit(WHITE_SPACE)))


def event_weight(event_type: Column | str = "event_type") -> Column:
    """The implicit-feedback weight of an event type, null for unweighted types."""
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    expr = None
    for name, weight in EVENT_WEIGHTS.items():
        expr = (F.when(c == name, F.lit(weight)) if expr is None else expr.when(c == name, F.lit(weight)))
    return expr.cast("bigint")


def bucket_start(ts: Column | str, width_seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_seconds`` holding ``ts`` (microsecond exact)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    width = int(width_seconds) * 1_000_000
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def normalize_level(level: Column | str = "level") -> Column:
    """Log level trimmed and upper-cased, with WARNING read as WARN and ERR as ERROR."""
    c = F.upper(F.trim(F.col(level) if isinstance(level, str) else level))
    return F.when(c == "WARNING", F.lit("WARN")).when(c == "ERR", F.lit("ERROR")).otherwise(c)


def log_terms(text: Column | str) -> Column:
    """Array of the lower-cased terms of a text, in order, repeats kept."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(c, F.lit(TERM_PATTERN), 0), lambda t: F.lower(t))


def places(vec: Column | str, name: str, dim: int) -> list[Column]:
    """The numbers of an array of length ``dim`` as columns ``name``0, ``name``1 and so on, with 0 for nulls.

    Sums and products of plain columns compile to short code; the same over arrays doesn't.
    """
    return [F.coalesce(F.get(vec, F.lit(i)), F.lit(0.0)).alias(f"{name}{i}") for i in range(dim)]


def sum_places(name: str, scale: Column | str, dim: int) -> Column:
    """The sum over a group of ``scale`` times the vector in the columns that :func:`places` made, as an array."""
    by = F.col(scale) if isinstance(scale, str) else scale
    return F.array(*[F.sum(F.col(f"{name}{i}") * by) for i in range(dim)]).cast("array<double>")


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int | None,
                  rank_col: str = "rank") -> DataFrame:
    """Number rows within each group by ``order`` from 1 and keep the first ``n``.

    ``row_number() <= n`` lets Catalyst insert a partial group limit before the shuffle, so each
    map task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= n)
    return ranked
