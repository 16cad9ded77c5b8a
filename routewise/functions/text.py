"""Text cleaning for exported fields and free-text survey reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routewise.schema import LISTED_REASONS, NA_TOKENS


def is_missing_text(text: Column) -> Column:
    """True when text is null, empty, or exactly one of the missing-value tokens."""
    return text.isNull() | text.isin(NA_TOKENS)


def null_missing_text(text: Column) -> Column:
    """Null for missing text (see :func:`is_missing_text`), else the text unchanged."""
    return F.when(is_missing_text(text), F.lit(None).cast("string")).otherwise(text)


def squeeze_spaces(text: Column) -> Column:
    """Trim and collapse runs of white space, Unicode spaces such as U+00A0 included."""
    collapsed = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def reason_key(reason: Column) -> Column:
    """Grouping key for a free-text reason: squeezed and lower-cased, null if missing."""
    t = squeeze_spaces(reason)
    return F.when(is_missing_text(t), F.lit(None).cast("string")).otherwise(F.lower(t))


def _fold(text: Column) -> Column:
    # Upper then lower approximates full case folding (e.g. 'ß' and 'ss' meet). The
    # dotless i folds to itself, not to 'i'; a private character stands in for it.
    return F.lower(F.upper(F.translate(text, "\u0131", "\ue000")))


def reason_code(reason: Column) -> Column:
    """The listed reason a stored reason stands for, ``Unlisted``, or null if missing."""
    t = squeeze_spaces(reason)
    folded = _fold(t)
    expr = F.when(is_missing_text(t), F.lit(None).cast("string"))
    for listed in LISTED_REASONS:
        expr = expr.when(folded == _fold(F.lit(listed)), F.lit(listed))
    return expr.otherwise(F.lit("Unlisted"))
