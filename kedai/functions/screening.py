"""Column expressions that screen question text: validity, injection, domain, cut."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kedai.config import DEFAULT, Settings
from kedai.functions.text import any_of, col_of, trim_ws, word_count

# Java regex flags: U gives Unicode \b and \w, d makes '.' stop only at LF.
_JAVA_FLAGS = "(?Ud)"


def injection_regex(pattern: str) -> str:
    return _JAVA_FLAGS + pattern


def matches_pattern(question: str | Column, pattern: str) -> Column:
    return F.lower(col_of(question)).rlike(injection_regex(pattern))


def injection_flag(question: str | Column, settings: Settings = DEFAULT) -> Column:
    """True when the lower-cased text matches any injection pattern; null for null."""
    q = col_of(question)
    flag = any_of(matches_pattern(q, p) for p in settings.injection_patterns)
    return F.when(q.isNull(), F.lit(None).cast("boolean")).otherwise(flag)


def domain_flag(question: str | Column, settings: Settings = DEFAULT) -> Column:
    """True when the lower-cased text contains any domain keyword; null for null."""
    q = col_of(question)
    low = F.lower(q)
    flag = any_of(low.contains(k) for k in settings.domain_keywords)
    return F.when(q.isNull(), F.lit(None).cast("boolean")).otherwise(flag)


def tier_cuts(base: float) -> tuple[float, float, float, float]:
    """First distance cut for 1-3, 4-6, 7-10 and 11+ words, in double arithmetic."""
    return (min(0.65, base + 0.35), min(0.55, base + 0.25), min(0.45, base + 0.15), base)


def threshold_for_words(words: str | Column, settings: Settings = DEFAULT) -> Column:
    w = col_of(words)
    t1, t2, t3, t4 = tier_cuts(settings.base_threshold)
    return (
        F.when(w.isNull(), F.lit(None).cast("double"))
        .when(w <= 3, F.lit(t1))
        .when(w <= 6, F.lit(t2))
        .when(w <= 10, F.lit(t3))
        .otherwise(F.lit(t4))
    )


def relaxed_cut(threshold: str | Column, settings: Settings = DEFAULT) -> Column:
    return F.least(F.lit(float(settings.relaxed_cap)), col_of(threshold) + F.lit(float(settings.relaxed_step)))


def tier_label(words: str | Column) -> Column:
    w = col_of(words)
    return (
        F.when(w <= 3, F.lit("1-3"))
        .when(w <= 6, F.lit("4-6"))
        .when(w <= 10, F.lit("7-10"))
        .otherwise(F.lit("11+"))
    )


def question_status(question: str | Column, settings: Settings = DEFAULT,
                    max_length: int | None = None, measure: str | None = None) -> Column:
    """'empty', 'too_long' or 'ok'; the length is measured raw or after trimming."""
    q = col_of(question)
    limit = settings.max_question_length if max_length is None else max_length
    how = settings.length_measure if measure is None else measure
    if how not in ("raw", "trimmed"):
        raise ValueError(f"measure must be 'raw' or 'trimmed', not {how!r}")
    clean = trim_ws(q)
    measured = F.length(q) if how == "raw" else F.length(clean)
    return (
        F.when(q.isNull() | (clean == F.lit("")), F.lit("empty"))
        .when(measured > F.lit(int(limit)), F.lit("too_long"))
        .otherwise(F.lit("ok"))
    )


__all__ = [
    "domain_flag", "injection_flag", "matches_pattern", "question_status", "relaxed_cut",
    "threshold_for_words", "tier_cuts", "tier_label", "word_count",
]
