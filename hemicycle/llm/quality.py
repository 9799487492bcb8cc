"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

The signals follow Rae et al., "Scaling Language Models" (2021), appendix A. Each document is evaluated in the
task that reads it, so there is no shuffle and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.expressions import (
    WORD_PATTERN,
    bind,
    find_all_matches,
    null_to_empty,
    total,
)

REPEAT_NGRAM_SIZE = 5

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for on was with as be this by at are from have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des un en du que une est pour dans qui au sur par pas avec
    de la que el en y los se del por las un con una no para es su al lo
    """.split())

# Maps each signal to its (numerator, denominator) counts. A denominator of None means the raw count is used.
SIGNALS = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "non_letters": ("n_non_letters", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "stop_words": ("n_stop_words", "n_words"),
    "stutter": ("n_stutter_words", "n_words"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "short_lines": ("n_short_lines", "n_lines"),
    "bullet_lines": ("n_bullet_lines", "n_lines"),
    "trailing_lines": ("n_trailing_lines", "n_lines"),
}


class QualityRule(NamedTuple):
    """Inclusive bounds for a signal, applied to texts with at least ``from_words`` words."""

    signal: str
    least: float = 0.0
    most: float = float("inf")
    from_words: int = 0


QUALITY_RULES = (
    QualityRule("length", least=10),
    QualityRule("word_length", least=2.5, most=12),
    QualityRule("symbols", most=0.1),
    QualityRule("non_letters", most=0.4, from_words=20),
    QualityRule("capitals", most=0.3),
    QualityRule("stop_words", least=0.02, from_words=50),
    QualityRule("stutter", most=0.3),
    QualityRule("repeated_passages", most=0.2),
    QualityRule("repeated_lines", most=0.4),
    QualityRule("short_lines", most=0.85, from_words=20),
    QualityRule("bullet_lines", most=0.9, from_words=20),
    QualityRule("trailing_lines", most=0.5, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct: the counts in ``SIGNALS``, the violated rules' signals (``broken``) and ``kept``.

    Words are split on ASCII whitespace, and blank lines are ignored. Texts are processed in full, in O(n log n)
    time. A null text is treated as empty, so all its counts are 0. Neither a ratio with a zero denominator nor a
    value equal to a threshold violates a rule. All rows are preserved, including duplicates, and empty input gives
    empty output. Other columns pass through, but an existing ``quality`` column is overwritten.
    """

    def apply_rules(counts: Column) -> Column:
        violations = F.array_compact(
            F.array(
                *(F.when(_violates_rule(rule, counts), rule.signal) for rule in rules)
            )
        )
        return bind(
            violations.cast("array<string>"),
            lambda names: counts.withField("broken", names).withField(
                "kept", F.size(names) == 0
            ),
        )

    text = null_to_empty("text")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = bind(
        find_all_matches(text, WORD_PATTERN),
        lambda words: bind(
            non_blank_lines,
            lambda lines: _compute_text_counts(text, words, lines, stop_words),
        ),
    )
    return docs.withColumn("quality", bind(counts, apply_rules))


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    numerator, denominator = SIGNALS[rule.signal]
    value = (
        F.try_divide(counts[numerator], counts[denominator])
        if denominator
        else counts[numerator]
    )
    return (counts["n_words"] >= rule.from_words) & ~value.between(
        rule.least, rule.most
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return F.size(find_all_matches(text, pattern))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        return bind(
            F.rtrim(line, F.lit(" \t\r")),
            lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
        )

    counts = {
        "n_words": F.size(words),
        "word_chars": total(F.transform(words, lambda word: F.length(word))),
        "n_symbols": count_matching_chars("[#*$%&|<>]"),
        "n_non_letters": count_matching_chars(r"[^a-z\s\p{L}\p{M}]"),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
        ),
        "n_stutter_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_short_lines": count_matching_lines(r"\A\s*+\S++\s*+\S*+\s*+\z"),
        "n_bullet_lines": count_matching_lines(r"\A\s*+[-*•‣◦▪]\s"),
        "n_trailing_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, i - 1)["window"],
                F.get(sorted_entries, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(start - F.get(starts, i - 1), ngram_size),
            )
        )

    def count_repeated_words(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        starts = bind(F.sort_array(entries), find_duplicate_starts)
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams),
            bind(starts, count_covered_words),
        ).otherwise(0)

    ngram_size = F.lit(REPEAT_NGRAM_SIZE)
    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - ngram_size),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        ),
    )
    return F.when(
        F.size(words) > ngram_size, bind(ngrams, count_repeated_words)
    ).otherwise(0)
