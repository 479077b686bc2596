"""Quality rules, applied as a cascade that short-circuits on a document's first failed rule.

Each rule's cost and rejection rate are estimated on a sample, and rules with the most rejections per second run first.
The order affects only the cost and which failure is reported, never whether a document is kept. All rules are
row-level Spark expressions, so the corpus is not shuffled.
"""

import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.tables import working_tables
from keelson.llm.text import (
    WORD_PATTERN,
    count_words,
    let,
    null_to_empty,
    extract_words,
)

SAMPLE_ROWS = 1_000
TIMING_RUNS = 3
MIN_WORDS = 50

# Timings below this are noise.
_CLOCK_RESOLUTION_SECONDS = 0.005


def _count_chars(text: Column, char_class: str) -> Column:
    return (
        F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))
    ).cast("long")


def word_chars(text: Column) -> Column:
    """Count the code points in words, i.e. excluding ASCII whitespace."""
    return F.length(text) - _count_chars(text, r"[\x20\x09-\x0D]")


def n_symbols(text: Column) -> Column:
    """Count the characters typical of markup and spam."""
    return _count_chars(text, "[#*$%&|<>]")


def n_capital_words(text: Column) -> Column:
    """Count the runs of two or more uppercase letters."""
    return F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long")


def n_letterless_words(text: Column) -> Column:
    """Count the words that contain no Unicode letter."""
    letterless_pattern = r"[\x20\x09-\x0D][^\x20\x09-\x0D\p{L}]++(?!\p{L})"
    return F.regexp_count(F.concat(F.lit(" "), text), F.lit(letterless_pattern)).cast(
        "long"
    )


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def n_dup_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(
        _split_nonblank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    ).cast("long")


def dup_line_share(text: Column) -> Column:
    """Return the fraction of characters in duplicate lines, ignoring blank lines; null if all lines are blank."""

    def total_chars(lines: Column) -> Column:
        return F.length(F.array_join(lines, ""))

    return let(
        _split_nonblank_lines(text),
        lambda lines: 1
        - F.try_divide(total_chars(F.array_distinct(lines)), total_chars(lines)),
    )


def n_repeat_words(text: Column) -> Column:
    """Count the words covered by a repeated trigram, including its first occurrence."""
    starts = let(extract_words(text), _repeated_window_starts)
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda pos: F.sequence(pos, pos + 2)))
        )
    ).cast("long")


def _repeated_window_starts(words: Column) -> Column:
    """Return the start positions of repeated trigrams.

    Sorting integers is much cheaper than sorting strings, so only trigrams with a duplicate hash are compared.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def find_candidates(position_bits: Column) -> Column:
        def pack_hash_and_position(pos: Column) -> Column:
            return (
                F.call_function(
                    "shiftleft", F.xxhash64(*trigram_at(pos)), position_bits
                )
                + pos
            )

        def unpack_hash(packed: Column) -> Column:
            return F.call_function("shiftright", packed, position_bits)

        def unpack_position(packed: Column) -> Column:
            return (
                packed
                - F.call_function("shiftleft", unpack_hash(packed), position_bits)
            ).cast("int")

        packed = F.transform(
            F.sequence(F.lit(0), F.size(words) - 3), pack_hash_and_position
        )
        return F.transform(
            _find_duplicates_by_key(packed, unpack_hash), unpack_position
        )

    candidates = let(F.ceil(F.log2(F.size(words))).cast("int"), find_candidates)
    trigrams = F.transform(
        candidates,
        lambda pos: F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("text"), pos.alias("at")
        ),
    )
    repeated_starts = F.transform(
        _find_duplicates_by_key(trigrams, lambda trigram: trigram["text"]),
        lambda trigram: trigram["at"],
    )
    return F.when(F.size(words) > 3, repeated_starts).otherwise(
        F.array().cast("array<int>")
    )


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a non-unique key. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches_neighbor(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, matches_neighbor)

    return let(F.sort_array(items), keep_adjacent_duplicates)


Measure = Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a document if `rejects(measure(text), n_words)` is true; null counts as false."""

    name: str
    measure: Measure | None
    rejects: Callable[[Column, Column], Column]


TOO_SHORT = Rule("too_short", None, lambda _, n_words: n_words < MIN_WORDS)
REPEATED_PHRASES = Rule(
    "repeated_phrases", n_repeat_words, lambda n, n_words: 100 * n > 50 * n_words
)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", dup_line_share, lambda fraction, _: fraction > 0.3),
    Rule("symbols", n_symbols, lambda n, n_words: 100 * n > 10 * n_words),
    Rule(
        "word_length",
        word_chars,
        lambda n, n_words: (n < 3 * n_words) | (n > 12 * n_words),
    ),
    Rule("capitals", n_capital_words, lambda n, n_words: 100 * n > 60 * n_words),
    Rule("few_letters", n_letterless_words, lambda n, n_words: 100 * n > 30 * n_words),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and runtime, measured on a sample."""

    rule: Rule
    rejected_share: float
    seconds: float


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile each rule in isolation on about `sample_rows` documents sampled from the whole table.

    Other cluster load can only inflate a timing, so each rule's fastest of `TIMING_RUNS` interleaved runs is used.
    The time of a baseline scan is subtracted, and a rule without a measure is treated as free. On an empty table all
    rejection rates are zero.
    """
    texts = docs.select(null_to_empty(text).alias("text"))
    sampled_texts = texts.sample(
        min(1.0, sample_rows / max(texts.count(), 1)), seed=0
    ).repartition(1)
    with working_tables(docs.sparkSession) as store:
        sample = store(sampled_texts.withColumn("n_words", count_words(F.col("text"))))

        def profile_rule(rule: Rule) -> tuple[float, float]:
            is_rejected = _rejection_condition(
                rule, F.col("text"), F.col("n_words")
            ).eqNullSafe(True)
            start_time = time.perf_counter()
            rejection_rate = sample.agg(F.avg(is_rejected.cast("int"))).first()[0]
            return rejection_rate or 0.0, time.perf_counter() - start_time

        baseline_rule = Rule("reading", F.octet_length, lambda n, n_words: n < n_words)
        timed_rules = [baseline_rule, *(rule for rule in rules if rule.measure)]
        runs = [
            [profile_rule(rule) for rule in timed_rules] for _ in range(TIMING_RUNS)
        ]
        fastest_runs = dict(zip(timed_rules, map(min, zip(*runs))))
        _, overhead = fastest_runs[baseline_rule]
        return [
            RuleEstimate(
                rule, rejection_rate, max(seconds - overhead, _CLOCK_RESOLUTION_SECONDS)
            )
            for rule in rules
            for rejection_rate, seconds in [
                fastest_runs.get(rule) or (profile_rule(rule)[0], 0.0)
            ]
        ]


def order_rules_by_efficiency(estimates: Iterable[RuleEstimate]) -> list[Rule]:
    """Sort rules by rejections per second, descending. Rules that rejected nothing are ordered cheapest first."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejected_share / estimate.seconds,
            estimate.seconds,
        ),
    )
    return [estimate.rule for estimate in ranked]


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    report: Sequence[Measure] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `n_words`, `rejected_by` (the first failed rule in the cascade, or null) and `kept`.

    A rule's measure is computed only for documents that pass the preceding rules. Measures in `report` are computed
    for all documents, added as columns named after their functions and reused by the rules.

    Null text is treated as empty and is therefore too short. Texts are evaluated in full, duplicate rows are evaluated
    independently, and empty input returns an empty result. Existing columns with the output names are overwritten.
    """
    cascade = order_rules_by_efficiency(estimate_rules(docs, rules, text, sample_rows))
    text_col = null_to_empty(text)
    measured = docs.withColumns(
        {
            "n_words": count_words(text_col),
            **{measure.__name__: measure(text_col) for measure in report},
        }
    )
    evaluated = measured.withColumn(
        "rejected_by", _first_failed_rule(cascade, text_col, F.col("n_words"), report)
    )
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, preserving all input columns regardless of their names."""
    cascade = order_rules_by_efficiency(estimate_rules(docs, rules, text, sample_rows))
    text_col = null_to_empty(text)
    return docs.filter(
        F.isnull(
            let(
                count_words(text_col),
                lambda n_words: _first_failed_rule(cascade, text_col, n_words),
            )
        )
    )


def _first_failed_rule(
    cascade: Sequence[Rule],
    text: Column,
    n_words: Column,
    precomputed: Sequence[Measure] = (),
) -> Column:
    """Return the name of the first failed rule, or null. `coalesce` short-circuits, so later rules are skipped."""
    failures = [
        F.when(_rejection_condition(rule, text, n_words, precomputed), rule.name)
        for rule in cascade
    ]
    return F.coalesce(*failures, F.lit(None).cast("string"))


def _rejection_condition(
    rule: Rule, text: Column, n_words: Column, precomputed: Sequence[Measure] = ()
) -> Column:
    if rule.measure is None:
        return rule.rejects(F.lit(None), n_words)
    if rule.measure in precomputed:
        return rule.rejects(F.col(rule.measure.__name__), n_words)
    return let(rule.measure(text), lambda value: rule.rejects(value, n_words))
