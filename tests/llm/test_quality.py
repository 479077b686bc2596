"""Tests for quality rules against Python and SQL references, and for rule ordering and short-circuit evaluation."""

from collections import Counter

from pyspark.sql import functions as F

from keelson.llm import quality, queries, sql
from keelson.llm.quality import Rule, RuleEstimate
from tests.llm.corpus import (
    documents,
    has_no_python_udfs,
    make_numbered_documents,
    make_edge_case_rows,
    reference_split_words,
    generate_text,
)
from tests.llm.sample import fetch_sql_rows
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_by_key,
    collect_rows,
    read_raw_rows,
)

QUALITY_METRICS = [
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
]


def reference_metrics(text: str | None) -> dict:
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                pos + offset
                for pos, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def test_metrics_match_reference_on_edge_case_rows(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c d a b c",
        "ab c d a bc d",
        "x\nx\n \n \nx\r\nX",
        "<#1> & 5%",
    ]
    rows = make_edge_case_rows() + [(0, text, None) for text in texts]
    actual = collect_rows(
        quality.evaluate_quality(documents(spark, rows), report=QUALITY_METRICS)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row.items() >= reference_metrics(row["text"]).items()
        assert row["kept"] == (row["n_words"] >= 50) == (row["rejected_by"] is None)


def test_rules_reject_violations_and_accept_boundary_values(spark):
    words = reference_split_words(generate_text(1, 100))
    violations_by_rule = {
        "too_short": generate_text(2, 49),
        "repeated_phrases": " ".join(words[:26] * 2 + words[52:]),
        "repeated_lines": "\n".join(
            [generate_text(3, 60), *(f"{'z' * 40}\n{word}" for word in words[:8])]
        ),
        "symbols": " ".join(words) + "#" * 11,
        "word_length": " ".join(word * 3 for word in words),
        "capitals": " ".join(words).upper(),
        "few_letters": " ".join(
            words[:69] + [str(number) for number in range(1000, 1031)]
        ),
    }
    boundary_texts = [
        generate_text(2, 50),
        " ".join(words[:25] * 2 + words[50:]),
        " ".join(words) + "#" * 10,
    ]
    result_df = quality.evaluate_quality(
        make_numbered_documents(spark, [*violations_by_rule.values(), *boundary_texts])
    )
    assert collect_column(result_df, "rejected_by", "doc_id") == [
        *violations_by_rule,
        None,
        None,
        None,
    ]


def test_rules_are_ordered_by_rejections_per_second():
    rule_stats = {
        "dear": (0.5, 10),
        "idle_dear": (0, 2),
        "idle": (0, 1),
        "cheap": (0.1, 0.1),
        "sharp": (0.9, 1),
    }
    estimates = [
        RuleEstimate(Rule(name, None, None), *stats)
        for name, stats in rule_stats.items()
    ]
    assert [rule.name for rule in quality.order_rules_by_efficiency(estimates)] == [
        "cheap",
        "sharp",
        "dear",
        "idle",
        "idle_dear",
    ]


def test_estimates_rule_selectivity_from_sample(spark):
    docs_df = make_numbered_documents(spark, ["short"] * 3 + [generate_text(1)])
    estimates = quality.estimate_rules(
        docs_df, [quality.REPEATED_PHRASES, quality.TOO_SHORT]
    )
    assert [estimate.rejected_share for estimate in estimates] == [0, 0.75]
    assert quality.order_rules_by_efficiency(estimates)[0] == quality.TOO_SHORT


def test_evaluation_short_circuits_after_first_rejection(spark, monkeypatch):
    raising_rule = Rule(
        "trap",
        lambda text: F.assert_true(text != "short").isNull(),
        lambda passed, _: ~passed,
    )
    estimates = [
        RuleEstimate(raising_rule, 0.1, 1),
        RuleEstimate(quality.TOO_SHORT, 0.5, 1),
    ]
    monkeypatch.setattr(quality, "estimate_rules", lambda *_: estimates)
    docs_df = make_numbered_documents(spark, ["short", generate_text(1)])
    assert collect_column(quality.evaluate_quality(docs_df), "kept", "doc_id") == [
        False,
        True,
    ]
    assert collect_column(quality.drop_low_quality(docs_df), "doc_id") == [1]


def test_drop_low_quality_preserves_passing_rows_and_schema(spark):
    docs_df = documents(spark, make_edge_case_rows())
    filtered_df = quality.drop_low_quality(docs_df)
    assert_same_rows(
        filtered_df,
        [
            row
            for row in collect_rows(docs_df)
            if len(reference_split_words(row["text"])) >= 50
        ],
    )
    assert has_no_python_udfs(filtered_df)


def test_handles_empty_input(spark):
    assert quality.evaluate_quality(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference_sql_and_labels(spark, sample_dir):
    verdicts = collect_by_key(queries.quality_verdicts(spark, sample_dir), "doc_id")
    assert_same_rows(
        list(verdicts.values()), fetch_sql_rows(sample_dir, sql.QUALITY_VERDICTS)
    )
    labeled_verdicts = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in read_raw_rows(sample_dir, "labels")
    ]
    label_matches = [
        verdict["kept"] == label
        for verdict, label in labeled_verdicts
        if not verdict["base_failed"]
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches) > 0
