"""Tests for source mixing against reference implementations of water-filling and weighted fair queuing."""

import heapq
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest

from keelson.llm import queries
from keelson.llm.mixing import cycling_weights, mix_sources, named_weights
from tests.llm.corpus import (
    documents,
    has_no_python_udfs,
    make_edge_case_rows,
    reference_split_words,
    generate_text,
)
from tests.support import NOON, assert_same_rows, collect_column, make_df, collect_rows


def reference_targets(
    sizes: Counter, weights: dict, budget: float, epochs: int = 3
) -> dict:
    capped_targets = {}
    while uncapped := sizes.keys() - capped_targets.keys():
        level = (budget - sum(capped_targets.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: epochs * sizes[source]
            for source in uncapped
            if level * weights[source] > epochs * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: level * weights[source] for source in uncapped
            }
        capped_targets |= newly_capped
    return capped_targets


def reference_fair_queue(
    rows: list[dict], budget: float, epochs: int = 3
) -> list[dict]:
    """Schedule rows one at a time by earliest virtual finish time, reusing the operator's per-source shuffle order."""
    queues = defaultdict(list)
    heap = []
    consumed = Counter()
    schedule = []
    for row in sorted(rows, key=lambda row: row["served"]):
        queues[row["source"]] += [row] if row["size"] else []
    pending = {source: iter(queue * epochs) for source, queue in queues.items()}

    def push_next(source: str | None) -> None:
        if (row := next(pending[source], None)) and consumed[source] < row["target"]:
            heapq.heappush(
                heap,
                ((consumed[source] + row["size"]) / row["target"], row["digest"], row),
            )

    for source in pending:
        push_next(source)
    while heap and consumed.total() + heap[0][2]["size"] <= budget:
        schedule.append(row := heapq.heappop(heap)[2])
        consumed[row["source"]] += row["size"]
        push_next(row["source"])
    return schedule


def sum_by_source(rows: list[dict], column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row[column]
    return totals


def assert_mixed_by_cycle(report: list[dict]) -> None:
    sizes = sum_by_source(report, "size")
    sampled_sizes = sum_by_source(report, "taken")
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: i % 3 + 1 for i, source in enumerate(sorted_sources)},
        sizes.total(),
    )
    for row in report:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
    for source, target in targets.items():
        source_rows = [row for row in report if row["source"] == source and row["size"]]
        assert abs(sampled_sizes[source] - target) < max(
            (row["size"] for row in source_rows), default=1
        )
        assert len({row["copies"] for row in source_rows}) <= 2
    assert sampled_sizes.total() <= sizes.total()


def make_skewed_rows() -> list[tuple]:
    sources = (
        ["hot"] * 150 + ["Zeta"] * 40 + ["émile"] * 25 + ["tiny"] * 2 + [None] * 20
    )
    return [
        (doc_id, generate_text(doc_id, 10 + doc_id % 17), source)
        for doc_id, source in enumerate(sources)
    ]


def test_sample_corpus_matches_reference_targets(spark, sample_dir):
    assert_mixed_by_cycle(collect_rows(queries.source_mix(spark, sample_dir)))


def test_handles_edge_case_rows_regardless_of_input_order(spark, many_partitions):
    rows = (
        [row for row in make_edge_case_rows() if row[0] != 6]
        + make_skewed_rows()
        + [(500, "", "wordless")]
    )
    mix = mix_sources(documents(spark, rows), cycling_weights([1, 2, 3]))
    report = collect_rows(mix.report())
    mixed_rows = collect_rows(mix.documents())
    assert Counter((row["doc_id"], row["size"]) for row in report) == Counter(
        (doc_id, len(reference_split_words(text))) for doc_id, text, _ in rows
    )
    assert_mixed_by_cycle(report)
    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(
        row["doc_id"] for row in report for _ in range(row["copies"])
    )
    assert mix.documents().columns == mix.docs.columns and {
        row["position"] for row in mixed_rows
    } == {"mine"}
    assert has_no_python_udfs(mix.report()) and has_no_python_udfs(mix.documents())
    assert (
        collect_rows(
            mix_sources(
                documents(spark, rows[::-1]).repartition(5), cycling_weights([1, 2, 3])
            ).documents()
        )
        == mixed_rows
    )


def test_every_schedule_prefix_respects_source_weights(spark, many_partitions):
    weights = {"hot": 1, "Zeta": 2, None: 1}
    mix = mix_sources(
        documents(spark, make_skewed_rows()),
        named_weights(weights),
        budget_share=0.5,
        max_epochs=2,
    )
    schedule = sorted(collect_rows(mix.schedule), key=lambda row: row["position"])
    assert [row["position"] for row in schedule] == list(range(1, len(schedule) + 1))
    assert [row["finish"] for row in schedule] == sorted(
        row["finish"] for row in schedule
    )
    assert [row["mixed_size"] for row in schedule] == list(
        accumulate(row["size"] for row in schedule)
    )
    budget = 0.5 * sum(
        len(reference_split_words(text)) for _, text, _ in make_skewed_rows()
    )
    max_doc_size = 26
    assert budget - max_doc_size < schedule[-1]["mixed_size"] <= budget
    for length in range(1, len(schedule)):
        sizes = sum_by_source(schedule[:length], "size")
        assert sizes.keys() <= weights.keys()
        assert all(
            abs(sizes[source] - sizes.total() * weight / 4) <= max_doc_size
            for source, weight in weights.items()
        )


def test_mix_matches_reference_fair_queue(spark, many_partitions):
    mix = mix_sources(documents(spark, make_skewed_rows()), cycling_weights([1, 2, 3]))
    queued = collect_rows(mix.queues)
    expected = reference_fair_queue(queued, sum(row["size"] for row in queued))
    assert collect_column(mix.documents("position"), "doc_id", "position") == [
        row["doc_id"] for row in expected
    ]
    sampled_sizes = Counter(
        row["doc_id"] for row in expected for _ in range(row["size"])
    )
    assert collect_column(mix.report(), "taken", "doc_id") == [
        sampled_sizes[doc_id] for doc_id in range(len(queued))
    ]


def test_rows_differing_by_one_microsecond_remain_distinct(spark):
    times = [
        (NOON + timedelta(microseconds=a), NOON + timedelta(microseconds=b))
        for a, b in [(0, 0), (0, 1), (1, 0)]
    ]
    schema = (
        "doc_id long, text string, source string, seen timestamp, made timestamp_ntz"
    )
    docs_df = make_df(spark, schema, [(1, "same text", "a", *pair) for pair in times])
    assert_same_rows(mix_sources(docs_df, named_weights({"a": 1})).documents(), docs_df)


def test_handles_empty_input(spark):
    mix = mix_sources(documents(spark, []), cycling_weights([1, 2, 3]))
    assert collect_rows(mix.report()) == collect_rows(mix.documents()) == []


def test_budget_above_corpus_size_selects_all_non_empty_documents(spark):
    docs_df = documents(spark, make_edge_case_rows())
    mix = mix_sources(
        docs_df, named_weights({}, others=1), budget_share=5, max_epochs=1
    )
    assert_same_rows(
        mix.documents(),
        [row for row in collect_rows(docs_df) if reference_split_words(row["text"])],
    )
