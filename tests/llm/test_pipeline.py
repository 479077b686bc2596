"""End-to-end tests for the corpus pipeline."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from keelson.llm.mixing import mix_sources
from keelson.llm.queries import SOURCE_WEIGHTS
from keelson.llm.tables import stored
from keelson.scratch import get_scratch_root
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_split_words,
    generate_text,
)
from tests.support import collect_column, to_local_path, collect_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path, model_path):
    clean_rows = [
        (100 + n, generate_text(100 + n), "a" if n < 40 else "b") for n in range(44)
    ]
    dirty_rows = [
        (200, generate_text(100) + " one more", "a"),
        (201, generate_text(101).title(), "b"),
        (202, generate_text(300).replace(" ", " $$ "), "a"),
    ]
    docs_df = documents(
        spark,
        [row for row in make_edge_case_rows() if row[0] != 6] + clean_rows + dirty_rows,
    )
    columns, outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        outputs.append(collect_rows(docs_df))
    filtered, deduplicated, mixed, encoded = (
        Counter(row["doc_id"] for row in rows) for rows in outputs
    )

    assert deduplicated == Counter([-(2**63), None, 8, *range(100, 144)])
    assert filtered == deduplicated + Counter([8, 9, 200, 201])
    assert mixed == encoded and mixed.keys() < deduplicated.keys() and mixed[143] == 3
    assert (
        0
        <= sum(len(reference_split_words(row["text"])) for row in outputs[1])
        - 120 * mixed.total()
        < 120
    )
    processor = SentencePieceProcessor(model_file=model_path)
    assert all(
        row["token_ids"] == processor.encode(row["text"]) and row["digest"] == "mine"
        for row in outputs[3]
    )
    assert not list(to_local_path(get_scratch_root(spark)).glob("work-*"))


def test_output_positions_follow_mix_schedule(spark, tmp_path, many_partitions):
    rows = [(6, generate_text(6, 60_000), "c")] + [
        (100 + n, generate_text(n, 60 + 37 * n), "abc"[n % 3]) for n in range(90)
    ]
    docs_df = documents(spark, rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    schedule = collect_column(
        mix_sources(docs_df, SOURCE_WEIGHTS).schedule, "doc_id", "position"
    )
    assert (
        collect_column(encoded_df, "doc_id", "position") == schedule
        and 6 in schedule
        and len(encoded_df.inputFiles()) > 1
    )
    assert collect_column(encoded_df, "position", "position") == list(
        range(1, len(schedule) + 1)
    )


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.count() == 0 and "round_trip" in encoded_df.columns
