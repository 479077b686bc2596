"""Tests for the corpus jobs CLI."""

import pytest
from pyspark.errors import AnalysisException

from keelson.llm.cli import JOBS, main
from keelson.llm.tables import read_corpus_table


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("document_fingerprints", "documents", "doc_id"),
        ("formatted_conversations", "conversations", "conv_id"),
    ],
)
def test_job_saves_all_rows_and_fails_if_output_exists(
    spark, sample_dir, tmp_path, job, table, key
):
    args = [job, sample_dir, "--save", str(tmp_path / "out")]
    main(args)
    saved_keys = spark.read.parquet(args[-1]).select(key)
    expected_keys = read_corpus_table(spark, sample_dir, table).select(key).distinct()
    assert sorted(saved_keys.collect()) == sorted(expected_keys.collect())
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
