"""Tests for global row ordering across partitions and files."""

import random

from pyspark.sql import functions as F

from keelson.llm.ordering import with_cyclic_lead, with_write_order
from keelson.llm.tables import stored
from tests.llm.corpus import documents
from tests.support import collect_column, make_df, collect_rows


def test_recovers_write_order_when_files_are_read_out_of_order(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, random.Random(doc_id).randbytes(doc_id).hex(), None)
            for doc_id in range(300)
        ],
    )
    sorted_df = (
        docs_df.withColumn("_metadata", F.lit(0))
        .repartitionByRange(6, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    stored_df = stored(sorted_df)
    assert [row["doc_id"] for row in collect_rows(stored_df)] != list(range(300))
    for df in (stored_df, sorted_df):
        numbered_df = with_write_order(df)
        assert (
            collect_column(numbered_df, "position", "doc_id") == list(range(1, 301))
            and numbered_df.columns == df.columns
        )


def test_write_order_handles_empty_input(spark):
    assert collect_rows(with_write_order(stored(documents(spark, [])))) == []


def test_cyclic_lead_crosses_range_partitions_and_wraps_around(spark):
    rng = random.Random(1)
    keys = sorted(rng.sample(range(-(10**6), 10**6), 2_000))
    df = make_df(
        spark,
        "key long, bytes long",
        [(key, rng.choice([None, 1, 50_000])) for key in keys],
    ).repartition(5)
    result_df = with_cyclic_lead(df, [F.col("key")], ["key"], F.col("bytes"))
    assert collect_column(result_df, "next_key", "key") == [*keys[1:], keys[0]]
