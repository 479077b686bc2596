"""Build a tokenised training mix from raw documents: quality filtering, near-deduplication, mixing and encoding.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
rows of `docs` with their columns unchanged, so extra columns of any name pass through. Empty input produces empty
output, and no stage truncates text, regardless of its length.
"""

from pyspark.sql import DataFrame, SparkSession

from keelson.llm.mixing import mix_sources
from keelson.llm.near_duplicates.groups import drop_near_duplicates
from keelson.llm.ordering import with_write_order
from keelson.llm.pieces.coding import encode_pieces
from keelson.llm.quality import drop_low_quality
from keelson.llm.queries import SOURCE_WEIGHTS, get_piece_model_path
from keelson.llm.tables import read_corpus_table, stored, working_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    There is no maximum length and thresholds are inclusive. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts with at least 80% similarity on five-word shingles, including exact duplicate rows.

    Each group keeps the row with the smallest id (nulls last). Ties are broken by a hash of the text.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample a mix with the same word count as the input, ordered so that every prefix matches the target weights.

    A document appears at most three times, and null counts as a source. Ties in finish time are broken by a row hash.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `position`, `token_ids`, `n_tokens` and `round_trip`, replacing any existing columns with those names.

    `position` is the row's 1-based index in the mix and is unique even for duplicate rows. Sort by it to train in mix
    order. Null text produces no tokens.
    """
    return encode_pieces(with_write_order(docs), get_piece_model_path())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet in shared scratch space.

    Only the final result is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with working_tables(spark) as store:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
