"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import quality
from keelson.llm.chat import format_in_parts
from keelson.llm.fill_in_middle import (
    LINES,
    Infilling,
    fill_in_middle,
    restore_original_text,
)
from keelson.llm.fingerprints import fingerprint_documents
from keelson.llm.html.extraction import extract_main_text
from keelson.llm.language_model.model import train_and_score
from keelson.llm.licenses import join_labels, scan_licenses
from keelson.llm.mixing import cycling_weights, mix_sources
from keelson.llm.near_duplicates.groups import group_near_duplicates
from keelson.llm.near_duplicates.signatures import Similarity
from keelson.llm.pieces.coding import encode_pieces
from keelson.llm.records.record_set import write_documents
from keelson.llm.records.tokenizing import WordEncoder
from keelson.llm.search.index import build_index
from keelson.llm.search.scoring import Bm25
from keelson.llm.tables import read_corpus_table
from keelson.llm.token_counts import count_tokens, read_word_pieces

SOURCE_WEIGHTS = cycling_weights([1, 2, 3])
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
RECORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
INFILLING = Infilling(LINES, rate_percent=100, spm_percent=50, seed=7)
SEARCH_SCORING = Bm25(k1_tenths=8, b_percent=75)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)


def get_piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production SentencePiece model."""
    return get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    encoded = encode_pieces(
        _read_documents(spark, data_dir), get_piece_model_path(tokenizer_dir)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out one in seven documents."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = train_and_score(_read_documents(spark, data_dir), training=~held_out)
    metric_cols = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select("doc_id", held_out.alias("held_out"), *metric_cols)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), Similarity(shingle_words=3, percent=85)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", "n_chars", "content_path", "by_consensus"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's license notices, and separately report exact matches of the three most common phrases."""
    base_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        "labels",
        "score",
        "notices",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with loss spans, splitting very long ones into parts."""
    return format_in_parts(read_corpus_table(spark, data_dir, "conversations"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    return fingerprint_documents(_read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens by greedy word-piece matching against the production vocabulary."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        read_word_pieces(get_piece_model_path(tokenizer_dir)),
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a source mixture the size of the corpus."""
    report = mix_sources(_read_documents(spark, data_dir), SOURCE_WEIGHTS).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic measures, whether it is too short or repetitive, and whether it passes all rules."""
    measures = [
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    ]
    evaluated = quality.evaluate_quality(
        _read_documents(spark, data_dir), report=measures
    )
    counts = F.col("n_repeat_words"), F.col("n_words")
    base_failed = quality.TOO_SHORT.rejects(*counts) | quality.REPEATED_PHRASES.rejects(
        *counts
    )
    measure_cols = [measure.__name__ for measure in measures]
    return evaluated.select(
        "doc_id", "n_words", *measure_cols, base_failed.alias("base_failed"), "kept"
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids as a binary record, then read the records back and summarize each one."""
    encoder = WordEncoder(get_tokenizer_path(RECORD_TOKENIZER, tokenizer_dir))
    record_set = write_documents(
        _read_documents(spark, data_dir), encoder, output_dir, END_OF_DOCUMENT_ID
    )
    return record_set.read(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move a span of each document's lines to the end for fill-in-the-middle training."""
    infilled = fill_in_middle(_read_documents(spark, data_dir), INFILLING)
    return infilled.select(
        "doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each infilled document's split points, with SHA-256 digests of its output and of the restored text."""
    return infilled_documents(spark, data_dir).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(
            restore_original_text(F.col("output"), F.col("form"), INFILLING), 256
        ).alias("restored_sha256"),
    )


def benchmark_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the documents and return the top 10 BM25 matches for each benchmark item."""
    index = build_index(_read_documents(spark, data_dir), output_dir)
    hits = index.search(
        read_corpus_table(spark, data_dir, "benchmark"),
        10,
        SEARCH_SCORING,
        query_id="item_id",
    )
    return hits.withColumnRenamed("query_id", "item_id")
