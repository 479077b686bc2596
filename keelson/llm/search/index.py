"""Corpus indexing and top-k BM25 retrieval.

The index is a Parquet table with one row per block of documents, written without a shuffle. Queries are broadcast in
size-bounded batches. A first scan of the blocks' term lists computes a batch's document frequencies. In a second scan,
each task keeps a local top k per query and rescores only documents whose signature upper bound is competitive. Only
the frequencies and the local hits are shuffled, so neither common terms nor large groups of duplicates cause hot keys.

The second scan processes the files in waves of increasing size. A query's k-th score after one wave is the minimum
score for all tasks in the next, so the number of shuffled hits scales with the number of waves rather than tasks.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm import arrays
from keelson.llm.running import with_running_totals
from keelson.llm.search.blocks import (
    BLOCK_SCHEMA,
    IndexBlock,
    TopKCollector,
    Queries,
    build_block,
)
from keelson.llm.search.scoring import Bm25, extract_terms
from keelson.llm.tables import Store, stored, working_tables
from keelson.llm.text import column_named, null_to_empty
from keelson.scratch import new_scratch_path

BITS_PER_KEY = 12
# Text size limit per query batch, exceeded by less than one query. Bounds the data collected and broadcast.
QUERY_BATCH_BYTES = 2 << 20
# Each wave multiplies the total number of files searched by roughly this factor.
WAVE_GROWTH = 16

# Minimum size counted per document or query, which caps how many fit in a block or batch.
_LEAST_DOC_BYTES, _LEAST_QUERY_BYTES = 1024, 256
# Rows are megabytes in size, so Parquet must check the row group size after every row.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_HITS_SCHEMA = pa.schema(
    {"query": pa.int64(), "score": pa.int64(), "doc_id": pa.int64()}
)


def build_index(
    docs_df: DataFrame,
    path: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    bits_per_key: int = BITS_PER_KEY,
    block_bytes: int = arrays.BATCH_BYTES,
) -> "SearchIndex":
    """Index all document terms into the new directory `path`, which defaults to the shared scratch space.

    Null texts and texts without terms do not affect corpus statistics and never match. Texts are never truncated.
    IDs are integers and may be null or duplicated; each row is a separate document. Empty input produces an index that
    returns no hits. Other columns are ignored. `bits_per_key` and `block_bytes` do not affect results: more bits prune
    more documents, and a task needs tens of bytes of memory per byte of a block.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.maximum(
                pc.binary_length(batch["text"]).to_numpy(), _LEAST_DOC_BYTES
            )
            for block_slice in arrays.bounded_slices(sizes, block_bytes):
                yield build_block(
                    batch["doc_id"][block_slice],
                    batch["text"][block_slice],
                    bits_per_key,
                )

    path = path or new_scratch_path(docs_df.sparkSession, "search-index")
    df = docs_df.select(
        column_named(doc_id).cast("long"), null_to_empty(column_named(text))
    ).toDF("doc_id", "text")
    df.mapInArrow(index_partition, BLOCK_SCHEMA).write.options(
        **_SMALL_ROW_GROUPS
    ).parquet(path, compression="zstd")
    return SearchIndex(docs_df.sparkSession, path)


class SearchIndex:
    """Searches one or more `build_index` directories as a single corpus, which allows incremental indexing."""

    def __init__(self, spark: SparkSession, *paths: str):
        self.paths = paths
        self.blocks = spark.read.schema(BLOCK_SCHEMA).parquet(*paths)
        totals_df = self.blocks.agg(
            *[F.zeroifnull(F.sum(name)) for name in ("n_docs", "n_terms")]
        )
        self.n_docs, self.n_terms = totals_df.first()

    def search(
        self,
        queries_df: DataFrame,
        top_k: int = 10,
        scoring: Bm25 = Bm25(),
        query_id: str = "query_id",
        text: str = "text",
        batch_bytes: int = QUERY_BATCH_BYTES,
    ) -> DataFrame:
        """Return the exact `top_k` documents with a positive score for each query.

        The output columns are `query_id`, `rank` (1-based), `doc_id` and `score`.

        Repeated query terms count once per occurrence. Ties are broken by ascending ID, nulls last. Null queries and
        queries without indexed terms return no rows. Queries are never truncated. Query IDs may be null or duplicated;
        each row is a separate query. Empty input returns an empty result. Other columns are ignored.
        """
        if top_k < 1:
            raise ValueError("top must be at least 1")
        df = queries_df.select(
            F.monotonically_increasing_id(),
            column_named(query_id),
            null_to_empty(column_named(text)),
        )
        query_bytes = F.greatest(F.octet_length("text"), F.lit(_LEAST_QUERY_BYTES))
        with working_tables(queries_df.sparkSession) as store:
            df = store(df.toDF("query", "query_id", "text"))
            totals_df = with_running_totals(
                df, ["query"], {"so_far": query_bytes}, store=store
            )
            batched_df = store(
                totals_df.withColumn(
                    "batch", F.floor((F.col("so_far") - query_bytes) / batch_bytes)
                )
            )
            batch_ids = [
                row.batch for row in batched_df.select("batch").distinct().collect()
            ] or [0]
            batch_dfs = (
                batched_df.filter(F.col("batch") == batch_id) for batch_id in batch_ids
            )
            result_dfs = [
                stored(self._rank(batch_df, top_k, scoring, store))
                for batch_df in batch_dfs
            ]
        return reduce(DataFrame.union, result_dfs)

    def waves(self) -> list[DataFrame]:
        """Split the blocks into waves of increasing size. Each reads only its own pseudo-random subset of files."""
        bounds = [max(len(self.blocks.inputFiles()), 1)]
        while bounds[0]:
            bounds.insert(0, bounds[0] // WAVE_GROWTH)
        bucket = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(bounds[-1]))
        return [
            self.blocks.filter((bucket >= start) & (bucket < end))
            for start, end in zip(bounds, bounds[1:])
        ]

    def _weighted_terms(self, batch_df: DataFrame, scoring: Bm25) -> DataFrame:
        """Return `query`, `term` and `weight` for the query terms that can contribute to a score."""
        query_terms_df = batch_df.select(
            "query", F.explode(extract_terms(F.col("text"))).alias("term")
        )
        block_terms_df = self.blocks.select(
            F.inline(F.arrays_zip("terms", "n_holding"))
        ).toDF("term", "n_holding")
        matched_df = block_terms_df.join(
            F.broadcast(query_terms_df.select("term").distinct()), "term"
        )
        doc_freqs_df = matched_df.groupBy("term").agg(
            F.sum("n_holding").alias("n_holding")
        )
        weight = F.sum(scoring.weight(F.col("n_holding"), self.n_docs)).alias("weight")
        return (
            query_terms_df.join(doc_freqs_df, "term")
            .groupBy("query", "term")
            .agg(weight)
            .filter("weight > 0")
        )

    def _rank(
        self, batch_df: DataFrame, top_k: int, scoring: Bm25, store: Store
    ) -> DataFrame:
        terms_bc = batch_df.sparkSession.sparkContext.broadcast(
            self._weighted_terms(batch_df, scoring).toArrow()
        )
        corpus_size = self.n_docs, self.n_terms

        def search_partition(
            min_scores: dict[int, int], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            queries = Queries.of(terms_bc.value)
            collectors = [
                TopKCollector(top_k, min_scores.get(query, 1))
                for query in queries.numbers
            ]
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                damping = scoring.damping(
                    row["lengths"][0].values.to_numpy(), *corpus_size
                )
                IndexBlock(row, queries, damping).search(collectors)
            hits = [
                (query, *hit)
                for query, collector in zip(queries.numbers, collectors)
                for hit in collector.hits
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(hits, pa.struct(_HITS_SCHEMA))
            )

        def search_wave(wave_df: DataFrame, min_scores: dict[int, int]) -> DataFrame:
            blocks_df = wave_df.filter("n_docs > 0").drop("n_holding")
            return blocks_df.mapInArrow(
                partial(search_partition, min_scores),
                "query long, score long, doc_id long",
            )

        first_wave_df, *remaining_wave_dfs = self.waves()
        top_hits_df = _rank_top_hits(search_wave(first_wave_df, {}), top_k)
        for wave_df in remaining_wave_dfs:
            top_hits_df = store(top_hits_df)
            min_scores = dict(
                top_hits_df.filter(F.col("rank") == top_k)
                .select("query", "score")
                .collect()
            )
            top_hits_df = _rank_top_hits(
                top_hits_df.drop("rank").union(search_wave(wave_df, min_scores)), top_k
            )
        return top_hits_df.join(batch_df, "query").select(
            "query_id", "rank", "doc_id", "score"
        )


def _rank_top_hits(hits_df: DataFrame, top_k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    )
    return hits_df.withColumn("rank", rank).filter(F.col("rank") <= top_k)
