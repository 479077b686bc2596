"""Train a trigram model on every n-gram in a corpus and score documents with it.

The model grows with the corpus, so it is never broadcast or collected. It is stored as a directory of size-bounded
tries, and trigrams are shuffled to them: each text block sends its distinct trigrams in a bounded number of packed
messages and receives three bytes per trigram.

Tokenisation lowercases A-Z, splits the text into words and appends one end token. Null text is treated as empty, so it
has only the end token. Documents are scored in full, ids may be null or duplicated, duplicate rows are counted and
scored independently, and other columns are ignored. Empty input gives an empty result, and a model trained on no data
returns scores of 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import arrays
from keelson.llm.language_model import exchange, shards
from keelson.llm.language_model.layout import Layout
from keelson.llm.language_model.trie import write_trie
from keelson.llm.language_model.vocabulary import (
    END_TOKEN,
    block_trigrams,
    encode_blocks,
    build_vocabulary,
    build_word_blocks,
)
from keelson.llm.shipping import broadcast
from keelson.llm.tables import Store, stored, working_tables
from keelson.scratch import new_scratch_path
from keelson.sources.files import Folder

# A hot pair must account for more than 1 / MAX_HOT_PAIRS of all tokens, which caps the number of hot pairs.
MAX_HOT_PAIRS = 1_000_000

_LAYOUT_FILE = "layout.json"
_VOCABULARY = "vocabulary"
_TRIES = "tries"
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Training and scoring options. Higher `smoothing` gives shorter contexts more weight; tune it on held-out data.

    The other options only affect resource usage. A task needs about 25 bytes per block byte and 150 bytes per shard
    token, and a block sends at most `fan_out` messages. Scoring runs in `waves` sequential passes, and only one pass
    has messages on disk at a time.
    """

    smoothing: float = 10.0
    block_bytes: int = 8 << 20
    shard_tokens: int = 1_500_000
    waves: int = 2
    fan_out: int = 512

    def __post_init__(self):
        if (
            min(
                self.smoothing,
                self.block_bytes,
                self.shard_tokens,
                self.waves,
                self.fan_out - 1,
            )
            < 1
        ):
            raise ValueError("all settings must be at least 1, and fan_out at least 2")


class LanguageModel:
    """A trained model stored in a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._tries = Folder(spark, f"{path}/{_TRIES}").uri
        self.layout = Layout.from_json(Folder(spark, path).read_text(_LAYOUT_FILE))
        self.vocabulary = spark.read.parquet(f"{path}/{_VOCABULARY}")

    def score(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        config: LanguageModelConfig = LanguageModelConfig(),
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row.

        Both scores are log10 probabilities: `base_score` uses add-one smoothed unigrams, and `score` the full model.
        """
        with working_tables(docs.sparkSession) as store:
            word_blocks = store(
                build_word_blocks(
                    docs, id_col, text_col, F.lit(False), config.block_bytes
                )
            )
            return self.score_blocks(
                store(encode_blocks(word_blocks, self.vocabulary, store)), config
            )

    def score_blocks(self, blocks: DataFrame, config: LanguageModelConfig) -> DataFrame:
        """Score blocks already encoded with this model's token ids. Return the same columns as `score`."""
        wave_col = F.pmod(
            F.shiftright("block", 33) + F.col("block"), F.lit(config.waves)
        )
        results = []
        hops = exchange.group_sizes(self.layout.n_shards, config.fan_out)
        for wave in range(config.waves):
            with working_tables(blocks.sparkSession) as store:
                results.append(
                    stored(
                        _score(
                            blocks.filter(wave_col == wave),
                            self.layout,
                            self._tries,
                            hops,
                            store,
                        )
                    )
                )
        return reduce(DataFrame.union, results).withColumn(
            "train_tokens", F.lit(self.layout.n_tokens).cast("long")
        )


def train_language_model(
    docs: DataFrame,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    config: LanguageModelConfig = LanguageModelConfig(),
) -> LanguageModel:
    """Train on all documents and save the model to the new directory `path` (by default in shared scratch space)."""
    with working_tables(docs.sparkSession) as store:
        return _train(
            build_word_blocks(docs, id_col, text_col, F.lit(True), config.block_bytes),
            path,
            config,
            store,
        )[0]


def train_and_score(
    docs: DataFrame,
    training: Column,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows where `training` is true and score all rows, scanning the input only once."""
    with working_tables(docs.sparkSession) as store:
        model, blocks = _train(
            build_word_blocks(docs, id_col, text_col, training, config.block_bytes),
            path,
            config,
            store,
        )
        return model.score_blocks(blocks, config)


def _train(
    word_blocks: DataFrame, path: str | None, config: LanguageModelConfig, store: Store
) -> tuple[LanguageModel, DataFrame]:
    spark = word_blocks.sparkSession
    model_dir = Folder(spark, path or new_scratch_path(spark, "language-model"))
    with working_tables(spark) as temp_store:
        word_blocks = temp_store(word_blocks)
        vocabulary = stored(
            build_vocabulary(word_blocks, temp_store), model_dir.path_of(_VOCABULARY)
        )
        blocks = store(encode_blocks(word_blocks, vocabulary, temp_store))
    layout = _plan_layout(vocabulary, blocks, config)
    model_dir.make_folder(_TRIES)
    hops = exchange.group_sizes(layout.n_shards, config.fan_out)
    _build_tries(blocks, layout, Folder(spark, model_dir.path_of(_TRIES)).uri, hops)
    model_dir.write_text(_LAYOUT_FILE, layout.to_json())
    return LanguageModel(spark, model_dir.path), blocks


def _training_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for tokens, lengths, training_flags in zip(
            batch["tokens"], batch["lengths"], batch["trains"]
        ):
            lengths = lengths.values.to_numpy()
            is_training = np.repeat(
                training_flags.values.to_numpy(zero_copy_only=False), lengths
            )
            yield block_trigrams(tokens.as_py(), lengths).compress(is_training, axis=1)


def _collect_sorted_columns(small_df: DataFrame) -> list[np.ndarray]:
    table = small_df.toArrow()
    return [
        column.to_numpy()
        for column in table.sort_by(
            [(name, "ascending") for name in table.column_names]
        ).columns
    ]


def _plan_layout(
    vocabulary: DataFrame, blocks: DataFrame, config: LanguageModelConfig
) -> Layout:
    end_id = F.max(F.when(F.col("word") == END_TOKEN, F.col("id")).otherwise(0))
    steps = vocabulary.groupBy("count").agg(
        F.min("id").alias("id"), F.count("*").alias("n"), end_id.alias("end_id")
    )
    step_ids, step_counts, step_sizes, end_ids = _collect_sorted_columns(
        steps.select("id", "count", "n", "end_id")
    )
    n_tokens = int(step_counts @ step_sizes)
    hot_threshold = max(config.shard_tokens // 8, n_tokens // MAX_HOT_PAIRS, 1)
    n_hot_words = int(step_sizes[step_counts > hot_threshold].sum())

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trigrams in _training_trigrams(batches):
            pairs = trigrams[:2, np.maximum(trigrams[0], trigrams[1]) <= n_hot_words]
            ranks, unique_idx = arrays.rank_rows(pairs)
            yield pa.record_batch(
                {
                    "first": pairs[0, unique_idx],
                    "second": pairs[1, unique_idx],
                    "n": np.bincount(ranks),
                }
            )

    pairs = blocks.mapInArrow(count_pairs, "first long, second long, n long").groupBy(
        "first", "second"
    )
    hot_firsts, hot_seconds, hot_counts = _collect_sorted_columns(
        pairs.agg(F.sum("n").alias("n")).filter(F.col("n") > hot_threshold)
    )
    return Layout(
        smoothing=config.smoothing,
        n_tokens=n_tokens,
        n_words=int(step_sizes.sum()),
        end_id=int(end_ids.max(initial=0)),
        step_ids=step_ids,
        step_counts=step_counts,
        n_shards=n_tokens // config.shard_tokens + 1,
        hot_count=hot_threshold,
        hot_firsts=hot_firsts,
        hot_seconds=hot_seconds,
        hot_counts=hot_counts,
    )


def _build_tries(
    blocks: DataFrame, layout: Layout, trie_dir: str, hops: list[int]
) -> None:
    spark = blocks.sparkSession
    layout_bc = broadcast(spark, layout)

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trigrams in _training_trigrams(batches):
            routed = layout_bc.value.route(trigrams, hops[0])
            yield exchange.build_message_batch(0, routed, np.bincount(routed.ranks))

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        count_messages = (
            message.as_py()
            for batch in batches
            for message in batch["message"]
            if message.is_valid
        )
        write_trie(
            exchange.trie_path(trie_dir, shard),
            shards.build_trie_levels(layout_bc.value, shard, count_messages),
        )
        yield pa.record_batch({"shard": [shard]})

    # Build empty shards too, so that a missing file is always an error.
    all_shards = spark.range(layout.n_shards).selectExpr(
        "id AS shard", "CAST(NULL AS binary) AS message"
    )
    messages = exchange.shuffle_counts(
        blocks.mapInArrow(emit_counts, exchange.MESSAGE_COLUMNS), layout_bc, hops[1:]
    )
    messages.drop("block").union(all_shards).groupBy("shard").applyInArrow(
        build_shard, "shard long"
    ).count()


def _score(
    blocks: DataFrame, layout: Layout, trie_dir: str, hops: list[int], store: Store
) -> DataFrame:
    layout_bc = broadcast(blocks.sparkSession, layout)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, tokens, lengths in zip(
                batch["block"], batch["tokens"], batch["lengths"]
            ):
                trigrams = block_trigrams(tokens.as_py(), lengths.values.to_numpy())
                yield exchange.build_message_batch(
                    block_id.as_py(), layout_bc.value.route(trigrams, hops[0])
                )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        lengths = block["lengths"][0].values.to_numpy()
        trigrams = block_trigrams(block["tokens"][0].as_py(), lengths)
        codes = shards.decode_responses(
            responses.sort_by("shard")["message"].to_pylist()
        )
        codes = codes.take(layout_bc.value.route(trigrams, hops[0]).ranks, axis=1)
        scores = shards.score_block_texts(layout_bc.value, trigrams, lengths, codes)
        return pa.table({"doc_id": block["doc_ids"][0].values, **scores})

    responses = exchange.fetch_responses(
        blocks.mapInArrow(emit_requests, exchange.MESSAGE_COLUMNS),
        layout_bc,
        trie_dir,
        hops[1:],
        store,
    )
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(score_block, f"doc_id {id_type}, {_SCORE_SCHEMA}")
