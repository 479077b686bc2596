"""Encode texts as blocks of token ids. An id is the token's 1-based training frequency rank; 0 is out of vocabulary.

The vocabulary grows with the corpus, so it is kept as a DataFrame. Each block joins only its distinct words to it,
which limits skew: even the most frequent word has just one row per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm import arrays
from keelson.llm.language_model.packing import pack, unpack
from keelson.llm.running import with_running_totals
from keelson.llm.tables import Store
from keelson.llm.text import null_to_empty

# End-of-text token. It is whitespace, so it cannot collide with a word.
END_TOKEN = "\n"

_BLOCK_COLUMNS = ["block", "doc_ids", "trains", "lengths", "tokens"]


def build_word_blocks(
    docs: DataFrame, doc_id: str, text: str, is_training: Column, block_bytes: int
) -> DataFrame:
    """Tokenise into one row per block of whole texts. `tokens` index its `words`; `counts` cover training texts only.

    Materialise the result before reusing it, since `block` ids are non-deterministic.
    """

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_word_block(batch[part])
                for part in arrays.text_slices(batch["text"], block_bytes)
            )

    rows = docs.select(doc_id, is_training.eqNullSafe(True), null_to_empty(text)).toDF(
        "doc_id", "trains", "text"
    )
    schema = (
        f"doc_ids array<{rows.schema['doc_id'].dataType.simpleString()}>, trains array<boolean>, lengths array<long>, "
        "tokens binary, words array<string>, counts array<long>"
    )
    return rows.mapInArrow(split_into_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _build_word_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = arrays.split_words(pc.ascii_lower(docs["text"]))
    tokens = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    lengths = np.diff(words.offsets) + 1
    is_training = np.repeat(docs["trains"].to_numpy(zero_copy_only=False), lengths)

    def to_list_row(items: np.ndarray | pa.Array) -> pa.Array:
        return arrays.to_list_array(items, [0, len(items)])

    return pa.record_batch(
        {
            "doc_ids": to_list_row(docs["doc_id"]),
            "trains": to_list_row(docs["trains"]),
            "lengths": to_list_row(lengths),
            "tokens": pa.array([pack([tokens])]),
            "words": to_list_row(
                pa.concat_arrays(
                    [words.distinct.cast(pa.string()), pa.array([END_TOKEN])]
                )
            ),
            "counts": to_list_row(
                np.bincount(tokens[is_training], minlength=len(words.distinct) + 1)
            ),
        }
    )


def build_vocabulary(blocks: DataFrame, store: Store) -> DataFrame:
    """Build the vocabulary of the training texts, with columns `word`, `count` and `id`."""
    block_counts = blocks.select(F.inline(F.arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    word_counts = store(
        block_counts.groupBy(F.col("words").alias("word")).agg(
            F.sum("counts").alias("count")
        )
    )
    return with_running_totals(
        word_counts, [F.desc("count"), "word"], {"id": F.lit(1)}, store=store
    )


def encode_blocks(blocks: DataFrame, vocabulary: DataFrame, store: Store) -> DataFrame:
    """Replace the block-local codes in `tokens` with vocabulary ids."""

    def remap_tokens(block: pa.Table, id_lookup: pa.Table) -> pa.Table:
        (codes,) = unpack(block["tokens"][0].as_py())
        ids = np.zeros(codes.max() + 1, np.int64)
        ids[id_lookup["code"].to_numpy()] = id_lookup["id"].to_numpy()
        return block.set_column(
            _BLOCK_COLUMNS.index("tokens"), "tokens", pa.array([pack([ids[codes]])])
        )

    words = blocks.select("block", F.posexplode("words").alias("code", "word"))
    id_lookup = store(words.join(vocabulary, "word").select("block", "code", "id"))
    projected = blocks.select(*_BLOCK_COLUMNS)
    return (
        projected.groupBy("block")
        .cogroup(id_lookup.groupBy("block"))
        .applyInArrow(remap_tokens, projected.schema)
    )


def block_trigrams(tokens: bytes, lengths: np.ndarray) -> np.ndarray:
    """Return three rows holding the previous, current and next token id at each position.

    The end token also precedes a text's first token. It is followed by 0, which never appears in a trie.
    """
    (ids,) = unpack(tokens)
    grams = np.stack([np.roll(ids, 1), ids, np.roll(ids, -1)])
    grams[2, np.cumsum(lengths) - 1] = 0
    return grams
