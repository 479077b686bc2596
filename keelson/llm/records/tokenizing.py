"""Batch text encoding with the `tokenizers` library, with a cache to avoid re-encoding frequent words."""

from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keelson.llm import arrays

# A worker clears its cache once the cached words and their token ids exceed this size.
WORD_CACHE_BYTES = 64 << 20

_WORD_BATCH_SIZE = 256
_ID_LIST_TYPE = pa.list_(pa.int32())


class TextEncoder:
    """Encodes whole texts with any tokenizer, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        return pa.array(
            [self._encode(text.as_py()).ids for text in texts], _ID_LIST_TYPE
        )

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)


class WordEncoder(TextEncoder):
    """Produces the same token ids as `TextEncoder` several times faster by caching them per word.

    The tokenizer must drop whitespace and never emit a token that spans it. A text's ids are then the concatenation
    of its words' ids, and each worker only calls the tokenizer on cache misses.
    """

    def __init__(self, tokenizer_path: str, max_cache_bytes: int = WORD_CACHE_BYTES):
        super().__init__(tokenizer_path)
        self._known_word_bytes = max_cache_bytes
        self._forget()
        probe = pa.array([" One  two's,\tthree\r\n\n4 5\x0b-\x0c- "])
        if self(probe) != super().__call__(probe):
            raise ValueError(
                "this tokenizer's ids depend on white space; use a TextEncoder"
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        if self._words.nbytes + self._ids.nbytes > self._known_word_bytes:
            self._forget()
        words = arrays.split_words(texts.cast(pa.string()))
        # Build the hash table from the batch's words and probe it with the cached ones to keep it small.
        batch_indices = pc.index_in(self._words, words.distinct)
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        new_words = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._encode_words(new_words[i : i + _WORD_BATCH_SIZE])
            for i in range(0, len(new_words), _WORD_BATCH_SIZE)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        ids, offsets = arrays.flat_lists(
            self._ids.take(cache_indices).take(words.codes)
        )
        return arrays.to_list_array(ids, offsets[words.offsets])

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _ID_LIST_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode the words as a single text, then group the ids by word using the token start offsets."""
        encoding = self._encode(" ".join(words.to_pylist()))
        word_starts = arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        return arrays.to_list_array(
            np.array(encoding.ids, np.int32), np.searchsorted(token_starts, word_starts)
        )
