"""Encode text as SentencePiece token ids and decode ids back to text.

Each batch of texts is pre-tokenized into words at boundaries that no piece can span. Each distinct word is segmented
once, by a Viterbi search vectorized over words of equal length. There is no shuffle, and the only broadcast is the
vocabulary, whose size is fixed by the model file. The sentencepiece library is used only for normalization.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm import arrays
from keelson.llm.pieces.model_file import SPACE, PieceModel, read_piece_model
from keelson.llm.pieces.viterbi import NO_PIECE, Lattice, to_code_points
from keelson.llm.shipping import broadcast

# The text that SentencePiece decodes the unknown piece to.
_UNKNOWN_TEXT = " ⁇ "


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Tokenize text, adding `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text).

    The ids match the sentencepiece library's, without BOS or EOS tokens. The round trip fails where the model is
    lossy: on text changed by normalization, on out-of-vocabulary characters, and on its whitespace marker U+2581.

    Null text is treated as empty and has no tokens. Texts and words are never truncated, duplicate rows are encoded
    independently, and empty input gives empty output. Ties between segmentations go to the one with the longest final
    piece. Existing columns with the output names are replaced.
    """
    model = read_piece_model(model_path)
    tokenizer = broadcast(docs.sparkSession, (Encoder(model), Decoder(model)))

    def encode(texts: pa.Array) -> pa.Array:
        encoder, decoder = tokenizer.value
        token_ids = encoder.encode(texts)
        return arrays.to_struct_array(
            token_ids=token_ids, round_trip=pc.equal(decoder.decode(token_ids), texts)
        )

    encoded = arrays.apply_text_udf(
        encode, text_col, "token_ids array<int>, round_trip boolean"
    )
    token_ids = encoded["token_ids"]
    new_cols = {
        "token_ids": token_ids,
        "n_tokens": F.size(token_ids).cast("long"),
        "round_trip": encoded["round_trip"],
    }
    return docs.withColumns(new_cols)


def decode_pieces(
    df: DataFrame, model_path: str, token_ids_col: str = "token_ids", into: str = "text"
) -> DataFrame:
    """Add or replace the column `into` with the text decoded from each row's token ids.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown piece,
    control pieces are dropped, and invalid UTF-8 bytes become U+FFFD.
    """
    decoder = broadcast(df.sparkSession, Decoder(read_piece_model(model_path)))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        chunks = arrays.bounded_slices(
            np.diff(arrays.flat_lists(ids)[1]), arrays.BATCH_BYTES // 4
        )
        return pa.chunked_array(
            [decoder.value.decode(ids[chunk]) for chunk in chunks], pa.string()
        ).combine_chunks()

    return df.withColumn(into, decode(token_ids_col))


class Encoder:
    def __init__(self, model: PieceModel):
        self._normalizer = sentencepiece.SentencePieceProcessor(
            model_proto=model.serialized
        )
        self._lattice = Lattice(model)
        self._unknown = model.unknown
        self._byte_pieces = np.array(
            [piece for _, piece in sorted(model.byte_pieces().items())], np.int32
        )
        # Split-point lookup by adjacent byte pair: true if the second starts a character and no piece has that pair.
        self._is_gap = np.ones((256, 256), bool)
        self._is_gap[:, 0x80:0xC0] = False
        data, offsets = arrays.flat_bytes(pa.array(list(model.text_pieces())))
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        self._is_gap[data[inner_positions - 1], data[inner_positions]] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            [self._normalizer.normalize(text) for text in texts.to_pylist()],
            pa.large_string(),
        )
        words = self._split(normalized)
        pieces, word_offsets = self._encode_words(words.distinct)
        n_pieces = np.diff(word_offsets)[words.codes]
        token_ids = pieces[arrays.concat_ranges(word_offsets[words.codes], n_pieces)]
        offsets = arrays.lengths_to_offsets(n_pieces)[words.offsets]
        if not len(self._byte_pieces):
            # Without byte fallback, collapse consecutive unknown characters into one token.
            is_run_start = arrays.run_starts(token_ids) | arrays.run_starts(
                arrays.parent_indices(offsets)
            )
            keep_mask = is_run_start | (token_ids != self._unknown)
            token_ids = token_ids[keep_mask]
            offsets = arrays.lengths_to_offsets(keep_mask)[offsets]
        return arrays.to_list_array(token_ids, offsets)

    def _split(self, texts: pa.Array) -> arrays.EncodedWords:
        data, offsets = arrays.flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_gap.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = arrays.to_binary_array(data, boundaries).dictionary_encode()
        return arrays.EncodedWords(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flat_bytes(words)
        is_char_start = data & 0xC0 != 0x80
        char_offsets = arrays.lengths_to_offsets(is_char_start)
        ids_by_char = self._lattice.segment(
            to_code_points(data.tobytes().decode()), char_offsets[offsets]
        )
        expanded_ids = ids_by_char[char_offsets[1:] - 1]
        ids_by_byte = np.where(is_char_start, expanded_ids, NO_PIECE)
        if len(self._byte_pieces):
            ids_by_byte = np.where(
                expanded_ids == self._unknown, self._byte_pieces[data], ids_by_byte
            )
        return (
            ids_by_byte[ids_by_byte != NO_PIECE],
            arrays.lengths_to_offsets(ids_by_byte != NO_PIECE)[offsets],
        )


class Decoder:
    def __init__(self, model: PieceModel):
        id_to_bytes = {
            piece: text.replace(SPACE, " ").encode()
            for text, piece in model.text_pieces().items()
        }
        id_to_bytes |= {
            piece: bytes([byte]) for byte, piece in model.byte_pieces().items()
        }
        id_to_bytes[model.unknown] = _UNKNOWN_TEXT.encode()
        self._spellings = pa.array(
            [id_to_bytes.get(piece, b"") for piece in range(len(model.pieces))],
            pa.large_binary(),
        )
        self._unknown = model.unknown
        self._opens_with_added_space = np.array(
            [model.adds_space and text.startswith(SPACE) for text in model.pieces]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        flat_ids, offsets = arrays.flat_lists(token_ids)
        ids = flat_ids.fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        data, piece_offsets = arrays.flat_bytes(self._spellings.take(ids))
        offsets = piece_offsets[offsets]
        starts = offsets[:-1][np.diff(offsets) > 0]
        prefix_pos = starts[
            self._opens_with_added_space[
                ids[np.searchsorted(piece_offsets, starts, "right") - 1]
            ]
        ]
        texts = arrays.to_binary_array(
            np.delete(data, prefix_pos), offsets - np.searchsorted(prefix_pos, offsets)
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )
