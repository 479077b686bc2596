"""Binary record layout. All integers are little-endian.

    frame:    uint64 length | uint32 masked checksum of the length | payload | uint32 masked checksum of the payload
    payload:  int64 doc_id | uint16 has_doc_id flag | uint16 bytes per token id | token ids

Frames follow the TFRecord format, so a trainer can iterate over a file with any TFRecord reader.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelson.llm import arrays
from keelson.llm.records.checksums import masked_crc32c

_HEADER = np.dtype([("doc_id", "<i8"), ("has_doc_id", "<u2"), ("id_bytes", "<u2")])
BEFORE_PAYLOAD, AFTER_PAYLOAD = 12, 4


def encode_frames(payloads: pa.Array) -> pa.Array:
    """Wrap each payload in a frame with a length prefix and checksums."""
    lengths = _to_binary_array(pc.binary_length(payloads).to_numpy().astype("<u8"))
    length_crcs, payload_crcs = (
        _to_binary_array(masked_crc32c(part).astype("<u4"))
        for part in (lengths, payloads)
    )
    return arrays.concat_binary(lengths, length_crcs, payloads, payload_crcs)


def decode_frames(frames: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the payloads and the indices of frames with an invalid length or checksum."""
    payloads = pc.binary_slice(frames, BEFORE_PAYLOAD, -AFTER_PAYLOAD)
    return (
        payloads,
        pc.indices_nonzero(pc.not_equal(encode_frames(payloads), frames)).to_numpy(),
    )


def find_frame_starts(data: np.ndarray) -> np.ndarray:
    """Scan arbitrary bytes for offsets where a length under 4 GB is followed by its checksum."""
    if len(data) < BEFORE_PAYLOAD:
        return np.zeros(0, np.int64)
    headers = np.lib.stride_tricks.sliding_window_view(data, BEFORE_PAYLOAD)
    candidates = np.flatnonzero(~headers[:, 4:8].any(axis=1))
    if not len(candidates):
        return candidates
    lengths = headers[candidates, :8].ravel().view("<u8")
    checksums = headers[candidates, 8:].ravel().view("<u4")
    return candidates[masked_crc32c(_to_binary_array(lengths)) == checksums]


def serialize(
    doc_ids: pa.Array, sequences: pa.Array, id_bytes: int, end_id: int | None
) -> pa.Array:
    """Serialize lists of token ids into payloads. A null list is treated as empty."""
    header = np.zeros(len(doc_ids), _HEADER)
    header["doc_id"], header["id_bytes"] = doc_ids.fill_null(0).to_numpy(), id_bytes
    header["has_doc_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    ids, offsets = arrays.flat_lists(sequences)
    if (
        ids.null_count
        or ((ids := ids.to_numpy().astype(np.int64)) >> 8 * id_bytes).any()
    ):
        raise ValueError(
            f"a token id is null, negative or too large for {id_bytes} bytes"
        )
    end_token = pa.scalar(
        b"" if end_id is None else end_id.to_bytes(id_bytes, "little")
    )
    body = arrays.to_binary_array(ids.astype(f"<u{id_bytes}"), offsets * id_bytes)
    return arrays.concat_binary(_to_binary_array(header), body, end_token)


def deserialize(
    payloads: pa.Array, id_bytes: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize payloads into document ids, flattened token ids and their offsets."""
    data, offsets = arrays.flat_bytes(
        pc.binary_replace_slice(payloads, 0, _HEADER.itemsize, b"")
    )
    return describe(payloads)["doc_id"], data.view(f"<u{id_bytes}"), offsets // id_bytes


def describe(payloads: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """Return each payload's metadata: `doc_id`, `n_tokens` and `id_bytes`."""
    header = arrays.flat_bytes(pc.binary_slice(payloads, 0, _HEADER.itemsize))[0].view(
        _HEADER
    )
    id_bytes = header["id_bytes"].astype(np.int64)
    return {
        "doc_id": pa.array(header["doc_id"].copy(), mask=header["has_doc_id"] == 0),
        "n_tokens": (pc.binary_length(payloads).to_numpy() - _HEADER.itemsize)
        // id_bytes,
        "id_bytes": id_bytes,
    }


def _to_binary_array(values: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(
        values.view(np.uint8), np.arange(len(values) + 1) * values.itemsize
    )
