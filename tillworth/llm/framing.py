"""Binary format of a token record. All numbers are little-endian.

    uint64  length of the payload
    uint32  masked CRC-32C of those eight bytes
    payload: int64 doc_id, uint8 1 if there is a doc_id, uint8 bytes per id, then the token ids
    uint32  masked CRC-32C of the payload

The framing around the payload follows the TFRecord format.
"""

import struct

import numpy as np

from tillworth.llm.crc32c import Checksummer

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
HEADER_FORMAT = "<q?B"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)

Record = tuple[int | None, np.ndarray]


def encode_frames(records: list[Record], checksummer: Checksummer) -> list[bytes]:
    """Encode each (doc_id, token_ids) record as a frame. The array's dtype sets the ID width."""
    payloads = [
        struct.pack(HEADER_FORMAT, doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
        for doc_id, token_ids in records
    ]
    lengths = [len(payload).to_bytes(LENGTH_BYTES, "little") for payload in payloads]
    parts = (
        lengths,
        _checksum_bytes(lengths, checksummer),
        payloads,
        _checksum_bytes(payloads, checksummer),
    )
    return list(map(b"".join, zip(*parts)))


def decode_frames(frames: list[bytes], checksummer: Checksummer) -> list[Record | None]:
    """Decode :func:`encode_frames` output, with None for a frame with a bad length or checksum."""
    lengths = [frame[:LENGTH_BYTES] for frame in frames]
    payloads = [
        frame[LENGTH_BYTES + CHECKSUM_BYTES : -CHECKSUM_BYTES] for frame in frames
    ]
    checksums = zip(
        _checksum_bytes(lengths, checksummer), _checksum_bytes(payloads, checksummer)
    )
    records = []
    for frame, payload, (length_checksum, payload_checksum) in zip(
        frames, payloads, checksums
    ):
        expected_prefix = (
            len(payload).to_bytes(LENGTH_BYTES, "little") + length_checksum
        )
        has_header = len(payload) >= HEADER_BYTES
        if (
            has_header
            and frame.startswith(expected_prefix)
            and frame.endswith(payload_checksum)
        ):
            doc_id, has_doc_id, bytes_per_id = struct.unpack_from(
                HEADER_FORMAT, payload
            )
            token_ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=HEADER_BYTES)
            records.append((doc_id if has_doc_id else None, token_ids))
        else:
            records.append(None)
    return records


def _checksum_bytes(buffers: list[bytes], checksummer: Checksummer) -> list[bytes]:
    checksums = checksummer.masked(buffers).tolist()
    return [checksum.to_bytes(CHECKSUM_BYTES, "little") for checksum in checksums]
