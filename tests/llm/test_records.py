"""Test token record files: binary format, round trips, shuffled reads and corruption detection."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_corpus_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillworth.llm.corpus import tokenizer_file
from tillworth.llm.crc32c import Checksummer
from tillworth.llm.framing import encode_frames, decode_frames
from tillworth.llm.queries import RECORD_TOKENIZER, token_records
from tillworth.llm.records import INDEX_ENTRY, read_token_records, write_token_records

ROWS = [(i * 7 % 60, generate_text(i, i)) for i in range(60)]


def bitwise_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def masked(data: bytes) -> bytes:
    checksum = bitwise_crc32c(data)
    return struct.pack("<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(RECORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def folder(spark, tmp_path, as_if_large) -> Path:
    documents = with_conflicting_columns(
        create_documents_df(spark, ROWS), "origin", "text_hash"
    )
    write_token_records(
        documents, str(tmp_path / "my tokens"), tokenizer_file(RECORD_TOKENIZER), 1
    )
    return tmp_path / "my tokens"


def test_crc32c_matches_standard_check_value():
    assert Checksummer().checksums([b"123456789", b""]).tolist() == [0xE3069283, 0]


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.binary(max_size=70), st.integers(1, 40)), min_size=1, max_size=6
    )
)
def test_crc32c_matches_bitwise_reference(repeats):
    payloads = [chunk * count for chunk, count in repeats]
    assert Checksummer().checksums(payloads).tolist() == list(
        map(bitwise_crc32c, payloads)
    )


def test_corrupted_or_truncated_frames_decode_to_none():
    checksummer = Checksummer()
    [frame] = encode_frames([(None, np.array([5, 70_000], "<u4"))], checksummer)
    corrupted = [
        frame[:i] + bytes([byte ^ 4]) + frame[i + 1 :] for i, byte in enumerate(frame)
    ]
    truncated = [frame[:i] for i in range(len(frame))]
    (doc_id, ids), *invalid = decode_frames(
        [frame, *corrupted, *truncated], checksummer
    )
    assert (doc_id, ids.tolist(), set(invalid)) == (None, [5, 70_000], {None})


def test_query_round_trips_all_documents_in_order(spark, any_corpus, ids_of):
    encoded = [
        (key, np.array([*ids_of(text), 1], "<u4"))
        for key, text in read_corpus_texts(any_corpus)
    ]
    rows = token_records(spark, any_corpus).orderBy("start").collect()
    expected = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows], expected
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_record_and_index_files_match_binary_format(folder, ids_of):
    expected = []
    for doc_id, text in sorted(ROWS):
        ids = [*ids_of(text), 1]
        payload = struct.pack(f"<qBB{len(ids)}H", doc_id, 1, 2, *ids)
        length = struct.pack("<Q", len(payload))
        expected.append(length + masked(length) + payload + masked(payload))
    parts = sorted(folder.glob("*.records"))
    assert len(parts) > 1 and b"".join(map(Path.read_bytes, parts)) == b"".join(
        expected
    )
    indexed_frames = [
        part.read_bytes()[offset : offset + size]
        for part in parts
        for offset, size, _ in np.fromfile(part.with_suffix(".index"), INDEX_ENTRY)
    ]
    assert indexed_frames == expected


def test_seeded_read_shuffles_records_deterministically(spark, folder):
    unshuffled, shuffled, same_seed, other_seed = (
        read_token_records(spark, str(folder), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert unshuffled == sorted(unshuffled) == sorted(shuffled) == sorted(other_seed)
    assert unshuffled != shuffled == same_seed != other_seed


@pytest.mark.parametrize("kind", ["records", "index"])
def test_read_fails_on_truncated_file(spark, folder, kind):
    file = max(folder.glob(f"*.{kind}"))
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="is damaged"):
        read_token_records(spark, str(folder)).collect()


def test_duplicates_span_part_files_and_large_ids_use_four_bytes(
    spark, tmp_path, as_if_large
):
    duplicates = spark.range(800, numPartitions=8).selectExpr(
        "7 AS doc_id", "'' AS text"
    )
    write_token_records(
        duplicates, str(tmp_path), tokenizer_file(RECORD_TOKENIZER), end_id=70_000
    )
    records = read_token_records(spark, str(tmp_path)).toPandas()
    assert set(map(bytes, records.ids)) == {struct.pack("<I", 70_000)}
    assert len(records) == 800 and records.part.value_counts().max() <= 200
    with pytest.raises(FileExistsError):
        write_token_records(
            duplicates, str(tmp_path), tokenizer_file(RECORD_TOKENIZER), end_id=1
        )
