"""Vectorised word tokenisation of text batches, operating on UTF-8 bytes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworth.llm.arrays import to_binary_array, flatten_bytes


def _byte_table(separators: bytes) -> bytes:
    return bytes(byte not in separators for byte in range(256))


_NOT_SPACE = _byte_table(string.whitespace.encode())
_NOT_ASCII_SEPARATOR = _byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
# Latin-1 symbols, general punctuation and CJK punctuation, including the spaces in those ranges.
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


class WordBatch(NamedTuple):
    """The words of a batch of texts, flattened in order, with each text's start offset."""

    spellings: pa.Array
    offsets: np.ndarray

    def positions_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is out of vocabulary."""
        return pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.spellings.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]


def split_on_whitespace(texts: pa.Array) -> WordBatch:
    """Lowercase the texts and split them on ASCII whitespace."""
    return _split_words(pc.utf8_lower(texts), _NOT_SPACE)


def split_ascii_lowercase(texts: pa.Array) -> WordBatch:
    """Split into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    return _split_words(pc.ascii_lower(texts), _NOT_ASCII_SEPARATOR)


def split_and_strip_punctuation(texts: pa.Array) -> WordBatch:
    """Split into lowercase words, dropping the surrounding punctuation."""
    cleaned = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    return _split_words(pc.utf8_lower(cleaned), _NOT_ASCII_SEPARATOR)


def _split_words(texts: pa.Array, is_word_byte: bytes) -> WordBatch:
    content, offsets = flatten_bytes(texts)
    # Add a space before each text and after the last, so word boundaries pair up within each text.
    content = np.insert(content, offsets, ord(" "))
    in_word = np.frombuffer(content.tobytes().translate(is_word_byte), np.bool_)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    words_and_separators = to_binary_array(content, np.append(boundaries, len(content)))
    return WordBatch(
        words_and_separators.take(np.arange(0, len(boundaries), 2)),
        np.searchsorted(boundaries, offsets + np.arange(len(offsets)), "right") // 2,
    )
