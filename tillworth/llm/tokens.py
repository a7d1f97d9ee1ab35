"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word.

Most tokenizers pre-tokenize text into words and never merge across word boundaries. A text's ids
are then the concatenated ids of its words, which repeat often enough that caching saves most of
the work.
"""

import re
import string
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworth.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    offsets_of,
)

ID_TYPE = np.dtype("<u4")
# Larger slices deduplicate more words; encoding this much text uses about 100 MB of memory.
ENCODED_SLICE_BYTES = 6 * 2**20
MEMORY_BYTES = 64 * 2**20
WORDS_PER_CALL = 256

# The probe texts cover every character class on both sides of every type of word boundary.
_PROBE_FRAGMENTS = (
    "a",
    "The",
    "it's",
    "'",
    "12",
    "?!",
    "é",
    "é",
    "Σ",
    "語",
    "🙂",
    " ",
    "\t",
    "",
)
_PROBE_SEPARATORS = (
    " ",
    "  ",
    "\n",
    "\n\n",
    " \n",
    "\r\n",
    ".",
    ",",
    ". ",
    ".\n",
    "...",
)
_PROBE_TEXTS = [
    left + sep + right
    for left in _PROBE_FRAGMENTS
    for sep in _PROBE_SEPARATORS
    for right in _PROBE_FRAGMENTS
]
_SPACED_WORD = r"^[ \n][^\p{Z}\p{C}]+$"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class Encoder:
    """Encodes texts without truncation or special tokens, and appends ``end_id`` to each.

    Falls back to full-text encoding if word-level encoding gives different ids for the probe texts.
    The word cache is cleared once it exceeds ``MEMORY_BYTES``.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._forget()
        self._by_words = self._words_are_independent()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        ids, offsets = (
            self._encode_words(texts) if self._by_words else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _words_are_independent(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or re.search(r"[ \n.,]", token.content)
            for token in added_tokens
        ):
            return False
        probes = pa.array(_PROBE_TEXTS)
        return all(
            map(np.array_equal, self._encode_words(probes), self._encode_whole(probes))
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids_per_text = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), ID_TYPE), offsets_of(
            list(map(len, ids_per_text))
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(text_bytes, offsets)
        words = to_binary_array(text_bytes, boundaries).dictionary_encode()
        cache_indices = self._entries_of(words.dictionary)
        encoded = self._ids.take(cache_indices).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return encoded.flatten().to_numpy(), token_offsets.astype(np.int64)

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        positions = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        uncached_words = words.take(misses).cast(pa.string())
        space_prefixed = pc.match_substring_regex(
            uncached_words, _SPACED_WORD
        ).to_numpy(zero_copy_only=False)
        misses = np.append(misses[space_prefixed], misses[~space_prefixed])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = [self._ids]
        for encode, mask in (
            (self._encode_in_a_row, space_prefixed),
            (self._encode_apart, ~space_prefixed),
        ):
            selected_words = (
                uncached_words.filter(mask).to_numpy(zero_copy_only=False).tolist()
            )
            for start in range(0, len(selected_words), WORDS_PER_CALL):
                ids.append(encode(selected_words[start : start + WORDS_PER_CALL]))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(ids)
        return cache_indices

    def _encode_in_a_row(self, words: list[str]) -> pa.Array:
        """Encode whitespace-prefixed words as one string, which is twice as fast as a word list."""
        encoded = self._tokenizer.encode("".join(words), add_special_tokens=False)
        token_ends = np.fromiter(map(itemgetter(1), encoded.offsets), np.int64)
        word_indices = np.searchsorted(np.cumsum(list(map(len, words))), token_ends)
        return to_list_array(np.array(encoded.ids, ID_TYPE), word_indices, len(words))

    def _encode_apart(self, words: list[str]) -> pa.Array:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return to_list_array(
            np.array(encoded.ids, ID_TYPE), np.array(encoded.word_ids), len(words)
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _find_word_boundaries(text_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Splits at the start of each text, at a space or newline after non-whitespace, and at a period or
    comma after an ASCII letter.
    """
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    spaces = np.flatnonzero((text_bytes == ord(" ")) | (text_bytes == ord("\n")))
    prev_bytes = text_bytes[spaces - 1]
    is_boundary[spaces] = prev_bytes > ord(" ")
    after_multibyte = spaces[prev_bytes >= 0x80]
    is_boundary[after_multibyte] = ~np.isin(
        text_bytes[after_multibyte - 2], _UNICODE_SPACE_BYTES
    )
    punctuation = np.flatnonzero((text_bytes == ord(".")) | (text_bytes == ord(",")))
    is_boundary[punctuation] = _IS_LETTER[text_bytes[punctuation - 1]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
