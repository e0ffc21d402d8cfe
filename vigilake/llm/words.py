"""Vectorized tokenization of text batches, using arrays to avoid per-word Python overhead."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = 0x20
_LONGEST_BLOCKWISE_WORD = 64
# Odd 64-bit constants with well-mixed bits: the golden ratio and the fractional parts of two square roots.
_HASH_MULTIPLIERS = (
    np.uint64(0x9E3779B97F4A7C15),
    np.uint64(0xBB67AE8584CAA73B),
    np.uint64(0x3C6EF372FE94F82B),
)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True, eq=False)
class Words:
    """A tokenized batch. Word `i` is `data[starts[i]:ends[i]]`; text `t` spans words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace without normalizing."""
        data, offsets = _to_byte_buffer(texts)
        return cls._where(data, offsets, (data != _SPACE) & ~_between(data, "\t", "\r"))

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercased sequences of letters, marks and digits."""
        data, offsets = _to_byte_buffer(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
            )
        )
        return cls._where(
            data,
            offsets,
            (data > 0x7F) | _between(data, "a", "z") | _between(data, "0", "9"),
        )

    @classmethod
    def letters(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercased sequences of letters and marks."""
        data, offsets = _to_byte_buffer(
            pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " "))
        )
        return cls._where(data, offsets, (data > 0x7F) | _between(data, "a", "z"))

    @classmethod
    def _where(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            is_word_byte,
            starts,
            ends,
            np.searchsorted(starts, offsets),
            offsets[:-1],
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.text_starts)), self.counts())

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return _to_string_array(
            self.data[self.inside], np.append(0, np.cumsum(self.ends - self.starts))
        )

    def spaced(
        self, keep_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and start offsets of the space-terminated words, optionally filtered by `keep_mask`.

        There is one offset per word, including filtered-out words, plus a final end offset.
        """
        byte_mask = self.inside.copy()
        lengths = self.ends - self.starts + 1
        byte_mask[self.ends] = True
        data = self.data[byte_mask]
        data[np.cumsum(lengths) - 1] = _SPACE
        if keep_mask is not None:
            data = data[np.repeat(keep_mask, lengths)]
            lengths = lengths * keep_mask
        return data, np.append(0, np.cumsum(lengths))

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join the words selected by `keep_mask` into one space-separated string per text."""
        data, offsets = self.spaced(keep_mask)
        return pc.ascii_rtrim(_to_string_array(data, offsets[self.bounds]), " ")

    def code_point_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its text, in code points."""
        char_offsets = np.append(0, np.cumsum(self.data & 0xC0 != 0x80))
        text_offsets = np.repeat(char_offsets[self.text_starts], self.counts())
        return (
            char_offsets[self.starts] - text_offsets,
            char_offsets[self.ends] - text_offsets,
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts

        def read_block(indices, offset):
            return (
                blocks[self.starts[indices] + offset]
                & _BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
            )

        hashes = _mix_hash(
            lengths.view(np.uint64) * _HASH_MULTIPLIERS[1],
            read_block(slice(None), 0),
            _HASH_MULTIPLIERS[0],
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONGEST_BLOCKWISE_WORD, 8):
            hashes[pending] = _mix_hash(
                hashes[pending] * _HASH_MULTIPLIERS[1],
                read_block(pending, offset),
                _HASH_MULTIPLIERS[0],
            )
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return _mix_hash(hashes, 0, _HASH_MULTIPLIERS[2])


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, family: int = 0
) -> np.ndarray:
    """Compute a signed 64-bit hash of the `length` words at each start. Families 0 and 1 give independent hashes."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        _mix_hash(hashes, word_hashes[offset:][starts], _HASH_MULTIPLIERS[family])
    return hashes.view(np.int64)


def _mix_hash(
    state: np.ndarray, values: np.ndarray | int, multiplier: np.uint64
) -> np.ndarray:
    state ^= values
    state *= multiplier
    state ^= state >> 32
    return state


def _between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and offsets. Each text gets a trailing space so no word spans two texts."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
