"""Vectorised tokenisation and n-gram hashing of text batches, as flat arrays of 64-bit hashes."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from hazecast.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Limits memory use: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte class lookup tables. A token is a maximal run of one class, and class 0 marks delimiters.
WHOLE_WORDS = bytes(byte not in WHITE_SPACE for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    2 if chr(byte) in string.punctuation else WHOLE_WORDS[byte] for byte in range(256)
)


class Chunk(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of complete texts, with their boundary offsets."""

    data: bytes
    bounds: np.ndarray

    def texts(self) -> Iterator[bytes]:
        offsets = self.bounds.tolist()
        return (
            self.data[start:stop]
            for start, stop in zip(offsets, offsets[1:], strict=False)
        )

    def classes(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(table), np.uint8)

    def cut_at(self, offsets: np.ndarray) -> pa.Array:
        return arrays.to_binary(np.frombuffer(self.data, np.uint8), offsets)


class Hashes(NamedTuple):
    """Token or n-gram hashes in text order, each with the index of its source text in the chunk."""

    values: np.ndarray
    owners: np.ndarray


def iter_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[Chunk]:
    """Yield the texts in order, in chunks of about `CHUNK_BYTES`. A text is never split across chunks."""
    data, offsets = arrays.from_binary(texts, np.uint8)
    for start, stop in arrays.chunk_ranges(offsets, CHUNK_BYTES):
        yield Chunk(
            data[offsets[start] : offsets[stop]].tobytes(),
            offsets[start : stop + 1] - offsets[start],
        )


def tokens(chunk: Chunk, byte_classes: bytes = WHOLE_WORDS) -> Hashes:
    """Tokenise a chunk and return the token hashes. Each distinct token is hashed only once."""
    classes = chunk.classes(byte_classes)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[chunk.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = classes[boundaries[:-1]] > 0
    encoded = chunk.cut_at(boundaries).filter(is_token).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    token_counts = np.diff(np.searchsorted(boundaries[:-1][is_token], chunk.bounds))
    return Hashes(
        hashes[encoded.indices.to_numpy()],
        np.repeat(np.arange(len(token_counts)), token_counts),
    )


def combine_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash for each sliding window of `width` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    result = hashes[:n_windows].copy()
    for shift in range(1, width):
        result *= _ODD_MULTIPLIER
        result += hashes[shift : shift + n_windows]
    return result


def window_starts(token_hashes: Hashes, width: int) -> np.ndarray:
    """Return the start indices of the windows of `width` tokens that do not cross a text boundary."""
    end_text_indices = token_hashes.owners[width - 1 :]
    return np.flatnonzero(
        token_hashes.owners[: len(end_text_indices)] == end_text_indices
    )
