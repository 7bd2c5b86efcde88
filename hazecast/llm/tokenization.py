"""Cached tokenization with a `tokenizers` vocabulary, so that each distinct word is encoded only once.

A BPE tokenizer first splits a text with a pre-tokenization pattern and then encodes the pieces independently. A text
can therefore be split wherever that pattern is guaranteed to split it, and each fragment's token ids can be cached.
This is several times faster than calling the library directly, and produces the same ids.
"""

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazecast.llm import arrays, words

ID_TYPE = np.dtype("<u4")
# A full cache uses about 100 MB per worker.
MEMO_SLOTS, MEMO_IDS = 1 << 22, 1 << 23
_CACHE_ENTRY_DTYPE = np.dtype(
    [("tag", np.uint64), ("start", np.int32), ("length", np.int32)]
)

# Split pattern and normalisation for BPE with an end-of-word suffix. Byte-level BPE has its own built-in pattern.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_BYTE_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]

# Both tokenizer families split before a space followed by non-whitespace, and between a letter and a punctuation mark.
# Each rule has one bit, set in `_FIRST_BYTE_FLAGS` for its first byte and in `_SECOND_BYTE_FLAGS` for its second.
_SPACE_PAIR, _MARK_PAIR = 1, 2
_PUNCTUATION_MARKS = '.,;:!?)"#$%&*'
_WHITESPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}
_FIRST_BYTE_FLAGS = bytes(
    _SPACE_PAIR * (chr(b) == " ") + _MARK_PAIR * (chr(b) in string.ascii_letters)
    for b in range(256)
)
_SECOND_BYTE_FLAGS = bytes(
    _SPACE_PAIR * (b not in _WHITESPACE_LEAD_BYTES)
    + _MARK_PAIR * (chr(b) in _PUNCTUATION_MARKS)
    for b in range(256)
)
# UTF-8 lead bytes of combining marks that can compose with an ASCII letter, some with only its upper or lower case.
_COMBINING_MARK_BYTES = (b"\xcc", b"\xcd")
# Matches a space followed by ASCII letters or bytes that may encode letters.
_PLAIN_WORD = re.compile(rb" [A-Za-z\xC3-\xE0\xE4-\xFF][A-Za-z\x80-\xFF]*")
_WORDS_PER_TEXT = 64


def get_vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for encoding: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _get_known_preprocessing_steps(definition: dict) -> list[dict] | None:
    """Return the normalizer and pre-tokenizer steps, or None if unrecognised or a split could affect a special token."""
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        steps += (
            definition[stage].get(sequence_key, [definition[stage]])
            if definition[stage]
            else []
        )
    steps = [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in steps
    ]
    is_split_sensitive = (
        set(token["content"]) & set(f" \n{_PUNCTUATION_MARKS}")
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in definition["added_tokens"]
    )
    return (
        steps
        if steps in (_BYTE_STEPS, _WORD_STEPS) and not any(is_split_sensitive)
        else None
    )


class _FragmentCache:
    """Per-worker cache of fragment token ids, stored in a flat buffer and indexed by a direct-mapped hash table.

    A slot collision evicts the existing entry, and the cache is cleared when the id buffer is full.
    """

    def __init__(self, definition: str, can_concatenate: bool):
        # Spark already runs a worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.may_join = can_concatenate
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.table = np.zeros(MEMO_SLOTS, _CACHE_ENTRY_DTYPE)
        self.ids = np.empty(MEMO_IDS, ID_TYPE)
        self.n_ids = 0

        # End-of-word BPE marks a word's last token with a suffix; byte-level BPE marks its first with the space symbol.
        self.suffix, vocabulary = (
            getattr(self.tokenizer.model, "end_of_word_suffix", None),
            self.tokenizer.get_vocab(),
        )
        self.is_edge = np.zeros(max(vocabulary.values()) + 1, bool)
        boundary_flags = (
            token.endswith(self.suffix) if self.suffix else token.startswith("Ġ")
            for token in vocabulary
        )
        self.is_edge[list(vocabulary.values())] = list(boundary_flags)

    def _encode(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            list(map(bytes.decode, texts)), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_words(self, plain_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one concatenated text, which takes half the time.

        Every word has a boundary token, so the ids can be split by word unless a word has more than one. In that case,
        fall back to encoding the words separately.
        """
        ids, _ = self._encode([b"".join(plain_words)])
        boundaries = np.flatnonzero(self.is_edge[ids])
        if len(boundaries) != len(plain_words):
            return self._encode(plain_words)
        return ids, (
            np.diff(boundaries, prepend=-1)
            if self.suffix
            else np.diff(boundaries, append=len(ids))
        )

    def _learn(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached fragments, append their ids to the buffer, and return each fragment's offset and length."""
        is_plain = (
            np.fromiter(map(bool, map(_PLAIN_WORD.fullmatch, fragments)), bool)
            & self.may_join
        )
        plain_words = fragments[is_plain]
        parts = [self._encode(fragments[~is_plain])]
        parts += [
            self._encode_words(plain_words[i : i + _WORDS_PER_TEXT])
            for i in range(0, len(plain_words), _WORDS_PER_TEXT)
        ]
        ids, lengths = map(np.concatenate, zip(*parts, strict=True))
        offsets = self.n_ids + arrays.lengths_to_offsets(lengths)
        if offsets[-1] > len(self.ids):
            self.ids = np.resize(self.ids, offsets[-1])
        self.ids[offsets[0] : offsets[-1]], self.n_ids = ids, offsets[-1]
        inverse_order = np.argsort(np.argsort(is_plain, kind="stable"))
        return offsets[inverse_order], lengths[inverse_order]

    def look_up(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the fragments and their offsets, encoding any cache misses."""
        if self.n_ids >= MEMO_IDS:
            self.table, self.n_ids = np.zeros_like(self.table), 0
        dict_encoded = fragments.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        indices = dict_encoded.indices.to_numpy()
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, distinct)), np.uint64
        )
        slots = (digests[::2] % MEMO_SLOTS).astype(np.int64)
        tags = digests[1::2]
        entries = self.table.take(slots)
        misses = np.flatnonzero(entries["tag"] != tags)
        entries["start"][misses], entries["length"][misses] = self._learn(
            distinct[misses]
        )
        entries["tag"] = tags
        self.table[slots[misses]] = entries[misses]

        starts = entries["start"][indices]
        lengths = entries["length"][indices]
        offsets = arrays.lengths_to_offsets(lengths)
        return (
            self.ids[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )


class Encoder:
    """Encodes texts as token ids on executors. Only the driver needs access to the vocabulary file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        config = json.loads(definition)
        self._may_cut = _get_known_preprocessing_steps(config) is not None
        self._folds_case = _get_known_preprocessing_steps(config) == _WORD_STEPS
        self._specials = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        # Workers reuse broadcast values across tasks, so the cache that each adds to this dict is reused too.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def _simplified(self, chunk: words.Chunk) -> words.Chunk:
        """Normalise case and newlines when the tokenizer ignores them, to reduce the number of distinct fragments."""
        if not self._folds_case:
            return chunk
        normalised = chunk.data.lower().replace(b"\n", b" ")
        is_case_sensitive = any(
            marker in normalised for marker in (*_COMBINING_MARK_BYTES, *self._specials)
        )
        return chunk if is_case_sensitive else chunk._replace(data=normalised)

    def _cuts(self, chunk: words.Chunk) -> np.ndarray:
        is_split_point = np.zeros(len(chunk.data) + 1, bool)
        if self._may_cut:
            pair_flags = (
                chunk.classes(_FIRST_BYTE_FLAGS)[:-1]
                & chunk.classes(_SECOND_BYTE_FLAGS)[1:]
            )
            is_split_point[:-2] = pair_flags == _SPACE_PAIR
            is_split_point[1:-1] |= pair_flags == _MARK_PAIR
        is_split_point[chunk.bounds] = True
        return np.flatnonzero(is_split_point)

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (document ids, tokens, offsets) per chunk of (doc_id, text) rows, with `end_id` after each document."""
        state = self._shared.value
        if "memo" not in state:
            state["memo"] = _FragmentCache(state["definition"], self._may_cut)
        row_offset = 0
        for chunk in map(self._simplified, words.iter_chunks(batch["text"])):
            split_points = self._cuts(chunk)
            n_texts = len(chunk.bounds) - 1
            tokens, fragment_offsets = state["memo"].look_up(chunk.cut_at(split_points))
            doc_offsets = fragment_offsets[np.searchsorted(split_points, chunk.bounds)]
            tokens_with_eos = np.insert(tokens, doc_offsets[1:], self.end_id)
            yield batch["doc_id"].slice(
                row_offset, n_texts
            ), tokens_with_eos, doc_offsets + np.arange(n_texts + 1)
            row_offset += n_texts
