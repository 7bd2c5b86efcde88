"""Pack tokenized documents into training sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Each sequence starts with the longest remaining piece. A subset-sum over the other lengths then selects the pieces that
come closest to filling it. Pieces are hash-partitioned into pools that are packed independently: a few thousand
lengths are enough for exact fills, and only the last sequence of each pool is left underfilled.
"""

import bisect
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm import arrays, frames, tokenization
from hazecast.operators.skew import find_skewed_keys

SEQUENCE_LENGTH = 2048
MAX_PADDING = 8
PIECES_PER_POOL = 2048
_BYTES_PER_TOKEN = 3
_PIECES_SCHEMA = "doc_id long, doc_tokens long, start long, ids binary"


class PieceSlice(NamedTuple):
    """A slice of `length` tokens, starting at offset `skip`, of the piece with index `piece`."""

    piece: int
    skip: int
    length: int


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return how many of each length to select from (length, count) pairs to maximize the sum within `capacity`.

    Bit s of the `reachable` bitset is set if the sum s is reachable. Each count is binary-split into groups of 1, 2, 4
    and so on. Backtracking selects a group only if the sum was unreachable without it, which favours earlier lengths.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        remaining_count = min(count, capacity // length)
        group_size = 1
        while remaining_count:
            group_size = min(group_size, remaining_count)
            history.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & mask
            remaining_count = remaining_count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    remaining_sum = reachable.bit_length() - 1
    selected = Counter()
    for previously_reachable, length, group_size in reversed(history):
        if not previously_reachable >> remaining_sum & 1:
            selected[length] += group_size
            remaining_sum -= length * group_size
    return selected


class _UnpackedSlices:
    """Slices that have not been packed yet, indexed by length."""

    def __init__(self):
        self.parts, self.lengths = defaultdict(list), []

    def add(self, piece_slice: PieceSlice) -> None:
        if not self.parts[piece_slice.length]:
            bisect.insort(self.lengths, piece_slice.length)
        self.parts[piece_slice.length].append(piece_slice)

    def take(self, length: int) -> PieceSlice:
        if len(self.parts[length]) == 1:
            del self.lengths[bisect.bisect_left(self.lengths, length)]
        return self.parts[length].pop()

    def fitting(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Return (length, count) pairs for lengths up to `max_length`, longest first."""
        return (
            (n, len(self.parts[n]))
            for n in reversed(
                self.lengths[: bisect.bisect_right(self.lengths, max_length)]
            )
        )


def bin_pack(
    lengths: Sequence[int], capacity: int, max_slack: int
) -> Iterator[list[PieceSlice]]:
    """Pack pieces of the given lengths, each at most `capacity`, and yield the slices of each sequence.

    If the best fill leaves more than `max_slack` tokens unused, the longest remaining piece is split to fill the gap.
    """
    unpacked = _UnpackedSlices()
    for piece_index, length in enumerate(lengths):
        unpacked.add(PieceSlice(piece_index, 0, length))
    while unpacked.lengths:
        sequence = [unpacked.take(unpacked.lengths[-1])]
        free_space = capacity - sequence[0].length
        sequence += [
            unpacked.take(length)
            for length in solve_subset_sum(
                unpacked.fitting(free_space), free_space
            ).elements()
        ]
        slack = capacity - sum(piece_slice.length for piece_slice in sequence)
        if slack > max_slack and unpacked.lengths:
            piece_index, skip, length = unpacked.take(unpacked.lengths[-1])
            sequence.append(PieceSlice(piece_index, skip, slack))
            unpacked.add(PieceSlice(piece_index, skip + slack, length - slack))
        yield sequence


def _split_into_pieces(
    doc_ids: pa.Array, tokens: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each encoded document into pieces of `capacity` tokens, plus a shorter piece for any remainder."""
    doc_tokens = np.diff(bounds)
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    starts = (
        np.arange(len(doc_indices)) - arrays.lengths_to_offsets(n_pieces)[doc_indices]
    ) * capacity
    ids = arrays.to_binary(tokens, np.append(bounds[doc_indices] + starts, len(tokens)))
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "doc_tokens": doc_tokens[doc_indices],
        "start": starts,
        "ids": ids,
    }
    return pa.record_batch(columns)


def _tokenize_with_pool_hash(
    docs: DataFrame, encoder: tokenization.Encoder, capacity: int
) -> DataFrame:
    """Tokenize documents into pieces and add `ticket`, the hash that assigns each piece to a pool.

    Duplicate rows would all hash to the same pool. To avoid skew, pieces with a very frequent id are counted, exploded
    back into copies and salted with their copy number.
    """

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _split_into_pieces(*encoded, capacity)
                for encoded in encoder.encode(batch)
            )

    def to_pieces(df: DataFrame) -> DataFrame:
        return df.mapInArrow(encode_and_split, _PIECES_SCHEMA).withColumn(
            "ticket", F.xxhash64("doc_id", "doc_tokens", "start", "ids")
        )

    texts = docs.select(
        F.col("doc_id").cast("long"), tokenization.sanitize_text("text").alias("text")
    )
    skewed_keys = find_skewed_keys(texts, F.xxhash64("doc_id"))
    if skewed_keys is None:
        return to_pieces(texts)
    is_skewed = F.xxhash64("doc_id") == F.col("key")
    unskewed, skewed = (
        to_pieces(texts.join(skewed_keys.table, is_skewed, how))
        for how in ("left_anti", "left_semi")
    )
    copies = frames.explode_copies(
        skewed.groupBy(*skewed.columns).agg(F.count("*").alias("copies")), "ticket"
    )
    return unskewed.unionByName(
        copies.withColumn("ticket", F.xxhash64("ticket", "copy")).drop("copy")
    )


def _pack_pool(
    pieces: pa.RecordBatch, sequence_ids: Iterator[int], capacity: int, max_slack: int
) -> pa.RecordBatch:
    tokens, bounds = arrays.from_binary(pieces["ids"], tokenization.ID_TYPE)
    placements = []
    for sequence in bin_pack(np.diff(bounds).tolist(), capacity, max_slack):
        sequence_id, offsets = next(sequence_ids), itertools.accumulate(
            (piece_slice.length for piece_slice in sequence), initial=0
        )
        placements += [
            (*piece_slice, sequence_id, offset)
            for piece_slice, offset in zip(sequence, offsets, strict=False)
        ]
    # Once sorted by piece, the slices cover the token buffer contiguously.
    piece_index, skip, length, sequence_id, offset = np.array(
        sorted(placements), np.int64
    ).T
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(piece_index),
            "doc_tokens": pieces["doc_tokens"].take(piece_index),
            "start": pieces["start"].to_numpy()[piece_index] + skip,
            "ids": arrays.to_binary(tokens, arrays.lengths_to_offsets(length)),
            "length": length,
            "sequence_id": sequence_id,
            "offset": offset,
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    max_slack: int = MAX_PADDING,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, doc_tokens, `start` within the document, `ids`, `length`, `sequence_id` and
    `offset` within the sequence.

    Each document is encoded as its tokens followed by `end_id`, and every token belongs to exactly one piece. `ids` holds
    little-endian unsigned 32-bit integers. Documents are split only if they exceed `capacity`, or to keep a sequence's
    padding within `max_slack`. Null or empty text yields just `end_id`. Every row is packed regardless of its id,
    including duplicates. Sequence ids are unique but not consecutive, and do not depend on the input partitioning.
    Other columns are ignored. Empty input gives an empty result.
    """
    encoder = tokenization.Encoder(docs.sparkSession, tokenizer_file, end_id)
    n_docs, n_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    n_pools = max(
        math.ceil((n_docs + n_bytes / (_BYTES_PER_TOKEN * capacity)) / pool_pieces), 1
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped_batches = arrays.group_batches_by_key(
            batches, ["pool"], max_rows=2 * pool_pieces
        )
        for pool, pool_batches in itertools.groupby(
            grouped_batches, lambda batch: batch["pool"][0].as_py()
        ):
            sequence_ids = itertools.count(pool, n_pools)
            yield from (
                _pack_pool(batch, sequence_ids, capacity, max_slack)
                for batch in pool_batches
            )

    pieces = _tokenize_with_pool_hash(docs, encoder, capacity)
    pools = pieces.withColumn("pool", F.pmod("ticket", F.lit(n_pools))).repartition(
        "pool"
    )
    schema = f"{_PIECES_SCHEMA}, length long, sequence_id long, offset long"
    return pools.sortWithinPartitions("pool", "ticket").mapInArrow(
        pack_partition, schema
    )


def padded_length(n_tokens: Column, capacity: int = SEQUENCE_LENGTH) -> Column:
    """Return a sequence's length after padding: `n_tokens` if it is already a power of two, otherwise `capacity`."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence: sequence_id, n_tokens, doc_ids, offsets, padded `ids`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("all")
    )
    n_pad_tokens = (
        padded_length(F.col("n_tokens"), capacity) - F.col("n_tokens")
    ).cast("int")
    padding_hex = F.repeat(
        F.lit(np.array(pad_id, tokenization.ID_TYPE).tobytes().hex()), n_pad_tokens
    )
    tokens_hex = F.array_join(F.transform("all.ids", lambda ids: F.hex(ids)), "")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.offset").alias("offsets"),
        F.unhex(F.concat(tokens_hex, padding_hex)).alias("ids"),
    )
