"""Compute the word shingles of a corpus and find those that each text shares with other texts.

Shingles outnumber documents by about a hundred to one, so they are shuffled as packed arrays. Texts are processed in
blocks. Each block pre-aggregates its shingles and sends the counts to the reducer for their hash range, which returns
only the shingles that occur in more than one text. A passage present in every document therefore costs only one entry
per block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm import arrays, frames, words
from hazecast.operators.skew import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
_MESSAGES_SCHEMA = "receiver long, sender long, shingles binary, counts binary"


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array, along with the per-text offsets.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    hash_sets = []
    for chunk in words.iter_chunks(texts):
        word_hashes = words.tokens(chunk._replace(data=chunk.data.lower()))
        window_hashes = words.combine_window_hashes(word_hashes.values, width)
        text_offsets = np.searchsorted(
            word_hashes.owners, np.arange(len(chunk.bounds))
        ).tolist()
        for start, stop in zip(text_offsets, text_offsets[1:], strict=False):
            if stop - start < width:
                hash_sets.append(
                    words.combine_window_hashes(
                        word_hashes.values[start:stop], max(stop - start, 1)
                    )
                )
            else:
                sorted_hashes = np.sort(window_hashes[start : stop - width + 1])
                hash_sets.append(sorted_hashes[arrays.run_offsets(sorted_hashes)[:-1]])
    return np.concatenate(
        [np.empty(0, np.uint64), *hash_sets]
    ), arrays.lengths_to_offsets([len(hashes) for hashes in hash_sets])


def _build_messages(
    receivers: np.ndarray, sender: int, shingles: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack shingles and counts into one message row per run of equal `receivers`."""
    offsets = arrays.run_offsets(receivers)
    return pa.record_batch(
        {
            "receiver": receivers[offsets[:-1]].astype(np.int64),
            "sender": np.full(len(offsets) - 1, sender),
            "shingles": arrays.to_binary(shingles, offsets),
            "counts": arrays.to_binary(
                np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32), offsets
            ),
        }
    )


def _count_shared_shingles(blocks: DataFrame, width: int, n_ranges: int) -> DataFrame:
    """Return messages giving each block the document frequency of its shingles that occur in more than one text."""

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.group_batches_by_key(batches, ["block"]):
            sorted_shingles = np.sort(shingle_sets(block["text"], width)[0])
            run_offsets = arrays.run_offsets(sorted_shingles)
            distinct_shingles = sorted_shingles[run_offsets[:-1]]
            range_ids = (distinct_shingles >> 32) * np.uint64(n_ranges) >> 32
            yield _build_messages(
                range_ids,
                block["block"][0].as_py(),
                distinct_shingles,
                np.diff(run_offsets),
            )

    def reduce_counts(messages: pa.Table) -> pa.Table:
        shingles, offsets = arrays.from_binary(messages["shingles"], np.uint64)
        codes = pd.factorize(shingles)[0]
        totals = np.bincount(
            codes, arrays.from_binary(messages["counts"], np.uint32)[0]
        )[codes]
        senders = np.repeat(messages["sender"].to_numpy(), np.diff(offsets))
        is_shared = totals > 1
        return pa.table(
            _build_messages(
                senders[is_shared],
                messages["receiver"][0].as_py(),
                shingles[is_shared],
                totals[is_shared],
            )
        )

    return (
        blocks.select("block", "text")
        .mapInArrow(emit_partial_counts, _MESSAGES_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(reduce_counts, _MESSAGES_SCHEMA)
    )


def shared_shingles(
    texts: DataFrame, width: int, min_percent: int, materialize: frames.Stager
) -> DataFrame:
    """Return each text's `node`, `n_shingles` and `shared`, the shingles also found in other texts, rarest first.

    `shared` is null if there are no shared shingles or they make up less than `min_percent` of the text's shingles.
    `texts` must be a materialized table with `text`, its `n_bytes`, and a unique `node` id that increments within each file.
    """
    n_texts, n_bytes = texts.agg(F.count("*"), F.zeroifnull(F.sum("n_bytes"))).first()
    n_blocks = max(
        math.ceil(n_bytes / BLOCK_BYTES), get_shuffle_partitions(texts.sparkSession)
    )
    blocks = texts.select(
        "node", "text", F.expr(f"node DIV {n_texts // n_blocks + 1}").alias("block")
    )

    def collect_shared_shingles(block: pa.Table, messages: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(block["text"], width)
        shared_hashes, first_indices = np.unique(
            arrays.from_binary(messages["shingles"], np.uint64)[0], return_index=True
        )
        rarest_first = shared_hashes[
            np.argsort(
                arrays.from_binary(messages["counts"], np.uint32)[0][first_indices],
                kind="stable",
            )
        ]
        ranks = pd.Index(rarest_first).get_indexer(shingles)
        n_shingles = np.diff(offsets)
        n_shared = np.diff(arrays.lengths_to_offsets(ranks >= 0)[offsets])
        shared = [None] * len(n_shingles)
        for text_idx in np.flatnonzero(
            (n_shared > 0) & (100 * n_shared >= min_percent * n_shingles)
        ):
            text_ranks = ranks[offsets[text_idx] : offsets[text_idx + 1]]
            shared[text_idx] = rarest_first[np.sort(text_ranks[text_ranks >= 0])].view(
                np.int64
            )
        return pa.table(
            {
                "node": block["node"],
                "n_shingles": n_shingles,
                "shared": pa.array(shared, pa.list_(pa.int64())),
            }
        )

    shared_counts = materialize(_count_shared_shingles(blocks, width, n_blocks))
    cogrouped = blocks.groupBy("block").cogroup(shared_counts.groupBy("receiver"))
    return cogrouped.applyInArrow(
        collect_shared_shingles, "node long, n_shingles long, shared array<long>"
    )
