"""Exact substring deduplication across documents, with a count-min sketch prefilter.

Most word windows occur once, and shuffling all of them would move several times the size of the corpus. A sketch
therefore estimates each window's document frequency first, and only windows with an estimate above 1 are grouped
exactly. The sketch never underestimates, so no duplicate is missed, and false positives do not affect the result.

The sketch is indexed by a window's *key*, its minimizer: the minimum hash over its subwindows of two thirds of its
length. Equal windows have equal keys, so counts remain upper bounds. About nine adjacent windows share a key, which
shrinks the sketch by that factor and lets them be shuffled together as one *run*.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm import arrays, frames, words
from hazecast.llm.count_min import CountMin, rehash
from hazecast.operators import bloom
from hazecast.operators.skew import get_shuffle_partitions

WINDOW_WORDS = 50
# Keys whose estimated document frequency reaches this threshold are partitioned by window hash to avoid skew.
HEAVY_HITTER_THRESHOLD = 2048
# Target number of keys per sketch block, and of windows per exact-match group.
KEYS_PER_BLOCK = 1 << 19
WINDOWS_PER_GROUP = 1 << 19

# A document's result depends only on its id and content. Documents with a null id rank last.
_DOCUMENT_KEY = ["unnamed", "id", "content"]
_DOCUMENT_KEY_SCHEMA = "unnamed boolean, id long, content long"
_REMOVED_SPANS_SCHEMA = f"{_DOCUMENT_KEY_SCHEMA}, start long, end long"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


class Windows(NamedTuple):
    """Ordered windows as parallel arrays: document index, starting word offset, key and 128-bit fingerprint."""

    owners: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    prints: np.ndarray


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend per-window values from `width` to `target_width` words by repeatedly combining overlapping pairs."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _hash_pair(seed: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return rehash(left, seed) + right


def extract_windows(
    chunk: words.Chunk, width: int, with_prints: bool = True
) -> Windows:
    """Return all windows of `width` words in a chunk of texts."""
    tokens = words.tokens(chunk)
    subwindow_width = math.ceil(2 * width / 3)
    positions = words.window_starts(tokens, width)
    subwindow_hashes = _widen_windows(
        tokens.values, 1, subwindow_width, partial(_hash_pair, 0)
    )
    keys = _widen_windows(subwindow_hashes, 1, width - subwindow_width + 1, np.minimum)[
        positions
    ]
    fingerprints = np.empty((len(positions), 2 * with_prints), np.uint64)
    if with_prints:
        fingerprints[:, 0] = _widen_windows(
            subwindow_hashes, subwindow_width, width, partial(_hash_pair, 0)
        )[positions]
        fingerprints[:, 1] = _widen_windows(
            tokens.values, 1, width, partial(_hash_pair, 1)
        )[positions]
    doc_indices = tokens.owners[positions]
    return Windows(
        doc_indices,
        positions
        - np.searchsorted(tokens.owners, np.arange(len(chunk.bounds)))[doc_indices],
        keys,
        fingerprints,
    )


def _distinct_keys(
    windows: Windows, n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct keys in order of appearance, the per-text offsets, and each window's key index."""
    run_offsets = np.union1d(
        arrays.run_offsets(windows.keys), arrays.run_offsets(windows.owners)
    )
    keys = windows.keys[run_offsets[:-1]]
    doc_indices = windows.owners[run_offsets[:-1]]
    codes = pd.factorize(doc_indices * len(keys) + pd.factorize(keys)[0])[0]
    first_indices = np.unique(codes, return_index=True)[1]
    return (
        keys[first_indices],
        np.searchsorted(doc_indices[first_indices], np.arange(n_texts + 1)),
        np.repeat(codes, np.diff(run_offsets)),
    )


def _iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, words.Chunk]]:
    """Yield the non-text columns and the corresponding texts, one chunk at a time."""
    for batch in batches:
        start = 0
        for chunk in words.iter_chunks(batch["text"]):
            yield batch.drop_columns("text").slice(start, len(chunk.bounds) - 1), chunk
            start += len(chunk.bounds) - 1


def _with_window_keys(texts: DataFrame, width: int) -> DataFrame:
    """Return the distinct `keys` and the sketch `block` of every document with at least one window."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_keys = 0
        for rows, chunk in _iter_text_chunks(batches):
            keys, offsets, _ = _distinct_keys(
                extract_windows(chunk, width, with_prints=False), rows.num_rows
            )
            block = np.full(
                rows.num_rows,
                (TaskContext.get().partitionId() << 32) + n_keys // KEYS_PER_BLOCK,
            )
            with_block = rows.append_column("block", pa.array(block))
            yield with_block.append_column(
                "keys", arrays.to_binary(keys, offsets)
            ).filter(np.diff(offsets) > 0)
            n_keys += len(keys)

    return texts.mapInArrow(
        extract_keys, f"{_DOCUMENT_KEY_SCHEMA}, block long, keys binary"
    )


def find_candidate_documents(
    texts: DataFrame, width: int, sketch: CountMin, stage: frames.Stager
) -> DataFrame:
    """Return documents that may contain a duplicate window, with frequency `estimates` for all their distinct keys."""
    keyed = stage(_with_window_keys(texts, width))
    n_keys = keyed.agg(F.zeroifnull(F.sum(F.length("keys")))).first()[0] // 8
    sketch = sketch.grown_for(n_keys, get_shuffle_partitions(texts.sparkSession))

    def estimate_frequencies(block: pa.Table, counters: pa.Table) -> pa.Table:
        keys, offsets = arrays.from_binary(block["keys"], np.uint64)
        estimates = sketch.estimates(keys, counters)
        n_repeated = np.diff(arrays.lengths_to_offsets(estimates > 1)[offsets])
        with_estimates = block.select(_DOCUMENT_KEY).append_column(
            "estimates", arrays.to_binary(estimates, offsets)
        )
        return with_estimates.append_column("n_repeated", pa.array(n_repeated)).filter(
            n_repeated > 0
        )

    cogrouped = keyed.groupBy("block").cogroup(
        stage(sketch.merged_counters(keyed)).groupBy("block")
    )
    candidates = cogrouped.applyInArrow(
        estimate_frequencies,
        f"{_DOCUMENT_KEY_SCHEMA}, estimates binary, n_repeated long",
    )
    return stage(candidates.dropDuplicates(_DOCUMENT_KEY))


def _is_duplicate_window(
    documents: pa.Table, doc_indices: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Flag the windows whose full fingerprint also occurs in a document with a smaller id."""
    groups = pd.factorize(
        pd.factorize(fingerprints[:, 0])[0] * len(fingerprints)
        + pd.factorize(fingerprints[:, 1])[0]
    )[0]
    id_ranks = np.unique(documents["id"].to_numpy(), return_inverse=True)[1]
    ranks = np.where(documents["unnamed"].to_numpy(), len(id_ranks), id_ranks)[
        doc_indices
    ]
    min_ranks = np.full(len(groups), len(id_ranks))
    np.minimum.at(min_ranks, groups, ranks)
    return ranks > min_ranks[groups]


def _group_into_runs(
    documents: pa.Table,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    *group_keys: np.ndarray,
) -> tuple[pa.Table, np.ndarray]:
    """Group a document's consecutive windows with equal `group_keys` into runs.

    Returns one row per run (document key, `start`, `end`) and the run offsets.
    """
    is_boundary = np.ones(len(doc_indices) + 1, bool)
    is_boundary[1:-1] = np.any(
        [
            np.diff(starts) != 1,
            *(values[1:] != values[:-1] for values in (doc_indices, *group_keys)),
        ],
        axis=0,
    )
    offsets = np.flatnonzero(is_boundary)
    rows = (
        documents.select(_DOCUMENT_KEY)
        .take(doc_indices[offsets[:-1]])
        .append_column("start", pa.array(starts[offsets[:-1]]))
    )
    return (
        rows.append_column("end", pa.array(starts[offsets[:-1]] + np.diff(offsets))),
        offsets,
    )


def _iter_candidate_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Table, Windows]]:
    """Yield candidate windows, about `WINDOWS_PER_GROUP` at a time. Heavy hitters are rekeyed by fingerprint."""
    documents, parts, n_documents, n_windows = [], [], 0, 0
    for rows, chunk in _iter_text_chunks(batches):
        windows = extract_windows(chunk, width)
        estimates = arrays.from_binary(rows["estimates"], np.uint16)[0][
            _distinct_keys(windows, rows.num_rows)[2]
        ]
        keys = np.where(
            estimates >= HEAVY_HITTER_THRESHOLD, windows.prints[:, 0], windows.keys
        )
        parts.append(
            [
                values[estimates > 1]
                for values in windows._replace(
                    owners=windows.owners + n_documents, keys=keys
                )
            ]
        )
        # Copy the rows, since a slice would keep the whole batch's texts in memory.
        documents.append(rows.select(_DOCUMENT_KEY).take(np.arange(rows.num_rows)))
        n_documents, n_windows = n_documents + rows.num_rows, n_windows + len(
            parts[-1][0]
        )
        if n_windows >= WINDOWS_PER_GROUP:
            yield pa.Table.from_batches(documents), Windows(
                *map(np.concatenate, zip(*parts))
            )
            documents, parts, n_documents, n_windows = [], [], 0, 0
    if parts:
        yield pa.Table.from_batches(documents), Windows(
            *map(np.concatenate, zip(*parts))
        )


def find_duplicate_runs(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return the runs of windows [`start`, `end`) that also occur in a document with a smaller id.

    Each task first deduplicates its own windows. Duplicates found map-side are shuffled without their fingerprints, so
    each fingerprint is shuffled about once per task, regardless of how many documents contain the window.
    """
    n_keys = candidates.agg(F.zeroifnull(F.sum("n_repeated"))).first()[0]
    n_groups = max(
        n_keys * (width // 6 + 1) // WINDOWS_PER_GROUP,
        4 * get_shuffle_partitions(texts.sparkSession),
    )

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, (
            doc_indices,
            starts,
            keys,
            fingerprints,
        ) in _iter_candidate_windows(batches, width):
            is_local_duplicate = _is_duplicate_window(
                documents, doc_indices, fingerprints
            )
            shuffle_keys = np.where(
                is_local_duplicate,
                documents["id"].to_numpy().view(np.uint64)[doc_indices],
                keys,
            )
            groups = ((rehash(shuffle_keys, 0) >> 32) % n_groups).astype(np.int64)
            runs, offsets = _group_into_runs(
                documents, doc_indices, starts, groups, is_local_duplicate
            )
            unresolved_fingerprints = arrays.to_binary(
                fingerprints[~is_local_duplicate].ravel(),
                2 * arrays.lengths_to_offsets(~is_local_duplicate)[offsets],
            )
            with_group = runs.append_column("group", pa.array(groups[offsets[:-1]]))
            yield from with_group.append_column(
                "prints", unresolved_fingerprints
            ).to_batches()

    def resolve_duplicates(runs: pa.Table) -> pa.Table:
        fingerprints, offsets = arrays.from_binary(runs["prints"], np.uint64)
        run_indices = np.repeat(np.arange(runs.num_rows), np.diff(offsets) // 2)
        starts = (runs["start"].to_numpy() - offsets[:-1] // 2)[
            run_indices
        ] + np.arange(len(run_indices))
        is_duplicate = _is_duplicate_window(
            runs, run_indices, fingerprints.reshape(-1, 2)
        )
        global_duplicates = _group_into_runs(
            runs, run_indices[is_duplicate], starts[is_duplicate]
        )[0]
        local_duplicates = runs.filter(np.diff(offsets) == 0).select(
            global_duplicates.column_names
        )
        return pa.concat_tables(
            [global_duplicates, local_duplicates.cast(global_duplicates.schema)]
        )

    prefiltered = bloom.bloom_filter_rows(
        texts, candidates, _DOCUMENT_KEY
    ).dropDuplicates(_DOCUMENT_KEY)
    candidate_texts = prefiltered.join(candidates.drop("n_repeated"), _DOCUMENT_KEY)
    candidate_runs = candidate_texts.mapInArrow(
        emit_runs, f"{_REMOVED_SPANS_SCHEMA}, group long, prints binary"
    )
    return candidate_runs.groupBy("group").applyInArrow(
        resolve_duplicates, _REMOVED_SPANS_SCHEMA
    )


def _merge_runs_into_spans(runs: list[dict], width: int) -> list[dict]:
    """Convert sorted window runs to word spans, merging spans that overlap or are adjacent."""
    spans = []
    for run in runs:
        if spans and run["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], run["end"] + width - 1)
        else:
            spans.append({"start": run["start"], "end": run["end"] + width - 1})
    return spans


def _remove_spans(texts: pa.Array, runs: pa.Array, width: int) -> pa.StructArray:
    """Return each text's word count, removed word spans and remaining bytes (null if nothing was removed)."""
    removed = [
        _merge_runs_into_spans(text_runs, width) for text_runs in runs.to_pylist()
    ]
    n_words = []
    remainders = []
    for chunk in words.iter_chunks(texts):
        in_word = chunk.classes(words.WHOLE_WORDS).view(bool)
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[chunk.bounds] = False
        word_starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
        word_offsets = np.searchsorted(word_starts, chunk.bounds).tolist()
        byte_offsets = chunk.bounds.tolist()
        for first_word, stop_word, start, stop in zip(
            word_offsets, word_offsets[1:], byte_offsets, byte_offsets[1:]
        ):
            remainder = None
            if spans := removed[len(n_words)]:
                positions = np.append(word_starts[first_word:stop_word], stop)
                boundaries = [
                    start,
                    *(
                        positions[span[field]]
                        for span in spans
                        for field in ("start", "end")
                    ),
                    stop,
                ]
                remainder = b"".join(
                    chunk.data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
                )
            remainders.append(remainder)
            n_words.append(stop_word - first_word)
    fields = (
        pa.array(n_words, pa.int64()),
        pa.array(removed, pa.list_(_SPAN_TYPE)),
        pa.array(remainders, pa.binary()),
    )
    return pa.StructArray.from_arrays(fields, ["n_words", "removed", "remainder"])


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, sketch: CountMin = CountMin()
) -> DataFrame:
    """Remove from each `text` every window of `width` words that also occurs in a document with a smaller id.

    Adds `n_words` (the original word count), `n_removed`, and the `removed` spans as word ranges [`start`, `end`).
    Windows are compared by 128-bit hash, without normalisation, against the original input rather than the
    deduplicated text. Each word is removed with its trailing whitespace, and all other bytes are preserved. The
    `sketch` dimensions affect only performance.

    Null, empty and short texts have no windows and are unchanged, and very long texts are processed whole. Repeats
    within a document, or among rows with the same id, do not count as duplicates, and identical rows get the same
    result. Rows with a null id are deduplicated against all rows with an id, but not against each other. Other columns
    are passed through unless they share a name with an output column. Empty input produces an empty result.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    doc_id = F.col("doc_id").cast("long")
    rows = frames.pack_row(
        docs,
        unnamed=doc_id.isNull(),
        id=F.zeroifnull(doc_id),
        content=F.xxhash64("text"),
    )
    texts = rows.select(*_DOCUMENT_KEY, "row.text")
    with frames.scratch_stager(docs.sparkSession, "passages") as stage:
        runs = find_duplicate_runs(
            texts, find_candidate_documents(texts, width, sketch, stage), width
        ).groupBy(*_DOCUMENT_KEY)
        runs_by_doc = frames.stage(
            runs.agg(
                F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")
            )
        )

    @F.arrow_udf(
        "n_words long, removed array<struct<start long, end long>>, remainder binary"
    )
    def remove_spans_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return _remove_spans(texts, runs, width)

    # Use an empty array for rows without duplicates: Spark's Arrow writer is quadratic in consecutive null arrays.
    result = rows.join(runs_by_doc, _DOCUMENT_KEY, "left").withColumn(
        "cut", remove_spans_udf("row.text", F.coalesce("runs", F.array()))
    )
    return frames.unpack_row(
        result,
        text=F.coalesce(F.col("cut.remainder").cast("string"), "row.text"),
        n_words=F.col("cut.n_words"),
        n_removed=F.aggregate(
            "cut.removed",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed=F.col("cut.removed"),
    )
