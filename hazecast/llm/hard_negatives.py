"""Hard negative mining: for each anchor and positive, find rows of other labels that score just below the positive.

Anchors are scored against all rows in tiles, each pairing a block of anchors with a slice of rows. Every pair is
encoded as a sort key (anchor, descending score, id), and one secondary-sort shuffle streams an anchor's pairs in that
order. Each positive defines a score window, and subsequent negatives are assigned to the windows that contain them, so
those windows are the only per-anchor state.

A slice emits only its local top-k negatives per window, since no others can be in the global top k. This requires the
windows up front, so a first pass over the same tiles finds the positives. The result is exact.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm import arrays, frames
from hazecast.operators.skew import get_shuffle_partitions

# A task holds an anchor block of at most BLOCK_COMPONENTS values in memory and streams about SLICE_ROWS rows.
BLOCK_COMPONENTS = 1 << 22
SLICE_ROWS = 1 << 19
# Batch sizes for score computation.
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 64, 4096
_NO_SCORE = np.iinfo(np.int64).min
_SIGN_BIT = 1 << 63
# Unsigned big-endian fields sort bytewise. On equal scores positives sort first, so their windows are registered in time.
_KEY_FORMAT = ">QQ?Q"
_KEY_DTYPE = np.dtype(
    [("anchor", ">u8"), ("score", ">u8"), ("is_negative", "?"), ("id", ">u8")]
)
_PAIRS_SCHEMA = "anchor_id long, id long, score long"
TRIPLETS_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

BatchIterator = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. Each positive gets `n_negatives` scoring `min_percent` to `max_percent` of its score, inclusive."""

    n_positives: int = 5
    n_negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.min_percent < self.max_percent <= 100
        ):
            raise ValueError(
                "the counts must be positive, and the percentages ascending and within 0 to 100"
            )

    def window(self, score):
        """Return the inclusive score bounds for negatives, given a positive's score or an array of scores."""
        quotient, remainder = divmod(score, 100)
        min_score = (
            quotient * self.min_percent + (remainder * self.min_percent + 99) // 100
        )
        return (
            min_score,
            quotient * self.max_percent + remainder * self.max_percent // 100,
        )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padding the shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _batched_inner_products(
    anchors: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield exact inner products per anchor batch. Doubles are much faster, and exact while sums stay below 2**53."""
    n_dims = min(anchors.shape[1], rows.shape[1])
    score_bound = n_dims * math.prod(
        max(matrix.max(initial=0), -matrix.min(initial=0)) for matrix in (anchors, rows)
    )
    dtype = np.float64 if score_bound < 2**53 else np.int64
    transposed = rows[:, :n_dims].T.astype(dtype)
    for start in range(0, len(anchors), _ANCHORS_AT_ONCE):
        anchor_slice = slice(start, start + _ANCHORS_AT_ONCE)
        yield anchor_slice, (
            anchors[anchor_slice, :n_dims].astype(dtype) @ transposed
        ).astype(np.int64)


class _TopK:
    """Running top-k `scores` and `ids` for each anchor in a block."""

    def __init__(self, n_anchors: int, k: int):
        self.scores = np.full((n_anchors, k), _NO_SCORE)
        self.ids = np.zeros((n_anchors, k), np.int64)

    def offer(self, anchor_slice: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a batch into the top k, mutating `scores`. Rows must arrive in id order so the smaller id wins ties."""
        indices = np.arange(len(scores))
        for _ in range(self.scores.shape[1]):
            top = scores.argmax(axis=1)
            if not (scores[indices, top] > self.scores[anchor_slice, -1]).any():
                return
            merged = (
                np.c_[self.scores[anchor_slice], scores[indices, top]],
                np.c_[self.ids[anchor_slice], ids[top]],
            )
            order = np.argsort(~merged[0], axis=1, kind="stable")[:, :-1]
            self.scores[anchor_slice], self.ids[anchor_slice] = (
                np.take_along_axis(values, order, 1) for values in merged
            )
            scores[indices, top] = _NO_SCORE

    def pairs(
        self, anchors: pa.RecordBatch, min_score: np.ndarray | int
    ) -> pa.RecordBatch:
        is_valid = self.scores >= min_score
        anchor_ids = anchors["id"].take(np.nonzero(is_valid)[0])
        return pa.record_batch(
            {
                "anchor_id": anchor_ids,
                "id": self.ids[is_valid],
                "score": self.scores[is_valid],
            }
        )


def _score_batches(
    anchors: pa.RecordBatch, chunks: BatchIterator
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the anchor slice, row ids, scores and same-label mask for each batch of anchors and rows."""
    vectors = _to_padded_matrix(anchors["vector"])
    labels = anchors["label"].to_numpy()
    for rows in chunks:
        for anchor_slice, scores in _batched_inner_products(
            vectors, _to_padded_matrix(rows["vector"])
        ):
            yield anchor_slice, rows["id"].to_numpy(), scores, labels[
                anchor_slice, None
            ] == rows["label"].to_numpy()


def _top_positives(
    anchors: pa.RecordBatch, chunks: BatchIterator, rule: MiningConfig
) -> BatchIterator:
    """Yield each anchor's top same-label rows in a slice, excluding the anchor itself."""
    top_k = _TopK(anchors.num_rows, rule.n_positives)
    anchor_ids = anchors["id"].to_numpy()
    for anchor_slice, ids, scores, same_label in _score_batches(anchors, chunks):
        top_k.offer(
            anchor_slice,
            np.where(
                same_label & (anchor_ids[anchor_slice, None] != ids), scores, _NO_SCORE
            ),
            ids,
        )
    yield top_k.pairs(anchors, _NO_SCORE + 1)


def _top_negatives(
    anchors: pa.RecordBatch, chunks: BatchIterator, rule: MiningConfig
) -> BatchIterator:
    """Return a slice's top different-label rows within the window of each score in an anchor's `positives`."""
    min_scores, max_scores = rule.window(
        anchors["positives"].flatten().to_numpy().reshape(-1, rule.n_positives)
    )
    top_k_by_window = [
        _TopK(anchors.num_rows, rule.n_negatives) for _ in range(rule.n_positives)
    ]
    for anchor_slice, ids, scores, same_label in _score_batches(anchors, chunks):
        scores[same_label] = _NO_SCORE
        for i, top_k in enumerate(top_k_by_window):
            top_k.offer(
                anchor_slice,
                np.where(
                    scores <= max_scores[anchor_slice, i, None], scores, _NO_SCORE
                ),
                ids,
            )
    return (
        top_k.pairs(anchors, min_scores[:, i, None])
        for i, top_k in enumerate(top_k_by_window)
    )


def _make_block_join(
    items: DataFrame, rule: MiningConfig
) -> Callable[[DataFrame, Callable], DataFrame]:
    """Build a function that cross joins anchor blocks with slices of `items` and applies `select_pairs` to each tile."""
    stats = items.agg(
        F.count("*"), F.count_if("is_anchor"), F.zeroifnull(F.max(F.size("vector")))
    ).first()
    n_rows, n_anchors, n_dims = stats
    values_per_anchor = n_dims + 2 * rule.n_positives * rule.n_negatives
    n_blocks = n_anchors * values_per_anchor // BLOCK_COMPONENTS + 1
    n_slices = max(
        n_rows // SLICE_ROWS + 1,
        math.ceil(items.sparkSession.sparkContext.defaultParallelism / n_blocks),
    )

    def assign_tiles(
        rows: DataFrame,
        side: int,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        replicas = F.expr(f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}")
        replicated = rows.select(
            "*", F.pmod(F.xxhash64("id"), F.lit(n_buckets)).alias(bucket_col), replicas
        )
        return replicated.selectExpr(
            f"block * {n_slices} + slice AS tile", f"{side} AS side", *rows.columns
        )

    def score_partition(
        select_pairs: Callable, batches: BatchIterator
    ) -> BatchIterator:
        chunks = arrays.group_batches_by_key(batches, ["tile", "side"], _ROWS_AT_ONCE)
        for _, tile in groupby(chunks, lambda chunk: chunk["tile"][0].as_py()):
            anchors = None
            for side, side_chunks in groupby(
                tile, lambda chunk: chunk["side"][0].as_py()
            ):
                if side == 0:
                    anchors = pa.concat_batches(side_chunks)
                elif anchors is not None:
                    yield from select_pairs(anchors, side_chunks, rule)

    def block_join(anchors: DataFrame, select_pairs: Callable) -> DataFrame:
        # Fill anchor-only columns with empty arrays, as Spark's Arrow writer is quadratic in a run of null arrays.
        rows = items.withColumns(
            {name: F.array() for name in anchors.columns if name not in items.columns}
        )
        blocks = assign_tiles(anchors, 0, "block", n_blocks, "slice", n_slices)
        tiles = blocks.unionByName(
            assign_tiles(rows, 1, "slice", n_slices, "block", n_blocks)
        )
        partitioned = tiles.repartitionById(
            n_blocks * n_slices, F.col("tile").cast("int")
        )
        return partitioned.sortWithinPartitions("tile", "side", "id").mapInArrow(
            partial(score_partition, select_pairs), _PAIRS_SCHEMA
        )

    return block_join


def encode_sort_keys(
    anchor_ids: pa.Array, scores: pa.Array, is_negative: pa.Array, ids: pa.Array
) -> pa.Array:
    """Encode pairs as binary keys that sort by anchor, descending score and id."""
    keys = np.empty(len(ids), _KEY_DTYPE)
    for name, values in (
        ("anchor", anchor_ids.to_numpy()),
        ("score", ~scores.to_numpy()),
        ("id", ids.to_numpy()),
    ):
        keys[name] = values.view(np.uint64) ^ np.uint64(_SIGN_BIT)
    keys["is_negative"] = is_negative.to_numpy(zero_copy_only=False)
    return arrays.to_binary(
        keys.view(np.uint8), np.arange(len(keys) + 1) * keys.itemsize
    )


def stream_triplets(keys: Iterable[bytes], rule: MiningConfig) -> Iterator[tuple]:
    """Yield triplets from sorted, encoded pairs, deduplicating pairs that were emitted for multiple windows."""
    current_anchor, windows = None, []
    for key, _ in groupby(keys):
        anchor, inverted_score, is_negative, unsigned_id = struct.unpack(
            _KEY_FORMAT, key
        )
        score = ~(inverted_score - _SIGN_BIT)
        row_id = unsigned_id - _SIGN_BIT
        if anchor != current_anchor:
            current_anchor, windows = anchor, []
        if not is_negative:
            windows.append(
                (
                    row_id,
                    score,
                    *rule.window(score),
                    iter(range(1, rule.n_negatives + 1)),
                )
            )
            continue
        for (
            positive_id,
            positive_score,
            min_score,
            max_score,
            remaining_ranks,
        ) in windows:
            if min_score <= score <= max_score and (rank := next(remaining_ranks, 0)):
                yield anchor - _SIGN_BIT, positive_id, rank, row_id, positive_score, score


def _prepare_vectors(vectors: DataFrame, anchors: DataFrame, scale: int) -> DataFrame:
    """Return one row per valid id, with a hashed `label`, an integer-quantized `vector` and an `is_anchor` flag."""
    scaled = f"{scale} * double(x)"
    quantized = f"transform(embedding, x -> if(abs({scaled}) < {2**31}, int(floor({scaled})), NULL))"
    rows = vectors.dropna(subset=["vec_id", "label"])
    rows = rows.selectExpr(
        "bigint(vec_id) AS id", "xxhash64(label) AS label", f"{quantized} AS vector"
    )
    valid_rows = rows.where(
        f"aggregate(vector, 0D, (total, x) -> total + double(x) * x) < {2**62}D"
    )
    deduplicated = (
        valid_rows.groupBy("id")
        .agg(F.min(F.struct("vector", "label")).alias("least"))
        .select("id", "least.*")
    )
    anchor_ids = anchors.selectExpr(
        "bigint(vec_id) AS id", "true AS is_anchor"
    ).distinct()
    return deduplicated.join(anchor_ids, "id", "left").fillna({"is_anchor": False})


def mine_triplets(
    vectors: DataFrame,
    anchors: DataFrame,
    rule: MiningConfig = MiningConfig(),
    scale: int = 256,
) -> DataFrame:
    """Mine triplets (`TRIPLETS_SCHEMA`) for `anchors` (vec_id) from `vectors` (vec_id, embedding, label).

    Each element x is quantized to floor(`scale` * x), and a score is the inner product of quantized vectors. Rows rank
    by descending score, then ascending id. An anchor's positives are the top other rows with the same label. Each gets
    the top different-label rows within its window, with a 1-based `rank`; a score below 0 has an empty window.

    A row is excluded if its id, label or vector is null, if an element is null or non-finite, or if the scaled vector's
    norm reaches 2**31, where scores could overflow. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Unknown and duplicate anchors are ignored, as are other columns,
    and empty input gives empty output.
    """
    spark = vectors.sparkSession
    with frames.scratch_stager(spark, "negatives") as materialize:
        items = materialize(_prepare_vectors(vectors, anchors, scale))
        block_join = _make_block_join(items, rule)
        anchor_rows = items.where("is_anchor")
        rank = F.row_number().over(
            Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
        )
        ranked = block_join(anchor_rows, _top_positives).withColumn("place", rank)
        positives = materialize(
            ranked.where(F.col("place") <= rule.n_positives).drop("place")
        )

        # Pad anchors that have too few positives with a sentinel score whose window is empty.
        padding = F.array_repeat(F.lit(-1), rule.n_positives)
        padded = F.slice(
            F.concat(F.collect_list("score"), padding), 1, rule.n_positives
        )
        positive_scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(
            padded.alias("positives")
        )
        negatives = block_join(
            anchor_rows.join(positive_scores, "id"), _top_negatives
        ).withColumn("is_negative", F.lit(True))
        pairs = negatives.unionByName(positives.withColumn("is_negative", F.lit(False)))
        sort_key = F.arrow_udf(encode_sort_keys, "binary")(
            "anchor_id", "score", "is_negative", "id"
        )
        keys = materialize(pairs.select(sort_key.alias("key")))

        sorted_keys = keys.rdd.map(
            lambda row: (bytes(row.key), None)
        ).repartitionAndSortWithinPartitions(
            get_shuffle_partitions(spark), partitionFunc=lambda key: zlib.crc32(key[:8])
        )
        triplets = sorted_keys.mapPartitions(
            lambda records: stream_triplets((key for key, _ in records), rule)
        )
        return frames.stage(
            spark.createDataFrame(triplets, TRIPLETS_SCHEMA, verifySchema=False)
        )
