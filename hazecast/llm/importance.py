"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023, arXiv:2302.03169).

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight is the
ratio of its likelihoods under the two models. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights. Document text is never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import draws
from hazecast.llm import frames, words

N_BUCKETS = 1 << 16
MAX_TARGET_DOCUMENTS = 200_000
# Weights are normalized to a passage of this many n-grams; otherwise document length would dominate the ranking.
PASSAGE_FEATURES = 256
# A document is plausible if the target model gives its n-grams, on average, at least 80% of their raw probability.
MIN_PLAUSIBLE_LOG_WEIGHT = PASSAGE_FEATURES * math.log(0.8)
# Log ratios are rounded to multiples of this, so that their sums are exact regardless of summation order.
_RESOLUTION = 2.0**-20


def _hash_ngrams(chunk: words.Chunk, n_buckets: int) -> words.Hashes:
    """Hash unigrams and bigrams to buckets. Repeated-token bigrams share a bucket, so repetition is a single feature."""
    tokens = words.tokens(chunk, words.WORDS_AND_PUNCTUATION)
    starts = words.window_starts(tokens, 2)
    bigrams = words.combine_window_hashes(tokens.values, 2)
    bigrams[tokens.values[:-1] == tokens.values[1:]] = 0
    hashes = np.concatenate([tokens.values, bigrams[starts]])
    bucket_ids = ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
    return words.Hashes(
        bucket_ids, np.concatenate([tokens.owners, tokens.owners[starts]])
    )


def count_features(docs: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Count n-grams per bucket across all texts to form a generative model. Counts are pre-aggregated per partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for chunk in words.iter_chunks(batch["text"]):
                totals += np.bincount(
                    _hash_ngrams(chunk, n_buckets).values, minlength=n_buckets
                )
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": totals[nonempty_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    table = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def select_target_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Return the documents labelled with `quality` 1, deterministically sampled down to at most `max_documents` ids."""
    ids = (
        labels.where("quality = 1")
        .select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    return docs.join(F.broadcast(ids), "doc_id", "left_semi")


def positive_label_fraction(labels: DataFrame) -> float:
    """Return the fraction of non-null `quality` labels that equal 1, or 1 if there are no such labels to average."""
    return labels.agg(
        F.coalesce(F.avg((F.col("quality") == 1).cast("int")), F.lit(1.0))
    ).first()[0]


def fit(
    raw: DataFrame,
    target: DataFrame,
    n_buckets: int = N_BUCKETS,
    smoothing: float = 5.0,
) -> np.ndarray:
    """Return the per-bucket log ratio of target model probability to raw model probability.

    The target is the smaller sample, so each of its counts is shrunk towards the raw model by up to two standard errors.
    Otherwise every document outside the target would be penalized for its rare n-grams. Both models then get additive
    smoothing of `smoothing` pseudocounts per bucket at the target's size. Without target or raw text, all ratios are one.
    """
    raw_counts = count_features(raw, n_buckets)
    target_counts = count_features(target, n_buckets)
    if not raw_counts.any():
        return np.zeros(n_buckets)
    expected = raw_counts * (target_counts.sum() / raw_counts.sum())
    margin = 2 * np.sqrt(expected)
    estimated = np.clip(expected, target_counts - margin, target_counts + margin)
    return (
        np.round(np.log((estimated + smoothing) / (expected + smoothing)) / _RESOLUTION)
        * _RESOLUTION
    )


def with_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, seed: int = 0
) -> DataFrame:
    """Add the full text's `log_weight` and `sampling_key` (log weight plus Gumbel noise); both null if it has no words.

    The noise is a hash of the seed, id and text, so it is identical across reruns, task retries and duplicate rows.
    """

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        weights = [pa.array([], pa.float64())]
        for chunk in words.iter_chunks(texts):
            ngrams = _hash_ngrams(chunk, len(log_ratios))
            n_texts = len(chunk.bounds) - 1
            sums = np.bincount(ngrams.owners, log_ratios[ngrams.values], n_texts)
            counts = np.bincount(ngrams.owners, minlength=n_texts)
            weights.append(
                pa.array(
                    PASSAGE_FEATURES * sums / np.maximum(counts, 1), mask=counts == 0
                )
            )
        return pa.concat_arrays(weights)

    # Marked nondeterministic only so that a downstream filter on the weight does not evaluate the UDF a second time.
    log_weight = F.arrow_udf(compute_log_weights, "double").asNondeterministic()("text")
    uniform = F.greatest(
        draws.uniform(draws.seeded_hash(seed, "gumbel", ["doc_id", "text"])),
        F.lit(2.0**-54),
    )
    rows = frames.pack_row(docs, log_weight=log_weight, noise=-F.log(-F.log(uniform)))
    return frames.unpack_row(
        rows,
        log_weight=F.col("log_weight"),
        sampling_key=F.col("log_weight") + F.col("noise"),
    )


def mark_top_k(
    weighted: DataFrame, k: int | None = None, share: float | None = None
) -> DataFrame:
    """Add a `kept` flag for the k rows with the largest `sampling_key`, using an exact global rank.

    The sample size is `k`, or the fraction `share` of all rows, rounded. It defaults to the number of documents that
    reach `MIN_PLAUSIBLE_LOG_WEIGHT`, which suits filtering because a clean corpus then loses very few rows.
    Texts without words are never kept. Duplicate rows each count towards k, and all ties with the k-th row are kept.
    """
    if share is not None and (k is not None or not 0 <= share <= 1):
        raise ValueError("give either k or a share from 0 to 1")
    with frames.scratch_stager(weighted.sparkSession, "top-k") as materialize:
        keys = materialize(weighted.select("log_weight", "sampling_key"))
        if share is not None:
            k = round(share * keys.count())
        elif k is None:
            k = keys.where(F.col("log_weight") >= MIN_PLAUSIBLE_LOG_WEIGHT).count()
        threshold = None
        if k > 0:
            candidates = keys.select("sampling_key").dropna()
            ranked = frames.with_exclusive_prefix_sums(
                candidates, [F.desc("sampling_key")], {"rank": F.lit(1)}
            )
            threshold = (
                ranked.where(F.col("rank") < k).agg(F.min("sampling_key")).first()[0]
            )
    return weighted.withColumn(
        "kept", F.coalesce(F.col("sampling_key") >= F.lit(threshold), F.lit(False))
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    seed: int = 0,
    share: float | None = None,
) -> DataFrame:
    """Sample documents by similarity to `target` using `mark_top_k`, returning only the input columns.

    Null and blank texts are dropped. Every other row is weighted on its full text regardless of its id, and duplicate
    rows are kept or dropped together. With an empty target all weights are equal, and by default all rows with words
    are kept. Empty input gives an empty sample.
    """
    rows = frames.pack_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return frames.unpack_row(
        mark_top_k(
            with_importance_weights(rows, fit(docs, target), seed), k, share
        ).where("kept")
    )
