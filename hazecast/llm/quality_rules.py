"""Quality rules with adaptive limits per language and source instead of fixed thresholds.

Word length varies by language and symbol frequency by source, so a single threshold is too strict for some groups and
too lenient for others. Instead, each signal's quartiles are estimated with a quantile sketch per language and source,
and a document fails if it falls far outside the interquartile range (IQR). Unlike a fixed percentile cutoff, this
removes nothing from a group that has no outliers.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm import frames, sketches, words
from hazecast.operators.skew import salted_join

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_CAPITALS = string.ascii_uppercase.encode()
_SPACE_AND_CONTINUATION_BYTES = words.WHITE_SPACE + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two `COUNT_COLUMNS`.

    `min_spread` is a floor on the IQR. Most prose contains no symbols, and a single symbol must not make a document
    an outlier.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    has_lower_limit: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", min_spread=0.4, has_lower_limit=True
    ),
    QualitySignal("symbol_share", "n_symbols", "word_chars", min_spread=0.01),
    QualitySignal("capital_share", "n_capitals", "word_chars", min_spread=0.05),
    QualitySignal("dup_line_share", "n_dup_lines", "n_lines", min_spread=0.12),
    QualitySignal("repeat_share", "n_repeat_words", "n_words", min_spread=0.12),
)


def _repeated_word_mask(word_hashes: words.Hashes) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts = words.window_starts(word_hashes, REPEAT_WINDOW)
    ngram_hashes = words.combine_window_hashes(word_hashes.values, REPEAT_WINDOW)[
        starts
    ] + word_hashes.owners[starts].astype(np.uint64)
    repeated_starts = starts[pd.Series(ngram_hashes).duplicated(keep=False).to_numpy()]
    is_covered = np.zeros(len(word_hashes.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _compute_counts(texts: pa.Array) -> pa.Array:
    counts = {name: [] for name in COUNT_COLUMNS}
    for chunk in words.iter_chunks(texts):
        word_hashes = words.tokens(chunk)
        n_texts = len(chunk.bounds) - 1
        counts["n_words"] += np.bincount(word_hashes.owners, minlength=n_texts).tolist()
        counts["n_repeat_words"] += np.bincount(
            word_hashes.owners[_repeated_word_mask(word_hashes)], minlength=n_texts
        ).tolist()
        for text in chunk.texts():
            lines = [line for line in text.split(b"\n") if line.strip()]
            counts["n_lines"].append(len(lines))
            counts["n_dup_lines"].append(len(lines) - len(set(lines)))
            counts["word_chars"].append(
                len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))
            )
            counts["n_symbols"].append(len(text) - len(text.translate(None, SYMBOLS)))
            counts["n_capitals"].append(
                len(text) - len(text.translate(None, _CAPITALS))
            )
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.int64()) for values in counts.values()], COUNT_COLUMNS
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`, computed over each full text. All counts are 0 for null or blank text.

    `word_chars` counts non-whitespace code points, `n_lines` non-blank lines, and `n_dup_lines` non-blank lines that
    duplicate an earlier one. `n_repeat_words` counts the words in repeated trigrams, including the first occurrence.
    """
    counts_udf = F.arrow_udf(
        _compute_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return frames.unpack_row(
        frames.pack_row(docs, counts=counts_udf("text")),
        **{n: F.col("counts")[n] for n in COUNT_COLUMNS},
    )


def build_sketches(
    counts_df: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Build a sketch per lang, source and signal over all documents with words. Sketches can be merged across runs."""
    signal_values = F.explode(
        F.create_map(
            *(part for signal in signals for part in (F.lit(signal.name), signal.value))
        )
    )
    signals_df = counts_df.select(
        "lang", "source", signal_values.alias("signal", "value")
    )
    return sketches.build(signals_df, ["lang", "source", "signal"], "value")


def _scopes() -> Column:
    """Return the reference populations for a group: the whole corpus, its language, and the group itself."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    wildcard = F.lit(None).cast("string")
    scope_keys = [(wildcard, wildcard), (lang, wildcard), (lang, source)]
    return F.array(
        *(
            F.struct(F.lit(n).alias("depth"), a.alias("lang"), b.alias("source"))
            for n, (a, b) in enumerate(scope_keys)
        )
    )


def compute_limits(
    sketches_df: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    reach: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute `limits` per lang and source: a map from each signal to its lowest and highest acceptable value.

    The limits are Tukey fences, `reach` times the IQR beyond the quartiles. A group with fewer than `min_documents`
    falls back to the merged sketches of its language, or to those of the corpus if the language is also too small.
    """
    scoped_sketches = sketches_df.withColumn("scope", F.explode(_scopes()))
    quartiles = sketches.quantiles(
        scoped_sketches, ["scope", "signal"], {"lower": 0.25, "upper": 0.75}
    )

    def compute_fences(signal: QualitySignal) -> Column:
        margin = reach * F.greatest(
            F.col("upper") - F.col("lower"), F.lit(signal.min_spread)
        )
        low = F.col("lower") - margin if signal.has_lower_limit else F.lit(0.0)
        bounds = F.struct(low.alias("low"), (F.col("upper") + margin).alias("high"))
        return F.when(F.col("signal") == signal.name, bounds)

    map_entry = F.struct("signal", F.coalesce(*map(compute_fences, signals)))
    eligible_quartiles = quartiles.where(
        (F.col("n") >= min_documents) | (F.col("scope.depth") == 0)
    )
    scope_limits = eligible_quartiles.groupBy("scope").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("limits")
    )
    candidate_limits = (
        scoped_sketches.select("lang", "source", "scope")
        .distinct()
        .join(scope_limits, "scope")
    )
    return candidate_limits.groupBy("lang", "source").agg(
        F.max_by("limits", "scope.depth").alias("limits")
    )


def apply_limits(
    counts_df: DataFrame,
    group_limits: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Join each document to its group's limits and add `base_failed`, `failed_signals` and `kept`.

    A document fails the base rules if it has fewer than 50 words or more than half of its words are repeats. It is kept
    if it passes the base rules and every signal is within its limits (inclusive). Groups without limits pass all signals.
    """
    group_key = F.struct("lang", "source")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    packed_docs = frames.pack_row(
        counts_df,
        peers=group_key,
        scatter=F.xxhash64("doc_id", *COUNT_COLUMNS),
        values=F.struct(*(signal.value.alias(signal.name) for signal in signals)),
        base_failed=(F.col("n_words") < MIN_WORDS) | too_repetitive,
    )
    joined = salted_join(
        packed_docs,
        group_limits.select(group_key.alias("peers"), "limits"),
        ["peers"],
        ["scatter"],
        "left",
    )

    def check_signal(name: str) -> Column:
        limit = F.try_element_at("limits", F.lit(name))
        return F.when(~F.col("values")[name].between(limit["low"], limit["high"]), name)

    failed_signals = F.array_compact(
        F.array(*(check_signal(signal.name) for signal in signals))
    )
    is_kept = ~F.col("base_failed") & (F.size(failed_signals) == 0)
    return frames.unpack_row(
        joined,
        base_failed=F.col("base_failed"),
        kept=is_kept,
        failed_signals=failed_signals,
    )


def evaluate_quality(
    counts_df: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    **limit_options: float,
) -> DataFrame:
    """Evaluate the output of `with_counts` against limits computed from the same data.

    The input is read twice, so stage it first if it has few columns.

    Every row is evaluated regardless of its id, and duplicate rows count separately. A null lang or source forms its
    own group. Texts without words fail the base rules and do not affect the limits.
    Other columns are passed through unless they collide with an output column. Empty input gives an empty result.
    """
    with frames.scratch_stager(counts_df.sparkSession, "quality") as materialize:
        group_limits = frames.stage(
            compute_limits(
                materialize(build_sketches(counts_df, signals)),
                signals,
                **limit_options,
            )
        )
    return apply_limits(counts_df, group_limits, signals)
