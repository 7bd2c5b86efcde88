"""Mix sources to target weights using systematic sampling.

Within a source, a cumulative sum assigns each document an interval as long as its expected number of copies. After one
random offset per source, a document is emitted once for each integer in its interval, so its copy count is the expected
value rounded up or down. Since documents are sorted by size, a source misses its target by less than its longest one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import draws
from hazecast.llm import frames, words
from hazecast.operators.skew import salted_join

MAX_REPEATS = 3
# Decimal sums are exact, so the interval boundaries do not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(20, 14)"


def round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return (source, weight), assigning `weight_cycle` round-robin to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = frames.with_exclusive_prefix_sums(
        sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
    )
    cycle_index = (F.col("rank") % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[cycle_index].alias("weight"),
    )


def _with_target_sizes(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add each source's `target`: its weight times a common level, capped at `max_repeats` times its size.

    The level is found by water-filling. Sources reach their cap in order of size / weight. Capping the first k and
    splitting the remaining budget among the rest underestimates the level unless k is correct, so take the maximum over k.
    """
    total_size, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()
    prefix_sums = frames.with_exclusive_prefix_sums(
        sources.where("weight > 0"),
        [F.col("source_size") / F.col("weight"), "origin"],
        {"full_size": F.col("source_size"), "full_weight": F.col("weight")},
    )
    remaining_budget = share * total_size - max_repeats * F.col("full_size")
    level = (
        prefix_sums.agg(
            F.max(F.try_divide(remaining_budget, total_weight - F.col("full_weight")))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target",
        F.least(level * F.col("weight"), float(max_repeats) * F.col("source_size")),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample.

    Returns one row per input row: doc_id, source, `size` in words, source_size, the source's `target`, `copies`,
    `taken` (words sampled) and row_key.

    The budget is `share` times the total word count, split across sources by `weights` (source, weight). Each target is
    capped at `max_repeats` times its source's size, and the excess is redistributed by weight. A null source is treated
    like any other. Sources without a positive weight get nothing, and multiple weights for one source are summed.
    Texts without words are never sampled. Duplicate rows and rows without an id each count as a document. The result
    depends only on the rows and the seed. Ties in size are broken by a hash of all columns. Empty input gives an empty plan.
    """
    source_key = F.struct("source").alias("origin")
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(words.WORD_PATTERN))).cast(
        "long"
    )
    with frames.scratch_stager(docs.sparkSession, "mix") as stage:
        doc_sizes = stage(
            docs.select(
                frames.row_key(docs).alias("row_key"),
                source_key,
                word_count.alias("size"),
            )
        )
        source_weights = (
            weights.where("weight > 0")
            .groupBy(source_key)
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        source_sizes = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        sources = _with_target_sizes(
            stage(
                source_sizes.join(source_weights, "origin", "left").fillna(
                    {"weight": 0.0}
                )
            ),
            share,
            max_repeats,
        )

        expected_copies = (
            F.when(F.col("size") > 0, F.col("target") / F.col("source_size"))
            .otherwise(0)
            .cast(_DECIMAL_TYPE)
        )
        rows = salted_join(doc_sizes, sources, ["origin"], ["row_key"]).withColumn(
            "expected", expected_copies
        )
        sort_keys = [
            "size",
            draws.seeded_hash(seed, "mix order", ["row_key"]),
            "row_key",
        ]
        intervals = frames.with_exclusive_prefix_sums(
            rows, sort_keys, {"before": F.col("expected")}, within=["origin"]
        )

    start = F.col("before") + draws.uniform(
        draws.seeded_hash(seed, "mix offset", ["origin"])
    ).cast(_DECIMAL_TYPE)
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("long")
    return intervals.select(
        F.col("row_key.id").alias("doc_id"),
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "row_key",
    )


def mix(docs: DataFrame, weights: DataFrame, **plan_options: float) -> DataFrame:
    """Return the mixed corpus, with each document replicated unchanged as many times as `plan_mix` specifies."""
    return frames.replicate_documents(docs, plan_mix(docs, weights, **plan_options))
