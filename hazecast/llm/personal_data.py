"""Detect and redact PII, using rules for unambiguous cases and a classifier over candidate spans for the rest.

Candidate generators emit every span that could be PII. Gradient-boosted trees score each on format and context features,
and a span is redacted if its score reaches the threshold for its PII type, which is calibrated on held-out examples.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm import frames, personal_candidates, spans

MAX_TRAINING_DOCUMENTS = 100_000
MIN_PRECISION = 0.97
_CANDIDATES_PER_TASK = 50_000
_SCORE_STEPS = 1000
_ROWS_PER_BATCH = 10_000
_CANDIDATE_SCHEMA = pa.schema(
    dict(
        start=pa.int32(),
        end=pa.int32(),
        kind=pa.string(),
        features=pa.list_(pa.float64()),
    )
)


@dataclass(frozen=True)
class PiiDetector:
    """A fitted GBT model and, for each PII type, the minimum score at which a candidate is redacted."""

    trees: GBTClassificationModel
    thresholds: dict[str, float]


def _featurize_spans(texts: pa.Array) -> Iterator[tuple]:
    for row_index, text in enumerate(value.as_py() or "" for value in texts):
        rule_matches = dict.fromkeys(personal_candidates.find_rule_matches(text))
        yield from ((row_index, *span, None) for span in rule_matches)
        candidates = (
            span
            for span in personal_candidates.generate_candidates(text)
            if span not in rule_matches
        )
        yield from (
            (row_index, *span, personal_candidates.features(text, span))
            for span in candidates
        )


def extract_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per span in `text`: the other input columns, start, end, kind and `features` (null for rule matches)."""
    passthrough_schema = texts.drop("text").schema

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            span_rows = _featurize_spans(batch["text"])
            while chunk := list(itertools.islice(span_rows, _ROWS_PER_BATCH)):
                row_indices, *field_values = zip(*chunk, strict=True)
                span_columns = [
                    pa.array(values, field.type)
                    for values, field in zip(
                        field_values, _CANDIDATE_SCHEMA, strict=True
                    )
                ]
                columns = [
                    *batch.select(passthrough_schema.names)
                    .take(list(row_indices))
                    .columns,
                    *span_columns,
                ]
                yield pa.record_batch(
                    columns, names=[*passthrough_schema.names, *_CANDIDATE_SCHEMA.names]
                )

    schema = StructType([*passthrough_schema, *from_arrow_schema(_CANDIDATE_SCHEMA)])
    return texts.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        extract_partition, schema
    )


def _score_candidates(
    candidates: DataFrame, trees: GBTClassificationModel
) -> DataFrame:
    scored = trees.transform(
        candidates.withColumn("features", array_to_vector(F.col("features")))
    )
    return scored.withColumn("score", vector_to_array(F.col("probability"))[1])


def calibrate_thresholds(
    scored: DataFrame, min_precision: float = MIN_PRECISION
) -> dict[str, float]:
    """Given (kind, score, label) rows, return the threshold per PII type that maximizes recall at `min_precision` or better.

    Ties go to the highest threshold. A type that never reaches `min_precision` gets infinity, so only the rules apply.
    """
    score_bucket = (F.floor(F.col("score") * _SCORE_STEPS) / _SCORE_STEPS).alias("step")
    histogram = scored.groupBy("kind", score_bucket).agg(
        F.sum("label").alias("right"), F.count("*").alias("all")
    )
    window = Window.partitionBy("kind").orderBy(F.desc("step"))
    cumulative = histogram.select(
        "kind",
        "step",
        *(F.sum(name).over(window).alias(name) for name in ("right", "all")),
    )
    eligible = cumulative.where(F.col("right") >= min_precision * F.col("all"))
    best_thresholds = eligible.groupBy("kind").agg(
        F.max(F.struct("right", "step"))["step"]
    )
    return dict.fromkeys(personal_candidates.PII_TYPES, math.inf) | dict(
        best_thresholds.collect()
    )


def fit(
    examples: DataFrame,
    min_precision: float = MIN_PRECISION,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    n_trees: int = 20,
    depth: int = 6,
) -> PiiDetector:
    """Train on 75% of `examples` (text, spans of start, end and kind) and calibrate thresholds on the held-out 25%.

    At most `max_documents` examples are used. A candidate is positive only if it exactly matches a labelled span.
    """
    sample = (
        examples.select("text", "spans", F.xxhash64("text").alias("ticket"))
        .orderBy("ticket")
        .limit(max_documents)
    )
    fields = ("start", "end", "kind")
    is_positive = F.exists(
        "spans",
        lambda span: F.struct(*(span[name] for name in fields)) == F.struct(*fields),
    )
    label = F.coalesce(is_positive, F.lit(False)).cast("double")
    with frames.scratch_stager(examples.sparkSession, "personal") as stage:
        labelled = stage(
            extract_candidates(sample)
            .dropna(subset="features")
            .withColumn("label", label)
            .drop("spans")
        )
        is_held_out = F.pmod("ticket", 4) == 0
        n_train_rows = labelled.where(~is_held_out).count()
        if not n_train_rows:
            raise ValueError("the examples hold no candidate spans to learn from")
        train = labelled.where(~is_held_out).repartition(
            n_train_rows // _CANDIDATES_PER_TASK + 2
        )
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3, seed=0
        )
        trees = classifier.fit(
            train.select("label", array_to_vector(F.col("features")).alias("features"))
        )
        return PiiDetector(
            trees,
            calibrate_thresholds(
                _score_candidates(labelled.where(is_held_out), trees), min_precision
            ),
        )


def scan(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Scan each full text for PII, adding the detected `spans` and the `redacted` text.

    Rule matches are always kept. A candidate is added if its score is at or above its threshold, unless it is contained
    in another span. Null or empty text has no spans and is left unchanged. Every row, including duplicates, gets the
    spans of its own text regardless of its id.
    Other columns pass through unless they share a name with an output column. Empty input gives an empty result.
    """
    rows = frames.pack_row(docs, row_key=frames.row_key(docs))
    thresholds = F.create_map(
        *map(F.lit, itertools.chain.from_iterable(detector.thresholds.items()))
    )
    span_columns = F.col("start"), F.col("end"), F.col("kind")
    # Rule matches go through the model with all-zero features, so that all spans are scored and filtered in one pass.
    zero_features = F.array_repeat(F.lit(0.0), len(personal_candidates.FEATURES))
    scoring_columns = {
        "by_rule": F.col("features").isNull(),
        "features": F.coalesce("features", zero_features),
    }
    scored = _score_candidates(
        extract_candidates(rows.select("row_key", "row.text")).withColumns(
            scoring_columns
        ),
        detector.trees,
    )
    accepted = scored.where(
        F.col("by_rule") | (F.col("score") >= thresholds[F.col("kind")])
    )
    distinct_spans = F.collect_set(
        spans.span(*span_columns, F.when(~F.col("by_rule"), F.col("score")))
    )
    spans_by_row = frames.stage(
        accepted.groupBy("row_key").agg(spans.merged(distinct_spans).alias("spans"))
    )

    joined = rows.join(spans_by_row, "row_key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return frames.unpack_row(
        joined,
        spans=F.col("spans"),
        redacted=spans.redact(F.col("row.text"), F.col("spans")),
    )
