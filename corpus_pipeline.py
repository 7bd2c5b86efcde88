"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes (spark, docs, data_dir). Its result is written as Parquet and read back as the next stage's `docs`, so
a lost executor requires recomputing at most part of one stage. All stages but the last preserve their input columns,
whatever their names. Every stage handles texts of any length without truncation, and returns empty output for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import (
    frames,
    importance,
    jaccard,
    line_dedup,
    mixing,
    packing,
    queries,
    tokenization,
    words,
)
from hazecast.session import build_session


def select_quality_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Select documents by importance resampling, using those labelled as good as the target distribution.

    Null and blank texts are dropped. Other rows are scored regardless of id, and duplicate or tied rows are kept or
    dropped together.
    """
    return importance.resample(
        docs,
        importance.select_target_documents(
            docs, queries.table(spark, data_dir, "labels")
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate lines and recompute `n_chars`, dropping documents that lose all their lines.

    Null and blank texts are unchanged. Rows are ordered by id, with nulls last and ties broken by a hash; exact
    duplicate rows get the same result.
    """
    original_row = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", original_row)
    )
    is_unchanged = F.size(F.concat("exact_lines", "near_lines")) == 0
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.length("text").cast(
            docs.schema["n_chars"].dataType
        )
    return frames.unpack_row(
        cleaned.where(is_unchanged | F.col("text").rlike(words.WORD_PATTERN)),
        **updated_columns
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each group that shares 75% of its five-word shingles, in the raw or current text.

    Line deduplication removes exactly the text that a near-duplicate shares with its original, so the similarity join
    runs first on the raw texts in `data_dir`. Rows with a null or unknown id are compared on their current text only.
    Texts without words never match, and exact duplicate rows are reduced to one.
    """
    raw_docs = (
        queries.table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .join(docs, "doc_id", "left_semi")
    )
    duplicates = (
        jaccard.near_duplicates(raw_docs, count_links=False)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return jaccard.drop_near_duplicates(
        docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to three times, with round-robin source weights of 1, 2, 3, preserving the corpus size.

    A null source sorts last. Texts without words are dropped, and every duplicate row counts, regardless of id.
    """
    return mixing.mix(docs, mixing.round_robin_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning chunks with their position and checksum.

    A null or empty text yields only the end token, a long text is split, and every duplicate row is packed,
    regardless of id.
    """
    chunks = packing.pack_documents(
        docs,
        tokenization.get_vocabulary_path(queries.PACKING_VOCABULARY),
        queries.PACKING_END_ID,
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", select_quality_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`. Without `output_path`, the result is session-scoped."""
    *intermediate_stages, (_, final_transform) = STAGES
    docs = queries.table(spark, data_dir, "documents")
    with frames.scratch_stager(spark, "corpus") as materialize:
        for _, transform in intermediate_stages:
            docs = materialize(transform(spark, docs, data_dir))
        return frames.stage(final_transform(spark, docs, data_dir), output_path)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the Parquet folder to write the packed pieces to"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
