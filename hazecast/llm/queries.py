"""Queries that run each corpus operator on a data directory's full tables with production parameters, reporting per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import (
    embedding_dedup,
    frames,
    hard_negatives,
    importance,
    jaccard,
    line_dedup,
    mixing,
    packing,
    personal_candidates,
    personal_data,
    personal_examples,
    prefix_trie,
    quality_rules,
    secret_scan,
    substring_dedup,
    token_store,
    tokenization,
)
from hazecast.session import repartition_if_small
from hazecast.sources import catalog, files

STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 0
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
# Vectors whose id is a multiple of this are used as anchors for hard negative mining.
ANCHOR_STRIDE = 50


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return catalog.load(spark, data_dir, name, declared=False)


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_if_small(table(spark, data_dir, "documents")).select(
        "doc_id", "text", *columns
    )


def _span_report(
    scanned_docs: DataFrame, kinds: Sequence[str], rule_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's span count per rule, a digest of its rule-based spans, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            formatted = F.concat_ws(
                ":", span["kind"], span["start"], span["end"]
            ).alias("written")
            return F.struct(
                span["start"],
                F.array_position(F.lit(list(kinds)), span["kind"]),
                formatted,
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["written"], ","
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["score"].isNull())
    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return scanned_docs.select(
        "doc_id",
        *map(count_spans, rule_kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it is within the quality limits for its language and source."""
    counts_df = quality_rules.with_counts(
        _read_documents(spark, data_dir, "lang", "source")
    )
    evaluated_df = quality_rules.evaluate_quality(frames.stage(counts_df.drop("text")))
    return evaluated_df.select(
        "doc_id",
        *quality_rules.COUNT_COLUMNS[:5],
        "base_failed",
        "kept",
        "failed_signals",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and count the removals per document."""
    deduplicated = line_dedup.remove_repeated_lines(_read_documents(spark, data_dir))
    counts = [
        F.size(name).cast("long").alias(f"n_{name}")
        for name in ("exact_lines", "near_lines")
    ]
    return deduplicated.select("doc_id", "text", *counts)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting the positively labelled documents, and whether it is sampled.

    The sampling fraction equals the fraction of labelled documents that are positive.
    """
    docs = _read_documents(spark, data_dir)
    labels = table(spark, data_dir, "labels")
    weighted = importance.with_importance_weights(
        docs, importance.fit(docs, importance.select_target_documents(docs, labels))
    )
    return importance.mark_top_k(
        frames.stage(weighted.drop("text")),
        share=importance.positive_label_fraction(labels),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with round-robin source weights 1, 2, 3."""
    docs = _read_documents(spark, data_dir, "source")
    mix_plan = mixing.plan_mix(docs, mixing.round_robin_weights(docs))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read it back and return each document's offset and checksum."""
    path = files.create_session_dir(spark, "tokens")
    token_store.write(
        _read_documents(spark, data_dir),
        path,
        tokenization.get_vocabulary_path(STORE_VOCABULARY),
        STORE_END_ID,
    )
    return token_store.read(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label match count at cosine >= 0.98, its connected component, and whether it is kept."""
    return embedding_dedup.find_near_duplicates(
        table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: rule matches plus any other tokens classified as random."""
    docs = _read_documents(spark, data_dir)
    scanned_docs = secret_scan.scan(
        docs, secret_scan.fit(secret_scan.generate_labelled_samples(docs))
    )
    return _span_report(
        scanned_docs, secret_scan.SECRET_TYPES, ["assign", "access", "hex"]
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at Jaccard similarity >= 0.75 over five-word shingles."""
    return jaccard.near_duplicates(
        _read_documents(spark, data_dir), count_links=False
    ).drop("row_key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position and checksum of each piece."""
    pieces = packing.pack_documents(
        _read_documents(spark, data_dir),
        tokenization.get_vocabulary_path(PACKING_VOCABULARY),
        PACKING_END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: rule matches plus the candidates accepted by the tree-based classifier."""
    detector = personal_data.fit(personal_examples.generate_labelled_examples(spark))
    scanned_docs = personal_data.scan(_read_documents(spark, data_dir), detector)
    return _span_report(
        scanned_docs, personal_candidates.PII_TYPES, ["email", "ip", "card", "phone"]
    )


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine up to three hard negatives from all vectors for every 50th vector and each of its top five positives."""
    return hard_negatives.mine_triplets(
        embeddings, embeddings.where(F.col("vec_id") % ANCHOR_STRIDE == 0)
    )


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return every distinct conversation prefix with its totals and a digest of the conversation ids ending at it."""
    trie = prefix_trie.build(turns, conversations)
    count_columns = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    nodes = trie.nodes.join(prefix_trie.leaf_digests(trie.members), "node", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", *count_columns, digest)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from an earlier document, and hash the remaining text."""
    deduplicated = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir)
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.ifnull(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
