"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazecast.llm import tokenization
from hazecast.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' internal columns or that need quoting.
CLASHING_COLUMNS = "row row_key doc text_id size count lines peers values limits copies repeat origin kind start a.b `".split()


def generate_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    """Generate pronounceable synthetic text with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    syllables = "ta re mi son la ver en do ki lu".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_small_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


LONG_TEXT = generate_text(0, 200_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\n", "en", None),
    (4, "één woord 😀", None, "web"),
    (5, LONG_TEXT, "en", "web"),
    (6, generate_text(6, 80), "en", "web"),
    (6, generate_text(6, 80), "en", "web"),
    (6, generate_text(7, 80), "en", "web"),
    (None, generate_text(8, 80), "en", "web"),
    (None, None, None, None),
    (-(2**63), generate_text(9, 80), "de", "web"),
    (2**63 - 1, generate_text(9, 80), "de", "web"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.create_map(F.lit(name), F.lit(1)).alias(name) for name in CLASHING_COLUMNS),
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blank and very long texts, duplicate rows and IDs, extreme IDs and name clashes."""
    return with_clashing_columns(
        create_small_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    )


def assert_clashing_columns_preserved(rows: Sequence[dict]) -> None:
    assert rows and all(
        row[name] == [(name, 1)] for row in rows for name in CLASHING_COLUMNS
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(
    items: Sequence, are_linked: Callable
) -> tuple[list[int], list[int]]:
    """Compare all pairs and return each item's degree and the smallest index in its connected component."""
    degrees, labels = [0] * len(items), list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if are_linked(items[i], items[j]):
            degrees[i] += 1
            degrees[j] += 1
            low, high = sorted((labels[i], labels[j]))
            labels = (
                labels
                if low == high
                else [low if label == high else label for label in labels]
            )
    return degrees, labels


def encode_texts(
    vocabulary: str, texts: Sequence[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text directly with the `tokenizers` library and append `eos_id`."""
    tokenizer = Tokenizer.from_file(tokenization.get_vocabulary_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
