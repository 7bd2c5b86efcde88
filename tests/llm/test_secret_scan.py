"""All credentials in these tests are fake, and most are randomly generated."""

import base64
import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from hazecast.llm import queries, secret_scan
from hazecast.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import column, get_physical_plan, collect_records

RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
IDENTIFIERS = """
IllegalArgumentException addEventListenerOnce NSLocalizedDescriptionKey MAXIMUM_RETRY_ATTEMPTS get_customer_balance
internationalization responsibilities Donaudampfschifffahrt /usr/share/fonts/truetype background-attachment
convertUtf8ToUtf16String test_handles_missing_values ConcurrentLinkedDeque terms-and-conditions-2024 1234567890123456789
----------------------- aaaaaaaaaaaaaaaazzzzzzzzzzzzzzzz
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.fit(
        secret_scan.generate_labelled_samples(
            make_documents(spark, [generate_text(seed, 100) for seed in range(30)])
        )
    )


def test_rule_based_report_matches_python_regex(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        *"  \n:='\"😀é",
        "Token",
        "api_key",
        "PASSWD=",
        "secret: ",
        "toKen=",
        "AKIA",
        "ABCDEFG",
        "0a1b2c3d",
        "ffff",
    ]
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(parts, [1] * 14 + [2, 5, 5, 4], k=n))
            for n in range(300)
        ),
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_records(queries.secret_spans(spark, str(tmp_path)), "doc_id")
    for text, row in zip(texts, report, strict=True):
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = ",".join(span for *_, span in matches)
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in RULES] == [
            expected_spans.count(kind) for kind in RULES
        ]
        assert (
            ",".join(span for span in row["spans"].split(",") if "random" not in span)
            == expected_spans
        )
    assert all(sum(row[f"n_{kind}"] for row in report) > 50 for kind in RULES)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(15, 40))).decode()
        for _ in range(100)
    ]
    keys += [
        "demo_" + "".join(rng.choices(string.ascii_letters + string.digits, k=30))
        for _ in range(100)
    ]
    keys += [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=32))
        for _ in range(100)
    ]
    scanned_df = secret_scan.scan(
        make_documents(spark, [f"use {token} here" for token in keys + IDENTIFIERS]),
        model,
    )
    flagged = ["[RANDOM]" in text for text in column(scanned_df, "redacted", "doc_id")]
    assert sum(flagged[:300]) >= 294
    assert [
        token for token, is_flagged in zip(IDENTIFIERS, flagged[300:]) if is_flagged
    ] == []
    assert not any(
        operator in get_physical_plan(scanned_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_model_learns_character_order_from_custom_labels(spark):
    labelled = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("abab", None),
    ] * 20
    log_ratios = secret_scan.fit(
        create_small_df(spark, labelled, "token string, is_random boolean")
    )
    ratio = secret_scan.log_likelihood_ratio(F.col("text"), log_ratios)
    alternating_score, sorted_score = column(
        make_documents(spark, ["ababab", "aaabbb"]).withColumn("r", ratio),
        "r",
        "doc_id",
    )
    assert alternating_score > 0 > sorted_score


def test_log_ratios_match_smoothed_counts(spark):
    samples = create_small_df(
        spark, [("ab", True)] * 3 + [("aa", False)], "token string, is_random boolean"
    )
    log_ratios = secret_scan.fit(samples, smoothing=0)
    n_states = len(secret_scan.ALPHABET) + 1
    prior, a, b = 1 / n_states, 1, 2
    assert len(log_ratios) == n_states**2
    assert log_ratios[a * n_states + b] == pytest.approx(
        math.log((3 + prior) / 4 / (prior / 2)), abs=1e-3
    )
    assert log_ratios[a * n_states + a] == pytest.approx(
        math.log(prior / 4 / ((1 + prior) / 2)), abs=1e-3
    )
    assert set(log_ratios[b * n_states :]) == {0}


def test_overlapping_secrets_are_merged_into_one_redaction(spark, model):
    text = '😀 token = "0123456789abcdef0123" and Zx8Qw3Lk9Jv2Mq7Xp4Yt, done'
    (row,) = collect_records(secret_scan.scan(make_documents(spark, [text]), model))
    assert [span["kind"] for span in row["spans"]] == ["assign", "hex", "random"]
    assert row["redacted"] == '😀 [ASSIGN]" and [RANDOM], done'


def test_offsets_are_exact_in_text_with_many_secrets(spark, model):
    (row,) = collect_records(
        secret_scan.scan(make_documents(spark, ["é0123456789abcdef" * 20_000]), model)
    )
    assert [span["start"] for span in row["spans"]] == list(range(1, 17 * 20_000, 17))
    assert row["redacted"] == "é[HEX]" * 20_000


def test_edge_case_rows_and_empty_tables_have_no_secrets(spark):
    docs = make_edge_case_documents(spark)
    results = collect_records(
        secret_scan.scan(
            docs, secret_scan.fit(secret_scan.generate_labelled_samples(docs))
        )
    )
    assert_clashing_columns_preserved(results)
    assert [(row["spans"], row["redacted"]) for row in results] == [
        ([], row[1]) for row in EDGE_CASE_ROWS
    ]
    empty_df = make_documents(spark, [])
    assert secret_scan.scan(
        empty_df, secret_scan.fit(secret_scan.generate_labelled_samples(empty_df))
    ).isEmpty()
