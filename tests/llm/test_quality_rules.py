from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import quality_rules, queries, sketches
from hazecast.session import create_small_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import frame, collect_records


def compute_expected_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + i
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for i in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_capitals": sum("A" <= character <= "Z" for character in text or ""),
    }


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "B ", *"\n\r\x0c\x1c\xa0#😀"])).map("".join)
    )
)
def test_counts_match_reference_implementation(texts):
    assert quality_rules._compute_counts(pa.array(texts, pa.string())).to_pylist() == [
        compute_expected_counts(text) for text in texts
    ]


def test_quantile_sketches_are_within_error_bound_and_merge_exactly(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 2000), np.zeros(500))
    df = create_small_df(
        spark,
        [(i % 3, value) for i, value in enumerate([*values, None])],
        "part int, value double",
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    (overall,) = collect_records(
        sketches.quantiles(sketches.build(df, [], "value"), [], probabilities)
    )
    assert collect_records(
        sketches.quantiles(sketches.build(df, ["part"], "value"), [], probabilities)
    ) == [overall]
    exact = {
        name: np.quantile(values, q, method="inverted_cdf")
        for name, q in probabilities.items()
    }
    assert overall == pytest.approx({"n": 2500, **exact}, rel=sketches.RELATIVE_ERROR)


def test_same_text_passes_or_fails_depending_on_peer_group(any_blocks, spark):
    def generate_symbol_heavy_text(seed: int) -> str:
        return generate_text(seed, 60).replace("e", "|")

    rows = [(n, generate_text(n, 60), "en", "news") for n in range(400)]
    rows += [
        (n, generate_symbol_heavy_text(n), "en", "tables") for n in range(400, 510)
    ]
    rows += [(n, generate_symbol_heavy_text(n), None, None) for n in range(510, 620)]
    groups = [("en", "news"), ("en", "tables"), ("en", "tiny"), (None, "tiny")]
    rows += [
        (1000 + n, generate_symbol_heavy_text(0), *group)
        for n, group in enumerate(groups)
    ]
    results = collect_records(
        quality_rules.evaluate_quality(
            quality_rules.with_counts(create_small_df(spark, rows, DOCUMENTS_SCHEMA))
        ),
        "doc_id",
    )
    assert {
        row["doc_id"]: row["failed_signals"] for row in results if not row["kept"]
    } == {
        1000: ["symbol_share"],
        1002: ["symbol_share"],
    }


def test_base_rules_at_threshold_boundaries(spark):
    unique_words = [f"w{i:03}" for i in range(100)]
    texts = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    result_df = quality_rules.evaluate_quality(
        quality_rules.with_counts(
            make_documents(spark, [" ".join(text) for text in texts])
        )
    )
    assert [row["base_failed"] for row in collect_records(result_df, "doc_id")] == [
        True,
        False,
        False,
        True,
    ]


def test_every_edge_case_row_is_evaluated(spark):
    results = collect_records(
        quality_rules.evaluate_quality(
            quality_rules.with_counts(make_edge_case_documents(spark))
        )
    )
    assert len(results) == len(EDGE_CASE_ROWS)
    assert_clashing_columns_preserved(results)
    for row in results:
        assert compute_expected_counts(row["text"]).items() <= row.items()
        assert row["kept"] is (row["n_words"] >= 50)


def test_empty_table_returns_no_results(spark):
    assert (
        quality_rules.evaluate_quality(
            quality_rules.with_counts(make_documents(spark, []))
        )
        .select("kept")
        .isEmpty()
    )


def test_quality_results_agree_with_labels(spark, small_dir):
    labels = queries.table(spark, small_dir, "labels")
    results = frame(
        queries.quality_verdicts(spark, small_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id"),
        "doc_id",
    )
    pass_rates = results.groupby("quality")["kept"].mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_quality_results_match_exact_quartiles_up_to_sketch_error(spark, small_dir):
    docs = [
        row | compute_expected_counts(row["text"])
        for row in collect_records(
            queries.table(spark, small_dir, "documents"), "doc_id"
        )
    ]
    results = collect_records(queries.quality_verdicts(spark, small_dir), "doc_id")
    n_failing = 0
    n_borderline = 0
    for signal in quality_rules.SIGNALS:
        measurable = [
            (doc, row)
            for doc, row in zip(docs, results, strict=True)
            if doc[signal.denominator]
        ]
        ratios_by_scope = defaultdict(list)
        for doc, _ in measurable:
            for depth in range(3):
                ratios_by_scope[(doc["lang"], doc["source"])[:depth]].append(
                    doc[signal.numerator] / doc[signal.denominator]
                )
        quartiles = {
            scope: np.quantile(ratios, [0.25, 0.75], method="inverted_cdf")
            for scope, ratios in ratios_by_scope.items()
        }
        for doc, row in measurable:
            scopes = [(doc["lang"], doc["source"]), (doc["lang"],)]
            lower, upper = quartiles[
                next(
                    (scope for scope in scopes if len(ratios_by_scope[scope]) >= 100),
                    (),
                )
            ]
            value = doc[signal.numerator] / doc[signal.denominator]
            margin = 3 * max(upper - lower, signal.min_spread)
            excess = (
                max(value - upper, (lower - value) * signal.has_lower_limit) - margin
            )
            is_borderline = abs(excess) <= 7 * sketches.RELATIVE_ERROR * upper
            assert is_borderline or (signal.name in row["failed_signals"]) == (
                excess > 0
            )
            n_failing = n_failing + (excess > 0)
            n_borderline = n_borderline + is_borderline
    for doc, row in zip(docs, results):
        assert row["base_failed"] == (
            doc["n_words"] < 50 or 2 * doc["n_repeat_words"] > doc["n_words"]
        )
        assert row["kept"] == (not row["base_failed"] and not row["failed_signals"])
    assert n_failing > 50 > n_borderline


def test_value_equal_to_adaptive_limit_passes(spark):
    texts = [
        " ".join(f"{'#' if i < n_symbols else 'w'}{i:03}" for i in range(64))
        for n_symbols in (32, 33)
    ]
    limits_expr = "map('symbol_share', struct(0D AS low, 0.125D AS high)) AS limits"
    group_limits = spark.range(1).selectExpr(
        "'en' AS lang", "'web' AS source", limits_expr
    )
    result_df = quality_rules.apply_limits(
        quality_rules.with_counts(make_documents(spark, texts)), group_limits
    )
    assert [row["failed_signals"] for row in collect_records(result_df, "doc_id")] == [
        [],
        ["symbol_share"],
    ]
