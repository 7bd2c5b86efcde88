"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re
import time

import pytest

from hazecast.llm import personal_candidates, personal_data, personal_examples, queries
from hazecast.session import create_small_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.support import column, collect_records


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_valid_card_number(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark):
    return personal_data.fit(personal_examples.generate_labelled_examples(spark))


def test_rules_match_reference_regexes():
    rng, kinds = random.Random(0), []
    fragments = [
        *"  ..-+@_()a😀٣\n",
        "0",
        "18",
        "255",
        "256",
        "4242",
        "0000",
        "1.2.",
        "+49 ",
        "a@b.c",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=60))
        expected = [
            (*match.span(), kind)
            for kind, (pattern, is_valid) in RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert list(personal_candidates.find_rule_matches(text)) == expected
        kinds += [kind for *_, kind in expected]
    assert min(map(kinds.count, RULES)) > 20


@pytest.mark.parametrize(
    "unit", ["a", "1", "a.", "a@", "+1(", "a:", "AB12", "a at ", "a dot "]
)
def test_patterns_avoid_catastrophic_backtracking(unit):
    text = unit * 100_000 + " @ 1:"
    start_time = time.process_time()
    list(personal_candidates.find_rule_matches(text)), list(
        personal_candidates.generate_candidates(text)
    )
    assert time.process_time() - start_time < 3


def test_high_recall_and_precision_on_held_out_examples(spark, detector):
    examples_df = personal_examples.generate_labelled_examples(
        spark, 1500, seed=1
    ).withColumnRenamed("spans", "truth")
    rows = collect_records(personal_data.scan(examples_df, detector))
    true_spans = {
        (row["doc_id"], span["start"], span["end"])
        for row in rows
        for span in row["truth"]
    }
    score_by_span = {
        (row["doc_id"], span["start"], span["end"]): span["score"]
        for row in rows
        for span in row["spans"]
    }
    model_spans = {
        span_key for span_key, score in score_by_span.items() if score is not None
    }
    assert len(true_spans & score_by_span.keys()) > 0.95 * len(true_spans) and len(
        true_spans & model_spans
    ) > 0.95 * len(model_spans)
    assert len(model_spans) > len(true_spans) / 2


def test_format_and_context_resolve_cases_not_covered_by_rules(spark, detector):
    cases = {
        "😀 write to jo.doe@example.org or jo [at] example [dot] org": "😀 write to [EMAIL] or [EMAIL]",
        "We are at (415) 555-0132 all day": "We are at [PHONE] all day",
        "just call 4155550132 today": "just call [PHONE] today",
        "your order 4155550132 has shipped": "your order 4155550132 has shipped",
        "printed on 2021-03-14 in 1 250 000 copies": "printed on 2021-03-14 in 1 250 000 copies",
        "both 4242424242424242 4000056655665556 work": "both [CARD] [CARD] work",
        "the figure 4242424242424241 means nothing": "the figure 4242424242424241 means nothing",
        "pay into DE89 3704 0044 0532 0130 00 soon": "pay into [IBAN] soon",
    }
    scanned_df = personal_data.scan(make_documents(spark, list(cases)), detector)
    assert column(scanned_df, "redacted", "doc_id") == list(cases.values())


def test_context_keywords_detect_full_spans_in_unseen_formats(spark, detector):
    rng = random.Random(2)
    phone_formats = [
        "0### ### ###",
        "(0#) #### ####",
        "0##-#######",
        "00 ## ### ## ## # #",
        "0#.##.##.##.##",
        "## ### ## ##",
    ]
    texts = [
        f"our phone is {re.sub('#', lambda _: str(rng.randrange(10)), fmt)} today"
        for fmt in phone_formats * 30
    ]
    texts += [
        "please email jo at example.com today",
        "the files are at example.com today",
    ]
    *phone_rows, email_row, website_row = collect_records(
        personal_data.scan(make_documents(spark, texts), detector), "doc_id"
    )
    # Compare spans, not redacted text: a dotted number's prefix also matches the IP rule, whose placeholder comes first.
    spans = [
        (span["kind"], span["start"], len(row["text"]) - span["end"])
        for row in phone_rows
        for span in row["spans"]
    ]
    assert spans.count(("phone", len("our phone is "), len(" today"))) >= 0.9 * len(
        phone_rows
    )
    assert (email_row["redacted"], website_row["redacted"]) == (
        "please email [EMAIL] today",
        texts[-1],
    )


def test_long_numeric_table_generates_few_candidates():
    text = " ".join(
        str(number) for number in random.Random(0).choices(range(100, 1000), k=25_000)
    )
    assert len(list(personal_candidates.generate_candidates(text))) < 6000


def test_report_counts_and_digest_match_reference_rules(
    spark, small_dir, detector, monkeypatch
):
    monkeypatch.setattr(personal_data, "fit", lambda _: detector)
    report = collect_records(queries.personal_data_spans(spark, small_dir), "doc_id")
    for row, text in zip(
        report,
        column(queries.table(spark, small_dir, "documents"), "text", "doc_id"),
        strict=True,
    ):
        expected_spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(RULES.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[1] == n for span in expected_spans) for n in range(len(RULES))
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(
                ",".join(span[2] for span in expected_spans).encode()
            ).hexdigest()
        )
    assert sum(row["n_email"] for row in report) > 5


def test_calibration_picks_lowest_threshold_meeting_target_precision(spark):
    scores = [
        ("phone", 0.9, 1),
        ("phone", 0.8, 0),
        ("phone", 0.7, 1),
        ("phone", 0.6, 1),
        ("phone", 0.5, 0),
    ]
    scores += [("phone", 0.4, 0), ("phone", 0.3, 1), ("card", 0.9, 0), ("card", 0.8, 1)]
    thresholds = personal_data.calibrate_thresholds(
        create_small_df(spark, scores, "kind string, score double, label double"), 0.7
    )
    assert (
        0.5 < thresholds["phone"] <= 0.6
        and thresholds["card"] > 1
        and thresholds["ssn"] > 1
    )


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark, detector):
    rows = [
        (1, "a@b.cc"),
        (1, "a@b.cc"),
        (1, "none"),
        (None, "at 10.0.0.1"),
        (None, "none"),
    ]
    scanned_df = personal_data.scan(
        create_small_df(spark, [(*row, None, None) for row in rows], DOCUMENTS_SCHEMA),
        detector,
    )
    actual = [
        (row["redacted"], len(row["spans"]))
        for row in collect_records(scanned_df, "doc_id", "text")
    ]
    assert actual == [
        ("[EMAIL]", 1),
        ("[EMAIL]", 1),
        ("none", 0),
        ("at [IP]", 1),
        ("none", 0),
    ]


def test_edge_case_rows_and_empty_input_have_no_pii(spark, detector):
    rows = collect_records(
        personal_data.scan(make_edge_case_documents(spark), detector)
    )
    assert_clashing_columns_preserved(rows)
    assert [(row["spans"], row["redacted"] == row["text"]) for row in rows] == [
        ([], True)
    ] * len(EDGE_CASE_ROWS)
    assert personal_data.scan(make_documents(spark, []), detector).isEmpty()
