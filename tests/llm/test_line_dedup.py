import random

import pytest

from hazecast.llm import line_dedup
from hazecast.llm.line_dedup import CHARACTERS, WORDS
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    split_words,
)
from tests.support import column, get_physical_plan, collect_records


def is_one_edit_apart(left: list, right: list) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_line_dedup(texts: list[str], unit: line_dedup.EditUnit) -> list[dict]:
    seen, results = [], []
    for text in texts:
        kept_lines, exact_lines, near_lines = [], [], []
        for line_number, line in enumerate(text.split("\n")):
            units = (
                split_words(line)
                if unit is WORDS
                else list(" ".join(split_words(line)))
            )
            candidates = [
                other
                for other in seen
                if max(len(other), len(units)) >= unit.min_length
            ]
            if line.strip() and units in seen:
                exact_lines.append(line_number)
            elif any(is_one_edit_apart(units, other) for other in candidates):
                near_lines.append(line_number)
            else:
                kept_lines.append(line)
            seen.append(units)
        results.append(
            {
                "text": "\n".join(kept_lines),
                "exact_lines": exact_lines,
                "near_lines": near_lines,
            }
        )
    return results


@pytest.mark.parametrize(
    ("unit", "alphabet"),
    [(WORDS, ["a", "bb", "é", "😀", ""]), (CHARACTERS, list("abé😀 "))],
)
def test_random_edits_match_brute_force_across_line_lengths(spark, unit, alphabet):
    rng, lines = random.Random(0), []
    for length in [*range(1, 42), 63, 64, 65, 100, 104, 105]:
        original = rng.choices(alphabet, k=length)
        for _ in range(14):
            units = list(original)
            for _ in range(rng.randrange(3)):
                pos = rng.randint(0, len(units))
                units[pos : pos + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            lines.append(unit.separator.join(units))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    cleaned_df = line_dedup.remove_repeated_lines(
        make_documents(spark, texts).repartition(3), unit
    )
    expected = brute_force_line_dedup(texts, unit)
    assert [
        {name: row[name] for name in expected[0]}
        for row in collect_records(cleaned_df, "doc_id")
    ] == expected
    assert sum(len(row["near_lines"]) for row in expected) > 150


def test_whitespace_is_normalized_and_min_length_applies_to_longer_line(spark):
    is_duplicate_by_pair = {
        ("Price:     99", "Price:     12"): False,
        ("a\tb\tc\td\te\tf\tg", "a\tb\tc\tX\te\tf\tg"): True,
        ("one two three four five six", "one two four five six"): True,
        ("uno dos tres cuatro cinco", "uno dos tres cuatro cinco seis"): True,
        ("v w x y z", "v w x y Z"): False,
        ("same  words", " same\twords\r"): True,
        ("今天的天气很好", "今天的天气很差"): False,
    }
    cleaned_df = line_dedup.remove_repeated_lines(
        make_documents(spark, ["\n".join(pair) for pair in is_duplicate_by_pair])
    )
    assert ["\n" not in text for text in column(cleaned_df, "text", "doc_id")] == list(
        is_duplicate_by_pair.values()
    )


def test_removes_boilerplate_but_keeps_first_occurrence_and_blank_lines(spark):
    pages = [
        f"Page {number} of the yearly report\r\n\n{number}\n  Imprint"
        for number in range(500)
    ]
    cleaned_df = line_dedup.remove_repeated_lines(make_documents(spark, pages))
    assert column(cleaned_df, "text", "doc_id") == [
        pages[0],
        *(f"\n{number}" for number in range(1, 500)),
    ]
    assert not any(
        operator in get_physical_plan(cleaned_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_detects_single_word_insertion_in_very_long_line(spark):
    line = LONG_TEXT[:200_000]
    edited = line[:90_000] + line[90_000:].replace(" ", " extra ", 1)
    assert column(
        line_dedup.remove_repeated_lines(make_documents(spark, [line, edited])),
        "text",
        "doc_id",
    ) == [line, ""]


def test_downstream_filter_splits_large_text_only_once(spark):
    lines = [f"line {number}" for number in range(100_000)]
    cleaned_df = line_dedup.remove_repeated_lines(
        make_documents(spark, ["\n".join(lines + lines[:5])])
    )
    assert column(cleaned_df.where("length(text) > 9"), "text") == ["\n".join(lines)]


def test_edge_case_rows_are_unchanged_except_duplicate_with_higher_id(spark):
    rows = collect_records(
        line_dedup.remove_repeated_lines(make_edge_case_documents(spark))
    )
    assert_clashing_columns_preserved(rows)
    expected = [
        (doc_id, "" if doc_id == 2**63 - 1 else text)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_empty_output(spark):
    assert (
        line_dedup.remove_repeated_lines(make_documents(spark, []))
        .select("near_lines")
        .isEmpty()
    )
