"""Column expressions for finding, merging and redacting text spans within a single row.

A span has a `start` and an exclusive `end` in code points, a `kind`, and the `score` of the model that detected it.
The score is null for rule-based spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.llm.frames import let


def span(
    start: Column, end: Column, kind: Column, score: Column | None = None
) -> Column:
    """Build a span struct. Spans sort by start, then rule-based before model-based, then longest first."""
    score = (F.lit(None) if score is None else score).cast("double")
    precedence = F.struct(
        score.isNotNull().alias("by_model"), (-end).alias("shortness")
    )
    return F.struct(
        start.alias("start"),
        precedence.alias("precedence"),
        end.alias("end"),
        kind.alias("kind"),
        score.alias("score"),
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers.

    Uses stride doubling, because appending to an array would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(
            F.transform(levels, lambda level: F.pow(F.lit(2), level).cast("int")),
            values,
            scan_step,
        )

    return let(numbers, scan)


def find_match_spans(
    text: Column, pattern: str, to_span: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply `to_span(match, start, end)` to the leftmost non-overlapping matches of `pattern`, dropping nulls."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = _prefix_scan(lengths, lambda a, b: a + b)
        spans = F.zip_with(
            matches, ends, lambda match, end: to_span(match, end - F.length(match), end)
        )
        return F.when(
            F.size(matches) > 0, F.filter(spans, lambda s: s.isNotNull())
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end of the spans preceding each sorted span, followed by the overall maximum."""
    return _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def merged(spans: Column) -> Column:
    """Sort spans and drop model-based spans contained in another span. Rule-based spans are always kept."""

    def drop_contained(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda s, i: s["score"].isNull() | (s["end"] > max_ends[i])
        )

    filtered = let(
        F.sort_array(spans),
        lambda ordered: let(
            _running_max_end(ordered),
            lambda max_ends: drop_contained(ordered, max_ends),
        ),
    )
    return F.transform(filtered, lambda s: s.dropFields("precedence"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span from `merged` with a placeholder such as [EMAIL]. Overlapping spans share one placeholder."""

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(current_span: Column, i: Column) -> Column:
            segment = F.concat(
                substring(max_ends[i], current_span["start"]),
                F.lit("["),
                F.upper(current_span["kind"]),
                F.lit("]"),
            )
            return F.when(current_span["start"] >= max_ends[i], segment)

        suffix = substring(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    redacted = let(
        F.split(text, ""),
        lambda characters: let(
            _running_max_end(spans),
            lambda max_ends: replace_spans(characters, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
