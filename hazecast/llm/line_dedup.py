"""Exact and near-duplicate (edit distance 1) line removal across a corpus, using only built-in Spark functions.

Two lines are within one edit if and only if deleting at most one unit from each, at the same position, makes them
equal. Each line therefore emits its deletion neighbourhood as hashed join keys (Bocek, Hunt and Stiller, 2007).

- A key includes the deletion position, so all lines sharing a key are within one edit of each other and only need to
  be compared with the earliest one. This avoids an all-pairs comparison within a key, however frequent it is.
- Neighbourhoods are generated coarse to fine, starting with whole-block deletions. A deletion inside a block can only
  match if another line has the same remainder outside that block, so all other variants are pruned without losing recall.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm import frames, words

# Block layouts use the length rounded down to a multiple of this, so that most adjacent lengths share a layout.
_LENGTH_STEP = 8
_MIN_BLOCKS = 3


@dataclass(frozen=True)
class EditUnit:
    """The unit an edit inserts, deletes or replaces. The longer line of a near-duplicate pair needs `min_length` units."""

    separator: str
    min_length: int
    length: Callable[[Column], Column]
    head: Callable[[Column, Column], Column]
    tail: Callable[[Column, Column], Column]


WORDS = EditUnit(
    separator=" ",
    min_length=6,
    length=lambda line: F.octet_length(line)
    - F.octet_length(F.replace(line, F.lit(" ")))
    + 1,
    head=lambda line, n: F.call_function("substring_index", line, F.lit(" "), n),
    tail=lambda line, n: F.call_function("substring_index", line, F.lit(" "), -n),
)
CHARACTERS = EditUnit(
    separator="", min_length=16, length=F.length, head=F.left, tail=F.right
)


def _normalize_whitespace(line: Column) -> Column:
    """Trim a line and collapse whitespace to single spaces. Most lines are already normalized and skip the regex."""
    irregular_whitespace = (
        "  ",
        *words.WHITE_SPACE.decode().replace(" ", "").replace("\n", ""),
    )
    normalized = F.array_join(
        F.regexp_extract_all(line, F.lit(words.WORD_PATTERN), 0), " "
    )
    return F.when(
        reduce(operator.or_, map(line.contains, irregular_whitespace)), normalized
    ).otherwise(F.trim(line))


def _blocks(length: Column) -> Column:
    """Return the blocks of a line, each described by the number of units `before` and `after` it.

    Any single edit falls inside one block of the shorter line's layout, so each line uses the layouts for both `length`
    and `length - 1`. Long lines get about sqrt(length) / 2 blocks, which balances the cost of the coarse keys against
    that of the fine ones.
    """

    def build_layout(layout_length: Column) -> Column:
        n_blocks = F.greatest(F.floor(F.sqrt(layout_length) / 2), F.lit(_MIN_BLOCKS))

        def build_block(index: Column) -> Column:
            start, stop = (
                F.floor(boundary * layout_length / n_blocks).cast("int")
                for boundary in (index, index + 1)
            )
            return F.struct(
                start.alias("before"), (layout_length - stop).alias("after")
            )

        return F.transform(F.sequence(F.lit(0), n_blocks - 1), build_block)

    layout_lengths = [
        F.when(n < _LENGTH_STEP, n).otherwise(n - n % _LENGTH_STEP)
        for n in (length, length - 1)
    ]
    return F.flatten(
        F.transform(F.array_distinct(F.array(*layout_lengths)), build_layout)
    )


def _hash_outside_block(
    unit: EditUnit, text: Column, before: Column, after: Column
) -> Column:
    """Hash the first `before` and last `after` units of a text, ignoring the block between them."""
    return F.xxhash64(before, after, unit.head(text, before), unit.tail(text, after))


def _explode_lines(texts: DataFrame, unit: EditUnit) -> DataFrame:
    """Return one row per non-blank line, with its corpus position (`place`), `line_id` and block `remainders` hashes."""
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    lines = lines.select(
        F.struct("doc", "number").alias("place"),
        _normalize_whitespace(F.col("raw")).alias("line"),
    )
    line, length = F.col("line"), F.col("length")
    remainders = F.transform(
        _blocks(length),
        lambda block: _hash_outside_block(unit, line, block["before"], block["after"]),
    )
    non_blank_lines = lines.where(line != "").withColumn("length", unit.length(line))
    return non_blank_lines.select(
        "place",
        frames.fingerprint(line).alias("line_id"),
        F.when(length >= unit.min_length - 1, remainders).alias("remainders"),
    )


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, stage: frames.Stager
) -> DataFrame:
    """Return distinct lines that match another outside some block: `place`, `line` and the indices of those `blocks`."""
    remainders = distinct_lines.select(
        "place", F.posexplode("remainders").alias("block", "remainder")
    )
    shared_keys = stage(
        remainders.groupBy("remainder").count().where("count > 1").select("remainder")
    )
    by_line = (
        remainders.join(shared_keys, "remainder")
        .groupBy("place")
        .agg(F.collect_list("block").alias("blocks"))
    )
    by_doc = by_line.groupBy(F.col("place.doc").alias("doc")).agg(
        F.collect_list(F.struct("*")).alias("wanted")
    )
    candidate_docs = texts.join(by_doc, "doc").select(
        "wanted", F.explode(F.array(F.split("text", "\n"))).alias("lines")
    )
    with_text = F.transform(
        "wanted",
        lambda x: x.withField(
            "line", _normalize_whitespace(F.col("lines")[x["place"]["number"]])
        ),
    )
    return candidate_docs.select(F.inline(with_text))


def _deletion_variants(candidates: DataFrame, unit: EditUnit) -> DataFrame:
    """Return (place, variant) rows for deleting zero or one unit at every position within a candidate block."""
    line = F.col("line")
    length = F.col("length")
    before = F.col("block.before")
    after = F.col("block.after")
    with_layout = candidates.withColumn("length", unit.length(line)).withColumn(
        "layout", _blocks(length)
    )
    blocks = with_layout.withColumn("number", F.explode("blocks")).withColumn(
        "block", F.col("layout")[F.col("number")]
    )
    width = length - before - after
    block_texts = blocks.select(
        "place",
        _hash_outside_block(unit, line, before, after).alias("remainder"),
        F.array_join(
            F.slice(F.split(line, unit.separator), before + 1, width), unit.separator
        ).alias("core"),
        width.alias("width"),
        F.when(length >= unit.min_length, 1).otherwise(2).alias("stride"),
    )
    # Even steps index the gap between two units and delete nothing; odd steps index a unit and delete it. A line below
    # `min_length` can only be the shorter of a pair, so it uses just the even steps.
    steps = block_texts.withColumn(
        "step", F.explode(F.sequence(F.lit(0), 2 * F.col("width"), "stride"))
    )
    n_left = F.shiftright("step", 1)
    n_right = F.col("width") - F.shiftright(F.col("step") + 1, 1)
    variant = F.xxhash64(
        "remainder", _hash_outside_block(unit, F.col("core"), n_left, n_right)
    )
    return steps.select("place", variant.alias("variant"))


def _within_one_edit(left: Column, right: Column) -> Column:
    """Check whether two arrays are within one edit, i.e. their common prefix and suffix leave at most one unit."""

    def common_prefix_length(a: Column, b: Column) -> Column:
        return (
            F.array_position(
                F.array_append(F.zip_with(a, b, F.equal_null), False), False
            )
            - 1
        )

    n_common = common_prefix_length(left, right) + common_prefix_length(
        F.reverse(left), F.reverse(right)
    )
    return (
        F.greatest(F.size(left), F.size(right))
        - F.least(n_common, F.size(left), F.size(right))
        <= 1
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, unit: EditUnit, stage: frames.Stager
) -> DataFrame:
    """Return the `place` of each distinct line that is one edit away from an earlier line."""
    variants = stage(_deletion_variants(candidates, unit))
    shared_keys = stage(
        variants.groupBy("variant").count().where("count > 1").select("variant")
    )
    matched = stage(variants.join(shared_keys, "variant"))
    earliest = stage(matched.groupBy("variant").agg(F.min("place").alias("earlier")))
    pairs = (
        matched.join(earliest, "variant")
        .where("earlier < place")
        .select("place", "earlier")
        .distinct()
    )
    originals = candidates.select(
        F.col("place").alias("earlier"), F.col("line").alias("original")
    )
    line_pairs = pairs.join(originals, "earlier").join(candidates, "place")
    is_near_duplicate = _within_one_edit(
        F.split("line", unit.separator), F.split("original", unit.separator)
    )
    return line_pairs.where(is_near_duplicate).select("place").distinct()


def _find_duplicate_lines(
    texts: DataFrame, unit: EditUnit, stage: frames.Stager
) -> DataFrame:
    """Return the duplicate line numbers, as `exact_lines` and `near_lines`, for each document that has any."""
    occurrences = stage(_explode_lines(texts, unit))
    distinct_lines = stage(
        occurrences.groupBy("line_id").agg(
            F.min("place").alias("place"),
            F.count("*").alias("n"),
            F.any_value("remainders").alias("remainders"),
        )
    )
    first_occurrences = distinct_lines.where("n > 1").select(
        "line_id", F.col("place").alias("earlier")
    )
    exact_duplicates = occurrences.join(first_occurrences, "line_id").where(
        "earlier < place"
    )
    near_duplicates = _find_near_duplicate_lines(
        stage(_find_candidate_lines(texts, distinct_lines, stage)), unit, stage
    )
    duplicates = exact_duplicates.select(
        "place.doc", F.col("place.number").alias("exact")
    ).unionByName(
        near_duplicates.select("place.doc", F.col("place.number").alias("near")),
        allowMissingColumns=True,
    )
    return duplicates.groupBy("doc").agg(
        *(
            F.sort_array(F.collect_list(c)).alias(f"{c}_lines")
            for c in ("exact", "near")
        )
    )


def remove_repeated_lines(docs: DataFrame, unit: EditUnit = WORDS) -> DataFrame:
    """Remove duplicate lines from `text` and record their zero-based numbers in `exact_lines` and `near_lines`.

    Lines are split on U+000A and compared after whitespace normalization. A line is removed if it is an exact or near
    duplicate of an earlier line, ordered by document and then line number, even if that line is also removed. Two lines
    are near duplicates if they are one edit apart and the longer has at least `unit.min_length` units, which ensures
    that most of it is shared. Use `CHARACTERS` for scripts without spaces, where a whole line counts as one word.

    Blank lines are always kept, and null text stays null. Identical rows count as one document and get the same result.
    Other columns pass through unless they share a name with an output column. Empty input gives an empty result.
    """
    rows = frames.pack_row(docs, doc=frames.row_key(docs))
    with frames.scratch_stager(docs.sparkSession, "lines") as stage:
        duplicates = frames.stage(
            _find_duplicate_lines(rows.select("doc", "row.text"), unit, stage)
        )

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1),
            F.concat("exact_lines", "near_lines"),
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    text = F.when(
        F.col("exact_lines").isNotNull(),
        frames.let(F.split("row.text", "\n"), drop_duplicate_lines),
    )
    removed_lines = {
        name: F.coalesce(name, F.array()) for name in ("exact_lines", "near_lines")
    }
    return frames.unpack_row(
        rows.join(duplicates, "doc", "left"),
        text=F.coalesce(text, "row.text"),
        **removed_lines,
    )
