"""Per-row text quality signals, computed with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.documents import WORD

SYMBOL = r"[#*$%&|<>]"
# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be by
    der die das und den von zu mit ist im des dem ein eine für nicht
    le la les de et un une du en que qui dans pour pas
    el los las y del se por con para una al
""".split()
_LETTERLESS_WORD = r"(?<!\S)[^a-z\s\p{L}]++(?!\S)"
_POSITION_BITS = 31


def with_signals(rows: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the following quality signal counts.

    ===================  ===============================================================
    n_words, word_chars  words, and total code points in words
    n_symbols            characters matching ``SYMBOL``
    n_dup_lines          non-blank lines that duplicate an earlier line
    n_repeat_words       words covered by a word trigram that occurs more than once
    n_lines              non-blank lines (containing at least one word)
    n_non_letters        non-letter characters in words
    n_capital_runs       runs of two or more uppercase letters
    n_exclamations       exclamation marks
    n_function_words     words in ``FUNCTION_WORDS``
    n_letterless_words   words containing no letters
    ===================  ===============================================================
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = rows.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size("repeated_places"),
        "n_lines": F.size(lines),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}++")),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_function_words": F.size(
            F.filter(words, lambda word: word.isin(FUNCTION_WORDS))
        ),
        "n_letterless_words": F.regexp_count(text, F.lit(_LETTERLESS_WORD)),
    }
    passthrough_columns = [name for name in rows.columns if name != "text"]
    return _with_repeated_positions(tokenized).select(
        *passthrough_columns,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _with_repeated_positions(rows: DataFrame) -> DataFrame:
    """Add ``repeated_places``, the positions of words covered by a repeated trigram.

    Sorting makes equal trigrams adjacent. All trigrams are first sorted as packed integers (hash in
    the high bits, position in the low bits), and only those with a duplicate hash are then built as
    strings and compared exactly. Each sorted array needs its own column, or Spark would re-sort it
    for every element.
    """
    words = F.col("words")

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_trigram(_: Column, pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), _POSITION_BITS).bitwiseOR(pos)

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("text"), pos.alias("place")
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    rows = rows.withColumn(
        "hashes", F.sort_array(F.transform(start_words, pack_trigram))
    )
    candidates = _duplicate_elements(
        F.col("hashes"), lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    rows = rows.withColumn(
        "windows", F.sort_array(F.transform(candidates, unpack_trigram))
    )
    repeat_starts = _duplicate_elements(
        F.col("windows"), lambda trigram: trigram["text"]
    )["place"]
    positions = F.flatten(
        F.transform(repeat_starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return rows.withColumn("repeated_places", F.array_distinct(positions))


def _duplicate_elements(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        prev_element = F.get(sorted_array, index - 1)
        next_element = F.get(sorted_array, index + 1)
        return (key(prev_element) == key(element)) | (key(next_element) == key(element))

    return F.filter(sorted_array, is_duplicate)
