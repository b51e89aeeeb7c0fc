"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

A word is a run of characters other than ASCII white space. A line ends at a line feed and counts if it has a word.
Nothing is shuffled and no Python runs on executors, so the rules also apply to a stream.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from starmill.errors import ConfigurationError
from starmill.llm.columns import let, with_struct_fields
from starmill.llm.stop_words import STOP_WORDS

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRule:
    """A document passes if ``count``, divided by the count ``per`` if one is named, lies within the bounds.

    Both name fields of ``text_counts``. Bounds are inclusive, and a ratio over zero is 0.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        if self.at_least is None and self.at_most is None:
            raise ConfigurationError(f"The rule {self.name} has no bound")
        value = counts[self.count]
        if self.per:
            value = coalesce(try_divide(value, counts[self.per]), lit(0.0))
        too_low = lit(False) if self.at_least is None else value < self.at_least
        return too_low if self.at_most is None else too_low | (value > self.at_most)


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repetitive", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("few_letters", "n_letter_words", per="n_words", at_least=0.7),
    QualityRule("shouting", "n_capitals", per="word_chars", at_most=0.4),
    QualityRule("repeated_lines", "dup_line_chars", per="line_chars", at_most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text_counts``, ``broken_rules`` (names, in the order of ``rules``) and ``kept`` (none is broken).

    A null or empty text has all counts 0.
    """

    def with_verdict(counts: Column) -> Column:
        names = array(
            *[when(rule.is_broken(counts), rule.name) for rule in rules]
        ).cast("array<string>")
        broken = array_compact(names)
        return counts.withField("broken_rules", broken).withField(
            "kept", size(broken) == 0
        )

    return with_struct_fields(
        docs, let(text_counts(col("text"), stop_words), with_verdict)
    )


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of the counts that rules can refer to."""
    text = coalesce(text.cast("string"), lit(""))

    def counts(words: Column, lines: Column) -> Column:
        distinct_lines = array_distinct(lines)
        fields = {
            "n_words": size(words),
            "word_chars": _count_characters(words),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letter_words": regexp_count(text, lit(r"\p{L}\S*")),
            "n_stop_words": _count_stop_words(words, stop_words),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "line_chars": _count_characters(lines),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "dup_line_chars": _count_characters(lines)
            - _count_characters(distinct_lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in fields.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: counts(words, lines))
    )


def _count_characters(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _count_stop_words(words: Column, stop_words: Sequence[str]) -> Column:
    # Listing the spellings once is much cheaper than lower-casing and trimming every word.
    cased = {
        spelling
        for word in stop_words
        for spelling in (word.lower(), word.capitalize(), word.upper())
    }
    spellings = sorted(word + mark for word in cased for mark in ("", ",", "."))
    return size(F.filter(words, lambda word: word.isin(spellings)))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``REPEAT_WINDOW`` words that the text has twice or more.

    Each window's 32-bit hash and start are packed into one number, and sorting these finds the suspects cheaply.
    Only the suspects are then sorted and compared by their words, so hash collisions cannot change the count.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_NGRAM_SIZE)]

    def spelled(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE)
    hashed = transform(
        starts, lambda start: shiftleft(F.hash(*window(start)).cast("long"), 32) + start
    )
    suspects = _find_duplicates_by_key(hashed, lambda packed: shiftright(packed, 32))
    repeats = _find_duplicates_by_key(
        transform(suspects, spelled), lambda suspect: suspect["words"]
    )
    covered = transform(
        repeats,
        lambda repeat: sequence(
            repeat["start"], repeat["start"] + REPEAT_NGRAM_SIZE - 1
        ),
    )
    return when(
        size(words) > REPEAT_NGRAM_SIZE, size(array_distinct(flatten(covered)))
    ).otherwise(0)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another item has too. Sorting the items must bring equal keys together."""

    def twins(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(get(ordered, at - 1)))
            | (key(item) == key(get(ordered, at + 1))),
        )

    return let(sort_array(items), twins)
