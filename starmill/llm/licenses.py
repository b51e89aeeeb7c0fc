"""License detection by diagonal voting, as used in sequence alignment.

Rolling hashes of word trigrams are joined to their offsets in the templates. Each hit votes for a diagonal: the word
position where the template would start. Nearby diagonals, caused by insertions and deletions, are merged into a band.
Each band with enough votes yields a candidate span, which is verified against the template word by word.

Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Positions are zero-based.
"""

import string
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lit,
    posexplode_outer,
    struct,
)

from starmill.errors import ConfigurationError
from starmill.llm.arrays import hash_ngrams, hash_words
from starmill.llm.columns import with_struct_fields
from starmill.llm.joins import ROW_KEY, row_key_columns, with_findings
from starmill.llm.license_templates import TEMPLATES, LicenseTemplate
from starmill.llm.workers import apply_row_udf, apply_text_udf, sanitize_text
from starmill.operators.skew import broadcast_if_small
from starmill.session import create_local_df
from starmill.sources.scratch import Scratch

NGRAM_SIZE = 3

_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
_NORMALIZATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
_SCAN_SCHEMA = (
    "struct<n_words: long, "
    "matches: array<struct<start: long, end: long, template: int, label: string, similarity: double>>>"
)


def scan_licenses(
    docs: DataFrame, scratch: Scratch, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add ``n_words``, license ``matches``, their ``labels`` (distinct, sorted, comma-separated) and ``score``.

    Each match has word offsets ``start`` and ``end`` (exclusive), the ``template`` index, the ``label``, and a
    ``similarity`` of 1 minus the edits per template word. Every occurrence of an exact template is a match. The score
    is the highest similarity, or 0 if nothing matches. ``docs`` is read twice.
    """
    templates = tuple(templates)
    hashed = docs.select(
        *row_key_columns(),
        apply_text_udf(_hash_text_ngrams, "array<long>").alias("grams"),
    )
    ngrams = hashed.select(
        *ROW_KEY, posexplode_outer("grams").alias("position", "gram")
    )
    hits = ngrams.join(
        broadcast_if_small(_build_template_ngrams(docs.sparkSession, templates)), "gram"
    )
    docs_with_spans, spans_col = with_findings(
        docs, _find_candidate_spans(hits), scratch
    )

    scan = apply_row_udf(
        partial(_verify_candidates, templates),
        _SCAN_SCHEMA,
        sanitize_text().cast("binary"),
        spans_col,
    )
    score = coalesce(array_max("matches.similarity"), lit(0.0))
    return (
        with_struct_fields(docs_with_spans, scan)
        .drop(spans_col)
        .withColumns({"labels": format_labels(col("matches")), "score": score})
    )


def format_labels(matches: Column) -> Column:
    return array_join(array_sort(array_distinct(matches["label"])), ",")


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


@cache
def _compile_template(template: LicenseTemplate) -> tuple[list[bytes], int]:
    """Return the template's words and the maximum edit distance allowed for a match."""
    words = _split_words(template.text.encode())
    return words, int(template.tolerance * len(words))


def _hash_text_ngrams(texts: pa.Array) -> pa.ListArray:
    return hash_ngrams(hash_words(texts, _SEPARATORS), NGRAM_SIZE).to_arrow()


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = []
    for template_index, template in enumerate(templates):
        words, max_edits = _compile_template(template)
        ngrams = _hash_text_ngrams(pa.array([template.text]))[0].as_py()
        # An edit changes at most NGRAM_SIZE n-grams, so every match gets at least this many votes.
        min_votes = len(ngrams) - NGRAM_SIZE * max_edits
        if min_votes < 1:
            raise ConfigurationError(
                f"The template '{template.text}' is too short for its tolerance"
            )
        rows += [
            (ngram, offset, template_index, len(words), max_edits, min_votes)
            for offset, ngram in enumerate(ngrams)
        ]
    return create_local_df(
        spark,
        rows,
        "gram long, at int, template int, length int, edits int, quorum int",
    )


def _find_candidate_spans(hits: DataFrame) -> DataFrame:
    """Return the word span a match could cover for each band of diagonals with enough votes."""
    group_keys = [*ROW_KEY, "template", "length", "edits", "quorum"]
    diagonals = hits.groupBy(
        *group_keys, (col("position") - col("at")).alias("diagonal")
    ).count()
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(window) > col("edits")
    banded = diagonals.withColumn("opens", is_band_start).withColumn(
        "band", count_if("opens").over(window)
    )
    start = greatest(F.min("diagonal") - col("edits"), lit(0)).alias("start")
    end = (F.max("diagonal") + col("length") + col("edits")).alias("end")
    bands = banded.groupBy(*group_keys, "band").agg(
        F.sum("count").alias("votes"), start, end
    )
    candidates = bands.where(col("votes") >= col("quorum"))
    return candidates.select(
        *ROW_KEY, struct("template", "start", "end").alias("finding")
    )


def _verify_candidates(
    templates: Sequence[LicenseTemplate], text: bytes, spans: list[dict] | None
) -> tuple[int, list[tuple]]:
    words = _split_words(text)
    matches = {
        (start, end, span["template"], templates[span["template"]].label, similarity)
        for span in spans or ()
        for start, end, similarity in _find_template_matches(
            templates[span["template"]], words, span["start"], span["end"]
        )
    }
    return len(words), sorted(matches)


def _find_template_matches(
    template: LicenseTemplate, words: list[bytes], start: int, end: int
) -> Iterator[tuple[int, int, float]]:
    """Yield non-overlapping template matches in a span, selected greedily by lowest edit distance."""
    pattern, max_edits = _compile_template(template)
    span = words[start:end]
    if not max_edits:
        if span == pattern:
            yield start, end, 1.0
        return
    distances, match_starts = _align_by_edit_distance(pattern, span)
    is_covered = np.zeros(len(span), bool)
    for match_end in sorted(
        np.flatnonzero(distances <= max_edits).tolist(), key=distances.__getitem__
    ):
        match_start = int(match_starts[match_end])
        if not is_covered[match_start:match_end].any() and all(
            _has(span[match_start:match_end], phrase) for phrase in template.marks
        ):
            is_covered[match_start:match_end] = True
            yield start + match_start, start + match_end, 1 - int(
                distances[match_end]
            ) / len(pattern)


def _has(words: list[bytes], phrase: str) -> bool:
    return b" %b " % b" ".join(_split_words(phrase.encode())) in b" %b " % b" ".join(
        words
    )


def _align_by_edit_distance(
    pattern: list[bytes], span: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and start offset of the pattern's best alignment ending at each offset in the span.

    Each cell of the edit-distance table encodes both as ``distance * edit_cost + start``.
    """
    edit_cost = len(span) + 1
    words = np.array(span, object)
    insertion_costs = np.arange(edit_cost) * edit_cost
    row = np.arange(edit_cost)
    for word in pattern:
        next_row = row + edit_cost
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + edit_cost * (words != word))
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    return np.divmod(row, edit_cost)
