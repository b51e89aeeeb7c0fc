"""Substring deduplication over a sliding window of sentences, as used for the C4 corpus (Raffel et al., 2020).

A span starts at every sentence. Spans are hashed and matched against their first occurrence in the corpus. Every
sentence covered by a later occurrence is removed, including within a single document.

This self-join takes one shuffle. To avoid skew, each task first matches equal spans within a batch, and only the
earliest is compared across batches, so even a span that occurs in every document fits in one task.
"""

import re
import struct
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    log2,
    nvl,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmill.llm.arrays import WHITESPACE, bytes_isin, mix64, mark_run_starts
from starmill.llm.columns import let, with_struct_fields
from starmill.llm.joins import ROW_KEY, row_key_columns, with_findings
from starmill.llm.workers import map_partitions, sanitize_text
from starmill.sources.scratch import Scratch

# Approximate number of spans a task holds in memory at once, at 36 bytes each.
SPANS_PER_BATCH = 2**19

# A sentence ends at a newline, a CJK terminator, or terminal punctuation followed by optional closing quotes or
# brackets and then whitespace. The trailing whitespace is part of the sentence.
_SENTENCE_END = re.compile(
    r"""\n\s*|[.!?](?:["')\]]|”|’|»)*+\s+|。\s*|！\s*|？\s*""".encode()
)
_HASH_STRUCT = struct.Struct("<qi")
_SPAN_TYPE = pa.list_(
    pa.struct(
        {"high": pa.int64(), "low": pa.int32(), "start": pa.int32(), "end": pa.int32()}
    )
)
_OCCURRENCE_SCHEMA = "row_id long, text_hash long, high long, low int, start int, end int, is_loose boolean, is_repeat boolean"
_HASH_COLUMNS = ("high", "low")
_POSITION_COLUMNS = ("row_id", "start", "text_hash")


@dataclass(frozen=True)
class SpanConfig:
    """Settings for extracting spans from text. Lengths are in UTF-8 bytes, excluding whitespace.

    A span normally covers ``sentences`` sentences. It is extended until it reaches ``min_bytes``, since a few short
    sentences can recur by chance, and ends early at ``enough_bytes``, so a passage of two long sentences is also
    detected. Span comparison ignores ASCII whitespace and ASCII case.

    Quoted passages often start or end mid-sentence. With ``edges`` enabled, the first and last ``enough_bytes`` of a
    longer sentence (including whitespace, extended to word boundaries) are therefore also spans.

    Transcripts and other run-on texts lack sentence boundaries. Within such sentences, n-grams of ``run_words`` words
    are also spans (again only with ``edges``). They are sampled by winnowing, which selects the minimum hash in each
    window of ``run_gap`` consecutive n-grams. A passage of ``run_words + run_gap`` words thus contains the same
    selected n-gram wherever it appears in a sentence.

    Winnowing is also applied to the whole text, across sentence and line boundaries, so no duplicate of that length
    stays intact. A duplicate of such a document-level ("loose") n-gram is removed only if no other kind of duplicate
    overlaps it. The other kinds respect sentence boundaries, whereas a loose n-gram may include a word from the next
    sentence that matches only by chance.
    """

    sentences: int = 3
    min_bytes: int = 90
    enough_bytes: int = 120
    edges: bool = True
    run_words: int = 30
    run_gap: int = 20

    def of_text(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield each span's 96-bit hash (in two parts) and its start and end offsets, excluding loose n-grams."""
        bounds = [
            0,
            *(match.end() for match in _SENTENCE_END.finditer(text)),
            len(text),
        ]
        lowercased = text.lower()
        sentences = [
            lowercased[start:end].translate(None, WHITESPACE)
            for start, end in pairwise(bounds)
        ]
        normalized = b"".join(sentences)
        offsets = [0, *accumulate(map(len, sentences))]
        n_sentences = bisect_left(offsets, len(normalized))
        for first, offset in enumerate(offsets[:n_sentences]):
            default_stop = max(
                first + self.sentences, bisect_left(offsets, offset + self.min_bytes)
            )
            stop = min(default_stop, bisect_left(offsets, offset + self.enough_bytes))
            if stop <= n_sentences and sentences[first]:
                yield *_hash_span(normalized[offset : offsets[stop]]), bounds[
                    first
                ], bounds[stop]
            if self.edges and bounds[first + 1] - bounds[first] > self.enough_bytes:
                for start, end in self._edges(text, bounds[first], bounds[first + 1]):
                    if (
                        len(
                            edge_span := lowercased[start:end].translate(
                                None, WHITESPACE
                            )
                        )
                        >= self.min_bytes
                    ):
                        yield *_hash_span(edge_span), start, end
                yield from self._runs(lowercased, bounds[first], bounds[first + 1])

    def loose_runs(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield the n-grams selected regardless of sentence boundaries, in the same format as ``of_text``."""
        if self.edges:
            yield from self._runs(text.lower(), 0, len(text))

    def _edges(self, text: bytes, start: int, end: int) -> Iterator[tuple[int, int]]:
        trimmed_end = start + len(text[start:end].rstrip())
        if (space_idx := text.find(b" ", start + self.enough_bytes, trimmed_end)) >= 0:
            yield start, space_idx + 1
        # The suffix must exclude the first word, or the sentence would be flagged as a duplicate of itself.
        trimmed_start = end - len(text[start:end].lstrip())
        if (
            space_idx := text.rfind(
                b" ", trimmed_start, max(trimmed_end - self.enough_bytes, trimmed_start)
            )
        ) >= 0:
            yield space_idx + 1, end

    def _runs(
        self, lowercased: bytes, start: int, end: int
    ) -> Iterator[tuple[int, int, int, int]]:
        words = lowercased[start:end].split()
        if len(words) < self.run_words + self.run_gap:
            return
        is_whitespace = bytes_isin(b" " + lowercased[start:end], WHITESPACE)
        word_starts = np.append(
            start + np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), end
        )
        # Winnow on a cheap hash, then compute the full hash only for the selected n-grams.
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        ngram_hashes = np.correlate(
            word_hashes, mix64(np.arange(self.run_words, dtype=np.uint64)) | 1
        )
        min_indices = sliding_window_view(ngram_hashes, self.run_gap).argmin(axis=1)
        min_indices += np.arange(len(min_indices))
        selected = min_indices[mark_run_starts(min_indices)]
        for ngram_start, ngram_end in zip(
            word_starts[selected].tolist(),
            word_starts[selected + self.run_words].tolist(),
        ):
            # Use a separate seed so an n-gram cannot match a sentence prefix or suffix with the same words.
            yield *_hash_span(
                lowercased[ngram_start:ngram_end].translate(None, WHITESPACE), seed=1
            ), ngram_start, ngram_end

    def of_rows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per span of each ``text``, with its document key and ``is_loose``. Loose n-grams come last."""
        texts = batch["text"].cast(pa.binary()).to_pylist()
        span_batches = []
        for extract_spans, is_loose in ((self.of_text, False), (self.loose_runs, True)):
            spans_per_doc = pa.array(
                [list(extract_spans(text)) for text in texts], _SPAN_TYPE
            )
            keys = batch.select(ROW_KEY).take(spans_per_doc.value_parent_indices())
            flat_spans = spans_per_doc.flatten()
            columns = [
                *keys.columns,
                *flat_spans.flatten(),
                pa.repeat(is_loose, len(flat_spans)),
            ]
            span_batches.append(
                pa.record_batch(columns, [*ROW_KEY, *flat_spans.type.names, "is_loose"])
            )
        return pa.concat_batches(span_batches)


def remove_repeated_spans(
    docs: DataFrame,
    scratch: Scratch,
    spans: SpanConfig = SpanConfig(),
    lot_spans: int = SPANS_PER_BATCH,
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``removed`` and ``n_removed_chars``.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last), then start offset, then document text hash.
    Duplicate rows count as one document. ``removed`` lists the ``start`` and ``end`` byte offsets of the ranges
    removed from the original text. Texts without duplicates, including nulls, are unchanged; fully duplicated texts
    become empty. ``lot_spans`` is the batch size, which bounds task memory and does not affect the result.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(map(spans.of_rows, batches), lot_spans):
            yield from _flag_repeats_in_batch(batch).to_batches()

    duplicates = _find_duplicate_occurrences(
        map_partitions(
            docs.select(*row_key_columns(), "text"),
            extract_occurrences,
            _OCCURRENCE_SCHEMA,
        )
    )
    findings = duplicates.select(
        *ROW_KEY, F.struct("start", "end", "is_loose").alias("finding")
    )
    annotated_docs, ranges_col = with_findings(
        docs, findings, scratch, _get_removal_ranges
    )

    def apply_removals(removal_ranges: Column) -> Column:
        remaining_text = when(
            size(removal_ranges) > 0, _remove_ranges(removal_ranges)
        ).otherwise(col("text"))
        return let(
            remaining_text,
            lambda text: F.struct(
                text.alias("text"),
                removal_ranges.alias("removed"),
                coalesce(length("text") - length(text), lit(0))
                .cast("long")
                .alias("n_removed_chars"),
            ),
        )

    return with_struct_fields(
        annotated_docs, let(coalesce(col(ranges_col), array()), apply_removals)
    ).drop(ranges_col)


def _hash_span(span: bytes, seed: int = 0) -> tuple[int, int]:
    return _HASH_STRUCT.unpack_from(xxhash.xxh3_128_digest(span, seed))


def _rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Buffer whole batches into non-empty tables, flushing once ``target_rows`` is reached or the input ends."""
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _flag_repeats_in_batch(batch: pa.Table) -> pa.Table:
    """Return the distinct occurrences, with ``is_repeat`` set if the batch has the same span at an earlier position.

    The sort is stable, so an n-gram that was also selected within its sentence is not treated as loose.
    """
    sort_indices = pc.sort_indices(
        batch, [(name, "ascending") for name in (*_HASH_COLUMNS, *_POSITION_COLUMNS)]
    ).to_numpy()

    def mark_group_starts(key_cols: tuple[str, ...]) -> np.ndarray:
        is_group_start = np.empty(len(batch), bool)
        is_group_start[sort_indices] = np.any(
            [
                mark_run_starts(batch[name].to_numpy()[sort_indices])
                for name in key_cols
            ],
            axis=0,
        )
        return is_group_start

    is_first = mark_group_starts(_HASH_COLUMNS)
    return batch.append_column("is_repeat", pa.array(~is_first)).filter(
        is_first | mark_group_starts(_POSITION_COLUMNS)
    )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return all but each span's first occurrence. Known duplicates need no ranking, so they are salted by position."""
    salted = occurrences.withColumn(
        "high",
        when(col("is_repeat"), xxhash64(*_POSITION_COLUMNS)).otherwise(col("high")),
    )
    rank = F.rank().over(
        Window.partitionBy(*_HASH_COLUMNS, "is_repeat").orderBy(*_POSITION_COLUMNS)
    )
    return salted.withColumn("rank", rank).where(col("is_repeat") | (col("rank") > 1))


def _get_removal_ranges(repeats: Column) -> Column:
    """Merge a text's sorted duplicate ranges, skipping loose n-grams that overlap a sentence-based duplicate."""

    def select_ranges(is_loose: bool) -> Column:
        selected = F.filter(repeats, lambda span: span["is_loose"] == is_loose)
        return transform(selected, lambda span: span.dropFields("is_loose"))

    def add_loose_ranges(sentence_ranges: Column) -> Column:
        non_overlapping = F.filter(
            select_ranges(is_loose=True),
            lambda span: ~_overlaps_any(span, sentence_ranges),
        )
        return let(sort_array(concat(sentence_ranges, non_overlapping)), _merged)

    return let(let(select_ranges(is_loose=False), _merged), add_loose_ranges)


def _overlaps_any(span: Column, merged_ranges: Column) -> Column:
    """Check whether a span overlaps any merged range. Uses binary search, as long texts have thousands of both."""

    def advance_index(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2.0, exponent).cast("int")
        return when(
            get(merged_ranges, next_index - 1)["end"] <= span["start"], next_index
        ).otherwise(index)

    exponents = sequence(log2(size(merged_ranges) + 1).cast("int"), lit(0))
    return nvl(
        get(merged_ranges, aggregate(exponents, lit(0), advance_index))["start"]
        < span["end"],
        lit(False),
    )


def _merged(ranges: Column) -> Column:
    """Merge sorted ranges that are adjacent or overlap. Sorting the end offsets separately preserves the union."""

    def merge_overlapping(sorted_ranges: Column) -> Column:
        group_starts = F.filter(
            sorted_ranges,
            lambda span, i: (i == 0)
            | (span["start"] > get(sorted_ranges, i - 1)["end"]),
        )
        group_ends = F.filter(
            sorted_ranges,
            lambda span, i: nvl(
                span["end"] < get(sorted_ranges, i + 1)["start"], lit(True)
            ),
        )
        return zip_with(
            group_starts,
            group_ends,
            lambda first, last: first.withField("end", last["end"]),
        )

    return let(
        zip_with(
            ranges,
            sort_array(ranges["end"]),
            lambda span, end: span.withField("end", end),
        ),
        merge_overlapping,
    )


def _remove_ranges(removal_ranges: Column) -> Column:
    """Return the text with the given byte ranges removed."""

    def concat_remaining(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), removal_ranges["end"])
        ends = concat(removal_ranges["start"], array(length(text_bytes)))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return concat_ws("", parts)

    return let(sanitize_text().cast("binary"), concat_remaining)
