"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent n-grams of one to three characters, taken from lowercased, space-padded words.
Frequency ties are broken by ascending length, then value. A text is assigned the language whose profile is nearest
to its own by out-of-place distance.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    median,
    row_number,
    sort_array,
    struct,
)

from starmill.errors import ConfigurationError
from starmill.llm.arrays import (
    Ragged,
    flatten_bytes,
    pad_with_newlines,
    mark_run_starts,
)
from starmill.llm.columns import unique_column_name, with_struct_fields
from starmill.llm.workers import map_slices, apply_text_udf, sanitize_text

UNDETERMINED_LANGUAGE = "und"
PROFILE_SIZE = 1000
# Profiles are sent to every task, so a column with more distinct labels than this is rejected.
MAX_LANGUAGES = 1000

# An n-gram is packed as three 18-bit code points, enough for any letter; shorter n-grams are zero-padded. The top
# ten bits identify the row within a slice.
_CHARACTER_BITS = 18
_NGRAM_BITS = 3 * _CHARACTER_BITS
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The top n-grams of each language, in descending order of frequency."""

    grams: dict[str, np.ndarray]
    size: int = PROFILE_SIZE

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        text_profiles = _build_text_profiles(texts, self.size)
        text_ranks = text_profiles.places()
        row_indices = text_profiles.owners()
        ngrams = pa.array(text_profiles.values).dictionary_encode()
        max_distances = np.maximum(text_profiles.sizes(), 1) * self.size
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )

        best_languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        best_scores = np.full(len(texts), -1.0)
        for language, profile in sorted(self.grams.items()):
            ranks = (
                pc.index_in(ngrams.dictionary, pa.array(profile))
                .fill_null(-1)
                .take(ngrams.indices)
                .to_numpy()
            )
            out_of_place = np.where(ranks < 0, self.size, np.abs(ranks - text_ranks))
            scores = (
                np.bincount(row_indices, self.size - out_of_place, len(texts))
                / max_distances
            )
            is_better = has_letter & (scores > best_scores)
            best_languages[is_better], best_scores[is_better] = (
                language,
                scores[is_better],
            )
        return pa.StructArray.from_arrays(
            [pa.array(best_languages, pa.string()), best_scores.clip(0)],
            ["lang_pred", "score"],
        )

    def scores(self, language: str, texts: pa.Array) -> np.ndarray:
        """Return each text's score for ``language``, whether or not it is the best match."""
        return (
            LanguageProfiles({language: self.grams[language]}, self.size)
            .nearest(texts)
            .field("score")
            .to_numpy()
        )


def fit_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Fit a profile for each distinct value of ``lang``, using all labelled rows."""
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    partial_counts = map_slices(
        labelled, _count_ngrams_by_language, "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    length_order = [
        col("gram") % 2 ** (padding * _CHARACTER_BITS) > 0 for padding in (2, 1)
    ]
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("count"), *length_order, "gram")
    )
    top_ngrams = counts.withColumn("rank", rank).where(col("rank") <= size)
    ranked = top_ngrams.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "gram")))["gram"]
    )
    profiles = ranked.limit(max_languages + 1).collect()
    if len(profiles) > max_languages:
        raise ConfigurationError(
            f"The column lang holds more than {max_languages} languages"
        )
    return LanguageProfiles(
        {language: np.array(ngrams, np.int64) for language, ngrams in profiles}, size
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the nearest language (ties broken by name), and ``score``. Only ``text`` is read.

    The score ranges from 1 for an identical profile to 0 for one with no shared n-grams. Texts without letters get
    ``und`` with score 0, as do all texts if ``profiles`` is empty.
    """
    return with_struct_fields(docs, _predict_language(profiles))


def compute_median_scores(
    docs: DataFrame, profiles: LanguageProfiles
) -> dict[str, float]:
    """Return each fitted language's median score over texts that have it as ``lang`` and contain a letter."""

    def score_against_labels(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = batch["lang"].dictionary_encode()
        scores = np.zeros(len(batch))
        for code, language in enumerate(languages.dictionary.to_pylist()):
            row_indices = np.flatnonzero(languages.indices.to_numpy() == code)
            scores[row_indices] = profiles.scores(
                language, batch["text"].take(row_indices)
            )
        # The median aggregate stores a count per distinct value, so round to bound the cardinality.
        return pa.record_batch({"lang": batch["lang"], "score": scores.round(3)})

    texts = docs.select(col("lang").cast("string"), "text")
    labelled = texts.where(
        col("lang").isin(list(profiles.grams)) & sanitize_text().rlike(r"\p{L}")
    )
    scored = map_slices(labelled, score_against_labels, "lang string, score double")
    return dict(scored.groupBy("lang").agg(median("score")).collect())


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.05,
    typical: dict[str, float] | None = None,
    min_share: float = 0.4,
) -> DataFrame:
    """Keep rows whose text contains a letter and meets the threshold of any language, not necessarily the nearest.

    A language's threshold is ``min_share`` times its ``typical`` score (see ``compute_median_scores``), with a floor
    of ``min_score``, which alone rejects only unknown scripts. A global threshold would not work: Chinese has so many
    n-grams that it scores as low as random Latin letters. ``min_share`` defaults to below 0.5 so that texts mixing
    two fitted languages are kept. If ``profiles`` is empty, nothing can be scored and every text with a letter is kept.
    """
    if not profiles.grams:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    thresholds = {
        language: max(min_score, min_share * (typical or {}).get(language, 0))
        for language in profiles.grams
    }

    def meets_any_threshold(texts: pa.Array) -> pa.Array:
        best_languages, best_scores = (
            field.to_numpy(zero_copy_only=False)
            for field in profiles.nearest(texts).flatten()
        )
        is_known = best_scores >= [
            thresholds.get(language, np.inf) for language in best_languages
        ]
        for language, threshold in thresholds.items():
            if len(
                row_indices := np.flatnonzero(~is_known & (best_scores >= threshold))
            ):
                is_known[row_indices] = (
                    profiles.scores(language, texts.take(row_indices)) >= threshold
                )
        return pa.array(is_known & (best_languages != UNDETERMINED_LANGUAGE))

    flag_col = unique_column_name(docs, "is_known")
    return (
        docs.withColumn(flag_col, apply_text_udf(meets_any_threshold, "boolean"))
        .where(col(flag_col))
        .drop(flag_col)
    )


def _predict_language(profiles: LanguageProfiles) -> Column:
    return apply_text_udf(profiles.nearest, "struct<lang_pred: string, score: double>")


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE_CODE_POINT, np.uint32)
    for code_point in range(2**_CHARACTER_BITS):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of group id, n-gram and count, shorter n-grams first. ``group_ids`` gives each text's group.

    Only trigrams need sorting. Shorter n-grams are their prefixes, so they are already in order.
    """
    texts = pad_with_newlines(texts)
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    characters = np.pad(
        _build_case_fold_table()[code_points], (0, 2), constant_values=_SPACE_CODE_POINT
    )
    keys = np.repeat(group_ids.astype(np.uint64), pc.utf8_length(texts).to_numpy())
    for offset in range(3):
        keys <<= _CHARACTER_BITS
        keys |= characters[offset : offset + len(keys)]
    keys.sort()
    run_starts = np.flatnonzero(mark_run_starts(keys))
    trigrams = keys[run_starts]

    ngrams, counts = [], []
    for length in (1, 2, 3):
        suffix_bits = (3 - length) * _CHARACTER_BITS
        prefixes = trigrams >> suffix_bits << suffix_bits
        is_run_start = mark_run_starts(prefixes)
        unique_keys = prefixes[is_run_start]
        first_is_letter, second_is_letter = (
            (unique_keys >> shift * _CHARACTER_BITS) % 2**_CHARACTER_BITS
            != _SPACE_CODE_POINT
            for shift in (2, 1)
        )
        is_within_word = {
            1: first_is_letter,
            2: first_is_letter | second_is_letter,
            3: second_is_letter,
        }[length]
        ngrams.append(unique_keys[is_within_word])
        counts.append(
            np.diff(run_starts[is_run_start], append=len(keys))[is_within_word]
        )
    unique_keys = np.concatenate(ngrams)
    return (
        (unique_keys >> _NGRAM_BITS).view(np.int64),
        (unique_keys % 2**_NGRAM_BITS).view(np.int64),
        np.concatenate(counts),
    )


def _count_ngrams_by_language(batch: pa.RecordBatch) -> pa.RecordBatch:
    languages = batch["lang"].dictionary_encode()
    group_ids, ngrams, counts = _count_ngrams(
        batch["text"], languages.indices.to_numpy()
    )
    return pa.record_batch(
        {"lang": languages.dictionary.take(group_ids), "gram": ngrams, "count": counts}
    )


def _build_text_profiles(texts: pa.Array, size: int) -> Ragged:
    """Return each text's ``size`` most frequent n-grams in rank order."""
    row_indices, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((row_indices << 40) - counts, kind="stable")
    ranked = Ragged(
        ngrams[order], np.searchsorted(row_indices[order], np.arange(len(texts) + 1))
    )
    return ranked.where(ranked.places() < size)
