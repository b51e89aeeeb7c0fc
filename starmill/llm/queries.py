"""Corpus operators exposed as ``(spark, data_dir)`` queries, each over a full table in the data directory.

Tokenizer files are loaded from the directory set by ``TOKENIZER_DIR``. Each ``_SQL`` constant is a DuckDB reference
implementation of the leading columns of the query above it. The tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from starmill.llm import bpe
from starmill.llm.language import identify_language, fit_profiles
from starmill.llm.license_templates import BASE_TEMPLATES
from starmill.llm.licenses import format_labels, scan_licenses
from starmill.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from starmill.llm.pii import replace_personal_data
from starmill.llm.quality import BASE_RULES, evaluate_quality
from starmill.llm.repeated_spans import remove_repeated_spans
from starmill.llm.spot_signatures import group_similar_documents
from starmill.llm.stages import pack_sequences, get_surrogate_key
from starmill.llm.style_tree import extract_main_text
from starmill.llm.tokens import resolve_tokenizer_path
from starmill.sources.scratch import Scratch
from starmill.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed sequences of up to 4096 tokens, with a token ID checksum."""
    chunks = pack_sequences(documents(spark, data_dir)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
        "device",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and its result under all rules."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(documents(spark, data_dir)).select(
        "doc_id", *count_cols, base_failed, "kept", "broken_rules"
    )


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS triple
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted with a quarter of the documents held out."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = documents(spark, data_dir).withColumn("held_out", held_out)
    profiles = fit_profiles(docs.where(~col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report how much was removed from each document."""
    deduplicated_docs = remove_repeated_spans(
        documents(spark, data_dir), Scratch(spark)
    )
    return deduplicated_docs.select(
        "doc_id",
        "text",
        "n_removed_chars",
        size("removed").cast("long").alias("n_removed_spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share at least 85% of their five-word shingles."""
    return find_near_duplicates(
        documents(spark, data_dir), Scratch(spark), SimilarityConfig(percent=85)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and, separately, the match positions of the three base phrases."""
    scanned_docs = scan_licenses(documents(spark, data_dir), Scratch(spark))
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    return scanned_docs.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        "labels",
        "score",
    )


BASE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), labelled AS (
    SELECT doc_id, place, list(word) OVER next_four AS phrase,
           CASE WHEN phrase = ['under', 'the', 'mit', 'license'] THEN 'mit'
                WHEN phrase = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                WHEN phrase[:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
    FROM placed WINDOW next_four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM labelled WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token IDs and decoded text."""
    docs = documents(spark, data_dir)
    vocabulary = bpe.Vocabulary(resolve_tokenizer_path("byte_bpe_50k.json"))
    return bpe.round_trip(docs, vocabulary, bpe.build_lexicon(docs, vocabulary)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and the number and kinds of the replacements."""
    pseudonymized_docs = replace_personal_data(
        documents(spark, data_dir), Scratch(spark), get_surrogate_key(spark)
    )
    kinds = array_join(array_sort(array_distinct("replaced.kind")), ",")
    return pseudonymized_docs.select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(
        spark.read.parquet(table_path(data_dir, "pages")), Scratch(spark)
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by spot signature similarity."""
    return group_similar_documents(documents(spark, data_dir), Scratch(spark))
