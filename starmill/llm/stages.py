"""Pipeline stages that apply the corpus operators to a documents DataFrame with production settings.

All stages except ``pack_sequences`` preserve the input columns and recompute ``n_chars`` if they modify the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from starmill.llm.language import (
    filter_known_languages,
    fit_profiles,
    compute_median_scores,
)
from starmill.llm.near_duplicates import drop_near_duplicates
from starmill.llm.packing import pack_documents
from starmill.llm.pii import replace_personal_data
from starmill.llm.repeated_spans import remove_repeated_spans
from starmill.llm.tokens import resolve_tokenizer_path
from starmill.sources.scratch import Scratch

# Spark redacts config values from logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.starmill.surrogates.secret"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def filter_languages(docs: DataFrame) -> DataFrame:
    """Drop documents that contain no letters or match no language profile fitted on the input's ``lang`` labels."""
    profiles = fit_profiles(docs)
    return filter_known_languages(
        docs, profiles, typical=compute_median_scores(docs, profiles)
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the first in each group."""
    return drop_near_duplicates(docs, Scratch(docs.sparkSession))


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Keep only the first occurrence of each passage, and drop documents that become blank as a result."""
    deduplicated_docs = remove_repeated_spans(
        _nest_row(docs), Scratch(docs.sparkSession)
    )
    return _unnest_row(
        deduplicated_docs.where(
            (col("n_removed_chars") == 0) | col("text").rlike(r"\S")
        )
    )


def use_surrogates(docs: DataFrame) -> DataFrame:
    """Replace personal data."""
    spark = docs.sparkSession
    return _unnest_row(
        replace_personal_data(_nest_row(docs), Scratch(spark), get_surrogate_key(spark))
    )


def pack_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences of 256, 1024 and 4096 tokens, returning chunks with their token IDs."""
    return pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    return spark.conf.get(SURROGATE_KEY_CONF, "").encode() or None


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the input row as a struct (text blanked), so operators cannot overwrite it."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unnest_row(nested_docs: DataFrame) -> DataFrame:
    row_schema = nested_docs.schema["row"].dataType
    row = col("row").withField("text", col("text"))
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", length("text").cast(row_schema["n_chars"].dataType)
        )
    return nested_docs.select(row.alias("row")).select("row.*")
