"""Replacing personal data by surrogates, consistently over a whole corpus.

All mentions of an entity get the same surrogate, different entities of a kind get different ones, and no surrogate
is a real entity of the corpus, except that common given names are swapped among themselves.

A surrogate follows from the key, the entity and an attempt number. Spark checks the distinct entities for
collisions, and only those that needed a later attempt are joined back to their documents.
"""

import hashlib
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    conv,
    inline,
    lit,
    row_number,
    sha2,
    struct,
    substring,
)

from starmill.llm import surrogates
from starmill.llm.columns import unique_column_name
from starmill.llm.entities import find_mentions
from starmill.llm.joins import ROW_KEY, join_lookup, row_key_columns, with_findings
from starmill.llm.names import GENDER_BY_NAME
from starmill.llm.workers import apply_row_udf, apply_text_udf
from starmill.sources.scratch import Scratch

_ENTITIES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_REPLACED_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_REWRITE_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "replaced": _REPLACED_SPANS_TYPE}
)


def replace_personal_data(
    docs: DataFrame, scratch: Scratch, key: bytes | None = None
) -> DataFrame:
    """Replace PII in ``text`` and add ``replaced``: each surrogate's ``kind``, ``start`` and ``end`` in the new text.

    Texts without PII, including nulls, are unchanged. If ``key`` is omitted, it is derived from all entities in the
    corpus, which is deterministic and stays secret as long as they cannot all be guessed. Pass a key for a small
    corpus, or to keep surrogates stable across corpora. ``docs`` is read twice. The shared directory contains raw
    PII during the run and until ``scratch`` is removed.
    """
    with Scratch(docs.sparkSession) as temp_scratch:
        doc_entities = temp_scratch.keep(
            docs.select(
                *row_key_columns(),
                apply_text_udf(_extract_distinct_entities, _ENTITIES_TYPE).alias(
                    "entities"
                )
            )
        )
        mentions = doc_entities.select(*ROW_KEY, inline("entities"))
        entities = temp_scratch.keep(mentions.select("kind", "value").distinct())
        key = key or _derive_key(entities)
        retried_entities = assign_surrogates(entities, key, temp_scratch).where(
            col("attempt") > 0
        )
        retried_mentions = join_lookup(
            mentions, retried_entities, ["kind", "value"], "row_id", temp_scratch
        )
        findings = retried_mentions.select(
            *ROW_KEY, struct("kind", "value", "attempt").alias("finding")
        )
        annotated_docs, attempts_col = with_findings(docs, findings, scratch)

    result_col = unique_column_name(annotated_docs, "rewritten")
    rewritten_docs = annotated_docs.withColumn(
        result_col,
        apply_text_udf(
            partial(_rewrite_texts, key), _REWRITE_RESULT_TYPE, beside=[attempts_col]
        ),
    )
    output_columns = {
        "text": coalesce(col(result_col)["text"], col("text")),
        "replaced": col(result_col)["replaced"],
    }
    return rewritten_docs.withColumns(output_columns).drop(result_col, attempts_col)


def assign_surrogates(entities: DataFrame, key: bytes, scratch: Scratch) -> DataFrame:
    """Assign a ``surrogate`` and ``attempt`` to each distinct ``(kind, value)``, excluding known given names.

    A candidate is rejected if it collides with a real value, a surrogate from an earlier attempt, or the candidate
    of an entity with a smaller value. Rejected entities are retried with the next attempt number.
    """
    pending = entities.where(
        ~(col("kind").endswith("_name") & col("value").isin(list(GENDER_BY_NAME)))
    )
    reserved = pending.withColumns({"attempt": lit(-1), "surrogate": col("value")})
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        "attempt", "value"
    )
    for attempt in count():
        surrogate = apply_row_udf(
            partial(surrogates.draw, key, attempt=attempt), "string", "kind", "value"
        )
        candidates = pending.withColumns(
            {"attempt": lit(attempt), "surrogate": surrogate}
        )
        ranked = reserved.unionByName(candidates).withColumn(
            "wins", row_number().over(collision_window) == 1
        )
        attempt_results = scratch.keep(ranked.where(col("attempt") == attempt))
        reserved = reserved.unionByName(attempt_results.where("wins").drop("wins"))
        pending = attempt_results.where(~col("wins")).select("kind", "value")
        if pending.isEmpty():
            return reserved.where(col("attempt") >= 0)


def _derive_key(entities: DataFrame) -> bytes:
    """Compute an order-independent digest of all entities."""
    digest = sha2(concat_ws(" ", "kind", "value"), 256)
    xor_aggregates = [
        bit_xor(conv(substring(digest, start, 15), 16, 10).cast("long"))
        for start in (1, 16, 31, 46)
    ]
    return hashlib.sha256(
        repr(tuple(entities.agg(*xor_aggregates).first())).encode()
    ).digest()


def _extract_distinct_entities(texts: pa.Array) -> pa.ListArray:
    entities = [
        sorted({(mention.kind, mention.value) for mention in mentions})
        for mentions in find_mentions(texts)
    ]
    return pa.array(entities, _ENTITIES_TYPE)


def _rewrite_texts(
    key: bytes, texts: pa.Array, redraws: pa.ListArray
) -> pa.StructArray:
    """Return each rewritten text (null if unchanged) and the spans of its surrogates."""
    results = []
    for row_idx, (mentions, retried_entities) in enumerate(
        zip(find_mentions(texts), redraws.to_pylist())
    ):
        if not mentions:
            results.append((None, []))
            continue
        attempts = {
            (entity["kind"], entity["value"]): entity["attempt"]
            for entity in retried_entities or ()
        }
        text = texts[row_idx].as_py()
        parts = []
        spans = []
        cursor = 0
        shift = 0
        for start, end, kind, value in mentions:
            raw_surrogate = surrogates.draw(
                key, kind, value, attempts.get((kind, value), 0)
            )
            surrogate = surrogates.format_surrogate(
                kind, raw_surrogate, text[start:end]
            )
            parts += [text[cursor:start], surrogate]
            spans.append((kind, start + shift, start + shift + len(surrogate)))
            cursor = end
            shift = shift + len(surrogate) - (end - start)
        results.append(("".join(parts) + text[cursor:], spans))
    return pa.array(results, _REWRITE_RESULT_TYPE)
