"""Shared DuckDB SQL fragments for the reference queries. Subqueries are already parenthesised."""

from starmill.schemas import (
    INTEGER_FIELDS,
    REQUIRED_FIELDS,
    REVIEW_COLUMNS,
    REVIEW_FIELDS,
)

COLUMNS = ", ".join(REVIEW_COLUMNS)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)
WORD_COUNT = r"len(regexp_extract_all(review_body, '[^ \t-\r]+'))::INT"
HELPFULNESS_RATIO = "CASE WHEN total_votes > 0 THEN coalesce(helpful_votes, 0)::DOUBLE / total_votes ELSE 0 END"
IS_VERIFIED = "coalesce(regexp_full_match(verified_purchase, ' *[Yy] *'), false)::INT"

_PADDING = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]+"

SPLIT_LINES = f"""(
    SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file > 1 AS is_data
    FROM (SELECT *, string_split(regexp_replace(line_text, '^{_PADDING}|{_PADDING}$', '', 'g'), chr(9)) AS fields
          FROM review_lines)
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no))"""

_NAMED_FIELDS = ", ".join(
    f"list_reverse(fields)[list_position(list_reverse(header), '{name}')] AS {name}"
    for name in REVIEW_FIELDS
)
LINE_FIELDS = f"(SELECT file_name, {_NAMED_FIELDS} FROM {SPLIT_LINES} WHERE is_data AND len(fields) = len(header))"

_JSON_FIELDS = ", ".join(
    f"json_extract_string(document, '$.{name}') AS {name}" for name in REVIEW_FIELDS
)
MESSAGE_FIELDS = f"""(
    SELECT msg_partition, msg_offset, msg_time, msg_value,
           coalesce(json_type(document) = 'OBJECT', false) AS is_object, {_JSON_FIELDS}
    FROM (SELECT *, CASE WHEN json_valid(text) THEN text END AS document
          FROM (SELECT *, decode(msg_value, 'replace') AS text FROM review_messages)))"""


def cast_column(name: str) -> str:
    """Build an expression that casts a string column to its date or integer type, or to null if invalid."""
    if name == "review_date":
        return rf"CASE WHEN regexp_full_match({name}, '\d{{4}}-\d\d-\d\d') THEN try_cast({name} AS DATE) END"
    return rf"""CASE WHEN regexp_full_match({name}, '[ \t-\r]*[+-]?(\d+\.?\d*|\.\d+)[ \t-\r]*')
        THEN try_cast(regexp_replace({name}, '(?s)^[ \t-\r]*([+-]?)(\d*).*', '\10\2') AS INT) END"""


def to_typed_reviews(raw_reviews: str) -> str:
    """Build a subquery that drops rows missing required fields and casts the rest to the review schema."""
    conversions = ", ".join(
        f"{cast_column(name)} AS {name}" for name in (*INTEGER_FIELDS, "review_date")
    )
    return f"""(SELECT * REPLACE ({conversions}), length(review_body)::INT AS review_length
        FROM (SELECT * FROM {raw_reviews} WHERE {IS_COMPLETE}))"""


MESSAGE_REVIEWS = to_typed_reviews(MESSAGE_FIELDS)
LINE_REVIEWS = to_typed_reviews(LINE_FIELDS)
ALL_REVIEWS = (
    f"(SELECT {COLUMNS} FROM reviews UNION ALL SELECT {COLUMNS} FROM {MESSAGE_REVIEWS})"
)


def with_features(reviews: str, judged_against: str | None = None) -> str:
    """Build a subquery that adds the five feature columns to ``reviews``."""
    return f"""(SELECT *, {WORD_COUNT} AS review_word_count, {HELPFULNESS_RATIO} AS helpfulness_ratio,
            coalesce(length(review_headline), 0)::INT AS headline_length, {IS_VERIFIED} AS is_verified,
            ({WORD_COUNT} > (SELECT avg({WORD_COUNT}) FROM {judged_against or reviews}))::INT AS is_long_review
        FROM {reviews})"""


EXAMPLES = f"""(SELECT *, (star_rating - 1)::DOUBLE AS label FROM {with_features("reviews")}
    WHERE star_rating BETWEEN 1 AND 5 AND helpfulness_ratio >= 0)"""


def id_summary(reviews: str) -> str:
    """Build a subquery that counts the rows and distinct ids in ``reviews``."""
    return f"""(UNPIVOT (
        SELECT count(*) AS total_records, count(DISTINCT [review_id]) AS distinct_reviews,
               count(DISTINCT [product_id]) AS distinct_products, count(DISTINCT [customer_id]) AS distinct_customers
        FROM {reviews}) ON COLUMNS(*) INTO NAME metric VALUE value)"""


def null_counts(reviews: str) -> str:
    """Build a subquery that counts the nulls in each column of ``reviews``."""
    counts = ", ".join(f"count(*) - count({name}) AS {name}" for name in REVIEW_COLUMNS)
    return f"""(UNPIVOT (SELECT {counts}, count(*) - count(r.review_date) AS review_month FROM {reviews} r)
        ON COLUMNS(*) INTO NAME column_name VALUE missing_count)"""


def rounded_mean(name: str) -> str:
    """Build an expression for an integer column's mean to two decimals. Integer arithmetic rounds ties exactly."""
    hundredths = (
        f"(200 * abs(sum({name})) + count({name})) // nullif(2 * count({name}), 0)"
    )
    return f"(sign(sum({name})) * ({hundredths}))::DOUBLE / 100 AS avg_{name}"


def is_not_nan(name: str) -> str:
    """Build a not-NaN predicate. DuckDB evaluates ``isnan`` from Parquet min/max statistics, which exclude NaN."""
    return f"{name}::VARCHAR NOT LIKE '%nan'"
