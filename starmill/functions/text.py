"""String column expressions."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    replace,
    sha2,
    split,
    trim,
    unhex,
    when,
)

# Characters trimmed from both ends of an export line: Unicode whitespace and the separators U+001C to U+001F.
LINE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def split_line(line: Column) -> Column:
    """Split an export line on tabs. Quotes are treated literally; leading and trailing empty fields are dropped."""
    return split(btrim(line, lit(LINE_WHITESPACE)), "\t")


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null.

    Nearly all texts are single-spaced, so the fast path counts spaces, which costs half as much as splitting.
    """
    trimmed = trim(text)
    needs_split = reduce(
        or_, [trimmed.contains(sep) for sep in ("  ", "\t", "\n", "\x0b", "\x0c", "\r")]
    )
    space_count = octet_length(trimmed) - octet_length(replace(trimmed, lit(" ")))
    token_count = array_size(array_remove(split(text, r"\s"), ""))
    return (
        when(needs_split, token_count).when(trimmed != "", space_count + 1).otherwise(0)
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a SHA-256 row hash to use in place of a wide row in shuffles and streaming state.

    Values are length-prefixed, so nulls, empty strings and characters shifted between adjacent
    columns all produce different hashes.
    """
    string_cols = [col(name).cast("string") for name in columns]
    length_prefixed = [
        part
        for text in string_cols
        for part in (coalesce(octet_length(text), lit(-1)), text)
    ]
    return unhex(sha2(concat_ws(":", *length_prefixed), 256))
