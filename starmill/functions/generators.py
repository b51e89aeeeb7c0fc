"""Row-generating expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, struct


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into ``rows``, each a mapping from column name to expression or literal."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` in a single-row generator so it is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, so an expensive one, such as
    JSON parsing, would run several times per row. Generators act as a barrier to this optimization.
    """
    return explode(array(expression))
