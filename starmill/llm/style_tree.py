"""Main-text extraction using site style trees (Yi, Liu and Li, "Eliminating Noisy Information in Web Pages", 2003).

Each page is parsed once. The pages of a host are merged into one tree by aggregating on node names, so no task
has to hold an entire host. Pages with the same nodes share a layout. The ``importance`` module scores each layout
once, and the resulting node masks are joined back to the pages to filter their text blocks.
"""

from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lit,
    log,
    lower,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starmill.llm.importance import article_nodes
from starmill.llm.joins import join_lookup
from starmill.llm.page_trees import CELL_TAGS, hash_text, parse_page
from starmill.llm.workers import apply_row_udf, apply_text_udf, sanitize_text
from starmill.sources.scratch import Scratch

MIN_IMPORTANCE = 0.5

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PAGE_TYPE = pa.struct(
    {
        "nodes": pa.list_(
            pa.struct(
                {
                    "node": pa.int64(),
                    "family": pa.int64(),
                    "parent": pa.int32(),
                    "tag": pa.string(),
                    "cue": pa.int32(),
                }
            )
        ),
        "features": pa.list_(
            pa.struct(
                {
                    "node": pa.int64(),
                    "feature": pa.int64(),
                    "chars": pa.int64(),
                    "plain_chars": pa.int64(),
                }
            )
        ),
        "blocks": pa.list_(pa.struct({"at": pa.int32(), "text": pa.string()})),
    }
)


def extract_main_text(
    pages: DataFrame, scratch: Scratch, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Extract the article from each page's ``html``, returning only ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order
    with a blank line between them. Null HTML, or a page without an article, yields an empty string. A page whose
    URL has no host is treated as its own site.
    """
    host = nullif(
        lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)), lit("")
    )
    site = coalesce(host, md5(sanitize_text("html")))
    trees = pages.select(
        "page_id",
        "url",
        apply_text_udf(
            _extract_batch_features, _PAGE_TYPE, "html", beside=[site]
        ).alias("page"),
    )
    parsed = scratch.keep(
        trees.select(
            "page_id", "url", "page.*", xxhash64("page.nodes").alias("layout")
        ),
        "zstd",
    )

    layouts = (
        parsed.select("layout", posexplode("nodes").alias("at", "n"))
        .select("layout", "at", "n.*")
        .distinct()
    )
    node_stats = join_lookup(
        layouts,
        build_style_tree(parsed.select(inline("features"))),
        ["node"],
        "layout",
        scratch,
    )
    node_struct = struct(
        "at",
        *(name for name in node_stats.columns if name not in ("layout", "at", "node")),
    )
    layout_stats = node_stats.groupBy("layout").agg(
        sort_array(collect_list(node_struct)).alias("nodes")
    )
    is_kept = apply_row_udf(
        partial(article_nodes, min_importance=min_importance), "array<boolean>", "nodes"
    )
    node_masks = layout_stats.select("layout", is_kept.alias("is_kept"))

    joined = join_lookup(
        parsed.select("page_id", "url", "layout", "blocks"),
        node_masks,
        ["layout"],
        "page_id",
        scratch,
    )
    article_blocks = F.filter("blocks", lambda block: col("is_kept")[block["at"]])
    return joined.select(
        "page_id", "url", concat_ws("\n\n", article_blocks["text"]).alias("text")
    )


def build_style_tree(features: DataFrame) -> DataFrame:
    """Aggregate page features into one row of statistics per site node.

    ``features`` has one row per page, node and feature, where a feature is the node's style or one of its texts.
    ``presentation`` is the entropy of the node's styles, with ``pages`` as the log base. ``spread`` sums each text's
    entropy across pages, weighted by its non-link characters; a text found on only one page contributes zero.
    """
    char_sums = [F.sum(name).alias(name) for name in ("chars", "plain_chars")]
    feature_counts = features.groupBy("node", "feature").agg(
        count("*").alias("count"), *char_sums
    )
    style_count = when(col("chars") == 0, col("count"))
    page_count = F.sum(style_count)
    homogeneity = try_divide(
        F.sum(style_count * log(style_count)), page_count * log(page_count)
    )
    return feature_counts.groupBy("node").agg(
        page_count.alias("pages"),
        count(style_count).alias("styles"),
        (1 - coalesce(homogeneity, lit(0.0))).alias("presentation"),
        F.sum(col("plain_chars") * log("count")).alias("spread"),
        *char_sums,
    )


def _extract_batch_features(htmls: pa.Array, sites: pa.Array) -> pa.StructArray:
    return pa.array(
        list(map(_extract_page_features, htmls.to_pylist(), sites.to_pylist())),
        _PAGE_TYPE,
    )


def _extract_page_features(html: str, site: str) -> tuple[list, list, list]:
    nodes, blocks = parse_page(html, site)
    node_indices = {node: i for i, node in enumerate(nodes)}
    features = defaultdict(
        lambda: [0, 0],
        {(node.name, hash_text(" ".join(node.style), 1)): [0, 0] for node in nodes},
    )
    for node, text, link_chars in blocks:
        # Strip digits outside tables so that texts differing only in a date or counter map to the same feature.
        normalized = (
            text
            if node.tag in CELL_TAGS
            else text.encode().translate(None, b"0123456789").decode()
        )
        char_counts = features[node.name, hash_text(normalized)]
        char_counts[0] += len(text)
        char_counts[1] += len(text) - link_chars
    return (
        [
            (node.name, node.family, node_indices.get(node.parent), node.tag, node.cue)
            for node in nodes
        ],
        [(*feature, *char_counts) for feature, char_counts in features.items()],
        [(node_indices[block.node], block.text) for block in blocks],
    )
