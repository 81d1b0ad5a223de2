"""Main-text extraction from web pages by per-host consensus.

Pages on the same host share a template. Each page scores its containers and votes for the generalised DOM
path of the best one, such as ``body/div.page/article.post-#``. Votes are aggregated per host, and a second
pass extracts each page's text from its host's top path. This finds the article even on pages where
another container scores higher.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    row_number,
    sort_array,
    struct,
)

from reelmood.functions.batches import to_struct_array
from reelmood.llm.chunks import limit_arrow_batch_size
from reelmood.llm.joins import materialize_lookup_table
from reelmood.llm.page_outline import PageOutline

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def extract_main_text(
    pages: DataFrame, max_paths: int = 4, min_votes: int = 2
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text`` and the DOM ``path`` it was extracted from.

    The text has one block per line, with character references decoded and whitespace collapsed. Menus,
    headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed.

    Each page uses the first of its host's top paths that it contains. If none match, or the URL has no
    host, it falls back to its own best container. Null or empty HTML and pages without an article yield
    empty text. Duplicate rows each vote and are all returned. Other columns are ignored.
    """
    top_paths = get_top_paths_by_host(pages, max_paths, min_votes)
    top_paths = materialize_lookup_table(
        top_paths, "host-paths", octet_length(concat_ws(" " * 16, "host", "paths"))
    )
    pages_with_paths = pages.select("page_id", "url", "html", _extract_host()).join(
        top_paths, "host", "left"
    )
    article = arrow_udf(_extract_articles, "text string, path string")("html", "paths")
    return pages_with_paths.select("page_id", "url", article.alias("article")).select(
        "page_id", "url", "article.*"
    )


def get_top_paths_by_host(
    pages: DataFrame, max_paths: int = 4, min_votes: int = 2
) -> DataFrame:
    """Return the top ``paths`` per ``host`` by descending vote count, breaking ties by byte order."""
    limit_arrow_batch_size(pages.sparkSession)
    page_paths = pages.select(
        _extract_host(), arrow_udf(_find_best_paths, "string")("html").alias("path")
    )
    # Count non-null paths instead of filtering out nulls, which would make Spark parse each page twice.
    vote_counts = page_paths.groupBy("host", "path").agg(count("path").alias("votes"))
    candidates = vote_counts.where(
        col("host").isNotNull() & (col("votes") >= max(min_votes, 1))
    )
    ranked = candidates.withColumn(
        "rank",
        row_number().over(Window.partitionBy("host").orderBy(desc("votes"), "path")),
    )
    top_by_host = ranked.where(col("rank") <= max_paths).groupBy("host")
    return top_by_host.agg(
        sort_array(collect_list(struct("rank", "path")))["path"].alias("paths")
    )


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit("")).alias("host")


def _find_best_paths(pages: pa.Array) -> pa.Array:
    tag_cache = {}
    return pa.array(
        [PageOutline(html.as_py() or "", tag_cache).best_path() for html in pages],
        pa.string(),
    )


def _extract_articles(pages: pa.Array, host_paths: pa.Array) -> pa.Array:
    tag_cache, texts, paths = {}, [], []
    for html, top_paths in zip(pages, host_paths.to_pylist()):
        outline = PageOutline(html.as_py() or "", tag_cache)
        container_paths = {container.path for container in outline.containers}
        path = (
            next((path for path in top_paths or () if path in container_paths), None)
            or outline.best_path()
        )
        texts.append(outline.text_at(path) or "")
        paths.append(path)
    return to_struct_array(
        text=pa.array(texts, pa.string()), path=pa.array(paths, pa.string())
    )
