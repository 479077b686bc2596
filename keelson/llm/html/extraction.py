"""Extract the main text of web pages using per-host consensus.

Single-page heuristics can fail, for example when a notice is longer than the article or a class makes the article look
like boilerplate. Each page therefore votes for a content path, and is then extracted using its host's consensus paths.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.html.kinds import KindCache
from keelson.llm.html.page import Page
from keelson.llm.html.paths import read_path, format_path
from keelson.llm.html.voting import extract_host, find_consensus_paths
from keelson.llm.text import column_named, unique_column_name
from keelson.operators.joins import salted_join

MAX_BROADCAST_BYTES = 8 << 20

_BYTES_PER_ENTRY = 64
_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "content_path": pa.string(), "by_consensus": pa.bool_()}
)


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the extracted `text`, `n_chars`, the `content_path` used, and whether that path was chosen `by_consensus`.

    The text contains all article blocks, one per line, excluding menus, headers, footers, sidebars, notices, ads,
    forms, scripts and comments. The article comes from the first consensus path that yields text. A page with no such
    path, or no host, falls back to its own best container. Ties between containers go to the first one, and tied paths
    are tried in code point order.

    Null HTML or HTML without text produces an empty string and a null path. Pages are parsed in full even if malformed
    or deeply nested. Duplicate rows are kept, and empty input produces an empty result. Existing columns with the
    output names are overwritten. Consensus paths are broadcast if their measured size is within `max_broadcast_bytes`;
    otherwise a salted join handles skewed hosts.
    """
    paths_col = unique_column_name(pages, "paths")
    consensus_paths = find_consensus_paths(pages, url, html).toDF("host", paths_col)
    entry_bytes = F.octet_length(
        F.concat_ws("", "host", paths_col)
    ) + _BYTES_PER_ENTRY * (F.size(paths_col) + 1)
    with_host = pages.select(
        F.struct("*").alias("page"), extract_host(column_named(url)).alias("host")
    )
    if (consensus_paths.agg(F.sum(entry_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        joined = with_host.join(F.broadcast(consensus_paths), "host", "left")
    else:
        joined = salted_join(
            with_host,
            consensus_paths,
            ["host"],
            F.struct(F.col("page")[url], F.col("page")[html]),
            "left",
        )
    extract = F.arrow_udf(
        _extract_batch, "text string, content_path string, by_consensus boolean"
    )
    result = extract(column_named(html), paths_col)
    output_cols = {name: result[name] for name in _EXTRACTION_TYPE.names} | {
        "n_chars": F.length(result["text"]).cast("long")
    }
    return joined.select("page.*", paths_col).withColumns(output_cols).drop(paths_col)


def _extract_batch(htmls: pa.Array, host_paths: pa.Array) -> pa.Array:
    kind_cache = KindCache()
    read_path_cached = cache(read_path)

    def extract_page(
        html: str | None, consensus_paths: list[str] | None
    ) -> tuple[str, str | None, bool]:
        page = Page(html or "", kind_cache)
        for path in consensus_paths or ():
            if article := page.article_on(read_path_cached(path)):
                return page.text_of(article), path, True
        if article := page.own_article():
            return (
                page.text_of(article),
                format_path(page.kinds_above(article.root)),
                False,
            )
        return "", None, False

    return pa.array(
        [
            extract_page(html.as_py(), paths.as_py())
            for html, paths in zip(htmls, host_paths)
        ],
        _EXTRACTION_TYPE,
    )
