"""Per-host voting to find consensus article paths.

Each page votes for the path to its best article candidate, including all classes and ids. Counting these names per
host separates layout names from page-specific ones, such as an author or a serial number. Paths are then generalised
to the layout names and recounted. Votes are narrow rows, all counts are partially aggregated before the shuffle, and
joins are salted to handle skewed hosts.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.arrays import apply_text_udf
from keelson.llm.html.kinds import KindCache
from keelson.llm.html.page import Page
from keelson.llm.html.paths import WILDCARD
from keelson.llm.tables import stored, working_tables
from keelson.llm.text import column_named, let, null_to_empty
from keelson.operators.joins import salted_join

# Minimum vote count and share of a host's votes for a consensus path or layout name. The share caps how many qualify.
MIN_VOTES = 2
MIN_VOTE_PERCENT = 20

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
_VOTE_TYPE = pa.struct(
    {
        "tags": pa.list_(pa.string()),
        "names": pa.list_(pa.list_(pa.string())),
        "content": pa.binary(),
    }
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase hostname without `www.`, or an empty string if the URL has no host."""
    return F.regexp_extract(F.lower(null_to_empty(url)), _HOST_PATTERN, 1)


def find_consensus_paths(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return the consensus `paths` for each `host` that has any, ordered by descending votes, then by code point.

    Votes are deduplicated by extracted text, so a notice mistaken for the article on many pages cannot win. Pages
    with no host or no text are ignored.
    """
    with working_tables(pages.sparkSession) as store:
        votes = store(_collect_votes(pages, url_col, html_col))
        host_totals = store(votes.groupBy("host").agg(F.count("*").alias("all_votes")))
        layouts = store(
            host_totals.join(_count_layout_names(votes, host_totals), "host", "left")
        )
        joined = salted_join(votes, layouts, ["host"], "content", size="all_votes")
        path_counts = joined.groupBy(
            "host", "all_votes", _generalised_path().alias("path")
        ).agg(F.count("*").alias("votes"))
        rank = F.row_number().over(
            Window.partitionBy("host").orderBy(F.desc("votes"), "path")
        )
        ranked_paths = path_counts.filter(_has_enough_votes()).withColumn("rank", rank)
        sorted_paths = F.sort_array(F.collect_list(F.struct("rank", "path")))["path"]
        return stored(ranked_paths.groupBy("host").agg(sorted_paths.alias("paths")))


def _collect_votes(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Return one vote per host and distinct article text, with the `tags` on its path and the `names` of each."""

    def compute_votes(html_batch: pa.Array) -> pa.Array:
        kinds = KindCache()
        return pa.array(
            [_page_vote(Page(html, kinds)) for html in html_batch.to_pylist()],
            _VOTE_TYPE,
        )

    vote = apply_text_udf(
        compute_votes,
        column_named(html_col),
        "tags array<string>, names array<array<string>>, content binary",
    )
    host = extract_host(column_named(url_col))
    votes = (
        pages.filter(host != "")
        .select(host.alias("host"), vote.alias("ballot"))
        .select("host", "ballot.*")
    )
    min_path = F.min(F.when(F.isnotnull("content"), F.struct("tags", "names"))).alias(
        "path"
    )
    return (
        votes.groupBy("host", "content")
        .agg(min_path)
        .filter(F.isnotnull("path"))
        .select("host", "content", "path.*")
    )


def _page_vote(page: Page) -> tuple[list[str], list[list[str]], bytes] | None:
    if not (article := page.own_article()):
        return None
    kinds = page.kinds_above(article.root)
    content_hash = xxhash.xxh3_64_digest(page.text_of(article).encode())
    return (
        [kind.tag for kind in kinds],
        [sorted(kind.names) for kind in kinds],
        content_hash,
    )


def _count_layout_names(votes: DataFrame, host_totals: DataFrame) -> DataFrame:
    """Return a `layout` map per host with the vote count of each frequent name, keyed by depth and name."""
    keys = F.transform(
        "names",
        lambda names, depth: F.transform(
            names, lambda name: _depth_name_key(depth, name)
        ),
    )
    exploded = votes.select("host", F.explode(F.flatten(keys)).alias("name"))
    name_counts = (
        exploded.groupBy("host", "name")
        .agg(F.count("*").alias("votes"))
        .filter(F.col("votes") >= MIN_VOTES)
    )
    frequent = salted_join(
        name_counts, host_totals, ["host"], "name", size="all_votes"
    ).filter(_has_enough_votes())
    return frequent.groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "votes"))).alias("layout")
    )


def _generalised_path() -> Column:
    """Build a vote's path from each element's most frequent layout names, replacing the others with a wildcard."""

    def format_step(names: Column, depth: Column) -> Column:
        def get_votes(name: Column) -> Column:
            return F.try_element_at("layout", _depth_name_key(depth, name))

        top_names = let(
            F.array_max(F.transform(names, get_votes)),
            lambda top: F.filter(names, lambda name: get_votes(name) == top),
        )
        wildcard = F.when(F.size(top_names) < F.size(names), WILDCARD).otherwise("")
        return F.concat(F.col("tags")[depth], F.array_join(top_names, ""), wildcard)

    return F.array_join(F.transform("names", format_step), " ")


def _depth_name_key(depth: Column, name: Column) -> Column:
    return F.concat(depth.cast("string"), name)


def _has_enough_votes() -> Column:
    return (F.col("votes") >= MIN_VOTES) & (
        100 * F.col("votes") >= MIN_VOTE_PERCENT * F.col("all_votes")
    )
