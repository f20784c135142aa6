"""Main-text extraction using per-host consensus on container paths.

Single-page extraction can fail when a long sidebar or comment thread outscores a short article.
Pages from the same host share a few templates, so each page votes for the path of its best
container, Spark aggregates the votes by host, and each page is re-extracted using the selected
paths.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from trialhouse.llm.frames import extract_host, lookup_join
from trialhouse.llm.markup import Page
from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.sources.scratch import materialize

# All container paths in a page. The path name and text hash are set only for the one it votes for.
_VOTES_TYPE = pa.list_(
    pa.struct({"path_id": pa.int64(), "path": pa.string(), "text": pa.int64()})
)


def find_consensus_paths(
    pages: DataFrame,
    min_share: float = 0.05,
    min_support: float = 0.3,
    min_votes: int = 2,
) -> DataFrame:
    """Return the consensus ``paths`` and ``path_ids`` for each ``host``, highest support first.

    Votes are deduplicated by text, so static sidebars and heavily duplicated pages cannot dominate.
    Tied paths are sorted alphabetically. Pages without a host or without prose do not vote.

    Args:
        pages: Rows with ``url`` and ``html`` columns.
        min_share: Minimum fraction of a host's votes for a path. Bounds the paths per host.
        min_support: Minimum fraction of the pages containing a path that must vote for it.
        min_votes: Minimum absolute number of votes for a path.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share must be above 0 and at most 1")

    @F.arrow_udf(from_arrow_type(_VOTES_TYPE))
    def compute_votes(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_path_votes(html.as_py() or "") for html in htmls], _VOTES_TYPE
        )

    exploded_votes = F.inline_outer(compute_votes(F.col("html").cast("string")))
    path_votes = materialize(
        pages.select(extract_host(F.col("url")).alias("host"), exploded_votes)
        .where(F.col("host") != "")
        .groupBy("host", "path_id", "path", "text")
        .agg(F.count("*").alias("pages"))
        .groupBy("host", "path_id")
        .agg(
            F.min("path").alias("path"),
            F.count("text").alias("votes"),
            (F.count("text") / F.sum("pages")).alias("support"),
        )
        .where(F.col("votes") > 0)
    )
    host_totals = path_votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    sort_key = F.struct(-F.col("support"), -F.col("votes"), "path", "path_id")
    ranked = F.sort_array(F.collect_list(sort_key))
    return (
        adaptive_skew_join(
            path_votes.where(F.col("support") >= min_support), host_totals, ["host"]
        )
        .where(
            F.col("votes") >= F.greatest(F.lit(min_votes), F.col("turnout") * min_share)
        )
        .groupBy("host")
        .agg(ranked["path"].alias("paths"), ranked["path_id"].alias("path_ids"))
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add each page's article ``text``, excluding menus, ads, comments and other boilerplate.

    Character references are decoded, and whitespace, including between blocks, is collapsed to a
    single space. A page with no ``url`` or none of its host's paths falls back to its own best
    container. The text is empty if ``html`` is null, empty or contains no article. Malformed markup
    is parsed on a best-effort basis. Multiple article sections at the selected path are
    concatenated in document order.

    Args:
        pages: Rows with ``url`` and ``html`` columns.
        paths: Output of ``find_consensus_paths``, possibly from an earlier crawl. Computed from
            ``pages`` by default.
    """

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, path_ids: pa.Array) -> pa.Array:
        pairs = zip(htmls, path_ids.to_pylist())
        return pa.array(
            [_main_text(h.as_py() or "", ids or []) for h, ids in pairs], pa.string()
        )

    host_paths = materialize(find_consensus_paths(pages) if paths is None else paths)
    host = extract_host(F.col("url")).alias("host")
    with_host = pages.drop("text").select(F.struct("*").alias("page"), host)
    text = extract_text(F.col("page.html").cast("string"), "path_ids")
    return lookup_join(with_host, host_paths, ["host"], "left").select(
        "page.*", text.alias("text")
    )


def _compute_path_votes(html: str) -> list[tuple]:
    page = Page(html)
    if not (best := page.best_container()):
        return []
    vote = (best.path_id, best.path, xxh3_64_intdigest(best.text().encode()) >> 1)
    return [
        vote,
        *((path_id, None, None) for path_id in page.path_ids() - {best.path_id}),
    ]


def _main_text(html: str, path_ids: list[int]) -> str:
    page = Page(html)
    container = (
        next(filter(None, map(page.article_at, path_ids)), None)
        or page.best_container()
    )
    return container.text() if container else ""
