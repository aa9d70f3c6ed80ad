"""Extract the main text of web pages by removing each site's template.

The first pass hashes every subtree of every page and counts the hashes per host. The second pass
removes the recurring subtrees. Counts are pre-aggregated before the shuffle, so a large host does
not become a hot key, and pages are shuffled only if the templates are too large to broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.llm.columns import sanitize_utf8
from pulsefold.llm.pages.layout import PageLayout, MainText
from pulsefold.operators.tuning import spread
from pulsefold.workspace import materialize, materialize_with_cleanup

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"
_EVERY_PAGE = -1
_MAX_BROADCAST_HASHES = 2_000_000


@dataclass(frozen=True)
class TemplateThresholds:
    """Per-host frequency thresholds for treating a subtree as template. Duplicate pages count once.

    Outside the article, a subtree must appear on at least `min_pages` pages and the fraction
    `around` of all pages. Inside it, where authors also repeat themselves, the thresholds are
    `min_pages_within` and the fraction `within`. A host therefore has at most 1 / `around` times as
    many template subtrees as its average page has subtrees.
    """

    min_pages: int = 3
    around: float = 0.01
    min_pages_within: int = 10
    within: float = 0.8


def build_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Materialize and return the `recurring` and `ubiquitous` subtree hashes of each `host`."""

    @F.arrow_udf("struct<article: bigint, subtrees: array<bigint>>")
    def hash_pages(sources: pa.Array) -> pa.Array:
        layouts = (PageLayout(source.as_py()) for source in sources)
        rows = [
            (layout.core_digest(), [_EVERY_PAGE, *layout.digests()])
            for layout in layouts
        ]
        return pa.array(
            rows, pa.struct({"article": pa.int64(), "subtrees": pa.list_(pa.int64())})
        )

    def compute_templates() -> DataFrame:
        html_df = spread(pages.select(_extract_host().alias("host"), "html")).filter(
            "host IS NOT NULL"
        )
        hashed_df = html_df.select(
            "host", hash_pages(sanitize_utf8("html")).alias("page")
        )
        deduped_df = hashed_df.groupBy("host", "page.article").agg(
            F.min("page.subtrees").alias("all")
        )
        subtrees_df = deduped_df.select("host", F.explode("all").alias("subtree"))
        counts_df = subtrees_df.groupBy("host", "subtree").agg(
            F.count("*").alias("pages")
        )
        counts_df = materialize(
            counts_df.filter(F.col("pages") >= thresholds.min_pages)
        )
        is_total = F.col("subtree") == _EVERY_PAGE
        totals_df = counts_df.filter(is_total).select(
            "host", F.col("pages").alias("all_pages")
        )
        frequency = F.col("pages") / F.col("all_pages")
        recurring_df = (
            counts_df.filter(~is_total)
            .join(totals_df, "host")
            .filter(frequency >= thresholds.around)
        )
        has_min_pages = F.col("pages") >= thresholds.min_pages_within
        ubiquitous = F.when(
            has_min_pages & (frequency >= thresholds.within), F.col("subtree")
        )
        return recurring_df.groupBy("host").agg(
            F.collect_list("subtree").alias("recurring"),
            F.collect_list(ubiquitous).alias("ubiquitous"),
        )

    return materialize_with_cleanup(pages.sparkSession, compute_templates)


def extract_main_text(pages: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Replace each row's `html` with its main `text`, using the output of `build_site_templates`.

    Blocks are joined with newlines, with character references decoded and whitespace collapsed.
    `n_template_blocks` is the number of blocks removed as template. Other columns pass through, but
    existing columns with these two names are overwritten. Null or empty HTML yields empty text. If
    `url` is null or has no host, extraction relies only on the page's own markup.
    """

    @F.arrow_udf("struct<text: string, n_template_blocks: bigint>")
    def extract_text(
        sources: pa.Array, recurring: pa.Array, ubiquitous: pa.Array
    ) -> pa.Array:
        rows = zip(sources, _iter_hash_sets(recurring), _iter_hash_sets(ubiquitous))
        texts = (
            PageLayout(source.as_py()).main_text(*template)
            for source, *template in rows
        )
        return pa.array(
            texts, pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})
        )

    lookup_size = (
        templates_df.agg(F.sum(F.size("recurring") + F.length("host"))).first()[0] or 0
    )
    lookup_df = templates_df.hint(
        "broadcast" if lookup_size <= _MAX_BROADCAST_HASHES else "merge"
    )
    input_df = spread(pages.drop(*MainText._fields))
    keyed_df = input_df.select(
        F.struct("*").alias("row"), _extract_host().alias("host")
    )
    main_col = extract_text(sanitize_utf8("row.html"), "recurring", "ubiquitous")
    extracted_df = keyed_df.join(lookup_df, "host", "left").withColumn("main", main_col)
    return extracted_df.select("row.*", "main.*").drop("html")


def _extract_host() -> Column:
    return F.nullif(
        F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1), F.lit("")
    )


def _iter_hash_sets(hash_lists: pa.Array) -> Iterator[set[int]]:
    for hashes in hash_lists:
        yield set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()
