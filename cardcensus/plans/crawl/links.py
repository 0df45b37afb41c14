"""Link graph analysis of the crawled site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline_outer, lit

from cardcensus.functions import pages
from cardcensus.functions.urls import strip_fragment
from cardcensus.operators.graph import bfs_depths
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.crawl.site import SITE, Site, loaded
from cardcensus.sources.scratch import materialize
from cardcensus.sources.warehouse import Warehouse


def site_link_depth(spark: SparkSession, location: str, site: Site = SITE) -> DataFrame:
    """Return the minimum link depth from the root for each stored or linked page, or null if it is unreachable."""
    fetches = Warehouse(spark, location).read("page_fetches")
    page_versions = loaded(fetches).select(col("url").alias("src"), "html").distinct()
    # A page without links keeps one row, with a null target.
    anchors = page_versions.select("src", inline_outer(pages.extract_anchors("html")))
    links = materialize(
        anchors.select(
            "src", strip_fragment(site.absolute("href")).alias("dst")
        ).distinct()
    )
    edges = links.dropna()

    stored_urls = links.select(col("src").alias("url"), lit(True).alias("stored"))
    all_urls = union_by_name(
        [
            bfs_depths(edges, site.root).toDF("url", "depth"),
            stored_urls,
            edges.selectExpr("dst AS url"),
        ]
    )
    return all_urls.groupBy("url").agg(
        F.min("depth").alias("depth"), (count("stored") > 0).alias("has_page")
    )
