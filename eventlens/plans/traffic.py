"""Traffic jobs: hot items, hot URLs and unique visitors from the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.operators import funnel, recommend, reports, traffic
from eventlens.operators.topn import pruned_top_n
from eventlens.sources import ingest_access_log, ingest_behavior_log, read_raw_table


def behavior_events(spark: SparkSession, tables_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Typed rows of the behaviour log table."""
    return ingest_behavior_log(read_raw_table(spark, tables_dir, "behavior_log"), on_error)


def url_hits(spark: SparkSession, tables_dir: str, on_error: str = "quarantine") -> DataFrame:
    """URL hits of the access log table."""
    return ingest_access_log(read_raw_table(spark, tables_dir, "access_log"), on_error)


def page_view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed behaviour rows that are page views."""
    return traffic.filter_behavior(behavior_events(spark, tables_dir), "PV")


def sliding_item_views(spark: SparkSession, tables_dir: str, size: str = "1 hour",
                       slide: str = "5 minutes") -> DataFrame:
    """Page views per item per sliding window (window_end, item_id, views)."""
    views = page_view_events(spark, tables_dir)
    return traffic.sliding_counts(views, "item_id", size, slide)


def hot_items(spark: SparkSession, tables_dir: str, n: int = 3, size: str = "1 hour",
              slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` items per sliding window; ties go to the larger item id.

    Items that cannot reach a window's top ``n`` are pruned by count bounds
    before any window is counted exactly (see ``eventlens.operators.topn``).
    """
    views = page_view_events(spark, tables_dir)
    return pruned_top_n(views, "item_id", n, size, slide, key_descending=True)


def hot_items_report(spark: SparkSession, tables_dir: str, n: int = 3, size: str = "1 hour",
                     slide: str = "5 minutes") -> DataFrame:
    """One printed ranking block per window end (window_end, report)."""
    ranked = hot_items(spark, tables_dir, n, size, slide)
    return reports.window_reports(ranked, reports.ranked_line("item_id"))


def sliding_url_views(spark: SparkSession, tables_dir: str, size: str = "10 minutes",
                      slide: str = "5 seconds") -> DataFrame:
    """Hits per URL per sliding window (window_end, url, views)."""
    return traffic.sliding_counts(url_hits(spark, tables_dir), "url", size, slide)


def hot_urls(spark: SparkSession, tables_dir: str, n: int = 5, size: str = "10 minutes",
             slide: str = "5 seconds") -> DataFrame:
    """Top ``n`` URLs per sliding window; ties go to the smaller URL.

    As ``hot_items``, URLs that cannot rank are pruned before exact counting.
    """
    return pruned_top_n(url_hits(spark, tables_dir), "url", n, size, slide, key_descending=False)


def hot_urls_report(spark: SparkSession, tables_dir: str, n: int = 5, size: str = "10 minutes",
                    slide: str = "5 seconds") -> DataFrame:
    """One printed top-``n`` block per window end (window_end, report)."""
    ranked = hot_urls(spark, tables_dir, n, size, slide)
    return reports.window_reports(ranked, reports.ranked_line("url"))


def unique_visitors(spark: SparkSession, tables_dir: str, size: str = "1 hour") -> DataFrame:
    """Exact distinct page-view users per tumbling window."""
    return traffic.unique_visitors(page_view_events(spark, tables_dir), size)


def unique_visitors_early(spark: SparkSession, tables_dir: str, size: str = "1 hour",
                          every: str = "5 minutes") -> DataFrame:
    """Cumulative distinct users per window at every ``every`` tick."""
    return traffic.unique_visitors_early(page_view_events(spark, tables_dir), size, every)


def unique_visitors_report(spark: SparkSession, tables_dir: str, size: str = "1 hour",
                           every: str = "5 minutes") -> DataFrame:
    """One printed line per (window_end, as_of) tick."""
    counts = unique_visitors_early(spark, tables_dir, size, every)
    return counts.select("window_end", "as_of", reports.visitor_line().alias("report"))


def approx_unique_visitors(spark: SparkSession, tables_dir: str, size: str = "1 hour",
                           rsd: float = 0.01) -> DataFrame:
    """Estimated distinct page-view users per tumbling window."""
    return traffic.approx_unique_visitors(page_view_events(spark, tables_dir), size, rsd=rsd)


def approx_hot_urls(spark: SparkSession, tables_dir: str, n: int = 5, size: str = "10 minutes",
                    slide: str = "5 seconds") -> DataFrame:
    """Top ``n`` URLs per sliding window with estimated views.

    URLs are pruned by bounds on their counts, never by a fixed capacity, so a
    URL cannot be lost and the estimates of the remaining ones have no error.
    """
    ranked = pruned_top_n(url_hits(spark, tables_dir), "url", n, size, slide, count_name="views_estimate")
    return ranked.withColumn("views_estimate", F.col("views_estimate").cast("double"))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, how many viewed items the same user then sets aside and buys."""
    return funnel.purchase_funnel(behavior_events(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's new visitors that return on later days."""
    return traffic.retention(page_view_events(spark, tables_dir))


def item_recommendations(spark: SparkSession, tables_dir: str, n: int = 10,
                         until: str = "2024-03-10T00:00:00Z") -> DataFrame:
    """``n`` new items for each user, learned from the page views before ``until``."""
    views = page_view_events(spark, tables_dir).where(F.col("ts") < F.lit(until).cast("timestamp"))
    return recommend.recommend_items(views, n)
