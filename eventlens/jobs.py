"""Catalogue of the runnable jobs: name -> (function, what it reads, what it does).

Each job function takes a session and a folder of input tables plus its
keyword parameters, and returns its result.  Jobs that parse raw input
also name the tables whose malformed rows the command line quarantines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from eventlens.plans import catalog, changes, orders, patterns, sync, text, traffic


@dataclass(frozen=True)
class Job:
    run: Callable
    reads: tuple[str, ...]
    summary: str
    quarantine: tuple[tuple[str, str], ...] = ()


BEHAVIOR = (("behavior_log", "behavior"),)
ACCESS = (("access_log", "access"),)
LOGINS = (("login_events", "logins"),)
PAGES = (("page_events", "pages"),)
CHANGES = (("order_changes", "changes"), ("product_changes", "changes"))
FEEDS = ("order_changes", "product_changes")

JOBS: dict[str, Job] = {
    "word_frequencies": Job(text.word_frequencies, ("text_lines",), "occurrences of each space-separated word"),
    "ingest_behavior_log": Job(traffic.behavior_events, ("behavior_log",), "typed behaviour rows", BEHAVIOR),
    "page_view_events": Job(traffic.page_view_events, ("behavior_log",), "page-view rows", BEHAVIOR),
    "sliding_item_views": Job(traffic.sliding_item_views, ("behavior_log",),
                              "page views per item per sliding hour", BEHAVIOR),
    "hot_items": Job(traffic.hot_items, ("behavior_log",), "top items per sliding hour", BEHAVIOR),
    "hot_items_report": Job(traffic.hot_items_report, ("behavior_log",),
                            "top items per sliding hour, one text block per window", BEHAVIOR),
    "ingest_access_log": Job(traffic.url_hits, ("access_log",), "URL hits with UTC time", ACCESS),
    "sliding_url_views": Job(traffic.sliding_url_views, ("access_log",),
                             "hits per URL per sliding ten minutes", ACCESS),
    "hot_urls": Job(traffic.hot_urls, ("access_log",), "top URLs per sliding ten minutes", ACCESS),
    "hot_urls_report": Job(traffic.hot_urls_report, ("access_log",),
                           "top URLs per sliding ten minutes, one text block per window", ACCESS),
    "approx_hot_urls": Job(traffic.approx_hot_urls, ("access_log",),
                           "estimated top URLs from bounded pane summaries", ACCESS),
    "unique_visitors": Job(traffic.unique_visitors, ("behavior_log",), "distinct visitors per hour", BEHAVIOR),
    "unique_visitors_early": Job(traffic.unique_visitors_early, ("behavior_log",),
                                 "distinct visitors per hour at every five minutes", BEHAVIOR),
    "unique_visitors_report": Job(traffic.unique_visitors_report, ("behavior_log",),
                                  "running distinct visitors per hour every five minutes", BEHAVIOR),
    "item_recommendations": Job(traffic.item_recommendations, ("behavior_log",),
                                "ten new items for each visitor", BEHAVIOR),
    "approx_unique_visitors": Job(traffic.approx_unique_visitors, ("behavior_log",),
                                  "estimated distinct visitors per hour", BEHAVIOR),
    "ingest_login_events": Job(patterns.ingest_login_events, ("login_events",), "typed login attempts", LOGINS),
    "login_failure_alerts": Job(patterns.login_failure_alerts, ("login_events",),
                                "runs of adjacent failed logins", LOGINS),
    "repeated_failure_alerts": Job(patterns.repeated_failure_alerts, ("login_events",),
                                   "runs of failed logins, successes skipped", LOGINS),
    "ingest_page_events": Job(patterns.ingest_page_events, ("page_events",), "flat page views", PAGES),
    "entry_outcomes": Job(patterns.entry_outcomes, ("page_events",),
                          "visit entries as continued, discarded or timeout", PAGES),
    "bounce_alerts": Job(patterns.bounce_alerts, ("page_events",),
                         "visit entries with no further view in time", PAGES),
    "bounce_rate_hourly": Job(patterns.bounce_rate_hourly, ("page_events",), "hourly bounce share", PAGES),
    "read_change_feed": Job(changes.read_change_feed, FEEDS, "envelopes from a start position"),
    "copy_new_changes": Job(changes.copy_new_changes, FEEDS,
                            "envelopes since the last run, added to the copy that --set copied=DIR names"),
    "decode_change_feed": Job(changes.decode_change_feed, FEEDS, "typed change rows", CHANGES),
    "filter_change_tables": Job(changes.filter_change_tables, FEEDS, "changes of listed tables", CHANGES),
    "document_actions": Job(changes.document_actions, FEEDS, "search-index actions", CHANGES),
    "hash_mutations": Job(changes.hash_mutations, FEEDS, "key-value hash mutations", CHANGES),
    "order_change_batches": Job(changes.order_change_batches, FEEDS, "actions numbered in apply order", CHANGES),
    "sync_to_search_index": Job(sync.sync_to_search_index, FEEDS, "documents equal to the fed tables", CHANGES),
    "sync_to_search_index_log_order": Job(sync.sync_to_search_index_log_order, FEEDS,
                                          "documents applying changes in log order", CHANGES),
    "sync_to_kv_hashes": Job(sync.sync_to_kv_hashes, FEEDS, "hashes equal to the fed tables", CHANGES),
    "lookup_enrich": Job(orders.lookup_enrich, ("order_changes", "kv_export"), "order items with stored names"),
    "changelog_enrich": Job(orders.changelog_enrich, FEEDS, "order items with names known at their time"),
    "relabel_counts": Job(orders.relabel_counts, FEEDS, "daily counts per end-of-day product name"),
    "daily_order_count": Job(orders.daily_order_count, ("order_changes",), "order lines per day"),
    "daily_order_count_running": Job(orders.daily_order_count_running, ("order_changes",),
                                     "day's count after every change"),
    "daily_order_count_ignore_updates": Job(orders.daily_order_count_ignore_updates, ("order_changes",),
                                            "net order lines per day"),
    "daily_product_count": Job(orders.daily_product_count, ("order_changes", "kv_export"),
                               "order lines per day and product name"),
    "counter_mutations": Job(orders.counter_mutations, ("order_changes", "kv_export"),
                             "key-value writes of the live counter"),
    "order_leaderboard_lookup": Job(orders.order_leaderboard_lookup, ("order_changes", "kv_export"),
                                    "daily order totals and per-product counts, names looked up"),
    "order_leaderboard_changelog": Job(orders.order_leaderboard_changelog, FEEDS,
                                       "daily per-product counts following renames"),
    "apply_strings": Job(orders.apply_strings, ("order_changes", "kv_export"), "final day-total key"),
    "apply_scores": Job(orders.apply_scores, ("order_changes", "kv_export"), "final product board"),
    "apply_expiry": Job(orders.apply_expiry, FEEDS, "product board key at an instant, with expiry"),
    "visits": Job(patterns.visits, ("page_events",), "page views grouped into visits", PAGES),
    "account_break_ins": Job(patterns.account_break_ins, ("login_events",), "logins that succeed right after failures", LOGINS),
    "page_flow": Job(patterns.page_flow, ("page_events",), "which page follows which in a visit", PAGES),
    "user_retention": Job(traffic.user_retention, ("behavior_log",), "returning visitors by first day", BEHAVIOR),
    "order_lines_wide": Job(catalog.order_lines_wide, FEEDS, "current order lines with order and product", CHANGES),
    "unlogged_changes": Job(catalog.unlogged_changes, (*FEEDS, "user_changes"), "edits that the change logs missed"),
    "purchase_funnel": Job(traffic.purchase_funnel, ("behavior_log",), "viewed, kept and bought items per category",
                           BEHAVIOR),
    "product_history": Job(catalog.product_history, ("product_changes",), "product versions and when they were valid"),
    "kv_store_audit": Job(catalog.kv_store_audit, ("kv_export", "product_changes"),
                          "product fields the key-value store lacks, holds outdated or should not hold"),
    "category_leaderboard": Job(catalog.category_leaderboard, FEEDS, "top product categories per day"),
    "bought_together": Job(catalog.bought_together, ("order_changes",), "products most often in the same orders"),
    "copy_users": Job(catalog.copy_users, ("users_export", "user_changes"),
                      "users table from its export and log; --set copied=DIR goes on from an earlier result"),
}
