"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from tests.reference import canon_rows, duckdb_rows
from trendlake.operators.rescale import rescale_chain
from trendlake.session import read_landed
from trendlake.plans import reference_sql
from trendlake.streaming import feeds as stream_feeds
from trendlake.streaming import prices as stream_prices
from trendlake.plans import extracts, histories, landing, news, panel, prices, quality, refresh, topics

JOBS = {
    "upsert_price_history": histories.build_upsert_price_history,
    "price_history_versions": histories.build_price_history_versions,
    "silver_backfill": landing.build_silver_backfill,
    "load_silver_to_warehouse": refresh.build_load_silver_to_warehouse,
    "keywords_tracking_price": prices.build_keywords_tracking_price,
    "upsert_search_interest": histories.build_upsert_search_interest,
    "upsert_pageviews": histories.build_upsert_pageviews,
    "full_history_chain": lambda spark, landed: rescale_chain(read_landed(spark, landed, "interest_records")),
    "monthly_price_stats": prices.build_monthly_price_stats,
    "extract_profile": prices.build_extract_profile,
    "backfilled_bars": prices.build_backfilled_bars,
    "price_revisions": prices.build_price_revisions,
    "duplicate_rows_report": quality.build_duplicate_rows_report,
    "monthly_panel": panel.build_monthly_panel,
    "event_impact": panel.build_event_impact,
    "correlation_stats": panel.build_correlation_stats,
    "bronze_news": news.build_bronze_news,
    "news_volume_by_media": news.build_news_volume_by_media,
    "monthly_view_totals": landing.build_monthly_view_totals,
    "monthly_interest_pivot": landing.build_monthly_interest_pivot,
    "long_run_price_history": landing.build_long_run_price_history,
    "price_monthly_changes": prices.build_price_monthly_changes,
    "topic_coverage": topics.build_topic_coverage,
    "latest_bars_per_ticker": prices.build_latest_bars_per_ticker,
    "keyword_variants": quality.build_keyword_variants,
    "long_price_extract": extracts.build_long_price_extract,
    "normalize_monthly_prices": prices.build_normalize_monthly_prices,
    "price_spike_events": prices.build_price_spike_events,
    "top_spikes": prices.build_top_spikes,
    "ticker_coverage_gaps": prices.build_ticker_coverage_gaps,
    "forward_fill_daily_prices": prices.build_forward_fill_daily_prices,
    "correlation_vs_benchmark": prices.build_correlation_vs_benchmark,
    "news_dedup_links": news.build_news_dedup_links,
    "numbered_news_by_query": news.build_numbered_news_by_query,
    "news_extract": news.build_news_extract,
    "news_published_dates": news.build_news_published_dates,
    "bronze_price_pairs": landing.build_bronze_price_pairs,
    "pageview_payload_quarantine": landing.build_pageview_payload_quarantine,
    "monthly_panel_by_topic": topics.build_monthly_panel_by_topic,
    "event_impact_by_topic": topics.build_event_impact_by_topic,
    "joint_spikes_by_topic": topics.build_joint_spikes_by_topic,
    "correlation_stats_by_topic": topics.build_correlation_stats_by_topic,
    "lead_lag_correlation": topics.build_lead_lag_correlation,
    "topic_news_counts": topics.build_topic_news_counts,
    "bronze_price_bars": landing.build_bronze_price_bars,
    "bronze_pageviews": landing.build_bronze_pageviews,
    "bronze_search_interest": landing.build_bronze_search_interest,
    "silver_prices": landing.build_silver_prices,
    "silver_search_interest": landing.build_silver_search_interest,
    "silver_pageviews": landing.build_silver_pageviews,
    "price_bar_validation": prices.build_price_bar_validation,
    "snapshot_diff": prices.build_snapshot_diff,
    "panel_month_coverage": panel.build_panel_month_coverage,
    "date_dimension": refresh.build_date_dimension,
    "medallion_refresh": refresh.build_medallion_refresh,
    "approx_top_media": news.build_approx_top_media,
    "approx_monthly_close_quantiles": prices.build_approx_monthly_close_quantiles,
    "interest_extract_csv": extracts.build_interest_extract,
    "research_extracts": extracts.build_research_extracts,
    "interest_on_price_regression": topics.build_interest_on_price_regression,
    "stream_price_bars_bronze": stream_prices.build_stream_price_bars_bronze,
    "stream_price_upsert": stream_prices.build_stream_price_upsert,
    "stream_monthly_price_stats": stream_prices.build_stream_monthly_price_stats,
    "stream_price_spike_alerts": stream_prices.build_stream_price_spike_alerts,
    "stream_interest_latest_fetch": stream_feeds.build_stream_interest_latest_fetch,
    "stream_news_dedup": stream_feeds.build_stream_news_dedup,
    "stream_pageviews_silver": stream_feeds.build_stream_pageviews_silver,
}


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, name, scale):
    landed = os.path.join(data_root, scale)
    if not os.path.isdir(landed):
        pytest.skip(f"no tables at {landed}")
    job = JOBS.get(name)
    if job is None:
        pytest.skip(f"{name} has no registered job")
    df = job(spark, landed)
    cols, expected = duckdb_rows(landed, reference_sql()[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = canon_rows(df.collect())
    want = canon_rows(expected)
    assert len(got) == len(want)
    assert got == want
