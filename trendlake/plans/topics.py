"""Per-topic panels and analytics: every tracked topic at once, keyed by ``topic_id``.

A topic pairs a ticker with search keywords, a geo and an article. Each source is
aggregated to (ticker | keyword, geo | article, month) once and then joined to the
topics that use it, so topics sharing the benchmark ticker reuse one monthly series
instead of re-aggregating raw bars. Interest is carried as sums and counts until the
per-topic mean, which keeps it exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.numeric import exact_mean, pair_terms
from trendlake.functions.stamps import month_start, snapshot_date
from trendlake.operators.monthly import interest_sums, monthly_price_stats, monthly_views
from trendlake.plans.histories import merged_histories, news_records, view_series
from trendlake.plans.panel import assemble_panel, correlation_stats, event_impact
from trendlake.plans.news import with_published_date
from trendlake.session import read_landed
from trendlake.sources.sinks import stored_table

TOPIC_METRICS = {"oil_price": "oil_avg_usd", "google_all": "interest_all", "wiki_views": "wiki_views_total"}
TOPIC_CORRELATIONS = {"interest_all": "corr_oil_vs_interest", "wiki_views_total": "corr_oil_vs_wiki"}
LAGS = range(-6, 7)


def topic_rows(topics: DataFrame) -> DataFrame:
    """Topics with ``geo`` NULL read as worldwide ('')."""
    return topics.select("topic_id", "ticker", "keywords", "article", F.coalesce("geo", F.lit("")).alias("geo"))


def topic_keywords(topics: DataFrame) -> DataFrame:
    """(topic_id, geo, keyword) for each distinct non-NULL keyword of a topic."""
    t = topic_rows(topics)
    kws = F.array_distinct(F.filter(F.coalesce("keywords", F.array().cast("array<string>")), lambda x: x.isNotNull()))
    return t.select("topic_id", "geo", F.explode(kws).alias("keyword"))


def topic_price_months(topics: DataFrame, prices: DataFrame) -> DataFrame:
    """Each topic's monthly price stats, from its ticker's series."""
    stats = monthly_price_stats(prices)
    return topic_rows(topics).select("topic_id", "ticker").join(stats, "ticker").select(
        "topic_id", "month",
        F.col("avg_close").alias("oil_avg_usd"),
        F.col("min_close").alias("oil_min_usd"),
        F.col("max_close").alias("oil_max_usd"),
    )


def topic_interest_months(topics: DataFrame, interest: DataFrame) -> DataFrame:
    """Each topic's monthly mean interest over its keywords in its geo, exact from sums and counts."""
    sums = interest_sums(interest, keys=("keyword", "geo"))
    joined = topic_keywords(topics).join(sums, ["keyword", "geo"])
    agg = joined.groupBy("topic_id", "month").agg(F.sum("interest_sum").alias("s"), F.sum("interest_n").alias("n"))
    return agg.select("topic_id", "month", exact_mean(F.col("s"), F.col("n")).alias("interest_all"))


def topic_view_months(topics: DataFrame, views: DataFrame) -> DataFrame:
    """Each topic's monthly pageview total and mean for its article."""
    per_article = monthly_views(view_series(views), keys=("article",))
    return topic_rows(topics).select("topic_id", "article").join(per_article, "article").select(
        "topic_id", "month",
        F.col("views_total").alias("wiki_views_total"),
        F.col("views_avg").alias("wiki_views_avg_daily"),
    )


def monthly_panel_by_topic(spark: SparkSession, topics: DataFrame, prices: DataFrame,
                           interest: DataFrame, views: DataFrame) -> DataFrame:
    """The monthly price, interest and pageview panel of every topic, normalised per topic."""
    panel = assemble_panel(
        spark,
        topic_price_months(topics, prices),
        topic_interest_months(topics, interest),
        topic_view_months(topics, views),
        keys=("topic_id",),
    )
    return panel.select(
        "topic_id", "month", "year", "quarter", "month_name",
        "oil_avg_usd", "oil_min_usd", "oil_max_usd", "interest_all",
        "wiki_views_total", "wiki_views_avg_daily", "oil_normalized", "wiki_normalized",
    )


def lead_lag_correlation(topics: DataFrame, prices: DataFrame, interest: DataFrame, lags=LAGS) -> DataFrame:
    """Pearson r of monthly price P(m) with interest I(m + k) for k in ``lags``, 13 rows per topic."""
    p = topic_price_months(topics, prices).select("topic_id", "month", F.col("oil_avg_usd").alias("p"))
    i = topic_interest_months(topics, interest).select("topic_id", "month", F.col("interest_all").alias("i"))
    lag_values = F.array(*[F.lit(k) for k in lags])
    shifted = i.select("topic_id", F.explode(lag_values).alias("lag_months"), "month", "i").select(
        "topic_id", "lag_months", F.add_months("month", -F.col("lag_months")).alias("month"), "i"
    )
    pairs = p.join(shifted, ["topic_id", "month"])
    terms = pair_terms(F.col("p"), F.col("i"), "t")
    sums = pairs.select("topic_id", "lag_months", *[v.alias(k) for k, v in terms.items()]).groupBy(
        "topic_id", "lag_months"
    ).agg(*[F.sum(k).alias(k) for k in terms])
    grid = topics.select("topic_id", F.explode(lag_values).alias("lag_months"))
    from trendlake.functions.numeric import pearson_from_sums

    out = grid.join(sums, ["topic_id", "lag_months"], "left")
    n = F.coalesce(F.col("t_n"), F.lit(0))
    return out.select(
        "topic_id",
        F.col("lag_months").cast("int").alias("lag_months"),
        n.cast("int").alias("pairs"),
        pearson_from_sums(n, F.col("t_x"), F.col("t_y"), F.col("t_xy"), F.col("t_xx"), F.col("t_yy")).alias("corr"),
    )


def joint_spikes(events: DataFrame) -> DataFrame:
    """Months where a topic's price and interest both spiked, and whether in the same direction."""
    spikes = {"oil": "oil_price", "interest": "google_all"}
    of = lambda metric, c: F.max(F.when(F.col("metric") == metric, F.col(c)))
    both = events.filter(F.col("metric").isin(*spikes.values())).groupBy("topic_id", "month").agg(
        *[of(m, "pct_change").alias(f"{k}_pct_change") for k, m in spikes.items()],
        *[of(m, "event_type").alias(f"{k}_type") for k, m in spikes.items()],
    )
    return both.filter(F.col("oil_type").isNotNull() & F.col("interest_type").isNotNull()).select(
        "topic_id", "month", "oil_pct_change", "interest_pct_change",
        (F.col("oil_type") == F.col("interest_type")).alias("same_direction"),
    )


def interest_on_price_regression(panel: DataFrame) -> DataFrame:
    """Per topic, OLS of interest on price over panel rows where both exist, with r²."""
    terms = pair_terms(F.col("oil_avg_usd"), F.col("interest_all"), "t")
    sums = panel.select("topic_id", *[v.alias(k) for k, v in terms.items()]).groupBy("topic_id").agg(
        *[F.sum(k).alias(k) for k in terms]
    )
    n, sx, sy, sxy, sxx, syy = (F.col(f"t_{s}") for s in ("n", "x", "y", "xy", "xx", "yy"))
    num = n * sxy - sx * sy
    dx = n * sxx - sx * sx
    dy = n * syy - sy * sy
    fit = (n >= 2) & (dx > 0)
    slope = F.when(fit, num.cast("double") / dx.cast("double"))
    intercept = F.when(fit, (sy.cast("double") - slope * sx.cast("double")) / n.cast("double"))
    r2 = F.when(fit & (dy > 0), (num.cast("double") * num.cast("double")) / (dx.cast("double") * dy.cast("double")))
    return sums.select("topic_id", n.cast("int").alias("n"), slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def topic_coverage(topics: DataFrame, prices: DataFrame, interest: DataFrame, views: DataFrame) -> DataFrame:
    """How much price, interest and pageview data each topic's ticker, keywords and article have."""
    t = topic_rows(topics).drop("keywords")
    price_days = prices.groupBy("ticker").agg(F.count(F.lit(1)).alias("price_days"))
    series = interest.select("keyword", "geo").distinct()
    kw = topic_keywords(topics)
    with_data = kw.join(series, ["keyword", "geo"]).groupBy("topic_id").agg(F.count(F.lit(1)).alias("keywords_with_data"))
    n_kw = kw.groupBy("topic_id").agg(F.count(F.lit(1)).alias("keywords"))
    view_months = view_series(views).groupBy("article").agg(F.count(F.lit(1)).alias("view_months"))
    out = (
        t.join(price_days, "ticker", "left")
        .join(n_kw, "topic_id", "left")
        .join(with_data, "topic_id", "left")
        .join(view_months, "article", "left")
    )
    return out.select(
        "topic_id",
        F.coalesce("price_days", F.lit(0)).cast("long").alias("price_days"),
        F.coalesce("keywords", F.lit(0)).cast("int").alias("keywords"),
        F.coalesce("keywords_with_data", F.lit(0)).cast("int").alias("keywords_with_data"),
        F.coalesce("view_months", F.lit(0)).cast("long").alias("view_months"),
    )


def keyword_lists(topics: DataFrame) -> DataFrame:
    """(topic_id, tracked): each topic's distinct keywords in order, so topics with equal ones share a value."""
    return topic_keywords(topics).groupBy("topic_id").agg(F.array_sort(F.collect_set("keyword")).alias("tracked"))


def count_by_finders(found: DataFrame) -> DataFrame:
    """Records and distinct links per query, month and ``finders``, from rows of query, month and link.

    ``finders`` stands for the whole set of queries that found a link in a month, so a link is in the same
    group under each of them. Who adds up several queries takes a group's links once (see
    :func:`links_once`). There are far fewer groups than links, as most links have one query.
    """
    per_link = found.groupBy("query", "month", "link").agg(F.count(F.lit(1)).alias("c"))
    alone = F.when(F.col("link").isNull(), F.col("query"))  # records without a link have nothing to share
    shared = per_link.groupBy("month", "link", alone).agg(F.collect_list(F.struct("query", "c")).alias("found"))
    finders = F.sha2(F.to_json(F.array_sort("found.query")), 256)
    named = shared.select("month", "link", finders.alias("finders"), "found")
    return named.select("month", "link", "finders", F.inline("found")).groupBy("query", "month", "finders").agg(
        F.sum("c").alias("records"), F.count("link").alias("links")
    )


def links_once(found: DataFrame) -> DataFrame:
    """Records and distinct links per keyword list and month, from the groups that its keywords found."""
    groups = found.groupBy("tracked", "month", "finders").agg(F.sum("records").alias("records"), F.max("links").alias("links"))
    return groups.groupBy("tracked", "month").agg(F.sum("records").alias("records"), F.sum("links").alias("links"))


def topic_news_counts(topics: DataFrame, records: DataFrame) -> DataFrame:
    """Monthly titled records and distinct links for each topic's keywords.

    Links are counted before they meet the topics, so a popular keyword's links are not repeated
    for every topic that tracks it. Topics with the same keywords share their counts.
    """
    found = records.select("query", month_start(snapshot_date("extraction_at")).alias("month"), "link")
    tracked = keyword_lists(topics)
    lists = tracked.select("tracked").distinct()
    counts = links_once(lists.select("tracked", F.explode("tracked").alias("query")).join(count_by_finders(found), "query"))
    return tracked.join(counts, "tracked").select("topic_id", "month", "records", F.col("links").alias("distinct_links"))


def spike_news_context(topics: DataFrame, events: DataFrame, records: DataFrame) -> DataFrame:
    """For every spike event, the news published in its month on the topic's keywords.

    ``links`` and ``media`` count distinct non-NULL texts; ``headline`` is the title published
    first, ties by payload and position. An event without news keeps its row with zeros.

    Records are first reduced to counts, outlets and a headline per query and month, and only then meet
    the distinct (keyword list, month) pairs that have an event, so topics and metrics sharing them
    read the same counts.
    """
    first = F.struct("published_date", "payload_id", "position", "title")
    published = with_published_date(records).filter(F.col("published_date").isNotNull()).withColumn(
        "month", month_start("published_date")
    )
    per_query = published.groupBy("query", "month").agg(F.collect_set("media").alias("media"), F.min(first).alias("first"))
    tracked = keyword_lists(topics)
    spikes = events.join(tracked, "topic_id", "left")
    wanted = spikes.select("tracked", "month").distinct().select("tracked", "month", F.explode("tracked").alias("query"))
    links = links_once(wanted.join(count_by_finders(published.select("query", "month", "link")), ["query", "month"]))
    news = wanted.join(per_query, ["query", "month"]).groupBy("tracked", "month").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("media")))).alias("media"),
        F.min("first").getField("title").alias("headline"),
    )
    on = ["tracked", "month"]
    return spikes.join(links, on, "left").join(news, on, "left").select(
        "topic_id", "month", "metric", "pct_change", "event_label",
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce("media", F.lit(0)).cast("long").alias("media"),
        "headline",
    )


def dashboard_feed(topics: DataFrame, panel: DataFrame, correlations: DataFrame, events: DataFrame,
                   window: int = 12) -> DataFrame:
    """One chart-ready row per topic and panel month: trends, rolling correlations and spike labels.

    ``annotations`` lists the month's event labels by metric name and is empty without events.
    """
    on = ["topic_id", "month"]
    rolling = correlations.filter(F.col("window_months") == window).select(
        *on, F.col("corr_oil_vs_interest").alias("corr_interest"), F.col("corr_oil_vs_wiki").alias("corr_wiki")
    )
    labels = events.groupBy(*on).agg(
        F.array_sort(F.collect_list(F.struct("metric", "event_label"))).getField("event_label").alias("annotations")
    )
    named = panel.join(topics.select("topic_id", "topic_name"), "topic_id")
    return named.join(rolling, on, "left").join(labels, on, "left").select(
        *on, "topic_name", "oil_normalized", "wiki_normalized", "interest_all", "corr_interest", "corr_wiki",
        F.coalesce("annotations", F.array().cast("array<string>")).alias("annotations"),
    )


def _inputs(spark: SparkSession, landed_dir: str, histories: str | None):
    """Topics and the three merged histories, which a database may hold already."""
    return read_landed(spark, landed_dir, "topics"), *merged_histories(spark, landed_dir, histories)


def build_monthly_panel_by_topic(spark: SparkSession, landed_dir: str, histories: str | None = None) -> DataFrame:
    """The monthly panel of every tracked topic."""
    topics, prices, interest, views = _inputs(spark, landed_dir, histories)
    return monthly_panel_by_topic(spark, topics, prices, interest, views)


def build_event_impact_by_topic(spark: SparkSession, landed_dir: str, histories: str | None = None) -> DataFrame:
    """Month-over-month spike events of every topic's panel."""
    panel = build_monthly_panel_by_topic(spark, landed_dir, histories)
    return event_impact(panel, TOPIC_METRICS, keys=("topic_id",), ids=())


def build_correlation_stats_by_topic(spark: SparkSession, landed_dir: str, histories: str | None = None) -> DataFrame:
    """Rolling 3, 6 and 12-row correlations of every topic's panel."""
    panel = build_monthly_panel_by_topic(spark, landed_dir, histories)
    return correlation_stats(panel, "oil_avg_usd", TOPIC_CORRELATIONS, keys=("topic_id",))


def build_lead_lag_correlation(spark: SparkSession, landed_dir: str, histories: str | None = None) -> DataFrame:
    """Each topic's price correlated with its interest shifted by -6 to 6 months."""
    topics, prices, interest, _ = _inputs(spark, landed_dir, histories)
    return lead_lag_correlation(topics, prices, interest)


def build_joint_spikes_by_topic(spark: SparkSession, landed_dir: str, histories: str | None = None) -> DataFrame:
    """Months where a topic's price and interest both spiked."""
    return joint_spikes(build_event_impact_by_topic(spark, landed_dir, histories))


def build_interest_on_price_regression(spark: SparkSession, landed_dir: str, histories: str | None = None) -> DataFrame:
    """Each topic's least-squares line of interest on price."""
    return interest_on_price_regression(build_monthly_panel_by_topic(spark, landed_dir, histories))


def build_topic_coverage(spark: SparkSession, landed_dir: str, histories: str | None = None) -> DataFrame:
    """How much data each topic's ticker, keywords and article have."""
    topics, prices, interest, views = _inputs(spark, landed_dir, histories)
    return topic_coverage(topics, prices, interest, views)


def build_topic_news_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly titled news records and distinct links for each topic's keywords."""
    return topic_news_counts(read_landed(spark, landed_dir, "topics"), news_records(spark, landed_dir))


def build_spike_news_context(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The news behind every topic's spike events."""
    events = stored_table(build_event_impact_by_topic(spark, landed_dir), "topic-events")
    return spike_news_context(read_landed(spark, landed_dir, "topics"), events, news_records(spark, landed_dir))


def build_dashboard_feed_by_topic(spark: SparkSession, landed_dir: str, table: str | None = None) -> DataFrame:
    """Replaces the dashboard table of all topics; the panel is stored first and read by all three parts."""
    panel = stored_table(build_monthly_panel_by_topic(spark, landed_dir), "topic-panel")
    feed = dashboard_feed(
        read_landed(spark, landed_dir, "topics"),
        panel,
        correlation_stats(panel, "oil_avg_usd", TOPIC_CORRELATIONS, windows=(12,), keys=("topic_id",)),
        event_impact(panel, TOPIC_METRICS, keys=("topic_id",), ids=()),
    )
    return stored_table(feed, "dashboard-feed", table)
