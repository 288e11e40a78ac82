"""Operator rules on small rows built here, including odd rows (NULL, NaN, ties, repeats)."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendlake.functions.numeric import percent_change
from trendlake.operators.merge import latest_interest_fetch, merge_pageviews, merge_price_history
from trendlake.operators.monthly import date_dimension, monthly_interest, monthly_price_stats
from trendlake.operators.rescale import stitch_fetches
from trendlake.operators.sequence import gap_free_numbers, in_slices
from trendlake.operators.windows import minmax_normalize
from trendlake.plans.news import numbered_by_query, published_dates
from trendlake.plans.prices import coverage_gaps, forward_fill_weekdays, monthly_close_quantiles, split_valid_bars
from trendlake.plans.quality import keyword_variants
from trendlake.functions.text import scrap_id

BAR_SCHEMA = "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume bigint, extraction_at string"


def D(s):
    return dt.date.fromisoformat(s)


def T(s):
    return dt.datetime.fromisoformat(s)


def test_price_merge_latest_instant_and_ties(spark):
    rows = [
        # same instant written in two offsets: the larger close wins the tie
        ("X", T("2024-01-02"), 1.0, 2.0, 0.5, 1.5, 10, "2024-01-03T07:00:00+07:00"),
        ("X", T("2024-01-02"), 1.0, 2.0, 0.5, 1.7, 10, "2024-01-03T00:00:00+00:00"),
        # an older fetch with a NaN close loses; a later one with NULL close wins
        ("X", T("2024-01-03"), 1.0, 2.0, 0.5, float("nan"), 10, "2024-01-04T00:00:00+00:00"),
        ("X", T("2024-01-03"), 1.0, 2.0, 0.5, None, 10, "2024-01-05T00:00:00.5+00:00"),
        ("X", T("2024-01-03"), 1.0, 2.0, 0.5, None, 10, "2024-01-05T00:00:00.5+00:00"),
        # NaN and NULL both lowest at the same instant: the real close wins
        ("Y", T("2024-01-02"), None, None, None, float("nan"), None, "2024-01-03T00:00:00+00:00"),
        ("Y", T("2024-01-02"), None, None, None, 3.0, None, "2024-01-03T00:00:00+00:00"),
    ]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    got = {(r.ticker, r.date): r for r in merge_price_history(bars).collect()}
    x1 = got[("X", D("2024-01-02"))]
    assert x1.close == 1.7 and x1.fetches == 2
    x2 = got[("X", D("2024-01-03"))]
    assert x2.close is None and x2.fetches == 2 and x2.first_seen == T("2024-01-04")
    assert got[("Y", D("2024-01-02"))].close == 3.0


def test_merge_ignores_input_order_and_partitioning(spark, small_dir):
    bars = spark.read.parquet(f"{small_dir}/price_bars.parquet")
    a = merge_price_history(bars)
    b = merge_price_history(bars.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_monthly_price_rounding_and_null_month(spark):
    hist = spark.createDataFrame(
        [("X", D("2024-01-02"), 1.005), ("X", D("2024-02-01"), None), ("X", D("2024-03-01"), 1.2345)],
        "ticker string, date date, close double",
    )
    got = {r.month: r for r in monthly_price_stats(hist).collect()}
    assert got[D("2024-01-01")].avg_close == Decimal("1.01")
    assert got[D("2024-02-01")].bars == 0 and got[D("2024-02-01")].avg_close is None
    assert got[D("2024-03-01")].max_close == Decimal("1.23") or got[D("2024-03-01")].max_close == Decimal("1.24")


def test_interest_means_count_rows(spark):
    series = spark.createDataFrame(
        [("Tesla", D("2024-01-01"), 10), ("Tesla", D("2024-01-15"), 20), ("Other", D("2024-01-01"), 60),
         ("Tesla", D("2024-01-20"), None)],
        "keyword string, date date, interest bigint",
    )
    r = monthly_interest(series, ["Tesla", "Nope"]).collect()[0]
    assert (r.interest_all, r.tesla, r.nope) == (Decimal("30.00"), Decimal("15.00"), None)


def test_percent_change_rules(spark):
    df = spark.createDataFrame(
        [(Decimal("11499496"), Decimal("10000000")), (Decimal("-5"), Decimal("-10")), (Decimal("5"), Decimal("0")),
         (None, Decimal("1")), (Decimal("114996"), Decimal("100000"))],
        "cur decimal(18,2), prev decimal(18,2)",
    )
    got = [r.p for r in df.select(percent_change(F.col("cur"), F.col("prev")).alias("p")).collect()]
    assert got == [Decimal("14.99"), Decimal("-50.00"), None, None, Decimal("15.00")]


def test_normalize_flat_and_single(spark):
    df = spark.createDataFrame([(1, Decimal("5.00")), (2, Decimal("5.00")), (3, None)], "m int, x decimal(18,2)")
    assert [r.n for r in minmax_normalize(df, {"x": "n"}).orderBy("m").collect()] == [None, None, None]


def test_latest_interest_fetch_drops_older_scale(spark):
    rows = [
        ("k", "", T("2015-01-01"), 50, False, "2015-01-01 2020-01-01", "2020-01-01T00:00:00+00:00"),
        ("k", "", T("2015-02-01"), 100, False, "2015-01-01 2020-01-01", "2020-01-01T00:00:00+00:00"),
        ("k", "", T("2015-01-01"), 25, False, "2015-01-01 2021-01-01", "2021-01-01T09:00:00+09:00"),
        ("k", "", T("2015-01-01"), 30, True, "2015-01-01 2021-01-01", "2021-01-01T00:00:00+00:00"),
        ("k", "", T("2015-01-01"), 99, False, "today 3-m", "2022-01-01T00:00:00+00:00"),
        ("K ", "", T("2015-01-01"), 7, False, "2015-01-01 2021-01-01", "2021-01-01T00:00:00+00:00"),
    ]
    recs = spark.createDataFrame(rows, "keyword string, geo string, date timestamp_ntz, interest bigint, isPartial boolean, timeframe string, extraction_at string")
    got = sorted((r.keyword, r.date, r.interest, r.is_partial) for r in latest_interest_fetch(recs).collect())
    # the two 2021 stamps are the same instant; the larger stamp text wins
    assert got == [("K ", D("2015-01-01"), 7, False), ("k", D("2015-01-01"), 25, False)]


def test_pageview_merge_tie_breaks(spark):
    items = spark.createDataFrame(
        [("p", "a", "x", "y", "monthly", 1, 0, 5, STAMP, D("2024-01-01")),
         ("p", "a", "x", "y", "monthly", 2, 0, None, STAMP, D("2024-01-01")),
         ("p", "a", "x", "y", "monthly", 2, 1, 9, "2024-06-30T00:00:00+00:00", D("2024-01-01")),
         (None, "a", "x", "y", "monthly", 3, 0, 4, STAMP, D("2024-01-01"))],
        "project string, article string, access string, agent string, granularity string, payload_id long,"
        " item_index int, views long, extraction_at string, day date",
    )
    got = {r.project: (r.views, r.payload_id) for r in merge_pageviews(items).collect()}
    assert got == {"p": (None, 2), None: (4, 3)}


STAMP = "2024-07-01T07:00:00+07:00"


def test_gap_free_numbers_match_row_number(spark):
    random.seed(5)
    rows = [("hot" if random.random() < 0.6 else f"q{random.randint(0, 5)}", random.randint(0, 10**6), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "q string, t long, id long").repartition(5)
    got = gap_free_numbers(df, ["q"], ["t", "id"], out="n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("q").orderBy("t", "id")).cast("long"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert spark.createDataFrame([(1000,), (7,)], "n int").select(scrap_id(F.col("n"))).collect()[0][0] == "SCRAP-1000"


def test_coverage_gaps_and_forward_fill_against_brute_force(spark):
    days = [D("2024-01-01") + dt.timedelta(days=i) for i in range(60)]
    kept = [d for i, d in enumerate(days) if i % 11 not in (3, 4, 5, 6, 7, 8, 9)]
    closes = [None if i % 5 == 0 else float(i) for i in range(len(kept))]
    hist = spark.createDataFrame([("X", d, c) for d, c in zip(kept, closes)], "ticker string, date date, close double")
    gaps = sorted((r.gap_start, r.gap_end, r.missing_weekdays) for r in coverage_gaps(hist).collect())
    want = []
    for a, b in zip(kept, kept[1:]):
        between = [a + dt.timedelta(days=k) for k in range(1, (b - a).days)]
        wk = [d for d in between if d.weekday() < 5]
        if len(wk) >= 5:
            want.append((wk[0], wk[-1], len(wk)))
    assert gaps == want
    filled = {r.date: (r.close, r.filled) for r in forward_fill_weekdays(hist).collect()}
    last = None
    known = dict(zip(kept, closes))
    for d in days:
        if d < kept[0] or d > kept[-1]:
            continue
        own = known.get(d)
        if own is not None:
            last = own
        if d.weekday() < 5:
            assert filled[d] == (last if own is None else own, own is None)


def test_quantiles_exact_for_small_groups(spark):
    values = [float(v) for v in random.Random(3).sample(range(1000), 57)]
    hist = spark.createDataFrame([("X", D("2024-01-01") + dt.timedelta(days=i % 28), v) for i, v in enumerate(values)],
                                 "ticker string, date date, close double")
    r = monthly_close_quantiles(hist).collect()[0]
    s = sorted(values)
    assert r.n == 57
    assert r.p50 == s[math.ceil(0.5 * 57) - 1] and r.p90 == s[math.ceil(0.9 * 57) - 1]


def test_bar_validation_reasons(spark):
    bars = spark.createDataFrame(
        [("X", T("2024-01-01"), 1.0, 2.0, 3.0, float("nan"), 1, STAMP),
         ("X", T("2024-01-02"), -1.0, 2.0, 1.0, 5.0, 1, STAMP),
         ("X", T("2024-01-03"), 1.0, 2.0, 1.0, 1.5, 1, STAMP)],
        BAR_SCHEMA,
    )
    passing, failing = split_valid_bars(bars)
    got = sorted((r.date.day, r.reasons) for r in failing.collect())
    assert got == [(1, ["close_missing", "high_below_low"]), (2, ["close_out_of_range", "nonpositive_price"])]
    assert passing.count() == 1


def test_published_dates(spark):
    recs = spark.createDataFrame(
        [(1, 1, " 2024-02-30 ", "2024-07-01T00:30:00+07:00"), (1, 2, "05/07/2022", STAMP),
         (1, 3, "3 JAM LALU", "2024-07-01T01:30:00+07:00"), (1, 4, "2 days ago", STAMP), (1, 5, None, STAMP),
         (1, 6, "kemarin", STAMP)],
        "payload_id long, position int, date string, extraction_at string",
    )
    got = {r.position: (r.published_date, r.date_kind) for r in published_dates(recs).collect()}
    assert got == {1: (None, "unparsed"), 2: (D("2022-07-05"), "absolute"), 3: (D("2024-06-30"), "relative"),
                   4: (D("2024-06-29"), "relative"), 5: (None, "unparsed"), 6: (None, "unparsed")}


def test_keyword_variants(spark):
    recs = spark.createDataFrame([("EV  charger",), (" ev charger",), ("EV charger",), ("solo",), ("EV charger",)], "keyword string")
    r = keyword_variants(recs).collect()
    assert len(r) == 1 and r[0].normalized == "ev charger" and r[0].variants == 3 and r[0].row_count == 4
    assert r[0].raw_keywords == sorted([" ev charger", "EV  charger", "EV charger"])


def test_date_dimension(spark):
    dim = date_dimension(spark)
    assert dim.count() == 18628
    r = dim.filter(F.col("date") == D("2024-05-05")).collect()[0]
    assert (r.day_of_week, r.is_weekend, r.month_name, r.quarter) == (7, True, "May      ", 2)


def test_rescale_chain_links_fetches(spark):
    from trendlake.operators.rescale import rescale_chain

    frame = "2015-01-01 2024-01-01"
    rows = []
    # made-up fetches: the middle one is on half the newest scale, the oldest on a quarter
    for stamp, factor, months in [("2022-01-01T00:00:00+00:00", 4, (1, 2, 3)),
                                  ("2023-01-01T00:00:00+00:00", 2, (2, 3, 4)),
                                  ("2024-01-01T00:00:00+00:00", 1, (3, 4, 5))]:
        for m in months:
            rows.append(("k", "", dt.datetime(2015, m, 1), 80 // factor, False, frame, stamp))
    rows.append(("k", "", dt.datetime(2015, 5, 1), 10, False, "today 3-m", "2024-02-01T00:00:00+00:00"))
    recs = spark.createDataFrame(rows, "keyword string, geo string, date timestamp_ntz, interest bigint, isPartial boolean, timeframe string, extraction_at string")
    got = {r.date.month: (r.interest, r.scale_factor, r.fetches) for r in rescale_chain(recs).collect()}
    assert got == {1: (80.0, 4.0, 1), 2: (80.0, 2.0, 2), 3: (80.0, 1.0, 3), 4: (80.0, 1.0, 2), 5: (80.0, 1.0, 1)}


def test_duplicate_rows_with_and_without_digests(spark):
    from trendlake.plans.quality import duplicate_rows

    rows = [(1, "a", float("nan")), (1, "a", float("nan")), (1, "b", None), (1, "b", None), (2, None, 1.0),
            (None, "x", 2.0), (None, "x", 2.0), (3, "c", 0.0)]
    df = spark.createDataFrame(rows, "k long, t string, v double")
    plain = duplicate_rows(df, "t").collect()[0]
    digested = duplicate_rows(df, "t", ("t",)).collect()[0]
    assert (plain.row_count, plain.distinct_rows, plain.duplicate_rows) == (8, 5, 3)
    assert (digested.row_count, digested.distinct_rows, digested.duplicate_rows) == (8, 5, 3)


def test_price_upsert_in_any_order_equals_full_merge(spark, data_root, tmp_path):
    import os

    from trendlake.operators.upsert import upsert_prices

    bars = spark.read.parquet(os.path.join(data_root, "odd", "price_bars.parquet"))
    parts = bars.randomSplit([1.0, 1.0, 1.0], seed=5)
    root = str(tmp_path / "prices")
    for part in (parts[2], parts[0], parts[1]):
        got = upsert_prices(part, root)
    want = merge_price_history(bars)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    again = upsert_prices(parts[0], root)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


@pytest.mark.parametrize("job, name", [("price_history", "price_bars"), ("search_interest", "interest_records"), ("pageviews", "pageview_payloads")])
def test_upserts_keep_stored_rows_and_newer_fetches(spark, data_root, tmp_path, job, name):
    from trendlake.plans import histories

    upsert = getattr(histories, f"build_upsert_{job}")
    whole = f"{data_root}/odd"
    landed = spark.read.parquet(f"{whole}/{name}.parquet")
    middle = landed.agg(F.percentile_approx(F.col("extraction_at").cast("timestamp"), 0.5)).first()[0]
    newer = F.coalesce(F.col("extraction_at").cast("timestamp") > F.lit(middle), F.lit(False))
    table = str(tmp_path / "table")
    for k, part in enumerate((landed.filter(newer), landed.filter(~newer), landed.filter(newer).limit(5), landed.limit(0))):
        part.write.parquet(str(tmp_path / f"{k}/{name}.parquet"))
        got = upsert(spark, str(tmp_path / str(k)), table=table)
        if k:
            want = upsert(spark, whole)
            assert got.columns == want.columns and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_news_numbers_have_no_gaps_over_many_small_partitions(spark):
    # Made-up records: one query holds most of them, spread over many days and payloads.
    random.seed(9)
    rows = [
        ("hot" if random.random() < 0.7 else "cold", f"2024-{random.randint(1, 9):02d}-{random.randint(1, 28):02d}T07:00:00+07:00", 1, i, 0, f"t{i}", "m", "l")
        for i in range(4000)
    ]
    records = spark.createDataFrame(rows, "query string, extraction_at string, page int, payload_id long, position int, title string, media string, link string")
    order = Window.partitionBy("query").orderBy("extraction_at", "page", "payload_id", "position")
    want = {(r.query, r.title): r.n for r in records.withColumn("n", F.row_number().over(order)).collect()}
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = {(r.query, r.title): int(r.scrapID.removeprefix("SCRAP-")) for r in numbered_by_query(records).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == want


def test_relative_dates_of_any_length(spark):
    texts = ["3 days ago", "1234567890 hours ago", "999999999 days ago", "99999999999999999999999 days ago"]
    rows = [(i, 0, "2024-07-01T07:00:00+07:00", t) for i, t in enumerate(texts)]
    found = published_dates(spark.createDataFrame(rows, "payload_id long, position int, extraction_at string, date string")).orderBy("payload_id").collect()
    assert [(r.published_date, r.date_kind) for r in found] == [(D("2024-06-28"), "relative"), (None, "unparsed"), (None, "unparsed"), (None, "unparsed")]


def test_daily_fetches_join_the_history_on_its_scale(spark):
    # Made-up series: true interest grows by the day; each fetch is scaled to its own maximum.
    true = {D("2024-01-01") + dt.timedelta(days=i): 200.0 + i for i in range(150)}
    months = {}
    for day, v in true.items():
        months.setdefault(day.replace(day=1), []).append(v)
    means = {m: sum(v) / len(v) for m, v in months.items()}
    rows = [("k", "", dt.datetime.combine(m, dt.time()), round(100 * v / max(means.values())), False, "2015-01-01 2024-06-01", "2024-06-01T07:00:00+07:00") for m, v in means.items()]
    for first, stamp in ((0, "2024-04-01T07:00:00+07:00"), (55, "2024-05-28T07:00:00+07:00")):
        days = list(true)[first : first + 91]
        top = max(true[d] for d in days)
        rows += [("k", "", dt.datetime.combine(d, dt.time()), round(100 * true[d] / top), False, "today 3-m", stamp) for d in days]
    schema = "keyword string, geo string, date timestamp_ntz, interest long, isPartial boolean, timeframe string, extraction_at string"
    got = stitch_fetches(spark.createDataFrame(rows, schema)).collect()
    daily = {r.date: r.interest for r in got if r.period == "day"}
    assert set(daily) == set(list(true)[:146]) and len(got) == len(daily) + len(means)
    assert all(abs(daily[d] - 100 * true[d] / max(means.values())) < 2 for d in daily)


def test_rescaling_broadcasts_no_fetches(spark, capsys):
    rows = [("k", "", dt.datetime(2024, m, 1), 50, False, "2015-01-01 2024-06-01", f"2024-0{s}-01T07:00:00+07:00") for m in (1, 2) for s in (5, 6)]
    schema = "keyword string, geo string, date timestamp_ntz, interest long, isPartial boolean, timeframe string, extraction_at string"
    stitched = stitch_fetches(spark.createDataFrame(rows, schema))
    assert len(stitched.collect()) == 2
    stitched.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_one_crowded_day_is_numbered_in_several_slices(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small data would share one partition
    try:
        rows = spark.range(20_000).selectExpr("'hot' AS query", "'2024-03-01' AS day", "id * 7919 % 20011 AS place")
        sizes = [r["count"] for r in in_slices(rows, ["query"], ["day", "place"]).groupBy("_slice").count().collect()]
        numbered = gap_free_numbers(rows, ["query"], ["day", "place"], out="n").orderBy("n").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(sizes) >= 6 and max(sizes) < 6_000
    assert [r.n for r in numbered] == list(range(1, 20_001))
    assert [r.place for r in numbered] == sorted(r.place for r in numbered)
