"""The incremental refresh against whole merges, in one go, date by date and with stops."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trendlake.operators import upsert
from trendlake.operators.changes import row_changes
from trendlake.plans import histories, incremental, panel
from trendlake.sources import sinks

TABLES = {"prices": "price_bars", "search_interest": "interest_records", "pageviews": "pageview_payloads"}
VALUES = {"prices": ["open", "high", "low", "close", "volume"], "search_interest": ["interest", "is_partial"], "pageviews": ["views"]}
KEYS = {"prices": ["ticker", "date"], "search_interest": ["keyword", "geo", "date"], "pageviews": ["project", "article", "access", "agent", "granularity", "date"]}
MERGED = {"prices": histories.price_history, "search_interest": histories.interest_history, "pageviews": histories.pageview_history}


@pytest.fixture(scope="module")
def landed(spark, data_root, tmp_path_factory):
    """The rows of a few snapshot dates from the tables with odd rows, and those dates."""
    source, out = f"{data_root}/odd", str(tmp_path_factory.mktemp("landed"))
    day = F.substring("extraction_at", 1, 10)
    frames = {name: spark.read.parquet(f"{source}/{table}.parquet") for name, table in TABLES.items()}
    wanted = {
        "prices": frames["prices"].where("ticker = 'XBR1=F'"),
        "search_interest": frames["search_interest"].where("keyword in ('electric car', 'EV charger') and timeframe like '2015%'"),
        "pageviews": frames["pageviews"].where("body like '%Electric_car%'"),
    }
    days = {}
    for name, frame in wanted.items():
        days[name] = [r.day for r in frame.groupBy(day.alias("day")).count().orderBy("day").limit(5).collect()]
        frames[name].where(day.isin(days[name])).write.parquet(f"{out}/{TABLES[name]}.parquet")
    return out, days


def _upto(spark, landed_dir, out, last):
    """A copy of the landed tables without snapshot dates after ``last``."""
    for table in TABLES.values():
        spark.read.parquet(f"{landed_dir}/{table}.parquet").where(F.substring("extraction_at", 1, 10) <= last).write.parquet(f"{out}/{table}.parquet")
    return str(out)


def _states(spark, landed_dir, name):
    values = lambda r: tuple("NaN" if r[c] != r[c] else r[c] for c in VALUES[name])
    return {tuple(r[c] for c in KEYS[name]): values(r) for r in MERGED[name](spark, landed_dir).collect()}


@pytest.fixture(scope="module")
def expected(spark, landed, tmp_path_factory):
    """The log as plain comparisons of whole merges, a merge for each date."""
    landed_dir, days = landed
    log = set()
    for name, dates in days.items():
        before = {}
        for day in dates:
            now = _states(spark, _upto(spark, landed_dir, tmp_path_factory.mktemp("upto") / "t", day), name)
            kinds = defaultdict(list)
            for key in now.keys() | before.keys():
                if now.get(key) != before.get(key):
                    kinds["added" if key not in before else "removed" if key not in now else "changed"].append(key[-1])
            months = {(d.year, d.month) for found in kinds.values() for d in found}
            log.add((name, day, *(len(kinds[k]) for k in ("added", "changed", "removed")), len(months)))
            before = now
    return log


def _log(frame):
    return {(r.feed, str(r.snapshot_date), r.added, r.changed, r.removed, r.months) for r in frame.collect()}


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}


def test_dates_in_one_run_are_logged_as_if_merged_in_turn(spark, landed, expected, tmp_path):
    landed_dir, _ = landed
    root = str(tmp_path)
    assert _log(incremental.refresh_new_snapshots(spark, landed_dir, root)) == expected
    assert _same(histories.price_history(spark, landed_dir), spark.read.parquet(f"{root}/silver/prices"))
    assert _same(panel.landed_panel(spark, landed_dir), spark.table("gold.fact_monthly_panel"))
    before = _files(root)
    assert _log(incremental.refresh_new_snapshots(spark, landed_dir, root)) == expected
    assert _files(root) == before  # no new date, nothing written


def test_a_new_date_touches_its_months_alone_and_stops_do_no_harm(spark, landed, expected, tmp_path, monkeypatch):
    landed_dir, days = landed
    root = str(tmp_path / "root")
    cut = sorted(d for dates in days.values() for d in dates)[-4]
    incremental.refresh_new_snapshots(spark, _upto(spark, landed_dir, tmp_path / "first", cut), root)
    before = _files(f"{root}/silver/prices")

    # The first run stops after the new price partitions are written beside the table; the second while the ledger is written.
    take_over = sinks._take_over
    monkeypatch.setattr(sinks, "_take_over", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        incremental.refresh_new_snapshots(spark, landed_dir, root)
    monkeypatch.setattr(sinks, "_take_over", take_over)
    facts = incremental.refresh_facts
    monkeypatch.setattr(incremental, "refresh_facts", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        incremental.refresh_new_snapshots(spark, landed_dir, root)
    monkeypatch.setattr(incremental, "refresh_facts", facts)
    assert _log(incremental.refresh_new_snapshots(spark, landed_dir, root)) == expected

    for name, merged in MERGED.items():
        assert _same(merged(spark, landed_dir), spark.read.parquet(f"{root}/silver/{name}"))
    assert _same(panel.landed_panel(spark, landed_dir), spark.table("gold.fact_monthly_panel"))
    new = spark.read.parquet(f"{landed_dir}/price_bars.parquet").where(F.substring("extraction_at", 1, 10) > cut)
    touched = {f"part={m}" for m in upsert.touched_parts(new.withColumn("date", F.col("date").cast("date")), upsert.month_part())}
    after = _files(f"{root}/silver/prices")
    kept = {f for f in before if f.endswith(".parquet") and f.split("/")[-2] not in touched}
    assert kept and all(after.get(f) == before[f] for f in kept)


def test_an_old_date_that_lands_last_is_merged_too(spark, landed, tmp_path):
    landed_dir, days = landed
    late = {dates[1] for dates in days.values()}
    for table in TABLES.values():
        spark.read.parquet(f"{landed_dir}/{table}.parquet").where(~F.substring("extraction_at", 1, 10).isin(*late)).write.parquet(str(tmp_path / f"early/{table}.parquet"))
    root = str(tmp_path / "root")
    incremental.refresh_new_snapshots(spark, str(tmp_path / "early"), root)
    incremental.refresh_new_snapshots(spark, landed_dir, root)
    for name, merged in MERGED.items():
        assert _same(merged(spark, landed_dir), spark.read.parquet(f"{root}/silver/{name}"))


def test_a_stopped_replacement_leaves_the_old_table(spark, tmp_path):
    old = sinks.materialize_table(spark.range(5), "gold_stops.t", str(tmp_path))
    broken = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        sinks.materialize_table(broken, "gold_stops.t", str(tmp_path))
    assert spark.table("gold_stops.t").count() == 5
    assert sinks.materialize_table(old.where("id > 1"), "gold_stops.t", str(tmp_path)).count() == 3  # may read itself
    assert sinks.materialize_table(old.selectExpr("id", "1 as more"), "gold_stops.t", str(tmp_path)).columns == ["id", "more"]


def test_changes_compare_a_days_best_row_in_one_sort(spark, capsys):
    new = spark.createDataFrame(
        [("a", "2024-01-02", 1, 5), ("a", "2024-01-02", 2, 6), ("a", "2024-01-03", 3, 6), ("a", "2024-01-04", 4, 7), ("a", "2024-01-04", 4, 7)],
        "date string, snapshot_date string, at int, views int",
    ).withColumn("snapshot_date", F.to_date("snapshot_date"))
    found = row_changes(new.limit(0).drop("snapshot_date"), new, ["date"], F.struct("at"), ["views"])
    assert sorted((r.snapshot_date.day, r.kind) for r in found.collect()) == [(2, "added"), (4, "changed")]
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_merged_rows_are_written_where_they_were_merged(spark, landed, tmp_path, monkeypatch):
    landed_dir, _ = landed
    write, plans = upsert.replace_partitions, []

    def seen(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **kwargs)

    monkeypatch.setattr(upsert, "replace_partitions", seen)
    histories.build_upsert_price_history(spark, landed_dir, str(tmp_path / "prices"))
    histories.build_upsert_pageviews(spark, landed_dir, str(tmp_path / "views"))
    assert len(plans) == 2
    for plan in plans:
        assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning(date") == 1
    files = [f for f in _files(tmp_path / "prices") if f.endswith(".parquet")]
    months = {os.path.dirname(f) for f in files}
    assert len(files) < len(months) + 8  # each of 8 tasks shares at most its first month with another


def test_price_changes_tell_null_from_nan_and_settle_ties(spark, small_dir):
    nan, columns = float("nan"), "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume bigint, extraction_at string"
    states = [(1.0, 5), (nan, 5), (None, 5), (None, 5), (2.0, None), (2.0, 7)]  # opens and volumes, one a day
    rows = [("A", datetime(2024, 1, 1), o, 3.0, 1.0, 2.0, v, f"2024-02-0{d}T00:00:00+00:00") for d, (o, v) in enumerate(states, 1)]
    rows += [rows[-1], ("A", datetime(2024, 1, 1), 1.5, 3.0, 1.0, 2.0, 9, rows[-1][-1])]  # repeated; same stamp, lower open
    bars, prices = spark.createDataFrame(rows, columns), incremental._feeds(spark, small_dir)[0]
    found = prices.changes(prices.typed(bars).limit(0), bars)
    assert sorted((r.snapshot_date.day, r.kind) for r in found.collect()) == [(1, "added"), (2, "changed"), (3, "changed"), (5, "changed"), (6, "changed")]
    assert prices.changes(prices.typed(bars), bars).count() == 0  # all of them are stored already
