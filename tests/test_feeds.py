"""Feed parsers against a plain-Python reading of the same lines, and odd lines."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from climalytics.sources import feeds as FD
from conftest import assert_same_rows, duck_for

DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$")


def _lines(data_dir):
    return duck_for(data_dir).execute("SELECT * FROM reading_lines").df()


def _kept_batches(df: pd.DataFrame, feed: str) -> pd.DataFrame:
    mine = df[df.feed == feed]
    seen: dict[tuple, int] = {}
    keep = []
    for bid, grp in sorted(mine.groupby("batch_id"), key=lambda kv: (kv[1].received_at.min(), kv[0])):
        key = tuple(grp.sort_values("line_no").apply(lambda r: (r.line_no, r.line), axis=1))
        if key in seen:
            continue
        seen[key] = bid
        keep.append(bid)
    return mine[mine.batch_id.isin(keep)]


def _clean(text: str, chars: str) -> str:
    if text.startswith("﻿"):
        text = text[1:]
    return text.strip(chars)


def _date_ok(s: str) -> bool:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def _expected_readings(df, feed, value):
    out = []
    for r in _kept_batches(df, feed).itertuples():
        text = _clean(r.line, " \t\r")
        if not text or text.split(";")[0] == "station":
            continue
        f = text.split(";")
        if (len(f) == 5 and re.fullmatch(r"[0-9]+", f[0]) and _date_ok(f[1])
                and re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", f[2]) and DEC.match(f[3])):
            out.append((int(f[0]), dt.date.fromisoformat(f[1]), f[2], float(f[3]), f[4], r.batch_id,
                        r.line_no, r.received_at))
    return pd.DataFrame(out, columns=["station", "reading_date", "reading_time", value, "quality",
                                      "batch_id", "line_no", "received_at"])


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("feed,value,parse", [
    ("temperature", "air_temperature", FD.parse_temperature_lines),
    ("precipitation", "precipitation", FD.parse_precipitation_lines)])
def test_reading_feeds(spark, request, where, feed, value, parse):
    data_dir = request.getfixturevalue(where)
    raw = _lines(data_dir)
    good, bad = parse(FD.read_table(spark, data_dir, "reading_lines"))
    assert_same_rows(good.toPandas(), _expected_readings(raw, feed, value))
    kept = _kept_batches(raw, feed)
    nonblank = kept.line.map(lambda t: _clean(t, " \t\r")).map(lambda t: t != "" and t.split(";")[0] != "station")
    assert good.count() + bad.count() == int(nonblank.sum())


def _expected_points(df):
    out = []
    for r in _kept_batches(df, "points").itertuples():
        text = _clean(r.line, " \t\r\n\x0b\x0c")
        if not text:
            continue
        f = text.split(";")
        if len(f) == 6 and all(DEC.match(x) for x in f) and float(f[0]) in (0.0, 1.0):
            out.append((int(float(f[0])), [float(x) for x in f[1:]], r.batch_id, r.line_no))
    return pd.DataFrame(out, columns=["label", "features", "batch_id", "line_no"])


def _expected_classes(df):
    out = []
    for r in _kept_batches(df, "classes").itertuples():
        text = _clean(r.line, " \t\r\n\x0b\x0c")
        if not text:
            continue
        f = re.split(r"[ \t]+", text)
        if len(f) >= 3 and f[2] in ("0", "1"):
            out.append((f[0].replace("_", " "), f[1].replace("_", " "), int(f[2]), r.batch_id, r.line_no))
    return pd.DataFrame(out, columns=["cloud_cover", "wind", "label", "batch_id", "line_no"])


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_point_and_class_feeds(spark, request, where):
    data_dir = request.getfixturevalue(where)
    raw = _lines(data_dir)
    lines = FD.read_table(spark, data_dir, "reading_lines")
    assert_same_rows(FD.parse_point_lines(lines)[0].toPandas(), _expected_points(raw))
    assert_same_rows(FD.parse_class_lines(lines)[0].toPandas(), _expected_classes(raw))


def test_station_feed(spark, sf_small):
    raw = _lines(sf_small)
    expected = []
    for r in _kept_batches(raw, "stations").itertuples():
        text = _clean(r.line, " \t\r")
        if not text:
            continue
        f = text.split(";")
        inst = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
        if (len(f) == 8 and re.fullmatch(r"[0-9]+", f[0]) and all(DEC.match(f[i]) for i in (2, 3, 4, 7))
                and re.fullmatch(inst, f[5]) and re.fullmatch(inst, f[6])):
            name = f[1].strip() or None
            expected.append((int(f[0]), name, float(f[2]), float(f[3]), float(f[4]),
                             pd.Timestamp(f[5]), pd.Timestamp(f[6]), float(f[7]), r.batch_id, r.line_no))
    cols = ["station", "name", "measurement_height", "latitude", "longitude", "readings_from",
            "readings_to", "elevation", "batch_id", "line_no"]
    got = FD.parse_station_lines(FD.read_table(spark, sf_small, "reading_lines"))[0].toPandas()
    assert_same_rows(got, pd.DataFrame(expected, columns=cols))


def test_odd_lines_and_resends(spark):
    ts = dt.datetime(2020, 1, 1, 12, 0)
    later = dt.datetime(2020, 1, 2, 12, 0)
    # Made-up feed lines covering the malformed shapes the parser must reject.
    lines = [
        (1, 1, "temperature", "﻿  1;2020-01-01;06:00:00;1.5;G \r", ts),
        (1, 2, "temperature", "station;date;time;value;quality", ts),
        (1, 3, "temperature", "", ts),
        (1, 4, "temperature", "2;2020-02-31;06:00:00;1.5;G", ts),
        (1, 5, "temperature", "3;20200101;06:00:00;1.5;G", ts),
        (1, 6, "temperature", "4;2020-01-01;06:00;1.5;G", ts),
        (1, 7, "temperature", "5;2020-01-01;06:00:00;1,5;G", ts),
        (1, 8, "temperature", "6;2020-01-01;06:00:00;n/a;G", ts),
        (1, 9, "temperature", "7;2020-01-01;06:00:00;1.5;G;extra", ts),
        (1, 10, "temperature", "8;2020-01-01;24:00:00;-0.5;Y", ts),
        (2, 1, "temperature", "﻿  1;2020-01-01;06:00:00;1.5;G \r", later),
        (2, 2, "temperature", "station;date;time;value;quality", later),
        (2, 3, "temperature", "", later),
        (2, 4, "temperature", "2;2020-02-31;06:00:00;1.5;G", later),
        (2, 5, "temperature", "3;20200101;06:00:00;1.5;G", later),
        (2, 6, "temperature", "4;2020-01-01;06:00;1.5;G", later),
        (2, 7, "temperature", "5;2020-01-01;06:00:00;1,5;G", later),
        (2, 8, "temperature", "6;2020-01-01;06:00:00;n/a;G", later),
        (2, 9, "temperature", "7;2020-01-01;06:00:00;1.5;G;extra", later),
        (2, 10, "temperature", "8;2020-01-01;24:00:00;-0.5;Y", later),
        (3, 1, "temperature", "9;2020-01-01;23:59:59;-0.5;Y", later),
    ]
    df = spark.createDataFrame(lines, FD.read_table.__globals__["SCHEMAS"]["reading_lines"])
    good, bad = FD.parse_temperature_lines(df)
    assert sorted((r.station, r.batch_id) for r in good.collect()) == [(1, 1), (9, 3)]
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {4: "date", 5: "date", 6: "time", 7: "value", 8: "value", 9: "field count",
                       10: "time"}
    assert {r.batch_id for r in bad.collect()} == {1}


def test_sinks_round_trip(spark, sf_small, scratch_dir):


    from climalytics.plans import climate as C
    from climalytics.plans import storage as ST
    from climalytics.sources import sinks as SK

    out = os.path.join(scratch_dir, "extremes")
    df = C.yearly_extremes_job(spark, sf_small)
    SK.write_lines(SK.yearly_extreme_lines(df), out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    text = open(os.path.join(out, files[0])).read().splitlines()
    first = df.first()
    assert text[0] == f"({first.year}, ({first.max_temperature}, {first.min_temperature}))"
    assert len(text) == df.count()

    csv = os.path.join(scratch_dir, "strict")
    SK.write_csv(C.monthly_warm_readings_strict_job(spark, sf_small), csv)
    SK.write_csv(C.monthly_warm_readings_strict_job(spark, sf_small), csv)
    parts = [f for f in os.listdir(csv) if f.startswith("part-")]
    assert len(parts) == 1
    assert open(os.path.join(csv, parts[0])).readline().strip() == "year,month,value"

    stored = os.path.join(scratch_dir, "by_year")
    temps = ST.read_table(spark, sf_small, "temperature_readings")
    ST.store_readings_by_year(temps, stored)
    back = spark.read.parquet(stored).select(*ST.STORED_COLUMNS)
    expected = ST.readings_for_storage(temps)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    # Rewriting one year leaves the others untouched.
    ST.store_readings_by_year(temps.where("year(reading_date) = 2000"), stored)
    again = spark.read.parquet(stored).select(*ST.STORED_COLUMNS)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0
    assert sorted(os.listdir(stored))[0].startswith(("_", "year="))


def test_samples_are_repeatable(spark, sf_small):
    from climalytics.plans import storage as ST

    a = ST.sample_points_exact_job(spark, sf_small)
    b = ST.sample_points_exact_job(spark, sf_small)
    ids = [r.point_id for r in a.collect()]
    assert len(ids) == 100 == len(set(ids))
    assert sorted(ids) == sorted(r.point_id for r in b.collect())
    shuffled = ST.read_table(spark, sf_small, "feature_points").repartition(7)
    again = ST.sample_rows(shuffled, 100, "point_id", 7)
    assert sorted(ids) == sorted(r.point_id for r in again.collect())
    frac = ST.sample_readings_fraction_job(spark, sf_small)
    n = ST.current_values(ST.read_table(spark, sf_small, "temperature_readings"), "air_temperature").count()
    k = frac.count()
    assert abs(k - 0.1 * n) <= 5 * (0.09 * n) ** 0.5


def _stored(store, spark):
    """All typed rows and quarantined lines of a store, per table."""
    return {t: spark.read.parquet(*[f"{store.loads.path}/{t}/{f}" for f in store.loads.finished().values()])
            for t in (*FD.PARSERS, "quarantine")}


def test_batches_give_the_same_tables_one_at_a_time_or_together(spark, sf_tiny, scratch_dir):
    lines = FD.read_table(spark, sf_tiny, "reading_lines")
    extra = spark.createDataFrame([(10 ** 9, 1, "tides", "86340;low")], "batch_id long, line_no long, feed string, "
                                  "line string").withColumn("received_at", F.lit("2020-01-01").cast("timestamp"))
    lines = lines.unionByName(extra.select(lines.columns)).persist()
    order = lines.groupBy("batch_id").agg(F.min("received_at").alias("r")).orderBy("r", "batch_id").toPandas().batch_id
    together, apart = (FD.FeedStore(spark, os.path.join(scratch_dir, n)) for n in ("together", "apart"))
    assert together.load(lines, "all") and not together.load(lines, "all")
    assert together.load(lines, "all over again")  # holds no new batch
    step = -(-len(order) // 4)
    for i in range(0, len(order), step):
        apart.load(lines.where(F.col("batch_id").isin(order[i:i + step].tolist())), f"load {i}")
    assert_same_rows(apart.report().toPandas(), together.report().toPandas())
    one, other = _stored(together, spark), _stored(apart, spark)
    for name in one:
        assert one[name].exceptAll(other[name]).isEmpty() and other[name].exceptAll(one[name]).isEmpty()
    # The parsers themselves, which see all lines at once, keep the same rows.
    for feed, parse in FD.PARSERS.items():
        good, bad = parse(lines)
        assert good.exceptAll(one[feed]).isEmpty() and one[feed].count() == good.count()
        assert one["quarantine"].where(F.col("feed") == feed).count() == bad.count()
    assert [r.reason for r in one["quarantine"].where("feed = 'tides'").collect()] == ["unknown feed"]
    lines.unpersist()


def test_load_report_matches_plain_python(spark, sf_small):
    lines, report = _lines(sf_small), FD.feed_load_report_job(spark, sf_small).toPandas().set_index(["batch_id", "feed"])
    assert report.index.is_unique and len(report) == len(lines.groupby(["batch_id", "feed"]))
    seen: dict[tuple, int] = {}
    for (batch, feed), own in sorted(lines.groupby(["batch_id", "feed"]), key=lambda kv: (kv[1].received_at.min(), kv[0])):
        r = report.loc[(batch, feed)]
        original = seen.setdefault((feed, tuple(own.sort_values("line_no").line)), batch)
        assert r.n_lines == len(own)
        if original != batch:
            assert r.resend_of == original and r.n_stored == r.n_dropped == r.n_quarantined == 0
        else:
            assert pd.isna(r.resend_of) and r.n_stored + r.n_dropped + r.n_quarantined == len(own)
    for feed, parse in FD.PARSERS.items():
        assert report.xs(feed, level="feed").n_stored.sum() == parse(FD.read_table(spark, sf_small, "reading_lines"))[0].count()


def test_resend_in_a_later_load_is_not_stored(spark, scratch_dir):
    line = "1;2000-01-01;12:00:00;1.5;G"
    rows = [(b, 1, "temperature", line if b < 3 else line.replace("1.5", "2.5")) for b in (1, 2, 3)]
    lines = spark.createDataFrame(rows, "batch_id long, line_no long, feed string, line string").withColumn(
        "received_at", F.lit("2000-02-01").cast("timestamp"))
    store = FD.FeedStore(spark, os.path.join(scratch_dir, "feeds"))
    for batch in (1, 2, 3):
        store.load(lines.where(F.col("batch_id") == batch), f"batch {batch}")
    assert {r.batch_id: (r.n_stored, r.resend_of) for r in store.report().collect()} == {1: (1, None), 2: (0, 1), 3: (1, None)}
    assert sorted(r.air_temperature for r in _stored(store, spark)["temperature"].collect()) == [1.5, 2.5]
