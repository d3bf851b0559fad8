"""Parsers for the raw delivered feed lines.

Raw files arrive as lines (``batch_id, line_no, feed, line, received_at``).
Each parser keeps one feed, drops batches that are exact re-sends of an
earlier batch, cleans every line (one leading byte-order mark, surrounding
blanks and carriage returns), validates it field by field with a declared
schema, and returns two frames: the typed rows and a quarantine of invalid
lines with the reason they failed.  Everything is column expressions, so a
feed of any size parses in one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.operators.loads import Loads
from climalytics.session import scratch_path
from climalytics.sources.tables import read_table

QUARANTINE_COLUMNS = ["batch_id", "line_no", "line", "reason"]

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
DIGITS = r"^[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_BLANKS = "[ \\t\\r]"
_WHITE = "\\s"


def cleaned(line: str | Column, blanks: str = _BLANKS) -> Column:
    """Line with one leading U+FEFF removed and ``blanks`` trimmed at both ends."""
    c = F.col(line) if isinstance(line, str) else line
    c = F.regexp_replace(c, r"^\x{FEFF}", "")
    return F.regexp_replace(c, f"^{blanks}+|{blanks}+$", "")


def resent_batches(lines: DataFrame) -> DataFrame:
    """Batch ids whose feed and whole line sequence equal an earlier batch's.

    Batches are first matched on a fingerprint (line count and two
    independent sums of per-line hashes of (line_no, line)); a candidate is
    then confirmed line by line against the earliest batch of its
    fingerprint, so a hash collision can never drop a batch.  Only the
    candidates' lines take part in that join.
    """
    keyed = F.struct(F.col("line_no"), F.col("line"))
    prints = (lines.groupBy("batch_id", "feed")
              .agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n"),
                   F.sum(F.hash(keyed).cast("long")).alias("h1"),
                   F.sum(F.pmod(F.xxhash64(keyed), F.lit(1_000_000_007))).alias("h2")))
    alike = ["feed", "n", "h1", "h2"]
    first = prints.groupBy(*alike).agg(F.min(F.struct("received_at", "batch_id")).alias("first"))
    candidates = (prints.join(first.select(*alike, F.col("first.batch_id").alias("original")), alike)
                  .where(F.col("batch_id") != F.col("original")).select("batch_id", "original", "n"))
    cand_lines = lines.join(candidates.select("batch_id", "original"), "batch_id")
    orig_lines = lines.select(F.col("batch_id").alias("original"), "line_no",
                              F.col("line").alias("orig_line"))
    matched = (cand_lines.join(orig_lines, ["original", "line_no"], "inner")
               .where(F.col("line") == F.col("orig_line"))
               .groupBy("batch_id").agg(F.count(F.lit(1)).alias("matched")))
    return (candidates.join(matched, "batch_id").where(F.col("matched") == F.col("n"))
            .select("batch_id"))


def feed_lines(lines: DataFrame, feed: str, skip_resent: bool = True) -> DataFrame:
    """Lines of one feed, without re-sent batches."""
    mine = lines.where(F.col("feed") == F.lit(feed))
    if skip_resent:
        mine = mine.join(resent_batches(mine), "batch_id", "left_anti")
    return mine


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Name of the first failing check, or null when all pass."""
    out = None
    for ok, reason in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(
            out if out is not None else F.lit(None).cast("string"))
    return out


def _split_valid(rows: DataFrame, checks: list[tuple[Column, str]],
                 typed: list[Column]) -> tuple[DataFrame, DataFrame]:
    staged = rows.withColumn("_reason", _first_failure(checks))
    good = staged.where(F.col("_reason").isNull()).select(*typed)
    bad = staged.where(F.col("_reason").isNotNull()).select(
        "batch_id", "line_no", "line", F.col("_reason").alias("reason"))
    return good, bad


def _prepared(lines: DataFrame, feed: str, skip_resent: bool, blanks: str = _BLANKS,
              header: bool = True) -> DataFrame:
    rows = feed_lines(lines, feed, skip_resent).withColumn("_text", cleaned("line", blanks))
    rows = rows.where(F.col("_text") != F.lit(""))
    if header:
        rows = rows.where(F.split("_text", ";").getItem(0) != F.lit("station"))
    return rows


def _f(i: int) -> Column:
    """Field i (0-based) of the split line, null when the line is shorter."""
    return F.try_element_at(F.col("_fields"), F.lit(i + 1))


def parse_reading_lines(lines: DataFrame, feed: str, value_name: str,
                        skip_resent: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed readings ``station, reading_date, reading_time, <value>, quality,
    batch_id, line_no, received_at`` from ``station;yyyy-MM-dd;HH:MM:SS;value;quality``."""
    rows = _prepared(lines, feed, skip_resent).withColumn("_fields", F.split("_text", ";", -1))
    checks = [
        (F.size("_fields") == 5, "field count"),
        (_f(0).rlike(DIGITS) & _f(0).try_cast("long").isNotNull(), "station"),
        (_f(1).rlike(ISO_DATE) & F.try_to_date(_f(1), "yyyy-MM-dd").isNotNull(), "date"),
        (_f(2).rlike(CLOCK), "time"),
        (_f(3).rlike(DECIMAL), "value"),
    ]
    typed = [_f(0).cast("long").alias("station"),
             F.to_date(_f(1), "yyyy-MM-dd").alias("reading_date"),
             _f(2).alias("reading_time"),
             _f(3).cast("double").alias(value_name),
             _f(4).alias("quality"), "batch_id", "line_no", "received_at"]
    return _split_valid(rows, checks, typed)


def parse_temperature_lines(lines: DataFrame, skip_resent: bool = True) -> tuple[DataFrame, DataFrame]:
    return parse_reading_lines(lines, "temperature", "air_temperature", skip_resent)


def parse_precipitation_lines(lines: DataFrame, skip_resent: bool = True) -> tuple[DataFrame, DataFrame]:
    return parse_reading_lines(lines, "precipitation", "precipitation", skip_resent)


def parse_station_lines(lines: DataFrame, skip_resent: bool = True) -> tuple[DataFrame, DataFrame]:
    """Station list rows ``station;name;height;latitude;longitude;from;to;elevation``."""
    rows = (_prepared(lines, "stations", skip_resent, header=False)
            .withColumn("_fields", F.split("_text", ";", -1)))
    ts = "yyyy-MM-dd HH:mm:ss"

    def instant_ok(i: int) -> Column:
        return _f(i).rlike(INSTANT) & F.try_to_timestamp(_f(i), F.lit(ts)).isNotNull()

    checks = [
        (F.size("_fields") == 8, "field count"),
        (_f(0).rlike(DIGITS) & _f(0).try_cast("long").isNotNull(), "station"),
        (_f(2).rlike(DECIMAL), "measurement_height"),
        (_f(3).rlike(DECIMAL), "latitude"),
        (_f(4).rlike(DECIMAL), "longitude"),
        (instant_ok(5), "readings_from"),
        (instant_ok(6), "readings_to"),
        (_f(7).rlike(DECIMAL), "elevation"),
    ]
    name = F.trim(_f(1))
    typed = [_f(0).cast("long").alias("station"),
             F.when(name != F.lit(""), name).alias("name"),
             _f(2).cast("double").alias("measurement_height"),
             _f(3).cast("double").alias("latitude"),
             _f(4).cast("double").alias("longitude"),
             F.to_timestamp(_f(5), ts).alias("readings_from"),
             F.to_timestamp(_f(6), ts).alias("readings_to"),
             _f(7).cast("double").alias("elevation"), "batch_id", "line_no"]
    return _split_valid(rows, checks, typed)


def parse_class_lines(lines: DataFrame, skip_resent: bool = True) -> tuple[DataFrame, DataFrame]:
    """Categorical records: cloud cover, wind and a 0/1 label separated by runs
    of spaces or tabs; '_' inside a value stands for a space."""
    rows = (_prepared(lines, "classes", skip_resent, blanks=_WHITE, header=False)
            .withColumn("_fields", F.split("_text", "[ \\t]+", -1)))
    checks = [(F.size("_fields") >= 3, "field count"),
              (_f(2).isin("0", "1"), "label")]
    typed = [F.regexp_replace(_f(0), "_", " ").alias("cloud_cover"),
             F.regexp_replace(_f(1), "_", " ").alias("wind"),
             _f(2).cast("int").alias("label"), "batch_id", "line_no"]
    return _split_valid(rows, checks, typed)


def parse_point_lines(lines: DataFrame, skip_resent: bool = True, dim: int = 5) -> tuple[DataFrame, DataFrame]:
    """Labelled points ``label;x1;...;x{dim}`` with a 0/1 label."""
    rows = (_prepared(lines, "points", skip_resent, blanks=_WHITE, header=False)
            .withColumn("_fields", F.split("_text", ";", -1)))
    numeric = F.forall("_fields", lambda x: x.rlike(DECIMAL))
    checks = [(F.size("_fields") == dim + 1, "field count"),
              (numeric, "number"),
              (_f(0).cast("double").isin(0.0, 1.0), "label")]
    typed = [_f(0).cast("double").cast("int").alias("label"),
             F.transform(F.slice("_fields", 2, dim), lambda x: x.cast("double")).alias("features"),
             "batch_id", "line_no"]
    return _split_valid(rows, checks, typed)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def parse_temperature_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_temperature_lines(_lines(spark, data_dir))[0]


def parse_precipitation_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_precipitation_lines(_lines(spark, data_dir))[0]


def parse_station_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_station_lines(_lines(spark, data_dir))[0]


def parse_class_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_class_lines(_lines(spark, data_dir))[0]


def parse_point_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_point_lines(_lines(spark, data_dir))[0]


PARSERS = {
    "temperature": parse_temperature_lines,
    "precipitation": parse_precipitation_lines,
    "stations": parse_station_lines,
    "classes": parse_class_lines,
    "points": parse_point_lines,
}


BATCHES = ("batch_id long, feed string, received_at timestamp, n_lines long, print array<long>, resend_of long, "
           "n_stored long, n_dropped long, n_quarantined long")


def _batches(lines: DataFrame) -> DataFrame:
    """One row per batch and feed with a fingerprint of its numbered lines.

    The fingerprint combines 240 bits of every line's SHA-256, so different batches never share one by chance.
    """
    digest = F.sha2(F.concat_ws(":", "line_no", "line"), 256)
    parts = [F.bit_xor(F.conv(F.substring(digest, 15 * i + 1, 15), 16, 10).cast("long")) for i in range(4)]
    return lines.groupBy("batch_id", "feed").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_lines"), F.array(*parts).alias("print"))


class FeedStore:
    """All five feeds as stored tables, with a register of the batches that were loaded.

    The typed rows of each feed lie in a table of its name, refused lines with their feed and the
    reason in ``quarantine``.  A batch is loaded once, and a batch with the lines of one loaded
    before, in this load or an earlier one, is registered as its re-send and not stored again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.loads = Loads(spark, path)

    def batches(self) -> DataFrame:
        return self.loads.read("batches", BATCHES)

    def load(self, lines: DataFrame, name: str) -> bool:
        """Load delivered lines; False if a load of this name was finished before."""
        alike = ["feed", "n_lines", "print"]
        known = self.batches()
        new = _batches(lines).join(known, ["batch_id", "feed"], "left_anti")
        stored = known.where("resend_of is null").groupBy(*alike).agg(F.min("batch_id").alias("stored"))
        first = new.groupBy(*alike).agg(F.min_by("batch_id", F.struct("received_at", "batch_id")).alias("first"))
        new = (new.join(first, alike).join(stored, alike, "left")
               .withColumn("resend_of", F.expr("coalesce(stored, nullif(first, batch_id))")).persist())
        fresh = lines.join(new.where("resend_of is null").select("batch_id", "feed"), ["batch_id", "feed"], "left_semi")
        tables, refused = {}, fresh.where(~F.col("feed").isin(*PARSERS)).select(
            "feed", "batch_id", "line_no", "line", F.lit("unknown feed").alias("reason"))
        for feed, parse in PARSERS.items():
            tables[feed], bad = parse(fresh, skip_resent=False)
            refused = refused.unionByName(bad.withColumn("feed", F.lit(feed)))
        outcomes = refused.select("batch_id", "feed", F.lit(0).alias("good"))
        for feed, rows in tables.items():
            outcomes = outcomes.unionByName(rows.select("batch_id", F.lit(feed).alias("feed"), F.lit(1).alias("good")))
        counts = outcomes.groupBy("batch_id", "feed").agg(
            F.sum("good").alias("n_stored"), F.count_if(F.col("good") == 0).alias("n_quarantined"))
        report = new.join(counts, ["batch_id", "feed"], "left").fillna(0, ["n_stored", "n_quarantined"]).withColumn(
            "n_dropped", F.when(F.col("resend_of").isNull(), F.col("n_lines") - F.col("n_stored") - F.col("n_quarantined"))
            .otherwise(0)).select("batch_id", "feed", "received_at", "n_lines", "print", "resend_of",
                                  "n_stored", "n_dropped", "n_quarantined")
        try:
            return self.loads.add(name, **tables, quarantine=refused, batches=report)
        finally:
            new.unpersist()

    def report(self) -> DataFrame:
        """Per batch and feed, what became of its lines, and the batch that it repeats."""
        return self.batches().select("batch_id", "feed", "n_lines", "n_stored", "n_dropped", "n_quarantined", "resend_of")


def feed_load_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all delivered lines into a new store and reports on every batch."""
    store = FeedStore(spark, scratch_path(spark, "feeds"))
    store.load(_lines(spark, data_dir), "all")
    return store.report()
