"""Health of the bar topic: unusable records, republished bars, restated adjusted closes, late arrivals.

All measures are aggregates. Where a measure depends on arrival order (late bars), the order is
scanned in levels (hours, minutes, records), so no single window ever holds all records of a
popular symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.scalars import utf8_text, utc_day

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def quarantine(decoded: DataFrame) -> DataFrame:
    """Records that give no keyed bar, with the first reason that applies.

    ``decoded`` is the decoded topic with the ``value``, ``day`` and ``not_json`` columns added by
    ``with_record_status``. Reasons: null_value, empty_value, not_json, no_symbol, no_date.
    """
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.length("value") == 0, "empty_value")
              .when(F.col("not_json"), "not_json")
              .when(F.col("symbol").isNull(), "no_symbol")
              .when(F.col("day").isNull(), "no_date"))
    return decoded.select("partition", "offset", F.col("timestamp").alias("ts"), reason.alias("reason"),
                          utf8_text("value").alias("text")).where(F.col("reason").isNotNull())


def with_record_status(decoded: DataFrame) -> DataFrame:
    """Adds ``not_json`` (non-empty text that is not exactly one JSON object) and ``keyed`` (a symbol and a
    valid day) to a topic decoded by ``bars.decoded_topic``."""
    blank = F.col("value").isNull() | (F.length("value") == 0)
    not_json = ~blank & F.col("_not_object")
    keyed = F.col("symbol").isNotNull() & F.col("day").isNotNull()
    return decoded.withColumn("not_json", not_json).withColumn("keyed", keyed)


def duplicate_stats(keyed: DataFrame) -> DataFrame:
    """Per symbol: keyed records, distinct bars, most copies of one bar, identical repeats, replay ratio.

    Identical bytes decode to the same symbol and day, so identical copies are counted within each
    (symbol, day), by digest so that no payload is moved, and the three levels form one aggregation chain over a single decode.
    """
    per_value = keyed.groupBy("symbol", "date", F.sha2("value", 256).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    per_day = per_value.groupBy("symbol", "date").agg(
        F.sum("n").alias("copies"), F.sum(F.col("n") - 1).alias("repeats"))
    per_symbol = per_day.groupBy("symbol").agg(
        F.sum("copies").alias("records"), F.count(F.lit(1)).alias("bars"), F.max("copies").alias("max_copies"),
        F.sum("repeats").alias("identical_repeats"))
    return per_symbol.select("symbol", "records", "bars", "max_copies", "identical_repeats",
                             (F.col("records") / F.col("bars")).alias("replay_ratio"))


def adj_close_revisions(keyed: DataFrame) -> DataFrame:
    """Bars whose usable adjusted close took more than one value across copies, first and latest."""
    usable = keyed.where(F.col("adj_close").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    per_value = usable.groupBy("symbol", "date", "adj_close").agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("first_at"), F.max(order).alias("last_at"))
    per_key = per_value.groupBy("symbol", "date").agg(
        F.min_by("adj_close", "first_at").alias("first_adj"),
        F.max_by("adj_close", "last_at").alias("last_adj"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("n").alias("records"))
    return per_key.where(F.col("distinct_values") > 1)


def daily_stats(status: DataFrame) -> DataFrame:
    """Per UTC day of arrival: records, null or empty, not JSON, corrupt, keyed and distinct symbols.

    One decode feeds one aggregation chain: first per (day, symbol of a keyed record), where all
    unkeyed records of a day share one NULL group that partial aggregation collapses map-side, then
    per day, where the non-NULL groups are the distinct keyed symbols.
    """
    blank = F.col("value").isNull() | (F.length("value") == 0)
    keyed_symbol = F.when(F.col("keyed"), F.col("symbol"))
    per_symbol = status.groupBy(utc_day("timestamp").alias("day"), keyed_symbol.alias("_ksym")).agg(
        F.count(F.lit(1)).alias("_records"),
        F.count_if(blank).alias("_blank"),
        F.count_if(F.col("not_json")).alias("_not_json"),
        F.count_if(F.col("is_corrupt")).alias("_corrupt"),
        F.count_if(F.col("keyed")).alias("_keyed"),
    )
    return per_symbol.groupBy("day").agg(
        F.sum("_records").alias("records"),
        F.sum("_blank").alias("null_or_empty"),
        F.sum("_not_json").alias("not_json"),
        F.sum("_corrupt").alias("corrupt"),
        F.sum("_keyed").alias("keyed"),
        F.count("_ksym").alias("symbols"),
    ).select("day", *[F.col(c).cast("long").alias(c) for c in
                      ["records", "null_or_empty", "not_json", "corrupt", "keyed", "symbols"]])


def approx_daily_symbols(status: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact record count and a HyperLogLog estimate of distinct keyed symbols."""
    day = utc_day("timestamp").alias("day")
    keyed_symbol = F.when(F.col("keyed"), F.col("symbol"))
    return status.groupBy(day).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(keyed_symbol, rsd).cast("long").alias("approx_symbols"))


def late_arrivals(keyed: DataFrame) -> DataFrame:
    """Per symbol: keyed records, those that arrived after a newer day of the symbol, and the worst lag.

    Arrival order is (timestamp, partition, offset). A record's "newest day seen before it" is a
    running maximum in that order, built in three levels so that no window holds more than one
    minute of one symbol's records: a prefix over the symbol's hours (one row per hour), a prefix
    over the minutes of an hour (at most 60 rows), and a scan of the records within the minute.
    """
    rows = keyed.select("symbol", "date", "timestamp", "partition", "offset",
                        F.floor(F.unix_micros("timestamp") / MICROS_PER_HOUR).alias("hour"),
                        (F.floor(F.unix_micros("timestamp") / MICROS_PER_MINUTE) % 60).alias("minute"))
    per_minute = rows.groupBy("symbol", "hour", "minute").agg(F.max("date").alias("minute_max"))
    per_hour = per_minute.groupBy("symbol", "hour").agg(F.max("minute_max").alias("hour_max"))
    earlier_hours = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hour_seed = per_hour.select("symbol", "hour", F.max("hour_max").over(earlier_hours).alias("hour_seed"))
    earlier_minutes = (Window.partitionBy("symbol", "hour").orderBy("minute")
                       .rowsBetween(Window.unboundedPreceding, -1))
    minute_seed = (per_minute.join(hour_seed, ["symbol", "hour"])
                   .select("symbol", "hour", "minute",
                           F.greatest("hour_seed", F.max("minute_max").over(earlier_minutes)).alias("seed")))
    within = (Window.partitionBy("symbol", "hour", "minute").orderBy("timestamp", "partition", "offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    scanned = rows.join(minute_seed, ["symbol", "hour", "minute"]).withColumn("_prior", F.max("date").over(within))
    newest_before = F.greatest(F.col("seed"), F.col("_prior"))
    lag_days = F.datediff(newest_before, F.col("date"))
    late = F.coalesce(newest_before > F.col("date"), F.lit(False))
    return scanned.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late_records"),
        F.coalesce(F.max(F.when(late, lag_days)), F.lit(0)).cast("int").alias("max_lag_days"))


def ingest_runs(log: DataFrame, records: DataFrame, block: int = 10_000) -> DataFrame:
    """What each range of the offset ``log`` holds of ``records`` (topic, partition, offset, is_corrupt, keyed).

    Ranges may overlap, so each is cut into blocks of offsets that records join by number; no partition of the
    topic meets all its ranges. Offsets beyond those still held are counted as missing, not cut into blocks.
    """
    key = ["topic", "partition", "batch_id"]
    held = records.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    ranges = log.join(held, ["topic", "partition"]).select(*key, F.greatest("from_offset", "low").alias("start"), F.least("until_offset", F.col("high") + 1).alias("end"))
    number = lambda c: F.floor(c / block)
    pieces = ranges.where("start < end").withColumn("block", F.explode(F.sequence(number(F.col("start")), number(F.col("end") - 1))))
    inside = records.withColumn("block", number(F.col("offset"))).join(pieces, ["topic", "partition", "block"]).where("offset >= start AND offset < end")
    counts = inside.groupBy(*key).agg(F.count(F.lit(1)).alias("records"), F.count_if("is_corrupt").alias("corrupt"), F.count_if("keyed").alias("keyed"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    length = F.greatest(F.col("until_offset") - F.col("from_offset"), F.lit(0))
    return log.join(counts, key, "left").select(*key, F.col("committed_at").isNotNull().alias("landed"), *map(count, ("records", "corrupt", "keyed")),
                                                (length - F.coalesce("records", F.lit(0))).alias("missing"))
