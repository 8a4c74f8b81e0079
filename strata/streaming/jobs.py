"""The streaming jobs: word counts, hourly means, in-degrees and daily key sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.sketch import estimate_from_registers_agg
from strata.operators.graph import in_degrees
from strata.operators.hashing import sketch_coordinates
from strata.operators.words import counted_files, tokens
from strata.sources.follow import parse_follow_lines
from strata.streaming.sink import BatchLog, latest_per_key, read_log, run_until_caught_up

CORPUS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modified", T.TimestampNTZType()),
    T.StructField("text", T.StringType())])
FOLLOW_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()),
                              T.StructField("line", T.StringType())])
KEY_LOG_SCHEMA = T.StructType([
    T.StructField("pos", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("seen_at", T.TimestampNTZType())])

# Rows may arrive this far behind the latest event time and still count.
# Spark drops a row whose event time equals the watermark, so one second is
# added to make the three-day bound inclusive.
KEY_LATENESS = "3 days 1 second"


def utc_instant(ts_ntz: str):
    """The instant whose UTC wall clock reads the given zone-less timestamp.

    Watermarks need a time-zone-aware timestamp; building it this way keeps a
    one-day window aligned with the calendar day of the original value
    whatever the session time zone is.
    """
    c = F.col(ts_ntz)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


# The file source skips files whose modification time is older than this,
# relative to the newest file; files copied in with old times must still
# count. The log of files seen keeps entries for as long.
MAX_FILE_AGE = "36500d"


def _source(spark: SparkSession, folder: str, schema: T.StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = (spark.readStream.schema(schema).option("latestFirst", "false")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _paths(state: str) -> tuple[str, str]:
    state = state.rstrip("/")
    return f"{state}/checkpoint", f"{state}/updates"


# -------------------------------------------------------------- word counts

WORD_COUNT_LOG = T.StructType([T.StructField("word", T.StringType()),
                               T.StructField("count", T.LongType())])


def run_word_counts(spark: SparkSession, source: str, state: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Count words of the ``.txt`` files arriving in ``source``; running totals live in ``state``."""
    checkpoint, updates = _paths(state)
    files = counted_files(_source(spark, source, CORPUS_SCHEMA, max_files_per_trigger))
    counts = tokens(files).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(BatchLog(updates)),
                        checkpoint)


def word_count_result(spark: SparkSession, state: str) -> DataFrame:
    """``(word, count)``: the running totals after the last processed batch."""
    _, updates = _paths(state)
    return latest_per_key(read_log(spark, updates, WORD_COUNT_LOG), ["word"], ["count"])


# -------------------------------------------------------------- hourly means

HOURLY_LOG = T.StructType([T.StructField("hr", T.IntegerType()), T.StructField("rows", T.LongType()),
                           T.StructField("total", T.LongType()), T.StructField("n", T.LongType())])


def run_hourly_means(spark: SparkSession, source: str, state: str, schema: T.StructType,
                     max_files_per_trigger: int | None = None) -> None:
    """Keep per hour of day the record count and the sum and count of non-null ``cnt``."""
    checkpoint, updates = _paths(state)
    hours = _source(spark, source, schema, max_files_per_trigger)
    agg = hours.groupBy("hr").agg(F.count(F.lit(1)).alias("rows"), F.sum("cnt").alias("total"),
                                  F.count("cnt").alias("n"))
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(BatchLog(updates)),
                        checkpoint)


def hourly_means_result(spark: SparkSession, state: str) -> DataFrame:
    """``(hr, rows, avg_hourly)``."""
    _, updates = _paths(state)
    cur = latest_per_key(read_log(spark, updates, HOURLY_LOG), ["hr"], ["rows", "total", "n"])
    return cur.select("hr", "rows", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("avg_hourly"))


# -------------------------------------------------------------- in-degrees

IN_DEGREE_LOG = T.StructType([T.StructField("user_id", T.StringType()),
                              T.StructField("degree", T.LongType())])


def run_in_degrees(spark: SparkSession, source: str, state: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Keep follower counts per id; malformed lines go to ``<state>/quarantine`` (Parquet)."""
    checkpoint, updates = _paths(state)
    lines = _source(spark, source, FOLLOW_SCHEMA, max_files_per_trigger)
    parsed, malformed = parse_follow_lines(lines)
    run_until_caught_up(
        malformed.writeStream.outputMode("append").format("parquet")
        .option("path", f"{state.rstrip('/')}/quarantine"),
        f"{checkpoint}-quarantine")
    degrees = in_degrees(parsed)
    run_until_caught_up(degrees.writeStream.outputMode("update").foreachBatch(BatchLog(updates)),
                        checkpoint)


def in_degrees_result(spark: SparkSession, state: str) -> DataFrame:
    """``(user_id, degree)`` for every id seen so far."""
    _, updates = _paths(state)
    return latest_per_key(read_log(spark, updates, IN_DEGREE_LOG), ["user_id"], ["degree"])


def quarantined_lines(spark: SparkSession, state: str) -> DataFrame:
    """``(line_id, line)`` of the malformed lines set aside so far."""
    return spark.read.schema(FOLLOW_SCHEMA).parquet(f"{state.rstrip('/')}/quarantine")


# -------------------------------------------------------------- daily key sketches

REGISTER_LOG = T.StructType([T.StructField("day", T.DateType()), T.StructField("j", T.IntegerType()),
                             T.StructField("register", T.IntegerType())])


def run_daily_key_sketches(spark: SparkSession, source: str, state: str, m: int = 1024,
                           seed: int = 0, lateness: str = KEY_LATENESS,
                           max_files_per_trigger: int | None = None) -> None:
    """Fold arriving keys into one m-register sketch per day of ``seen_at``.

    The watermark lets rows up to ``lateness`` behind the latest event time
    update their day; state for days older than that is dropped.
    """
    checkpoint, updates = _paths(state)
    keys = (_source(spark, source, KEY_LOG_SCHEMA, max_files_per_trigger)
            .where(F.col("key").isNotNull())
            .withColumn("event", utc_instant("seen_at"))
            .withColumn("day", F.to_date("seen_at")))
    coords = sketch_coordinates(keys.withWatermark("event", lateness), "key", m, seed)
    regs = (coords.groupBy(F.window("event", "1 day"), "day", "j")
            .agg(F.max("r").alias("register"))
            .select("day", "j", "register"))
    run_until_caught_up(regs.writeStream.outputMode("update").foreachBatch(BatchLog(updates)),
                        checkpoint)


def daily_key_registers(spark: SparkSession, state: str) -> DataFrame:
    """``(day, j, register)``: registers merge by maximum, so any replay order gives the same."""
    _, updates = _paths(state)
    return read_log(spark, updates, REGISTER_LOG).groupBy("day", "j").agg(
        F.max("register").alias("register"))


def daily_key_estimates(spark: SparkSession, state: str, m: int = 1024) -> DataFrame:
    """``(day, estimate)`` from the current registers."""
    return daily_key_registers(spark, state).groupBy("day").agg(
        estimate_from_registers_agg("register", m).alias("estimate"))
