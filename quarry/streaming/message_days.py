"""Daily counts of labelled messages, kept over a stream.

Spark's state store holds one row per day and adds to it however late a
message comes, so there is no watermark and nothing is ever dropped.  Each
micro-batch writes the whole, small table of days to a folder of its own; the
latest one is the result.  A batch that is repeated after a failure writes the
same folder again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import data_files

MESSAGE_SCHEMA = "target int, ids bigint, date string, flag string, user string, text string"
POSITIVE, NEGATIVE = 4, 0
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Weekday, month, day, time, zone and year, as in "Mon Apr 06 22:19:45 PDT 2009".
DATE = (r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (" + "|".join(MONTHS) +
        r") (\d{2}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d [A-Z]{1,5} (\d{4})$")
DAYS = "day date, n bigint, n_positive bigint, n_negative bigint"


def message_day(date: Column) -> Column:
    """The calendar day as written, whatever the zone; NULL for text of another form or a day that doesn't exist."""
    month, day, year = (F.regexp_extract(date, DATE, i) for i in (1, 2, 3))
    number = F.array_position(F.array(*map(F.lit, MONTHS)), month)
    return F.concat_ws("-", year, F.lpad(number.cast("string"), 2, "0"), day).try_cast("date")


def day_counts(messages: DataFrame) -> DataFrame:
    """Messages per day, all and by label; those without a readable date stand at a NULL day."""
    return messages.groupBy(message_day(F.col("date")).alias("day")).agg(
        F.count("*").alias("n"), F.count_if(F.col("target") == POSITIVE).alias("n_positive"),
        F.count_if(F.col("target") == NEGATIVE).alias("n_negative"))


def daily_sentiment(spark: SparkSession, source_dir: str, root: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the stream over every file present, and return the days so far."""
    root = root.rstrip("/")
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def store(days: DataFrame, batch: int) -> None:
        days.coalesce(1).write.mode("overwrite").parquet(f"{root}/days/{batch:09d}")

    spark.createDataFrame([], DAYS).write.mode("overwrite").parquet(f"{root}/days/none")
    query = (day_counts(reader.parquet(source_dir)).writeStream.outputMode("complete").foreachBatch(store)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    folders = {file.rsplit("/", 2)[1] for file in data_files(spark, f"{root}/days")} - {"none"}
    days = spark.read.schema(DAYS).parquet(f"{root}/days/{max(folders, default='none')}")
    days.where("day is null").select("n").write.mode("overwrite").parquet(f"{root}/unreadable")
    rated = F.col("n_positive") + F.col("n_negative")
    return days.where("day is not null").withColumn("positive_share", F.try_divide("n_positive", rated))
