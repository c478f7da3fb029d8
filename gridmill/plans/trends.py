"""Trending words: what a topic talks about much more on a day than in the week before, kept current as messages arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.functions.scalars import decode_payload
from gridmill.functions.text import split_words
from gridmill.session import work_path
from gridmill.sources import schemas
from gridmill.sources.sinks import write_table
from gridmill.sources.tables import table_path
from gridmill.streaming.jobs import dedup_stream
from gridmill.streaming.sinks import latest_updates, run_until_done, sink_update
from gridmill.streaming.sources import file_glob, stream_files

RANKING = "rank int, word string, count long, earlier long, rise double, day date"


def daily_words(records: DataFrame, topic: str) -> DataFrame:
    """Running occurrences (``count``) of each word on each day, every record of the topic once."""
    of_topic = records.filter((F.col("topic") == topic) & F.col("value").isNotNull())
    return (dedup_stream(of_topic).select(F.to_date("timestamp").alias("day"), F.explode(split_words(decode_payload("value"))).alias("word"))
            .groupBy("day", "word").agg(F.count(F.lit(1)).alias("count")))


def rank_rises(counts: DataFrame, k: int, before: int = 7) -> DataFrame:
    """The ``k`` words of each day whose use rose most over the ``before`` days until then, ties in code-point order.

    ``rise`` compares the day with the daily average of those days, with one use
    added to each, so that new words do not divide by zero.
    """
    number = F.datediff("day", F.lit(dt.date(1970, 1, 1)))
    week = Window.partitionBy("word").orderBy(number).rangeBetween(-before, -1)
    rise = before * (F.col("count") + 1) / (F.col("earlier") + before)
    order = Window.partitionBy("day").orderBy(F.desc("rise"), "word")
    return (counts.withColumn("earlier", F.coalesce(F.sum("count").over(week), F.lit(0))).withColumn("rise", rise)
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("rank", "word", "count", "earlier", "rise", "day"))


def trending_words(records: DataFrame, base: str, topic: str = "chatter", k: int = 10, before: int = 7) -> DataFrame:
    """Keep the ranking of each day current below ``base`` while the records of a topic stream in; return the final one.

    A micro-batch renews the days that it has words for, however late, and the
    ``before`` days after them.  The other days stay as they are.  A later run with
    the same ``base`` goes on where this one stopped.  Days without a full stretch
    of days before them are ranked, but not returned.
    """
    spark, counts, ranking = records.sparkSession, f"{base}/counts", f"{base}/ranking"

    def renew(batch_id: int) -> None:
        changed = spark.read.schema("day date, batch_id long").parquet(counts).filter(F.col("batch_id") == batch_id).select("day").distinct()
        days = {r.day + dt.timedelta(days=i) for r in changed.collect() for i in range(before + 1)}  # one small row a day
        if not days:
            return
        needed = F.col("day").between(min(days) - dt.timedelta(days=before), max(days))
        fresh = rank_rises(latest_updates(spark, counts, ["day", "word"], ["count"]).filter(needed), k, before).filter(F.col("day").isin(days))
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(ranking))

    write_table(spark.createDataFrame([], RANKING), ranking, mode="ignore")
    run_until_done(sink_update(daily_words(records, topic), counts, f"{base}/checkpoint", keys=["day", "word"], then=renew))
    ranked = spark.read.schema(RANKING).parquet(ranking)
    first = ranked.agg(F.min("day")).first()[0]
    return ranked.filter(F.col("day") >= F.date_add(F.lit(first), before)).select("day", "rank", "word", "count", "earlier", "rise")


def trending_words_query(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The ten words of each day whose use rose most over the week before, from the chatter topic as a stream."""
    records = stream_files(spark, file_glob(table_path(root, "topic_records")), schemas.BY_NAME["topic_records"], max_files_per_trigger=1000)
    return trending_words(records, state.rstrip("/") if state else work_path(spark, "streams", "trending_words"))


TRENDING_WORDS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", value, "timestamp" FROM topic_records WHERE topic = 'chatter' AND value IS NOT NULL),
w AS (SELECT CAST("timestamp" AS DATE) AS day, unnest(string_split(decode(value), ' ')) AS word FROM r),
c AS (SELECT day, word, count(*) AS count FROM w WHERE word <> '' GROUP BY day, word),
e AS (SELECT *, coalesce(sum(count) OVER (PARTITION BY word ORDER BY day
                RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)::BIGINT AS earlier FROM c),
k AS (SELECT *, 7 * (count + 1) / (earlier + 7) AS rise FROM e)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, word) AS INTEGER) AS rank, word, count, earlier, rise
FROM k WHERE day >= (SELECT min(day) FROM c) + INTERVAL 7 DAY
QUALIFY rank <= 10
"""
