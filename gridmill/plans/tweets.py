"""Jobs over crowd-labelled airline tweets: counts, label metrics and text features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.functions.text import normalize_text, split_whitespace
from gridmill.models.features import keyed_split_side
from gridmill.models.metrics import classification_accuracy, confusion_matrix, false_positive_rate
from gridmill.models.text_features import hashed_term_counts, term_weights, token_table
from gridmill.models.themes import find_themes
from gridmill.operators.relational import top_k
from gridmill.sources.tables import read_table


def negative_reason_counts(tweets: DataFrame) -> DataFrame:
    """Per (airline, negative_reason) of negative tweets: count and mean reason confidence."""
    return (tweets.filter(F.col("airline_sentiment") == "negative")
            .groupBy("airline", "negative_reason")
            .agg(F.count(F.lit(1)).alias("tweets"), F.avg("negative_reason_confidence").alias("mean_confidence")))


def sentiment_by_airline(tweets: DataFrame) -> DataFrame:
    """Tweets per (airline, sentiment) and that label's share of the airline's tweets.

    The share's window runs over the aggregated cells, partitioned by airline.
    """
    cells = tweets.groupBy("airline", "airline_sentiment").agg(F.count(F.lit(1)).alias("tweets"))
    per_airline = Window.partitionBy("airline")
    return cells.withColumn("share", F.col("tweets") / F.sum("tweets").over(per_airline))


def label_index(df: DataFrame, col: str) -> DataFrame:
    """Index labels by descending frequency, ties by label ascending (as StringIndexer orders them).

    The ranking window runs over one row per distinct label.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("label")).agg(
        F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.desc("rows"), F.asc("label"))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("int"))


def gold_checked(tweets: DataFrame) -> DataFrame:
    """Tweets whose sentiment was also labelled by a trusted (gold) judge."""
    return tweets.filter(F.col("airline_sentiment_gold").isNotNull())


def crowd_gold_confusion(tweets: DataFrame) -> DataFrame:
    """Counts of crowd labels against gold labels on the gold-checked tweets, zero cells included."""
    return confusion_matrix(gold_checked(tweets), "airline_sentiment_gold", "airline_sentiment")


def crowd_gold_accuracy(tweets: DataFrame) -> DataFrame:
    """Share of gold-checked tweets whose crowd label equals the gold label, and the error rate."""
    return classification_accuracy(gold_checked(tweets), "airline_sentiment_gold", "airline_sentiment")


def crowd_gold_false_positive_rate(tweets: DataFrame) -> DataFrame:
    """Per label: the share of gold-checked tweets of other labels that the crowd wrongly gave it."""
    return false_positive_rate(gold_checked(tweets), "airline_sentiment_gold", "airline_sentiment")


def tweet_clean_tokens(tweets: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """Per tweet: cleaned, stop-word-free tokens in order; tweets with fewer than 2 dropped."""
    return token_table(tweets, "unit_id", "text", stop_words)


def holdout_split(df: DataFrame, key: str, train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """Assign each row to 'train' or 'test' by a seeded hash of its key (partition-independent)."""
    return df.select(key, keyed_split_side(F.col(key), train_share, seed).alias("side"))


def approx_top_terms(tweets: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent lower-cased words (white-space split) with estimated counts.

    Each task keeps a sketch of frequent items that tracks at most ``tracked``
    words, and only the sketches are sent on and merged: the vocabulary is never
    shuffled.  A count is off by at most 3.5 / ``tracked`` of all words (0.035%),
    and by nothing while there are fewer different words than that.
    """
    words = tweets.select(F.explode(split_whitespace(F.lower("text"))).alias("word"))
    best = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("best")).select(F.inline("best"))
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("item"))).cast("int")
    return best.select(rank.alias("rank"), F.col("item").alias("word"), F.col("count").alias("est_count"))


def complaint_themes(tweets: DataFrame, k: int = 10) -> DataFrame:
    """What negative tweets are about: each one's ``theme``, from 0, and the five words that mark it.

    Only words decide.  The name of the tweet's own airline is left out, or themes
    would just be airlines.  Tweets with fewer than two clean words are dropped.
    """
    negative = tweets.filter("airline_sentiment = 'negative'")
    airline = negative.select("unit_id", F.coalesce(normalize_text("airline", "a-z0-9"), F.lit("")).alias("own"))
    words = tweet_clean_tokens(negative).join(airline, "unit_id").select("unit_id", F.array_remove("tokens", F.col("own")).alias("tokens"))
    return find_themes(words, "unit_id", "tokens", k)


# ---------------------------------------------------------------------------
# Entry points over a folder of tables.

def _tweets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tweets")


def negative_reason_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return negative_reason_counts(_tweets(spark, root))


def sentiment_by_airline_query(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_by_airline(_tweets(spark, root))


def sentiment_label_index_query(spark: SparkSession, root: str) -> DataFrame:
    return label_index(_tweets(spark, root), "airline_sentiment")


def crowd_gold_confusion_query(spark: SparkSession, root: str) -> DataFrame:
    return crowd_gold_confusion(_tweets(spark, root))


def crowd_gold_accuracy_query(spark: SparkSession, root: str) -> DataFrame:
    return crowd_gold_accuracy(_tweets(spark, root))


def crowd_gold_false_positive_rate_query(spark: SparkSession, root: str) -> DataFrame:
    return crowd_gold_false_positive_rate(_tweets(spark, root))


def tweet_clean_tokens_query(spark: SparkSession, root: str) -> DataFrame:
    return tweet_clean_tokens(_tweets(spark, root))


def hashed_term_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return hashed_term_counts(tweet_clean_tokens(_tweets(spark, root)), "unit_id")


def tweet_term_weights_query(spark: SparkSession, root: str) -> DataFrame:
    return term_weights(tweet_clean_tokens(_tweets(spark, root)), "unit_id")


def holdout_split_query(spark: SparkSession, root: str) -> DataFrame:
    return holdout_split(_tweets(spark, root), "unit_id")


def complaint_themes_query(spark: SparkSession, root: str) -> DataFrame:
    return complaint_themes(_tweets(spark, root))


def approx_top_terms_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_terms(_tweets(spark, root))


NEGATIVE_REASON_COUNTS_SQL = """
SELECT airline, negative_reason, count(*) AS tweets, avg(negative_reason_confidence) AS mean_confidence
FROM tweets WHERE airline_sentiment = 'negative' GROUP BY airline, negative_reason
"""

SENTIMENT_BY_AIRLINE_SQL = """
SELECT airline, airline_sentiment, count(*) AS tweets,
       count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share
FROM tweets GROUP BY airline, airline_sentiment
"""

SENTIMENT_LABEL_INDEX_SQL = """
SELECT airline_sentiment AS label, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, airline_sentiment) - 1 AS INTEGER) AS label_index
FROM tweets WHERE airline_sentiment IS NOT NULL GROUP BY airline_sentiment
"""

CROWD_GOLD_CONFUSION_SQL = """
WITH g AS (SELECT airline_sentiment_gold AS actual, airline_sentiment AS predicted
           FROM tweets WHERE airline_sentiment_gold IS NOT NULL),
     l AS (SELECT actual AS label FROM g WHERE actual IS NOT NULL
           UNION SELECT predicted FROM g WHERE predicted IS NOT NULL)
SELECT a.label AS actual, p.label AS predicted,
       (SELECT count(*) FROM g WHERE g.actual = a.label AND g.predicted = p.label) AS n
FROM l a, l p
"""

CROWD_GOLD_ACCURACY_SQL = """
SELECT count(*) AS rows,
       avg(CASE WHEN airline_sentiment = airline_sentiment_gold THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
       1 - avg(CASE WHEN airline_sentiment = airline_sentiment_gold THEN 1.0 ELSE 0.0 END)::DOUBLE AS error
FROM tweets WHERE airline_sentiment_gold IS NOT NULL
"""

CROWD_GOLD_FALSE_POSITIVE_RATE_SQL = """
WITH g AS (SELECT airline_sentiment_gold AS actual, airline_sentiment AS predicted
           FROM tweets WHERE airline_sentiment_gold IS NOT NULL AND airline_sentiment IS NOT NULL),
     l AS (SELECT actual AS label FROM g UNION SELECT predicted FROM g)
SELECT l.label,
       CASE WHEN (SELECT count(*) FROM g WHERE g.actual <> l.label) = 0 THEN NULL
            ELSE (SELECT count(*) FROM g WHERE g.predicted = l.label AND g.actual <> l.label)::DOUBLE
                 / (SELECT count(*) FROM g WHERE g.actual <> l.label) END AS false_positive_rate
FROM l
"""

HOLDOUT_SPLIT_SQL = """
SELECT unit_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(unit_id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 7000
            THEN 'train' ELSE 'test' END AS side
FROM tweets
"""

TWEET_CLEAN_TOKENS_SQL = """
-- Cleaned tweet tokens: lower-case, keep a-z 0-9 and space, split at single spaces,
-- keep all-letter tokens of 3 or more letters, drop Spark's standard English stop words
-- (the list below, in its own order), keep tweets with at least two tokens.
WITH t AS (
  SELECT unit_id,
         list_filter(
           list_filter(string_split(regexp_replace(lower(text), '[^a-z0-9 ]', '', 'g'), ' '),
                       lambda x: length(x) >= 3 AND regexp_full_match(x, '[a-z]+')),
           lambda x: NOT list_contains([
'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves',
'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them',
'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is',
'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing',
'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for',
'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to',
'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here',
'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some',
'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will',
'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d',
'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re',
'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t',
'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t',
'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s',
'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'
], x)) AS tokens
  FROM tweets)
SELECT unit_id, tokens FROM t WHERE len(tokens) >= 2
"""

TWEET_TERM_WEIGHTS_SQL = f"""
WITH docs AS ({TWEET_CLEAN_TOKENS_SQL}),
tf AS (SELECT unit_id, term, count(*) AS tf
       FROM (SELECT unit_id, unnest(tokens) AS term FROM docs) GROUP BY unit_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM docs)
SELECT tf.unit_id, tf.term, tf.tf, df.df, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS weight
FROM tf JOIN df USING (term), n
"""

# Exact word counts behind the approximate top terms: the estimate is checked against these.
TWEET_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(lower(text), '\\s+')) AS word FROM tweets)
WHERE word <> '' GROUP BY word
"""
