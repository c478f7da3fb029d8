"""Texts that share words share a theme, and its words mark it."""

from gridmill.models.themes import find_themes
from gridmill.plans.tweets import complaint_themes, tweet_clean_tokens


def test_planted_themes_are_found(spark):
    topics = [["bag", "lost", "belt"], ["crew", "rude", "shout"], ["late", "wait", "gate"]]
    rows = [(i, [topics[i % 3][i // 3 % 3], topics[i % 3][(i // 3 + 1) % 3], "flight"]) for i in range(90)] + [(90, []), (91, ["flight"])]
    got = {r.id: r for r in find_themes(spark.createDataFrame(rows, "id long, tokens array<string>"), "id", "tokens", k=3, words=3).collect()}
    assert len(got) == 92
    for i, topic in enumerate(topics):
        assert len({got[j].theme for j in range(i, 90, 3)}) == 1
        assert set(got[i].theme_words) == set(topic)
    assert find_themes(spark.createDataFrame([], "id long, tokens array<string>"), "id", "tokens").count() == 0


def test_theme_words_mark_the_complaints_of_their_theme(spark, sf001):
    tweets = spark.read.parquet(f"{sf001}/tweets.parquet")
    words = {r.unit_id: set(r.tokens) for r in tweet_clean_tokens(tweets.filter("airline_sentiment = 'negative'")).collect()}
    got = complaint_themes(tweets).collect()
    assert sorted(r.unit_id for r in got) == sorted(words) and {r.theme for r in got} == set(range(10))
    assert sum(bool(words[r.unit_id] & set(r.theme_words)) for r in got) >= len(got) / 2
    for theme, marks in {r.theme: r.theme_words for r in got}.items():
        inside, outside = ([words[r.unit_id] for r in got if (r.theme == theme) == same] for same in (True, False))
        assert len(set(marks)) == 5
        assert all(sum(w in t for t in inside) / len(inside) >= 1.5 * sum(w in t for t in outside) / len(outside) for w in marks)
