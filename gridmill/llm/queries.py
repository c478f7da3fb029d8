"""The operators applied to whole tables in a folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm import chat, decontaminate, forest, language, licences, mixing, quality, repeats, sharding, simhash, spelling, vector_codes, warc

#: Columns that a mix balances; the kind of text stands in for a topic.
MARGINALS = {"source": "source", "lang": "lang", "topic": mixing.TEXT_KIND}
SHARDS = 40


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without byte strings of 100 that occurred before."""
    return repeats.remove_repeats(table(spark, root, "documents"), with_text=False)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.licence_notices(table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages archived as WARC records and read back as one capture history; page numbers give the order in time."""
    return warc.archive_pages(table(spark, root, "pages"), captured_at=F.timestamp_seconds(F.lit(1_700_000_000) + F.coalesce("page_id", F.lit(0))))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return sharding.assign_shards(table(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontaminate.benchmark_overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))


def held_out() -> Column:
    """True for the quarter of documents that no language model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    documents = table(spark, root, "documents")
    model = language.train(documents.filter(~held_out()))
    return language.predict(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def dialogue_views(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the view of each participant."""
    return chat.perspectives(table(spark, root, "conversations"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The sample of documents that evens out sources, languages and kinds of text."""
    return mixing.sample_mix(table(spark, root, "documents"), MARGINALS)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and the verdict on every document."""
    return quality.quality_rules(table(spark, root, "documents"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error and that of its label."""
    return vector_codes.vector_codes(table(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 in a hundred of their three-word shingles."""
    return forest.similar_documents(table(spark, root, "documents"), words=3, least=85)


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents, each with the more common word that it is a variant of."""
    return spelling.spelling_forms(spelling.vocabulary(table(spark, root, "documents"))).select(
        "word", "form", "root", "n", "n_near", "form_n")
