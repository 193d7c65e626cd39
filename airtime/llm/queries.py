"""Reports of the corpus operators over a folder of Parquet tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm import (contamination, conversations, languages, mixing, near_duplicates, quality, secret_scan, similar_vectors, toxicity,
                         url_filter, whitening)
from airtime.llm.common import is_held_out, stored

#: Address rules as host, path and verdict.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside 10-word windows of benchmark items, and a digest of the items found."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_text(docs, table(spark, folder, "benchmark"), found="b")
    return (found.select("doc_id", F.col("b.n_words").alias("n_words"), contamination.hit_words("b").alias("n_hit"),
                         F.size("b.items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("b.items", ",").cast("binary"), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", is_held_out("doc_id", 5, 0))
    labels = table(spark, folder, "labels").where(~is_held_out("doc_id", 5, 0))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), out="t")
    return scored.select("doc_id", "held_out", F.col("t.score").alias("score"), (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                         F.size("t.sentences").alias("n_offending_sentences"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles; the smallest id of a group is kept."""
    groups = near_duplicates.duplicate_groups(table(spark, folder, "documents"), shingle_words=3, similarity=0.85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def of(*chosen: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*chosen))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(secret_scan.written_spans(of(*kinds)).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.written_spans(F.col("secrets")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the basic and the risk-controlled rules of its language."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = stored(quality.measure_quality(docs, out="m").select("doc_id", "lang", "m.*")
                      .withColumn("base_failed", quality.fails_basics()), "measures")
    labels = table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    holdout = measured.where(~F.col("base_failed")).join(labels, "doc_id")
    judged = quality.judge_quality(measured, quality.choose_cutoffs(holdout, "lang", "good"), "lang")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The address rule that decides about each page, and its verdict; pages without a rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations that are no snapshot of a longer one, written as training text."""
    return conversations.render_conversations(table(spark, folder, "conversations"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; ``held_out`` marks the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", is_held_out("doc_id", 4, 2))
    filters = languages.fit_languages(docs.where(~F.col("held_out")))
    found = languages.identify_language(docs.drop("lang"), filters, out="l")
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document, by source weights."""
    docs = table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.count_words("text").alias("size")), "mix-sizes")
    return mixing.source_cuts(sized, "doc_id", "source", "size").select("doc_id", "size", "source_size", "target", "taken")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in up to 32 whitened components, one row each, with the share of the variance that the component explains."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    error = whitening.identity_error(vectors, model)
    found = whitening.whiten(vectors, model, out="w").where("w is not null")
    return (found.select("vec_id", "w.deviation", F.posexplode("w.components").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"),
                    F.col("deviation").try_cast("bigint").alias("deviation"), "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def similar_embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; the smallest id of a group is kept."""
    groups = similar_vectors.similar_groups(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
