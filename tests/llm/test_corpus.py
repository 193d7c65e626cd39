"""Near-duplicates, source mixes, conversations, token totals and the pipeline on small made-up tables."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airtime.llm import conversations, languages, mixing, near_duplicates


def smallest_reachable(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    group = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def _templated(documents: int) -> list[str]:
    """Made-up documents of one template, each with 9 to 14% words of its own at a place of its own; every tenth has a near copy."""
    draw = random.Random(documents)
    texts = []
    for i in range(documents):
        words, own = [f"t{k}" for k in range(1000)], draw.randrange(90, 140)
        at = draw.randrange(1000 - own)
        words[at:at + own] = [f"d{i}x{k}" for k in range(own)]
        texts.append(" ".join(words))
        if i % 10 == 0:
            texts.append(" ".join([*words, "end"]))
    return texts


def test_pairs_of_a_template_grow_no_faster_than_its_documents(documents, monkeypatch):
    confirmed, compared = near_duplicates._confirmed, []
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *a: compared.append(pairs) or confirmed(pairs, *a))
    found = {}
    for size in (100, 200, 400):
        texts = _templated(size)
        sets = {i: frozenset(tuple(t.split()[k:k + 3]) for k in range(len(t.split()) - 2)) for i, t in enumerate(texts)}
        compared.clear()
        groups = near_duplicates.duplicate_groups(documents(list(enumerate(texts))), shingle_words=3, similarity=0.85)
        got = {r["doc_id"]: r["component_id"] for r in groups.collect()}
        if size == 100:
            assert got == smallest_reachable(sets, 85)
        found[size] = sum(pairs.count() for pairs in compared)
    assert found[400] <= 5 * found[100] and found[400] <= 4 * 440


def test_mix_meets_its_targets(spark):
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 700, "a").when(F.col("id") < 890, "b").alias("source"),
                                   F.expr("repeat('w ', cast(id % 7 as int))").alias("text"))
    sized = docs.withColumn("size", mixing.count_words("text"))
    taken = mixing.source_cuts(sized, "doc_id", "source", "size", range_rows=50)
    total = sized.agg(F.sum("size")).first()[0]
    by = {r["source"]: r for r in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                                              F.sum("size").alias("size")).collect()}
    assert abs(sum(r["target"] for r in by.values()) - 1.5 * total) < 1e-6
    assert all(0 <= r["target"] - r["taken"] < 1 and r["target"] <= 2 * r["size"] for r in by.values())
    assert taken.where("taken > 2 * size").count() == 0
    mixed = mixing.mix_sources(docs, range_rows=50)
    assert mixed.agg(F.sum(mixing.count_words("text"))).first()[0] == sum(r["taken"] for r in by.values())


def test_mix_takes_odd_rows(odd, empty):
    mixed = mixing.mix_sources(odd)
    assert mixed.columns == [*odd.columns, "epoch"]
    assert mixed.where("doc_id = 4").count() >= 1 and mixed.where("text is null").count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.mix_sources(odd.where("text is null")).count() == 0


# Made-up chat turns.
TURNS = [(1, 0, "user", "hi"), (1, 1, "bot", "hello"), (2, 0, "user", "hi"), (3, 5, "user", "hi"), (3, 6, "bot", "hello"), (3, 7, "user", "<|bye"),
         (4, 0, "bot", "hi"), (5, 0, "user", "hi"), (5, 1, "bot", "hello"), (5, 1, "bot", "hello"), (5, 2, "user", "<|bye"), (6, None, None, None),
         (None, 0, "user", "lost")]


def test_pipeline_stages_keep_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near-duplicates", "benchmark text", "secrets", "source mix"]
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "epoch"]
    assert 0 < mixed.select("doc_id").distinct().count() <= docs.count()
    assert mixed.where("n_chars <> length(text)").count() == 0
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        none = stage(spark, none, folder)
    assert none.count() == 0
