"""Stages of the corpus pipeline together, on texts made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from cashcast.llm.mixing import mixed_corpus
from cashcast.llm.tables import stored


def test_steps_follow_the_schedules(spark):
    rng = random.Random(5)
    texts = [(i, " ".join(rng.choices(["red", "green", "blue", "grey"], k=rng.randint(50, 150))), "ab"[i % 2]) for i in range(4000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    # So few texts would else go to one file and one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = stored(mixed_corpus(docs, schedules=((1.0, 0.0), (0.0, 1.0))), "mixed")
        packed = corpus_pipeline.pack_sequences(spark, mixed, "")
        second = F.sum(F.when(F.col("doc_id") % 2 == 1, F.col("length")).otherwise(0))
        steps = packed.groupBy("step").agg(F.sum("length").alias("all"), second.alias("second")).orderBy("step").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total, before = sum(s["all"] for s in steps), 0
    assert len(steps) >= 6
    for s in steps:
        # The second source's share grows evenly from nothing to everything.
        assert abs(s.second / s["all"] - (before + s["all"] / 2) / total) < 0.05
        before += s["all"]


def test_all_stages_on_odd_rows(spark, tmp_path):
    """Good texts, junk, an equal and a near copy, a null and an empty text; a column is named like a stage's own."""
    rng = random.Random(7)
    letters = "abcdefghijklm"
    good = [" ".join("".join(rng.choices(letters, k=5)) for _ in range(80)) for _ in range(60)]
    junk = [" ".join("".join(rng.choices("#$%&", k=5)) for _ in range(80)) for _ in range(20)]
    near = good[1].rsplit(" ", 1)[0] + " changed"
    texts = [*good, *junk, good[0].upper(), near, None, ""]
    rows = [(i, t, "ab"[i % 2] if i % 7 else None, 1.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} & set(range(82)) == {*range(60), 80, 81}
    single = stored(corpus_pipeline.keep_one_of_equal(spark, kept, ""), "single")
    single = corpus_pipeline.keep_one_of_similar(spark, single, "")
    assert single.columns == docs.columns
    left = {r.doc_id for r in single.collect()}
    assert left & set(range(82)) == {80, *range(1, 60)}
    # Mixing leaves some documents out, so that sources reach their weights.
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed and packed <= left
