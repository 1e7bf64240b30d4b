"""Mixing takes the same few Spark jobs however many steps its rates need."""

from ctrlab.llm.mixing import mix_sources


def test_jobs_do_not_follow_the_steps(spark):
    # Made-up texts of very different lengths, whose rates take many steps to find.
    texts = [(k, "word " * (1 + k ** 3 % 5_003), f"source {k % 7}") for k in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    context = spark.sparkContext
    context.setJobGroup("mixing", "mixing made-up texts")
    try:
        mixed = mix_sources(docs, [3, 1, 2]).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(mixed) == len(texts)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("mixing")) < 25
