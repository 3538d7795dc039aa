"""Losing an executor loses its shuffle files. Recomputed map outputs must be consistent with the remaining ones."""

from collections import Counter

import pytest

from airprox.llm import queries


def drop_alternate_map_outputs(spark):
    """Unregister every other map output of each shuffle and return the number removed."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffles = tracker.shuffleStatuses().values().iterator()
    num_dropped = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        num_outputs = shuffle.numAvailableMapOutputs()
        for map_index in range(0, num_outputs, 2):
            shuffle.removeMapOutput(map_index, shuffle_server_id)
        num_dropped += num_outputs - shuffle.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return num_dropped


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.embedding_duplicates,
        queries.text_duplicates,
        queries.packed_pieces,
    ],
)
def test_results_are_the_same_after_shuffle_output_is_lost(spark, sample, query):
    result = query(spark, sample.folder)
    before = Counter(result.collect())
    assert drop_alternate_map_outputs(spark) > 0
    assert Counter(result.collect()) == before
