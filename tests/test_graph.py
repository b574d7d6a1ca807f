"""Connected components on shapes that need many steps."""

import random

from invoicelake.operators.graph import connected_components


def test_a_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1_000, 1_001), (2_000, 2_000)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "src long, dst long")).collect()))
    assert {found[i] for i in range(301)} == {0}
    assert (found[1_001], found[2_000]) == (1_000, 2_000)


def test_components_equal_a_search(spark):
    draw = random.Random(8)
    for size in (30, 60, 90):
        edges = [(draw.randrange(60), draw.randrange(60)) for _ in range(size)]
        label = {node: node for edge in edges for node in edge}
        for _ in label:
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
        assert dict(map(tuple, connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())) == label


def test_groups_that_are_tied_already_need_few_stages(spark):
    edges = spark.createDataFrame([(i // 10 * 10, i) for i in range(100)], "src long, dst long").checkpoint()
    spark.sparkContext.setJobGroup("tied", "")
    try:
        assert connected_components(edges).count() == 100
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("tied") for s in status.getJobInfo(job).stageIds}
    assert len(stages) < 40
