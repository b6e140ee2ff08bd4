"""Components of made-up links, against a plain union of sets."""

import random

import pytest

from tillroll.operators.components import edge_components


def plain(links):
    group = {}
    for a, b in links:
        joined = group.get(a, {a}) | group.get(b, {b})
        group |= dict.fromkeys(joined, joined)
    return {node: min(joined) for node, joined in group.items()}


@pytest.mark.parametrize("most_rows", [3, 40, 1_000_000])  # rounds over many tasks, and one task for all links
@pytest.mark.parametrize("name", [int, lambda k: f"n{k}é"])
def test_components_are_the_same_in_one_task_and_in_rounds(spark, most_rows, name):
    draw = random.Random(4)
    links = [(k, k + 1) for k in range(60)] + [(draw.randrange(100, 400), draw.randrange(100, 400)) for _ in range(150)]
    links = [(name(a), name(b)) for a, b in links if a != b]
    extra = [(name(7), name(7)), (None, name(3))]  # these link nothing
    kind = "long" if name is int else "string"
    found = edge_components(spark.createDataFrame(links + extra, f"a {kind}, b {kind}"), most_rows).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == plain(links)


def test_few_links_take_few_jobs(spark):
    """Each job leaves plans and threads in the driver, and the near-duplicate search asks for components again and again."""
    context = spark.sparkContext
    context.setJobGroup("few-links", "")
    try:
        assert edge_components(spark.range(200).selectExpr("id AS a", "id + 1 AS b")).where("component = 0").count() == 201
        assert len(context.statusTracker().getJobIdsForGroup("few-links")) <= 6
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
