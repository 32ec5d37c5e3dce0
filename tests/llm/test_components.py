"""Connected components of links that lie in one task and in many."""

import random
from pathlib import Path

import pytest

from rowtally.llm.components import connected_components
from rowtally.session import shared_dir


def brute_force(links):
    lowest = {x: x for pair in links for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return {x: low for x, low in lowest.items() if x != low}


def components(spark, links):
    """The components, and how many tables were written for them."""
    before = set(Path(shared_dir(spark)).glob("rowtally/components-*/*"))
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(8), "a", "b").collect()
    assert len({r.node for r in found}) == len(found)
    return {r.node: r.component for r in found}, len(set(Path(shared_dir(spark)).glob("rowtally/components-*/*")) - before)


@pytest.mark.parametrize("links", [[], [(3, 3)], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 60)]])
def test_few_links_are_united_at_once(spark, links):
    assert components(spark, links) == (brute_force(links), 1)


def test_links_of_many_tasks(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(1000 + i, 1001 + i) for i in range(50)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small tasks stay apart
    try:
        found, tables = components(spark, links)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert found == brute_force(links)
    assert tables > 1
