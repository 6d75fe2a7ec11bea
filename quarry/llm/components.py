"""Connected components: of a graph stored as a table, and of a few rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored


class DisjointSets:
    """Union-find over the numbers 0 to ``size - 1``."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def find(self, item: int) -> int:
        while self.parent[item] != item:
            self.parent[item] = self.parent[self.parent[item]]
            item = self.parent[item]
        return item

    def union(self, one: int, other: int) -> bool:
        """Join two sets; False if they were one already."""
        one, other = self.find(one), self.find(other)
        self.parent[max(one, other)] = min(one, other)
        return one != other


def connected(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of the links ``(a, b)``.

    The component is the smallest id that can be reached. Each round takes the smallest label
    among the neighbours and then the label of that label, so long chains shrink fast; the
    labels of each round are stored, which keeps the lineage short.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
    labels = stored(
        both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")),
        "components",
    )
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("id"))
            .groupBy(F.col("a").alias("near_id"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, F.col("id") == F.col("near_id")).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        jump = labels.select(F.col("id").alias("at"), F.col("component").alias("beyond"))
        new = stored(
            lower.join(jump, F.col("component") == F.col("at")).select(
                "id", "old", F.least("component", "beyond").alias("component")
            ),
            "components",
        )
        labels = new.select("id", "component")
        if new.filter("component != old").isEmpty():
            return labels
