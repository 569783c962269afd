"""Many decision trees from one: a deep tree cut back to lower depths and larger nodes.

Where a tree splits does not depend on how deep it may grow.  So a tree of less
depth, or one that leaves small nodes whole, is the deep one with branches cut
off, and need not be fitted again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class GrownTree:
    """The nodes of a fitted tree, each after its parent: parent, depth, rows, majority class, and which are leaves."""

    parent: list[int]
    depth: list[int]
    rows: list[int]
    majority: list[int]
    leaves: list[int]

    @classmethod
    def of(cls, spark: SparkSession, model: RandomForestClassificationModel, path: str) -> "GrownTree":
        """The only tree of a model, read from its stored form, which is written to ``path``."""
        model.write().save(path)
        nodes = spark.read.parquet(f"{path}/data").select("nodeData.*").orderBy("id").collect()
        parent, depth = [-1] * len(nodes), [0] * len(nodes)
        for i, node in enumerate(nodes):
            for child in (node.leftChild, node.rightChild):
                if child >= 0:
                    parent[child], depth[child] = i, depth[i] + 1
        majority = [max(range(len(n.impurityStats)), key=lambda c: (n.impurityStats[c], -c)) for n in nodes]
        return cls(parent, depth, [n.rawCount for n in nodes], majority, [i for i, n in enumerate(nodes) if n.leftChild < 0])

    def cut(self, max_depth: int, min_split: int) -> list[int]:
        """The class of each leaf's rows once no node splits that is ``max_depth`` deep or has under ``min_split`` rows."""
        ends, leaves = [], set(self.leaves)
        for i, above in enumerate(self.parent):
            end = ends[above] if above >= 0 else None
            if end is None and (i in leaves or self.depth[i] >= max_depth or self.rows[i] < min_split):
                end = i
            ends.append(end)
        return [self.majority[ends[i]] for i in self.leaves]


def rows_per_leaf(model: RandomForestClassificationModel, rows: DataFrame) -> dict[tuple[int, float], int]:
    """How many rows of each label reach each leaf, leaves numbered from left to right."""
    leaf = F.col("_leaf").getItem(0).cast("int")
    placed = model.copy().setLeafCol("_leaf").transform(rows).withColumn("_leaf", vector_to_array("_leaf"))
    return {(r.leaf, r.label): r.n for r in placed.groupBy(leaf.alias("leaf"), "label").agg(F.count("*").alias("n")).collect()}


def f1_of(decisions: list[int], counts: dict[tuple[int, float], int]) -> float:
    """F1 of class 1 when all rows of a leaf get its decision."""
    hits = sum(n for (leaf, label), n in counts.items() if label == 1 and decisions[leaf] == 1)
    wrong = sum(n for (leaf, label), n in counts.items() if (label == 1) != (decisions[leaf] == 1))
    return 2 * hits / (2 * hits + wrong) if hits else 0.0
