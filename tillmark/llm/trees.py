"""Convert fitted MLlib tree models to SQL expressions.

MLlib only scores rows. As a SQL expression, a tree can also score array elements in place, such as the blocks of
a page, which avoids an explode and a shuffle to regroup them. Only the SQL string needs to be stored.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
)
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_NODE = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<prediction>\S+)"
)


def tree_to_sql(
    tree: DecisionTreeClassificationModel | DecisionTreeRegressionModel,
    feature_exprs: Sequence[str],
) -> str:
    """Return SQL for the tree's prediction, given one SQL expression per feature. All features must be continuous."""
    return _subtree_to_sql(_NODE.finditer(tree.toDebugString), feature_exprs)


def margin_to_sql(model: GBTClassificationModel, feature_exprs: Sequence[str]) -> str:
    """Return SQL for the margin, the weighted sum of the tree predictions. A positive margin predicts class 1."""
    return " + ".join(
        f"{weight}D * {tree_to_sql(tree, feature_exprs)}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )


def sample_training_rows(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows, ordered by content hash so the result is independent of partitioning."""
    return labelled_df.orderBy(xxhash64(*labelled_df.columns)).limit(max_rows)


def _subtree_to_sql(nodes: Iterator[re.Match], feature_exprs: Sequence[str]) -> str:
    node = next(nodes)
    if node["prediction"]:
        return f"{node['prediction']}D"
    condition = f"{feature_exprs[int(node['feature'])]} <= {node['threshold']}D"
    return f"if({condition}, {_subtree_to_sql(nodes, feature_exprs)}, {_subtree_to_sql(nodes, feature_exprs)})"
