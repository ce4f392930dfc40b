"""Gradient-boosted trees trained with Spark ML and compiled to a SQL expression for inference.

The expression can score array elements directly, without exploding and regrouping rows.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, col, expr

from tallyhouse.scratch import staged

_EXAMPLES_PER_TASK = 50_000
_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier stored as a SQL expression for the log-odds of label 1, given a feature array ``x``."""

    log_odds_sql: str

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for ``features``, an array of doubles."""
        score = expr(f"x -> 1 / (1 + exp(-({self.log_odds_sql})))")
        return call_function("transform", array(features), score)[0]


def fit_trees(examples: DataFrame, trees: int, depth: int, step: float) -> BoostedTrees:
    """Fit on ``features`` (array of doubles) and ``label`` (0 or 1). With no examples, the model predicts 0.5."""
    with staged(
        examples.select("features", col("label").cast("double")), "examples"
    ) as training_df:
        n_examples = training_df.count()
        if not n_examples:
            return BoostedTrees("0D")
        # Each level of each tree runs a Spark job, so coalesce small training sets to reduce task overhead.
        sorted_df = training_df.coalesce(
            math.ceil(n_examples / _EXAMPLES_PER_TASK)
        ).sortWithinPartitions("features", "label")
        classifier = GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=step, minInfoGain=1e-6, seed=0
        )
        model = classifier.setCheckpointInterval(-1).fit(
            sorted_df.withColumn("features", array_to_vector("features"))
        )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    # Double the weights because Spark's weighted tree sum is half the log-odds.
    return BoostedTrees(
        " + ".join(
            _tree_sql(lines, 2 * weight)
            for lines, weight in zip(tree_dumps, model.treeWeights)
        )
    )


def _tree_sql(lines: Iterator[str], weight: float) -> str:
    line = next(lines).strip()
    if split := _SPLIT.fullmatch(line):
        left_sql = _tree_sql(lines, weight)
        _ = next(lines)
        right_sql = _tree_sql(lines, weight)
        return f"if(x[{split[1]}] <= {split[2]}D, {left_sql}, {right_sql})"
    return f"{weight * float(line.removeprefix('Predict:'))!r}D"
