"""Extract decision paths from a fitted MLlib tree ensemble for evaluation in any process."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)

# The three line types in MLlib's toDebugString output, where indentation encodes depth.
_TREE = re.compile(r"Tree \d+ \(weight (\S+)\):")
_BRANCH = re.compile(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")
_LEAF = re.compile(r"Predict: (\S+)")


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


class Leaf(NamedTuple):
    """A root-to-leaf decision path and its prediction, scaled by the tree weight."""

    path: tuple[Condition, ...]
    value: float


def extract_leaves(
    model: GBTClassificationModel | RandomForestClassificationModel,
    features: Sequence[str],
) -> list[Leaf]:
    """Return the leaves of all trees in a model trained on the given continuous ``features``."""
    leaves, path, weight = [], {}, 1.0
    for line in model.toDebugString.splitlines()[1:]:
        depth, line = len(line) - len(line.lstrip()), line.strip()
        path = {level: condition for level, condition in path.items() if level < depth}
        if tree := _TREE.fullmatch(line):
            weight = float(tree[1])
        elif branch := _BRANCH.fullmatch(line):
            path[depth] = Condition(
                features[int(branch[1])], branch[2] == ">", float(branch[3])
            )
        elif leaf := _LEAF.fullmatch(line):
            leaves.append(Leaf(tuple(path.values()), weight * float(leaf[1])))
        else:
            raise ValueError(f"not a line of a tree over continuous features: {line}")
    return leaves
