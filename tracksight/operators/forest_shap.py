"""Why an isolation forest finds a row anomalous: SHAP values of its mean path length.

The values are those of path-dependent TreeSHAP (Lundberg, Erion and Lee,
2018).  A leaf is reached with share ``z_j`` of the training rows through the
splits on feature ``j``, and a row agrees with those splits or not
(``o_j`` is 1 or 0).  The leaf's Shapley value for ``j`` is then

    length * (o_j - z_j) * integral over t in [0, 1] of prod_{i != j} ((1 - t) z_i + t o_i)

The integrand is a polynomial of a degree below the tree's depth, so a few
Gauss-Legendre points give the integral exactly.  Isolation trees are too deep
to tabulate leaves by which splits a row agrees with, as is done for the
shallow boosted trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tracksight.operators.isolation_forest import IsolationForestModel, average_path_length
from tracksight.operators.parallel import spread_groups


@dataclass
class PathExplainer:
    """The leaves of a forest as boxes: for each leaf, its tests and what they weigh.

    A test belongs to one number, or to one value of a categorical column
    (1 if the row has it).  Leaves with fewer tests than the deepest are
    filled up with tests that every row passes.
    """
    tests: list[tuple[int, str | None]]  # input column, and the value asked for
    test: np.ndarray    # leaves × depth: positions in ``tests``
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray   # of the training rows that pass
    length: np.ndarray  # path length of each leaf, divided by the number of trees

    @staticmethod
    def from_model(model: IsolationForestModel) -> "PathExplainer":
        place: dict[tuple[int, str | None], int] = {(i, None): i for i in range(len(model.spec.numeric))}
        leaves = []
        for _, tree in model.nodes.sort_values("node").groupby("tree"):
            rows = list(zip(*(tree[c].tolist() for c in ("feature", "value", "threshold", "left", "right", "size"))))
            lengths = tree["depth"].to_numpy(float) + average_path_length(tree["size"].to_numpy())
            open_: list[tuple[int, dict]] = [(0, {})]
            while open_:
                node, path = open_.pop()
                feature, value, cut, left, right, size = rows[node]
                if left < 0:
                    leaves.append((lengths[node], path))
                    continue
                named = isinstance(value, str)
                test = place.setdefault((feature, value if named else None), len(place))
                low, high, share = path.get(test, (-np.inf, np.inf, 1.0))
                cut = 0.5 if named else cut
                open_.append((left, path | {test: (low, min(high, cut), share * rows[left][5] / size)}))
                open_.append((right, path | {test: (max(low, cut), high, share * rows[right][5] / size)}))
        shape = len(leaves), max(1, max(len(path) for _, path in leaves))
        out = PathExplainer(list(place), np.zeros(shape, np.int32), np.full(shape, -np.inf), np.full(shape, np.inf),
                            np.ones(shape), np.array([length for length, _ in leaves]) / model.nodes["tree"].nunique())
        for i, (_, path) in enumerate(leaves):
            for j, (test, (low, high, share)) in enumerate(path.items()):
                out.test[i, j], out.low[i, j], out.high[i, j], out.share[i, j] = test, low, high, share
        return out

    @property
    def base_value(self) -> float:
        """The mean path length expected of a training row."""
        return float(self.length @ self.share.prod(axis=1))

    def contributions(self, x: np.ndarray, columns: int) -> np.ndarray:
        """SHAP values (rows × input columns) of rows given by the outcomes of ``tests``."""
        points, weights = np.polynomial.legendre.leggauss(-(-self.test.shape[1] // 2))
        owner = np.array([column for column, _ in self.tests])[self.test].ravel()
        out = np.empty((len(x), columns))
        for i, row in enumerate(x):
            at = row[self.test]
            passed = ((at > self.low) & (at <= self.high)).astype(float)
            others = np.zeros_like(self.share)
            for t, weight in zip((points + 1) / 2, weights / 2):
                factor = (1 - t) * self.share + t * passed
                others += weight * factor.prod(axis=1, keepdims=True) / factor
            each = self.length[:, None] * (passed - self.share) * others
            out[i] = np.bincount(owner, each.ravel(), columns)
        return out


def explain_scores(df: DataFrame, keys: Sequence[str], model: IsolationForestModel) -> DataFrame:
    """``keys``, feature, value, contribution and base_value: one row for each row and input column.

    A row's contributions and the base value add up to its mean path length,
    so negative ones make it more anomalous.  All values of a categorical
    column count together, and its own value is null.
    """
    keys, spec, explainer = list(keys), model.spec, PathExplainer.from_model(model)
    names, first, base = np.array(spec.input_columns, dtype=object), len(spec.numeric), explainer.base_value
    schema = StructType([*[df.schema[k] for k in keys], StructField("feature", StringType(), False),
                         StructField("value", DoubleType()), StructField("contribution", DoubleType(), False),
                         StructField("base_value", DoubleType(), False)])

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            numbers = spec.numbers(pdf)
            has = [(pdf[names[c]] == v).to_numpy(dtype=float, na_value=0.0)[:, None] for c, v in explainer.tests[first:]]
            found = explainer.contributions(np.hstack([numbers, *has]), len(names))
            out = pdf[keys].loc[pdf.index.repeat(len(names))].reset_index(drop=True)
            out["feature"] = np.tile(names, len(pdf))
            out["value"] = np.pad(numbers, ((0, 0), (0, len(names) - first)), constant_values=np.nan).ravel()
            out["contribution"] = found.ravel()
            out["base_value"] = base
            yield out

    columns = list(dict.fromkeys([*keys, *spec.input_columns]))
    return spread_groups(df.select(*columns), *keys).mapInPandas(explain, schema)
