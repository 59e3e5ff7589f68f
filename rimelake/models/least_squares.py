"""Linear regression without an intercept, fitted from sums that any aggregation can include."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, when

# Round the weights so results don't depend on floating-point summation order across tasks.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LeastSquares:
    """Predicts the ``label`` column as a weighted sum of the ``features``."""

    label: str
    features: tuple[str, ...]

    def products(self) -> dict[str, Column]:
        """Return the normal equation terms by name; null where any feature or the label is null."""
        columns = [*self.features, self.label]
        is_complete = reduce(operator.and_, map(isnotnull, columns))
        return {
            f"{a}_by_{b}_of_{'_'.join(columns)}": when(is_complete, col(a) * col(b))
            for a in self.features
            for b in columns
        }

    def prediction(self, sums: Mapping[str, float | None]) -> Column:
        """Return the fitted value from the summed ``products``; features with no data get weight 0."""
        equations = np.array([sums[name] or 0.0 for name in self.products()])
        equations = equations.reshape(len(self.features), -1)
        weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1])[0].round(
            WEIGHT_DECIMALS
        )
        return sum(
            weight * col(name) for name, weight in zip(self.features, weights.tolist())
        )
