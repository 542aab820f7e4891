"""Count, mean and variance that can be merged without access to the raw values."""

import math
from dataclasses import dataclass

# Added to the variance to avoid dividing by a zero standard deviation.
EPSILON = 1e-8


@dataclass(frozen=True)
class Moments:
    """Count, mean and population variance. ``a + b`` merges the statistics of two datasets."""

    count: int = 0
    mean: float = 0.0
    variance: float = 0.0

    @property
    def spread(self) -> float:
        return math.sqrt(self.variance + EPSILON)

    def __add__(self, other: "Moments") -> "Moments":
        if not other.count:
            return self
        count = self.count + other.count
        weight = other.count / count
        delta = other.mean - self.mean
        within_var = (1 - weight) * self.variance + weight * other.variance
        return Moments(
            count,
            self.mean + weight * delta,
            within_var + weight * (1 - weight) * delta**2,
        )
