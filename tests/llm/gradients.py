"""Check analytic gradients against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest

from pulseloom.llm.adam import Weights


def assert_matches_finite_differences(
    weights: Weights, gradients: Weights, loss_fn: Callable[[], float]
) -> None:
    for name, weight in weights.items():
        for index in np.ndindex(weight.shape):
            original, losses = weight[index], []
            for delta in (1e-5, -1e-5):
                weight[index] = original + delta
                losses.append(loss_fn())
            weight[index] = original
            numerical_gradient = (losses[0] - losses[1]) / 2e-5
            assert gradients[name][index] == pytest.approx(
                numerical_gradient, abs=1e-6
            ), name
