"""Test step change detection on synthetic monthly series."""

import numpy as np
import pytest

from rimelake.weather.steps import StepDetectionConfig, find_steps

MONTHS = np.arange(72)
NOISE = np.random.default_rng(0).normal(0, 2, (4, len(MONTHS)))
DAYS = np.full(NOISE.shape, 30)


@pytest.mark.parametrize(
    ("signal", "cuts"),
    [
        pytest.param(0, [], id="noise"),
        pytest.param(20 * (MONTHS >= 30), [30], id="one step"),
        pytest.param(
            20 * (MONTHS >= 20) - 35 * (MONTHS >= 45), [20, 45], id="two steps"
        ),
        pytest.param(
            40 * (MONTHS >= 20) + 40 * (MONTHS >= 24), [20, 24], id="two close steps"
        ),
        pytest.param(25 * (MONTHS >= 69), [69], id="a recent step"),
        pytest.param(6 * (MONTHS >= 30), [], id="a small step"),
        pytest.param(60 * ((MONTHS >= 10) & (MONTHS < 14)), [], id="a passing fault"),
        pytest.param(15 * ((MONTHS + 3) % 12 < 4), [], id="mild winters"),
        pytest.param(15 * NOISE[0], [], id="unrelated weather"),
        pytest.param(
            15 * NOISE[0] + 200 * (MONTHS >= 30), [30], id="a step amid much noise"
        ),
        pytest.param(
            np.outer([1, 0, 0, 0], 50 * (MONTHS >= 30)), [], id="a neighbour's step"
        ),
    ],
)
def test_detects_only_persistent_level_shifts(signal, cuts):
    assert [
        step.cut
        for step in find_steps(MONTHS, signal + NOISE, DAYS, StepDetectionConfig())
    ] == cuts


def test_detects_no_steps_with_single_month_or_neighbour():
    shifted_series = NOISE + 50 * (MONTHS >= 30)
    assert (
        find_steps(
            MONTHS[:1], shifted_series[:, :1], DAYS[:, :1], StepDetectionConfig()
        )
        == []
    )
    assert find_steps(MONTHS, shifted_series[:1], DAYS[:1], StepDetectionConfig()) == []
