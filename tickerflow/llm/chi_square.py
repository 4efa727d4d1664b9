"""Chi-square quantile and CDF using the Wilson-Hilferty (1931) cube-root normal approximation."""

from math import inf, sqrt
from statistics import NormalDist


def quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the approximate chi-square quantile (inverse CDF) at ``probability``."""
    if probability == 1:
        return inf
    return (
        degrees_of_freedom
        * max(0, _wilson_hilferty_normal(degrees_of_freedom).inv_cdf(probability)) ** 3
    )


def cdf(value: float, degrees_of_freedom: int) -> float:
    """Return the approximate chi-square cumulative probability at ``value``."""
    return _wilson_hilferty_normal(degrees_of_freedom).cdf(
        (value / degrees_of_freedom) ** (1 / 3)
    )


def _wilson_hilferty_normal(degrees_of_freedom: int) -> NormalDist:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, sqrt(variance))
