"""Significance testing for correlations."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_INTEGRATION_STEPS = 2000


def _simpson_integral_sql(start: str, end: str, power: str) -> str:
    """Return SQL that integrates cos(x)^power by Simpson's rule, omitting the constant factor."""
    weight = f"CASE WHEN i IN (0, {_INTEGRATION_STEPS}) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    integrand = f"pow(abs(cos({start} + ({end} - {start}) * i / {_INTEGRATION_STEPS})), {power})"
    total = f"aggregate(sequence(0, {_INTEGRATION_STEPS}), 0D, (total, i) -> total + {weight} * {integrand})"
    return f"(({end} - {start}) * {total})"


def correlation_p_value(r: str, n: str) -> Column:
    """Return the two-sided p-value of Pearson's `r` over `n` pairs, or null if `n` is below 3.

    Under the null hypothesis, the angle asin(r) has a density proportional to cos^(n-3), which is
    Student's t with n-2 degrees of freedom after a change of variable. The p-value is the tail
    probability beyond the observed angle. The density is negligible past 12 standard deviations,
    so a fixed number of integration steps works for any n.
    """
    end = f"least(pi() / 2, 12 / sqrt(`{n}` - 2))"
    start = f"least(asin(abs(`{r}`)), {end})"
    power = f"(`{n}` - 3)"
    p_value = f"{_simpson_integral_sql(start, end, power)} / {_simpson_integral_sql('0D', end, power)}"
    return expr(f"CASE WHEN `{n}` >= 3 AND `{r}` IS NOT NULL THEN {p_value} END")
