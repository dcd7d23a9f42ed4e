"""SQL text fragments for the DuckDB reference queries that test the reports.

The reference queries restate each report in plain SQL over views named
``shoppers``, ``products``, ``order_headers`` and ``order_lines``. Money is
carried as integer cents and every rounded ratio is computed with integer
division, half away from zero, so the reference never depends on how DuckDB
rounds a floating-point quotient.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """A money value (2 places) as an exact integer number of cents."""
    return f"CAST(({expr}) * 100 AS BIGINT)"


def from_cents(expr: str) -> str:
    """Integer cents back to ``DECIMAL(38,2)``."""
    return f"(CAST(({expr}) AS DECIMAL(38,0)) * 0.01)"


def ratio(num: str, den: str, scale: int = 2) -> str:
    """Integer ``num / den`` rounded half away from zero to ``scale`` places; NULL for a 0 divisor."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    unit = "0." + "0" * (scale - 1) + "1"
    body = f"sign({n}) * sign({d}) * ((2 * {10**scale} * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL ELSE CAST({body} AS DECIMAL(38,0)) * {unit} END)"


def pct(part: str, whole: str, scale: int = 2) -> str:
    """``100 · part / whole`` for integer operands (counts or cents)."""
    return ratio(f"100 * ({part})", whole, scale)


def growth(current: str, previous: str) -> str:
    """Percentage change for integer operands when previous > 0, else NULL."""
    return f"(CASE WHEN ({previous}) > 0 THEN {pct(f'({current}) - ({previous})', previous)} END)"
