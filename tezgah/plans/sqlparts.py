"""SQL fragments shared by the DuckDB statements that state what a job returns.

DuckDB divides decimals in floating point, so percentages are computed in
integer units of the smallest stored digit and rounded half-up by hand.
"""

from __future__ import annotations


def pct_sql(today: str, yesterday: str, scale: int) -> str:
    """(today - yesterday) / yesterday x 100, half-up to one place, as decimal(8,1).

    ``scale`` is the number of stored decimal places of both values.
    """
    unit = 10 ** scale
    t = f"CAST(({today}) * {unit} AS BIGINT)"
    y = f"CAST(({yesterday}) * {unit} AS BIGINT)"
    n = f"(({t} - {y}) * 1000)"
    tenths = f"(sign({n}) * ((abs({n}) * 2 + {y}) // (2 * {y})))"
    return f"CAST(CAST({tenths} AS DECIMAL(18,0)) * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(8,1))"
