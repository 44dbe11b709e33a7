"""SQL expressions for ratios, scaling and monetary amounts."""

from __future__ import annotations


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0 or null."""
    return f"try_divide(double({numerator}), double({denominator}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 if the denominator is 0 or null."""
    return f"IF({denominator} != 0, {ratio(numerator, denominator)}, 0D)"


def divide_if_positive(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 unless the denominator is positive."""
    return f"IF({denominator} > 0, {ratio(numerator, denominator)}, 0D)"


def capped_ratio(value: str, cap: int) -> str:
    """Return ``value / cap``, capped at 1."""
    return f"least(double({value}) / {cap}, 1D)"


def clamp(value: str, min_value: int, max_value: int) -> str:
    return f"least(greatest({value}, {min_value}), {max_value})"


def min_max_scale(
    value: str, min_value: str, max_value: str, invert: bool = False
) -> str:
    """Scale to [0, 1]. If min equals max, return 0 regardless of ``invert``."""
    scaled = ratio(f"{value} - ({min_value})", f"{max_value} - ({min_value})")
    return f"IF({max_value} > {min_value}, {'1 - ' if invert else ''}{scaled}, 0D)"


def round_for_comparison(value: str) -> str:
    """Round to nine decimals so floating-point error does not affect thresholds or ties."""
    return f"round({value}, 9)"


def cast_money(amount: str) -> str:
    """Cast to the decimal type used for published monetary amounts."""
    return f"CAST({amount} AS DECIMAL(22, 2))"


def money_sum(amount: str, where: str | None = None) -> str:
    """Return the exact sum of the amounts matching ``where``, or 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return cast_money(f"coalesce(sum({amount}){filter_clause}, 0)")


def cents_to_dollars(cents: str) -> str:
    return f"round(double({cents}) / 100, 2)"
