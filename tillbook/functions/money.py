"""Exact decimal arithmetic on amounts in euros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import EXACT_MONEY, ROUNDED_MONEY


def compute_line_amount(qty: Column, unit_price: Column) -> Column:
    """Return quantity times unit price, unrounded. A null quantity is treated as 0."""
    return (F.coalesce(qty, F.lit(0)) * unit_price).cast(EXACT_MONEY)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def exact_sum(amount: Column | str) -> Column:
    """Sum amounts without rounding, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount)).cast(EXACT_MONEY)


def round_money(amount: Column | str, *, half_even: bool = False) -> Column:
    """Round to cents using HALF_UP, or HALF_EVEN if ``half_even`` is set.

    Amounts with more than 16 integer digits overflow to null, so one outlier cannot fail the job.
    """
    round_fn = F.bround if half_even else F.round
    return round_fn(amount, 2).try_cast(ROUNDED_MONEY)


def net_revenue(gross: Column, refunds: Column) -> Column:
    """Return gross revenue plus refunds, which are negative. Null refunds are treated as 0."""
    return gross + coalesce_zero(refunds)


def revenue_columns(
    gross: Column, refunds: Column, *, half_even: bool = False
) -> list[Column]:
    """Return the gross, refund and net columns, each rounded once from its exact value."""
    exact_amounts = {
        "gross_revenue_eur": gross,
        "refunds_eur": coalesce_zero(refunds),
        "net_revenue_eur": net_revenue(gross, refunds),
    }
    return [
        round_money(amount, half_even=half_even).alias(name)
        for name, amount in exact_amounts.items()
    ]
