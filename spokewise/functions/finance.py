"""Column expressions for time-value-of-money calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column

# Enough for full double precision (53 bits), even if the initial bracket is 1,000 times too wide.
_BISECTION_STEPS = 64


def annuity_rate(
    price: ColumnOrName, payment: ColumnOrName, periods: ColumnOrName
) -> Column:
    """Solve for the rate at which equal end-of-period payments have a present value of ``price``.

    Returns null unless price and payment are positive. Uses bisection on x = ln(1 + rate). If the
    payments total g times the price, x lies between ln(g) / periods (all paid in the last period)
    and ln(g) (all paid in the first). These bounds hold however high or close to -1 the rate is.
    """
    price, payment, periods = as_column(price), as_column(payment), as_column(periods)
    log_ratio = F.log(F.try_divide(periods * payment, price))

    def bisect(state: Column, _: Column) -> Column:
        present_value = (
            F.try_divide(-F.expm1(-periods * state.x), F.expm1(state.x)) * payment
        )
        x = F.when(present_value > price, state.x + state.step).otherwise(
            state.x - state.step
        )
        return F.struct(x.alias("x"), (state.step / 2).alias("step"))

    initial_state = F.struct(
        ((log_ratio + log_ratio / periods) / 2).alias("x"),
        (F.abs(log_ratio - log_ratio / periods) / 4).alias("step"),
    )
    final_state = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), initial_state, bisect
    )
    return F.when((price > 0) & (payment > 0), F.expm1(final_state.x))
