"""Exact money arithmetic on Spark columns.

Money leaves every result as a double, but sums and roundings are done on
exact integers: an amount with four decimals becomes a ``bigint`` count of
1/10000 units. Integer sums are exact and associative, so a result does not
depend on row order or on how rows are split across partitions, and they stay
inside whole-stage code generation (no ``BigDecimal`` per row in the hot loop).

Rounding is half away from zero everywhere and is decided on exact values:
quotients are taken with exact decimal remainders, never on binary doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal places kept for money amounts (MRR, line contributions).
MONEY_SCALE = 4
UNITS_PER_MONEY = 10**MONEY_SCALE

# A double's shortest text has at most 17 digits, so a small price can have many
# decimal places and a large one few. Each (limit, places) holds for prices below the limit.
_PRICE_PLACES = ((1.0, 22), (1e6, 16), (float("inf"), 14))
_TERM_PLACES = 10

_WHOLE = "decimal(38,0)"


def _pow10(k: int) -> Column:
    return F.lit(str(10**k)).cast(_WHOLE)


def exact_quotient(num: Column, den: Column) -> Column:
    """Floor of ``num / den`` for non-negative whole numbers, as a ``bigint``.

    ``num - num % den`` is an exact multiple of ``den``, so the decimal
    division that follows is exact; the final cast fails loudly on overflow.
    """
    n = num.cast(_WHOLE)
    d = den.cast(_WHOLE)
    return ((n - n % d) / d).cast("long")


def round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, for whole-number columns.

    Returns a ``bigint``; null when either side is null or ``den`` is zero.
    """
    n = num.cast(_WHOLE)
    d = den.cast(_WHOLE)
    magnitude = exact_quotient(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    sign = (F.signum(n) * F.signum(d)).cast("long")
    return F.when(d != 0, sign * magnitude)


def rounded_ratio(num: Column, den: Column, num_scale: int = 0, out_scale: int = 2) -> Column:
    """``num / (den * 10**num_scale)`` rounded half away from zero to ``out_scale`` places.

    ``num`` and ``den`` hold whole numbers; ``num`` may be a count of
    ``10**-num_scale`` units (money units, for instance). Returns a double;
    null when ``den`` is null or zero.
    """
    shift = out_scale - num_scale
    n = num.cast(_WHOLE)
    d = den.cast(_WHOLE)
    if shift >= 0:
        n = n * _pow10(shift)
    else:
        d = d * _pow10(-shift)
    return round_half_away(n, d) / F.lit(float(10**out_scale))


# Fast-path bounds: prices with at most 6 decimals, |price * quantity| below
# 4.5e9 and whole-month terms below 1e6 keep every intermediate of the integer
# arithmetic under 2**53, where longs and doubles are both exact.
_MICROS = 1_000_000
_FAST_AMOUNT = 4.5e9


def _decimal_contribution_units(price: Column, quantity: Column, term_months: Column) -> Column:
    t = (term_months.cast(f"decimal(24,{_TERM_PLACES})") * _pow10(_TERM_PLACES)).cast(_WHOLE)

    def by_size(choice) -> Column:
        """``choice(places)`` for the decimal places that a price of this size needs."""
        return F.coalesce(*(F.when(F.abs(price) < limit, choice(places)) for limit, places in _PRICE_PLACES))

    p = by_size(lambda places: (price.cast(f"decimal(38,{places})") * _pow10(places)).cast(_WHOLE))
    scale = by_size(lambda places: _pow10(places - _TERM_PLACES - MONEY_SCALE))
    return round_half_away(p * quantity.cast("decimal(20,0)"), t * scale)


def contribution_units(price: Column, quantity: Column, term_months: Column) -> Column:
    """``price * quantity / term_months`` in 1/10^4 units, rounded half away from zero.

    The price is taken at its shortest decimal text, so 0.1 counts as exactly
    one tenth. The common case (a price with at most six decimals, a
    whole-month term, moderate amounts) is computed exactly on longs: the
    price in millionths is ``rint(price * 1e6)``, accepted only when it
    converts back to the same double, which proves it is the price's
    shortest decimal text. Everything else takes exact decimal arithmetic
    (Spark's double to decimal cast goes through the shortest text). Null
    when the term is zero or null; callers pick the lines that earn revenue.
    """
    micros = F.when(F.abs(price) < F.lit(_FAST_AMOUNT), F.rint(price * F.lit(float(_MICROS)))).cast("long")
    q = quantity.cast("long")
    fast = (
        (micros.cast("double") / F.lit(float(_MICROS)) == price)
        & (F.abs(price * q.cast("double")) < F.lit(_FAST_AMOUNT))
        & (term_months == F.floor(term_months))
        & (F.abs(term_months) < F.lit(float(_MICROS)))
        & (term_months != 0)
    )
    # units = price * q / term * 1e4 = (micros * q) / (100 * term), rounded half away from zero
    n = micros * q
    d = (term_months * F.lit(100.0)).cast("long")
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    magnitude = ((a - a % b) / b).cast("long")
    fast_units = (F.signum(n) * F.signum(d)).cast("long") * magnitude
    fast = F.coalesce(fast, F.lit(False))
    # The decimal arithmetic is long. As a lambda it stays out of the generated method, which the JVM would else not compile.
    line = F.array(F.struct(price.alias("price"), quantity.alias("quantity"), term_months.alias("term")))
    exact = F.transform(line, lambda x: _decimal_contribution_units(x["price"], x["quantity"], x["term"]))[0]
    return F.when(fast, fast_units).otherwise(exact)


def to_units(amount: Column) -> Column:
    """A money double with at most four decimals as exact 1/10^4 units.

    Such a double times 10^4 lies within a tiny fraction of a whole number,
    so ``rint`` (no BigDecimal per row) recovers the units exactly.
    """
    return F.rint(amount * F.lit(float(UNITS_PER_MONEY))).cast("long")


def from_units(units: Column) -> Column:
    """1/10^4 units back to a money double (the nearest double to the exact value)."""
    return units / F.lit(float(UNITS_PER_MONEY))


def money_sum(amount: Column) -> Column:
    """Exact sum of money doubles with four decimals, returned as a double."""
    return from_units(F.sum(to_units(amount)))
