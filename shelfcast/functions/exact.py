"""Exact fixed-point arithmetic on money and quantities, as Spark SQL expression strings.

A value with few decimal places is first scaled to an integer count of its smallest unit (fixed point).
Doubles represent integers exactly up to 2^53, so fixed-point sums do not depend on row order, and a
single division of two such sums gives the double nearest to the true quotient. This matches decimal
arithmetic at the speed of primitive types. It matters downstream: a constant feature must stay
exactly constant, or min-max scaling would amplify floating-point noise into a signal.

The expressions are strings because they are applied to dozens of columns at once, and parsing one
costs a single JVM call, whereas building the same tree of ``Column`` objects costs dozens.
"""

MONEY_PLACES = 2
QUANTITY_PLACES = 3
FEATURE_PLACES = 3


def to_fixed_point(value: str, places: int) -> str:
    """Scale a value with at most ``places`` decimal places to an integer count of its smallest unit."""
    return f"rint(double({value}) * 1e{places})"


def from_fixed_point(fixed_value: str, places: int) -> str:
    """Round a fixed-point value half to even and convert it to its original unit. The result is never ``-0.0``."""
    return f"(rint({fixed_value}) / 1e{places} + 0D)"


def total(value: str, places: int) -> str:
    """Build an aggregate expression for the exact sum, treating nulls as 0."""
    return from_fixed_point(
        f"coalesce(sum({to_fixed_point(value, places)}), 0D)", places
    )


def safe_divide(dividend: str, divisor: str, places: int) -> str:
    """Divide to the double nearest the true quotient, giving null if the divisor is 0 or either value is null."""
    return f"try_divide({to_fixed_point(dividend, places)}, {to_fixed_point(divisor, places)})"


def round_half_even(value: str, places: int) -> str:
    """Round the decimal value that a double represents, using half-even (banker's) rounding.

    Most ties, such as 1.0015, are not exactly representable as doubles, and can land on either side of the
    midpoint when scaled. The double nearest to a multiple of half the smallest unit is therefore treated
    as exactly that multiple.
    """
    as_double = f"double({value})"
    half_units = f"rint({as_double} * 2e{places})"
    return from_fixed_point(
        f"if({half_units} / 2e{places} = {as_double}, {half_units} / 2, {as_double} * 1e{places})",
        places,
    )


def growth_percent(current_fixed: str, previous_fixed: str) -> str:
    """Compute the change between two fixed-point values as a rounded percentage of the current one; 0 if undefined."""
    percent_fixed = f"try_divide(({current_fixed} - {previous_fixed}) * 100e{FEATURE_PLACES}, {current_fixed})"
    return from_fixed_point(f"coalesce({percent_fixed}, 0D)", FEATURE_PLACES)
