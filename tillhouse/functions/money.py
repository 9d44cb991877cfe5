"""Monetary arithmetic with exact, order-independent sums.

Spark decimals have a maximum precision of 38 digits, and a product or sum that needs more loses scale
or overflows to null. An amount is therefore a struct: its ``whole`` part rounded down, its ``fraction``
to 18 decimal places, and an ``excess`` double for anything those cannot hold. This keeps digits beyond
the 18th place, and amounts of 1e26 or more, from being dropped.

Values that are only compared or passed through do not need this representation and are read as doubles.
"""

MONEY_TYPE = "struct<whole:decimal(38,0),fraction:decimal(28,18),excess:double>"

_DECIMAL_SCALE = 18
# Up to 1e12 amounts below this limit can be summed without overflow.
_EXACT_AMOUNT_LIMIT = "1e26"


def money(text: str, times: str = "1") -> str:
    """Parse a decimal string into a money struct, multiplied by the integer ``times``."""
    sign = f"IF(startswith({text}, '-'), '-0.', '0.')"
    digits = f"split_part({text}, '.', 2)"
    factor = f"CAST({times} AS decimal(19,0))"
    approx = f"try_cast({text} AS double) * {times}"
    whole = f"try_cast(substring_index({text}, '.', 1) AS decimal(38,0)) * {factor}"
    fraction = f"try_cast(concat({sign}, left({digits}, {_DECIMAL_SCALE})) AS decimal({_DECIMAL_SCALE},{_DECIMAL_SCALE})) * {factor}"
    excess = f"try_cast(concat({sign}, substr({digits}, {_DECIMAL_SCALE + 1}), 'e-{_DECIMAL_SCALE}') AS double) * {times} + 0D"
    return f"""CASE WHEN {times} = 0 THEN {_build_money_struct("0", "0BD", "0D")}
                    WHEN abs({approx}) >= {_EXACT_AMOUNT_LIMIT} THEN {_build_money_struct("0", "0BD", approx)}
                    ELSE {_build_money_struct(whole, fraction, excess)} END"""


def double_to_money(number: str, times: str) -> str:
    """Convert a double's shortest round-trip decimal to a money struct, multiplied by the integer ``times``."""
    decimal = f"try_cast({number} AS decimal(34,{_DECIMAL_SCALE}))"
    factor = f"CAST({times} AS decimal(19,0))"
    exact = _build_money_struct(
        f"floor({decimal}) * {factor}",
        f"CAST(pmod({decimal}, 1) AS decimal(18,18)) * {factor}",
        "0D",
    )
    is_representable = f"double({decimal}) = {number} AND abs({number} * {times}) < {_EXACT_AMOUNT_LIMIT}"
    return f"IF({is_representable}, {exact}, {_build_money_struct('0', '0BD', f'{number} * {times}')})"


def money_sum(amount: str, window: str = "") -> str:
    """Sum amounts as an aggregate or over ``window``, returning zero if there are none."""
    return _build_money_struct(
        *(
            f"coalesce(sum(({amount}).{part}) {window}, 0)"
            for part in ("whole", "fraction", "excess")
        )
    )


def total(amount: str) -> str:
    """Sum amounts as an aggregate and convert the result to a double."""
    return money_to_double(money_sum(amount))


def apply_sign(amount: str, sign: str) -> str:
    """Negate ``amount`` where ``sign`` is negative."""
    return f"IF({sign} < 0, {_build_money_struct(f'-{amount}.whole', f'-{amount}.fraction', f'-{amount}.excess')}, {amount})"


def differ_by_at_least(left: str, right: str, threshold: str) -> str:
    """Check whether two amounts differ by at least ``threshold``, a decimal literal."""
    whole, fraction, excess = (
        f"({left}.{part} - {right}.{part})" for part in ("whole", "fraction", "excess")
    )
    exact = f"try_cast({whole} AS decimal(17,0)) + {fraction}"
    above, below = (
        f"coalesce(double({exact} {sign} {threshold}BD), double({whole})) + {excess}"
        for sign in "-+"
    )
    return f"({above} >= 0 OR {below} <= 0)"


def money_to_double(amount: str) -> str:
    """Convert a money struct to the nearest double."""
    exact = f"try_cast(({amount}).whole AS decimal(19,0)) + ({amount}).fraction"
    return f"(coalesce(double({exact}), double(({amount}).whole)) + ({amount}).excess)"


def _build_money_struct(whole: str, fraction: str, excess: str) -> str:
    """Build a money struct, carrying the integer part of ``fraction`` into ``whole``."""
    return f"CAST(struct({whole} + floor({fraction}), pmod({fraction}, 1), {excess}) AS {MONEY_TYPE})"
