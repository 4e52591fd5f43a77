"""Code lists of the action log and profiles, as column expressions.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the row path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# action_type codes.
CLICK = 0
CART = 1
PURCHASE = 2
FAVOURITE = 3
ACTION_CODES = (CLICK, CART, PURCHASE, FAVOURITE)

# age_range codes and the labelled bands they fall into; 7 and 8 share a band.
AGE_BANDS = {
    1: "<18",
    2: "[18,24]",
    3: "[25,29]",
    4: "[30,34]",
    5: "[35,39]",
    6: "[40,49]",
    7: ">=50",
    8: ">=50",
}
KNOWN_AGE_CODES = tuple(AGE_BANDS)
YOUNG_AGE_CODES = (1, 2, 3)
UNKNOWN_BAND = "unknown"

# gender codes with a known value.
GENDER_LABELS = {0: "female", 1: "male"}
KNOWN_GENDER_CODES = tuple(GENDER_LABELS)

# Days per month with February at 29, so any year's calendar day is valid.
DAYS_IN_MONTH = (31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_engagement(action="action_type") -> Column:
    """A cart, purchase, favourite or any other non-click code; null is not one."""
    a = col_of(action)
    return a.isNotNull() & (a != CLICK)


def is_engagement_or_unknown(action="action_type") -> Column:
    """Anything but a click: rows with a null action count as well."""
    return ~col_of(action).eqNullSafe(CLICK)


def is_action(code: int, action="action_type") -> Column:
    return col_of(action).eqNullSafe(code)


def age_band(age="age_range", other=None) -> Column:
    """Band label of an age code; codes outside 1..8 map to ``other`` (null by default)."""
    a = col_of(age)
    expr = None
    for code, label in AGE_BANDS.items():
        expr = F.when(a == code, F.lit(label)) if expr is None else expr.when(a == code, F.lit(label))
    return expr.otherwise(F.lit(other))


def gender_label(gender="gender") -> Column:
    g = col_of(gender)
    return F.when(g == 0, F.lit(GENDER_LABELS[0])).when(g == 1, F.lit(GENDER_LABELS[1]))


def is_known_age(age="age_range") -> Column:
    return col_of(age).between(1, 8)


def is_known_gender(gender="gender") -> Column:
    return col_of(gender).isin(*KNOWN_GENDER_CODES)


def is_calendar_mmdd(text: Column) -> Column:
    """True when ``text`` is four ASCII digits MMDD naming a calendar day (Feb up to 29)."""
    month = F.substring(text, 1, 2).try_cast("int")
    day = F.substring(text, 3, 2).try_cast("int")
    days = F.array(*[F.lit(d) for d in DAYS_IN_MONTH])
    return F.coalesce(
        text.rlike(r"^[0-9]{4}\z")
        & month.between(1, 12)
        & (day >= 1)
        & (day <= F.try_element_at(days, month)),
        F.lit(False),
    )


def day_of(time_stamp="time_stamp") -> Column:
    """The action's day as ``MMDD`` text, or null when the stamp does not name one.

    The stamp is trimmed of spaces first; empty, short, long and impossible
    dates give null.
    """
    t = F.btrim(col_of(time_stamp), F.lit(" "))
    return F.when(is_calendar_mmdd(t), t)


def round_half_up(numerator: str, denominator: str, digits: int = 4) -> Column:
    """numerator / denominator rounded half up to ``digits`` decimals, in exact integer arithmetic.

    Both arguments name non-negative integer columns. Floating-point rounding
    of a ratio such as 57/800 can fall either side of the half; integer
    division of the scaled ratio cannot. A zero denominator gives null.
    """
    scale = 10**digits
    n = f"CAST(`{numerator}` AS BIGINT)"
    d = f"CAST(`{denominator}` AS BIGINT)"
    return F.expr(
        f"CASE WHEN {d} > 0 THEN (({n} * {2 * scale} + {d}) div ({d} * 2)) / {float(scale)}D END"
    )
