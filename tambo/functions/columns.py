"""Column expressions shared by the jobs. All run inside the JVM (codegen).

The aggregates here follow the null rules of the monthly rollup: a missing
volume makes the total unknown, and a missing price on a row that carries
volume makes the weighted price unknown. Spark's plain ``sum`` would skip those
rows and return a confident but wrong number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard run-name prefix and its report label.
RUN_PREFIX = "Pronostico datos"
RUN_LABEL = "Pronóstico"
# Label of the actuals in the consolidated report.
ACTUAL_LABEL = "Dato Real"


def col(c: str | Column) -> Column:
    """A Column from a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col(d), "month")


def week_monday(d: str | Column) -> Column:
    """The Monday on or before a date (ISO weeks start on Monday)."""
    return F.date_trunc("week", col(d)).cast("date")


def days_in_month(period: str | Column) -> Column:
    """Calendar days of the month (29 in a leap February)."""
    return F.dayofmonth(F.last_day(col(period)))


def replace_first(c: str | Column, old: str, new: str) -> Column:
    """Replace only the first occurrence of the literal ``old``.

    ``regexp_replace`` replaces every match; ``overlay`` at ``instr`` touches
    exactly one. Matching is case-sensitive.
    """
    c = col(c)
    pos = F.instr(c, old)
    return F.when(pos > 0, F.overlay(c, F.lit(new), pos, F.lit(len(old)))).otherwise(c)


def run_label(run_name: str | Column) -> Column:
    """Report label of a stored run name."""
    return replace_first(run_name, RUN_PREFIX, RUN_LABEL)


def rollup_aggs(volume: str | Column = "volume", price: str | Column = "price") -> list[Column]:
    """Partial aggregates for a volume total and a volume-weighted price.

    They combine map-side, so a group of any size costs a few numbers per task.
    Finish with :func:`rollup_finish`.
    """
    v, p = col(volume), col(price)
    nonzero = v != 0
    return [
        F.sum(v).alias("_vol_sum"),
        F.count_if(v.isNull()).alias("_vol_nulls"),
        F.sum(F.when(nonzero, p * v)).alias("_pv_sum"),
        F.sum(F.when(nonzero, v)).alias("_vol_nz"),
        F.count_if(nonzero & p.isNull()).alias("_price_nulls"),
    ]


def rollup_finish(period: str | Column = "period") -> list[Column]:
    """``volume``, ``avg_price`` and ``daily_volume`` from :func:`rollup_aggs`."""
    unknown_volume = F.col("_vol_nulls") > 0
    volume = F.when(~unknown_volume, F.col("_vol_sum"))
    price = F.when(
        ~unknown_volume & (F.col("_price_nulls") == 0),
        F.try_divide(F.col("_pv_sum"), F.col("_vol_nz")),
    )
    return [
        volume.alias("volume"),
        price.alias("avg_price"),
        F.try_divide(volume, days_in_month(period)).alias("daily_volume"),
    ]


def is_decimal_text(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number (no exponent)."""
    return F.trim(col(c)).rlike(r"^-?[0-9]+(\.[0-9]+)?$")


def safe_double(c: str | Column) -> Column:
    """Trimmed text as a double, null when it is not a number."""
    return F.try_cast(F.trim(col(c)), "double")


def shortest_sci_text(c: str | Column) -> Column:
    """Scientific text with the fewest significant digits that reads back exactly.

    Tries 1 to 17 significant digits and keeps the first that round-trips.
    Select it into its own column before :func:`plain_number_text`, so the
    search runs once per value.
    """
    x = col(c)
    tries = [F.when(F.format_string(f"%.{p}e", x).try_cast("double") == x, F.format_string(f"%.{p}e", x)) for p in range(17)]
    return F.when(x.isNotNull() & ~F.isnan(x), F.coalesce(*tries))


def plain_number_text(sci: str | Column, decimal_mark: str = ",") -> Column:
    """Plain decimal text (never exponent form) from :func:`shortest_sci_text`."""
    sci = col(sci)
    neg = F.when(F.startswith(sci, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    raw = F.regexp_replace(F.regexp_extract(sci, r"^-?([0-9.]+)e", 1), r"\.", "")
    digits = F.regexp_replace(raw, "0+$", "")
    point = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int") + 1
    k = F.length(digits)
    body = (
        F.when(k == 0, F.lit("0"))
        .when(point >= k, F.concat(digits, F.repeat(F.lit("0"), point - k)))
        .when(point > 0, F.concat(F.substring(digits, F.lit(1), point), F.lit(decimal_mark), F.substring(digits, point + 1, F.lit(10_000))))
        .otherwise(F.concat(F.lit("0" + decimal_mark), F.repeat(F.lit("0"), -point), digits))
    )
    return F.when(sci.isNotNull(), F.concat(F.when(k == 0, F.lit("")).otherwise(neg), body))


def csv_text(c: str | Column, sep: str = ";") -> Column:
    """Quote text holding the separator, a quote or a line break (quotes doubled)."""
    x = col(c)
    quoted = F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(x.rlike(f'[{sep}"\r\n]'), quoted).otherwise(x)


# Rational approximation of the standard normal quantile (after Acklam):
# coefficients of the central region (A, B) and of the tails (C, D), and the
# probability where the tails begin.
PROBIT_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
PROBIT_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01)
PROBIT_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549671010388333e00, 4.374664141464968e00, 2.938163982698783e00)
PROBIT_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
PROBIT_LOW = 0.02425


def _horner(coefs, x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: str | Column) -> Column:
    """Standard normal quantile of a probability in (0, 1).

    Relative error is below 1e-8 for 0.02425 <= p <= 0.97575 and below 1e-5
    in the tails, ample for Q-Q plot positions.
    """
    p = col(p)
    q_low = F.sqrt(-2 * F.log(p))
    q_high = F.sqrt(-2 * F.log(1 - p))
    tail_low = _horner(PROBIT_C, q_low) / (_horner(PROBIT_D, q_low) * q_low + 1)
    tail_high = -_horner(PROBIT_C, q_high) / (_horner(PROBIT_D, q_high) * q_high + 1)
    q = p - 0.5
    r = q * q
    central = _horner(PROBIT_A, r) * q / (_horner(PROBIT_B, r) * r + 1)
    return (
        F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
        .when(p < PROBIT_LOW, tail_low)
        .when(p > 1 - PROBIT_LOW, tail_high)
        .otherwise(central)
    )
