"""Number text in the JVM's own grammar and format, as column expressions.

Records on the wire carry numbers as text. Decoding accepts exactly the
JVM's ``Double.valueOf`` / ``Long.valueOf`` grammar; encoding writes the
JVM's ``Double.toString`` layout with the fewest digits that read back to
the same double. Everything here is a built-in Spark expression, so it runs
inside whole-stage codegen with no Python on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters at or below U+0020 at either end are ignored by the JVM parser.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Decimal: digits with an optional point (at least one digit), optional exponent.
_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Hexadecimal float: 0x significand, mandatory binary exponent.
_HEX = r"0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
# Whole accepted grammar: sign, then NaN, Infinity, or a number with optional f/F/d/D suffix.
JAVA_DOUBLE_PATTERN = r"\A[+-]?(?:NaN|Infinity|(?:" + _DECIMAL + "|" + _HEX + r")[fFdD]?)\z"
# Signed 64-bit integer text: optional sign and ASCII digits only (range checked by the cast).
JAVA_LONG_PATTERN = r"\A[+-]?[0-9]+\z"


def trim_control(text: Column) -> Column:
    """Strip characters at or below U+0020 from both ends."""
    return F.regexp_replace(text, _EDGE_CONTROL, "")


def is_java_number(text: Column) -> Column:
    """True when ``text`` (already trimmed) is a double in the JVM grammar; null stays null."""
    return text.rlike(JAVA_DOUBLE_PATTERN)


def parse_java_double(text: Column) -> Column:
    """The nearest double to ``text`` under the JVM grammar, else null. Trims as the JVM does."""
    trimmed = trim_control(text)
    return F.when(is_java_number(trimmed), trimmed.try_cast("double"))


def parse_java_long(text: Column) -> Column:
    """Signed 64-bit value of ``text`` (sign and ASCII digits, nothing trimmed), else null."""
    return F.when(text.rlike(JAVA_LONG_PATTERN), text.try_cast("long"))


def _let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` computed once and bound to ``v``.

    Binding through a one-element ``transform`` keeps the expression the size
    of its text even when the optimizer inlines it (for example when a filter
    on the result is pushed down), instead of repeating ``value`` at every use.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _round_trips(candidate: Column, target: Column) -> Column:
    return candidate.try_cast("double") == target


def _sci(absv: Column, p: int) -> Column:
    return F.format_string(f"%.{p - 1}e", absv)


def _first_round_trip(candidates: list[Column], absv: Column) -> Column:
    return F.get(F.filter(F.array(*candidates), lambda c: _round_trips(c, absv)), 0)


def _significant_digits(jvm_text: Column) -> Column:
    mantissa_digits = F.regexp_replace(F.regexp_replace(jvm_text, "E.*$", ""), r"[^0-9]", "")
    return F.length(F.regexp_replace(F.regexp_replace(mantissa_digits, "^0+", ""), "0+$", ""))


def _shortest_integer(exact: Column, absv: Column) -> Column:
    """Shortest round-trip digits of an integer-valued double given exactly as a long.

    Above 2**53 every double is an integer and a long holds it exactly, so
    each length ``p`` is rounded from the exact value (half to even) rather
    than from the JVM's own digits, which may round twice.
    """
    exact_dec = exact.cast("decimal(20,0)")
    n = F.length(exact.cast("string"))

    def rounded(p: Column) -> Column:
        unit = F.pow(F.lit(10.0), F.greatest(n - p, F.lit(0))).cast("decimal(20,0)")
        rest = F.pmod(exact_dec, unit)
        base = exact_dec - rest
        up = (rest * 2 > unit) | ((rest * 2 == unit) & (F.pmod(base, unit * 2) != 0))
        return (base + F.when(up, unit).otherwise(F.lit(0))).cast("decimal(21,0)").cast("string")

    candidates = F.transform(F.sequence(F.lit(1), F.lit(17)), rounded)
    return F.get(F.filter(candidates, lambda c: _round_trips(c, absv)), 0)


def _shortest_text(absv: Column, jvm: Column, sig: Column) -> Column:
    """Text of a finite non-negative double with the fewest digits that read back.

    Only called on rows whose JVM text has 16 or more significant digits (or
    that need positional layout). Integers above 2**53 round from their exact
    value; other values try ``%e`` renderings, 15 digits first, so most take
    two or three tries.
    """
    lengths_1_15 = _first_round_trip([_sci(absv, p) for p in range(1, 16)], absv)
    by_format = (F.when(sig < 16, jvm)
                 .when(_round_trips(_sci(absv, 15), absv), lengths_1_15)
                 .when(_round_trips(_sci(absv, 16), absv), _sci(absv, 16))
                 .otherwise(_sci(absv, 17)))
    integral = (sig >= 16) & (absv >= 2.0 ** 53) & (absv < 2.0 ** 63)
    return F.when(integral, _shortest_integer(absv.cast("long"), absv)).otherwise(by_format)


def _plain(digits: Column, exponent: Column) -> Column:
    """Positional notation with at least one digit after the point."""
    int_len = exponent + 1
    whole = F.substring(F.concat(digits, F.repeat(F.lit("0"), F.greatest(int_len, F.lit(0)))), 1, int_len)
    rest = F.substring(digits, int_len + 1, F.length(digits))
    non_negative = F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(exponent >= 0, non_negative).otherwise(below_one)


def _scientific(digits: Column, exponent: Column) -> Column:
    tail = F.substring(digits, 2, F.length(digits))
    return F.concat(F.substring(digits, 1, 1), F.lit("."),
                    F.when(tail == "", F.lit("0")).otherwise(tail),
                    F.lit("E"), exponent.cast("string"))


def _layout(text: Column, scientific_outside_range: bool, absv: Column) -> Column:
    """Lay out number text (JVM or ``%e`` form) as ``d1.d2...`` digits in the wanted notation."""
    def parts(t: Column) -> Column:
        mant = F.regexp_extract(t, r"^([0-9]*\.?[0-9]*)", 1)
        e10 = F.coalesce(F.regexp_extract(t, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
        return F.struct(mant.alias("mant"), e10.alias("e10"))

    def split(p: Column) -> Column:
        mant = p["mant"]
        int_part = F.substring_index(mant, ".", 1)
        frac = F.when(F.instr(mant, ".") > 0, F.substring_index(mant, ".", -1)).otherwise(F.lit(""))
        all_digits = F.concat(int_part, frac)
        return F.struct(all_digits.alias("all"), (F.length(int_part) + p["e10"]).alias("point"))

    def digits(q: Column) -> Column:
        no_lead = F.regexp_replace(q["all"], "^0+", "")
        return F.struct(no_lead.alias("nolead"), (q["point"] - F.length(q["all"]) + F.length(no_lead) - 1).alias("x"))

    def finish(r: Column) -> Column:
        return _let(F.regexp_replace(r["nolead"], "0+$", ""), lambda d: _let(
            F.when(d == "", F.lit(0)).otherwise(r["x"]), lambda x: _arrange(
                F.when(d == "", F.lit("0")).otherwise(d), x, scientific_outside_range, absv)))

    return _let(text, lambda t: _let(parts(t), lambda p: _let(split(p), lambda q: _let(digits(q), finish))))


def _arrange(digits: Column, exponent: Column, scientific_outside_range: bool, absv: Column) -> Column:
    if not scientific_outside_range:
        return _plain(digits, exponent)
    plain_range = (absv == 0) | ((absv >= 1e-3) & (absv < 1e7))
    return F.when(plain_range, _plain(digits, exponent)).otherwise(_scientific(digits, exponent))


def _number_text(v: Column, scientific_outside_range: bool) -> Column:
    """Shortest round-trip text of ``v``; see ``java_double_text`` and ``plain_decimal_text``.

    The JVM's own ``toString`` already has the ``Double.toString`` layout and
    is shortest except on some values where it writes 16 or more significant
    digits and one digit fewer would still read back. So most rows take it
    as is. Only the others (and, for positional text, values the JVM writes
    with an exponent) are rebuilt, inside lambdas that run on those rows
    alone.
    """
    def text(a: Column) -> Column:
        jvm = a.cast("string")
        sig = F.when(F.length(jvm) >= 17, _significant_digits(jvm)).otherwise(F.lit(0))
        # 16 or more digits: shorter only if one digit fewer still reads back
        # (one formatted probe); 18 digits are always too many.
        shorter = (F.when(sig == 16, _round_trips(_sci(a, 15), a))
                   .when(sig == 17, _round_trips(_sci(a, 16), a))
                   .otherwise(F.lit(True)))
        # Integers above 2**53 always take the exact path: the formatter's
        # probe rounds the JVM's digits twice and may miss a shorter form.
        integral = (a >= 2.0 ** 53) & (a < 2.0 ** 63)
        needs = (sig >= 16) & (shorter | integral)
        if not scientific_outside_range:
            needs = needs | jvm.contains("E")
        finite = ~F.isnan(a) & (a != float("inf"))
        sign = F.when(v.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
        rebuilt = F.concat(sign, _layout(_shortest_text(a, jvm, sig), scientific_outside_range, a))
        return F.when(F.coalesce(finite & needs, F.lit(False)), rebuilt).otherwise(v.cast("string"))

    # Not bound through a lambda: that would interpret every row. ``v`` is
    # normally a column, so repeating it costs nothing.
    return text(F.abs(v))


def java_double_text(v: Column) -> Column:
    """``Double.toString`` layout with shortest digits: 21.37, -0.0, 1.0E-4, 1.0E15, NaN."""
    return _number_text(v, scientific_outside_range=True)


def plain_decimal_text(v: Column) -> Column:
    """Shortest digits in positional notation, no exponent: 2.0, -0.5, 0.0001."""
    return _number_text(v, scientific_outside_range=False)


def with_java_double_text(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: ``java_double_text`` of column ``value``."""
    return df.withColumn(out, java_double_text(F.col(value)))


def with_plain_decimal_text(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: ``plain_decimal_text`` of column ``value``."""
    return df.withColumn(out, plain_decimal_text(F.col(value)))
