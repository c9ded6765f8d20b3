"""Column expressions that decode the text fields of simulator output.

Every decoder is a plain Catalyst expression (regular expressions, casts,
higher-order array functions), so decoding stays inside whole-stage code
generation and never leaves the JVM.  Each returns null where the text does
not decode; callers turn that null into an ``error`` column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as the simulator writes it: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# hh:mm:ss:mmm or hh:mm:ss:mmm:r; every field an unsigned number.
_FIELD = r"([0-9]+(?:\.[0-9]+)?)"
TIME_PATTERN = rf"^{_FIELD}:{_FIELD}:{_FIELD}:{_FIELD}(?::{_FIELD})?$"

SCALAR_PATTERN = rf"^{NUMBER}$"
TUPLE_PATTERN = rf"^\[\s*{NUMBER}(?:\s*,\s*{NUMBER})*\s*\]$"

# name(n) or name(a,b,...)(n), with two coordinates or more
ADDRESS_PATTERN = r"^([^()\s,]+)(?:\((-?[0-9]+(?:,-?[0-9]+)+)\))?\(([0-9]+)\)$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A control character that never occurs in simulator text; see split_on.
_SEPARATOR = "\u001f"


def split_on(c: Column | str, pattern: str) -> Column:
    """Split text on every match of the regular expression ``pattern``.

    Same result as ``split(c, pattern)``.  Spark's ``split`` hands a
    multi-character pattern to ``String.split``, which compiles it again for
    every row; ``regexp_replace`` compiles a constant pattern once, and a
    split on one plain character needs no pattern at all.
    """
    return F.split(F.regexp_replace(_as_column(c), pattern, _SEPARATOR), _SEPARATOR)


# Whitespace trimmed from both ends of a line: blank, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def computed_once(df, columns: list[Column]):
    """Select ``columns`` so that later filters test the computed values.

    Catalyst pushes a filter below the projection that computes its
    columns by copying their expressions into the filter; for decoders that
    doubles the work and can push generated code past the size Janino
    compiles, which drops the whole stage to interpreted evaluation.  The
    columns are emitted by a one-row ``inline`` generator instead; filters
    on generator output stay above it, so each decoder runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (blanks, tabs, carriage returns)."""
    return F.btrim(_as_column(c), F.lit(WHITESPACE))


# The same grammar with whole-number fields only, the common case.
INTEGRAL_TIME_PATTERN = r"^[0-9]+:[0-9]+:[0-9]+:[0-9]+(?::[0-9]+)?\z"
# Microseconds per unit of each time field: hours, minutes, seconds,
# milliseconds, and the fifth field, which weighs as milliseconds.
TIME_FIELD_MICROS = (3_600_000_000, 60_000_000, 1_000_000, 1_000, 1_000)


def decode_time(c: Column | str) -> Column:
    """Elapsed-time text to microseconds since the run start, as a long.

    Seconds are ``3600h + 60m + s + mmm/1000 + r/1000``; the fifth field is
    optional and weighs the same as milliseconds.  Whole-number fields are
    summed in long arithmetic (null on overflow); a field with a fraction
    switches to decimal arithmetic rounded half-up to one microsecond, so no
    binary floating-point error can move a time across a report boundary.
    Whole-number fields are cut at the colons, which is much faster than a
    regular expression for each.
    """
    text = _as_column(c)

    def whole(i: int) -> Column:
        field = F.split_part(text, F.lit(":"), F.lit(i + 1))
        return F.try_multiply(field.try_cast("long"), F.lit(TIME_FIELD_MICROS[i]))

    long_micros = F.try_add(
        F.try_add(F.try_add(whole(0), whole(1)), F.try_add(whole(2), whole(3))),
        F.coalesce(whole(4), F.lit(0).cast("long")),
    )

    def part(i: int) -> Column:
        return F.regexp_extract(text, TIME_PATTERN, i + 1).try_cast("decimal(24,6)")

    r = F.coalesce(part(4), F.lit(0).cast("decimal(24,6)"))
    decimal_micros = (
        part(0) * TIME_FIELD_MICROS[0]
        + part(1) * TIME_FIELD_MICROS[1]
        + part(2) * TIME_FIELD_MICROS[2]
        + part(3) * TIME_FIELD_MICROS[3]
        + r * TIME_FIELD_MICROS[4]
    )
    # Tested first, the sum is computed for every row, and so its text is cut once for all fields.
    return F.when(long_micros.isNotNull() & text.rlike(INTEGRAL_TIME_PATTERN), long_micros).when(
        text.rlike(TIME_PATTERN), F.round(decimal_micros, 0).try_cast("long")
    )


def decode_value(c: Column | str) -> Column:
    """Scalar or bracketed tuple text to ``struct(value array<double>, is_tuple)``.

    A plain number becomes a one-element array with ``is_tuple`` false; a
    bracketed, comma-separated list of one or more numbers becomes the array
    with ``is_tuple`` true.  Anything else gives a null struct.
    """
    text = _as_column(c)
    # The cast ignores blanks around a number.
    tuple_values = F.split(F.btrim(text, F.lit("[]" + WHITESPACE)), ",").try_cast("array<double>")
    return (
        F.when(
            text.rlike(SCALAR_PATTERN),
            F.struct(F.array(text.try_cast("double")).alias("value"), F.lit(False).alias("is_tuple")),
        ).when(
            text.rlike(TUPLE_PATTERN),
            F.struct(tuple_values.alias("value"), F.lit(True).alias("is_tuple")),
        )
    )


def decode_address(c: Column | str) -> Column:
    """Model address text to ``struct(name, coords array<int>, instance int)``.

    ``desk(01)`` gives name ``desk``, null coordinates and instance 1;
    ``panel(3,4,0)(12)`` gives ``panel``, ``[3, 4, 0]`` and 12.  Text of any
    other shape gives a null struct.
    """
    text = _as_column(c)
    coords_text = F.regexp_extract(text, ADDRESS_PATTERN, 2)
    coords = F.when(
        coords_text != "",
        F.split(coords_text, ",").try_cast("array<int>"),
    )
    return F.when(
        text.rlike(ADDRESS_PATTERN),
        F.struct(
            F.regexp_extract(text, ADDRESS_PATTERN, 1).alias("name"),
            coords.alias("coords"),
            F.regexp_extract(text, ADDRESS_PATTERN, 3).try_cast("int").alias("instance"),
        ),
    )


def element(values: Column | str, i: int) -> Column:
    """The i-th (0-based) element of an array, null when it is too short."""
    return F.get(_as_column(values), i)


def plain_decimal(c: Column | str) -> Column:
    """A double as plain decimal text: the shortest digits that read back as
    the same double, never an exponent, and ``.0`` after whole numbers.

    Spark's own double-to-string cast already yields the shortest round-trip
    digits; this rewrites its scientific form (used below 1e-3 and from 1e7)
    into positional notation by moving the decimal point.
    """
    s = _as_column(c).cast("string")
    sci = r"^(-?)([0-9]+)\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    int_part = F.regexp_extract(s, sci, 2)
    frac = F.regexp_replace(F.regexp_extract(s, sci, 3), "0+$", "")
    digits = F.concat(int_part, frac)
    point = F.length(int_part) + F.regexp_extract(s, sci, 4).cast("int")
    n = F.length(digits)
    expanded = (
        F.when(point <= 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(sign, digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(sign, F.substring(digits, F.lit(1), point), F.lit("."),
                            F.substring(digits, point + 1, n)))
    )
    return F.when(s.rlike(sci), expanded).otherwise(s)
