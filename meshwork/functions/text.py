"""Column expressions for the two text formats and the number format of the sinks.

Everything here is built from Spark's own expressions, so parsing and printing stay
inside the JVM and run on every executor in parallel.

Line formats
------------
* matrix line: ``i,j,v`` — two 64-bit integers and a decimal number, white space (spaces,
  tabs) allowed around each field, fields after the third ignored.
* adjacency line: ``id,n1,n2,...`` — one or more 64-bit integers, white space allowed around
  each, one trailing comma tolerated; the first integer is the vertex, the rest its neighbors.

A line that does not fit its format parses to null; callers decide whether that fails the
job or sends the line to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One 64-bit integer field: optional sign and digits, spaces or tabs around it.
INTEGER_FIELD = r"^[ \t]*[+-]?[0-9]+[ \t]*$"
# One decimal field: sign, digits with an optional point, optional exponent.
DECIMAL_FIELD = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"


def positive_zero(v: Column) -> Column:
    """Turn -0.0 into 0.0 and leave every other value alone."""
    return F.when(v == F.lit(0.0), F.lit(0.0)).otherwise(v)


def _integer(field: Column) -> Column:
    """The field as a bigint, or null when it is not a 64-bit integer."""
    return F.when(field.rlike(INTEGER_FIELD), field.try_cast("bigint"))


def adjacency_ids(line: Column) -> Column:
    """``array<bigint>`` of every integer on an adjacency line, or null if the line is invalid.

    One trailing comma is dropped first; every remaining comma-separated field must be a
    64-bit integer (so blank lines, empty fields, fractions and overflowing ids fail).
    """
    body = F.regexp_replace(line, r",\z", "")
    ids = F.transform(F.split(body, ",", -1), _integer)
    return F.when(F.forall(ids, lambda x: x.isNotNull()), ids)


def matrix_entry(line: Column) -> Column:
    """``struct<i bigint, j bigint, v double>`` of a matrix line, or null if the line is invalid.

    -0.0 is read as 0.0.
    """
    parts = F.split(line, ",", -1)
    f_i, f_j, f_v = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    i, j = _integer(f_i), _integer(f_j)
    v = F.when(f_v.rlike(DECIMAL_FIELD), f_v.try_cast("double"))
    ok = (F.size(parts) >= 3) & i.isNotNull() & j.isNotNull() & v.isNotNull()
    return F.when(ok, F.struct(i.alias("i"), j.alias("j"), positive_zero(v).alias("v")))


def _layout(negative: Column, digits: Column, exponent: Column, plain: Column) -> Column:
    """Lay out significant ``digits`` (no trailing zeros) with decimal ``exponent`` the JVM way."""
    frac_sci = F.when(F.length(digits) > 1, F.substring(digits, 2, 1000)).otherwise(F.lit("0"))
    sci = F.concat(F.substring(digits, 1, 1), F.lit("."), frac_sci, F.lit("E"), exponent.cast("string"))
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    int_part = F.substring(padded, F.lit(1), exponent + 1)
    frac_part = F.substring(padded, exponent + 2, 1000)
    frac_part = F.when(frac_part == "", F.lit("0")).otherwise(frac_part)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    fixed = F.when(exponent >= 0, F.concat(int_part, F.lit("."), frac_part)).otherwise(small)
    body = F.when(plain, fixed).otherwise(sci)
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)


def double_text(v: Column) -> Column:
    """Print a double as the shortest decimal that reads back to the same value.

    Layout follows the JVM's ``Double.toString``: plain notation with at least one digit after
    the point for magnitudes in [1e-3, 1e7), otherwise ``d.dddE<exp>``; zero prints ``0.0``
    (also for -0.0), NaN and infinities print ``NaN`` and ``Infinity``.

    Spark's own cast already has this layout but, on JDK 17, may emit one digit too many
    (``1.0E23`` prints as ``9.999999999999999E22``). The cast is kept when no shorter digit
    string round-trips (the common case, one extra check per row); otherwise the shortest
    significant-digit count is searched with ``printf('%.Ne')``, which rounds exactly.
    """
    cast = v.cast("string")
    mantissa = F.regexp_replace(F.regexp_replace(cast, r"E.*$|[-.]", ""), r"^0+|0+$", "")
    n_digits = F.length(mantissa)

    def sci(k: Column) -> Column:
        return F.printf(F.concat(F.lit("%."), (k - 1).cast("string"), F.lit("e")), F.abs(v))

    def round_trips(k: Column) -> Column:
        return sci(k).cast("double") == F.abs(v)

    shorter = (n_digits > 1) & round_trips(n_digits - 1)
    k_min = F.array_min(F.filter(F.sequence(F.lit(1), F.lit(17)), round_trips))
    best = sci(k_min)
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(best, "e", 1), r"\.", ""), r"(?<=.)0+$", "")
    exponent = F.substring_index(best, "e", -1).cast("int")
    plain = (F.abs(v) >= F.lit(1e-3)) & (F.abs(v) < F.lit(1e7))
    rebuilt = _layout(v < 0, digits, exponent, plain)
    special = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v == F.lit(0.0), F.lit("0.0"))
        .when(special | ~shorter, cast)
        .otherwise(rebuilt)
    )


def sorted_matrix_line(i: Column, j: Column, v: Column) -> Column:
    """``i , j<TAB>,v`` — the line format of the sorted product output."""
    return F.concat(i.cast("string"), F.lit(" , "), j.cast("string"), F.lit("\t,"), double_text(v))


def tuple_matrix_line(i: Column, j: Column, v: Column) -> Column:
    """``(i,j,v)`` — the line format of the unordered product output."""
    return F.concat(F.lit("("), i.cast("string"), F.lit(","), j.cast("string"), F.lit(","), double_text(v), F.lit(")"))


def size_line(component: Column, size: Column) -> Column:
    """``component<TAB>,size`` — the line format of the component size report."""
    return F.concat(component.cast("string"), F.lit("\t,"), size.cast("string"))
