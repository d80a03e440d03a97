"""Column expressions used by the checks and the load rules.

Every function here returns a built-in Spark ``Column``: the work stays in the JVM,
inside whole-stage code generation, and is safe with ANSI mode on or off (no implicit
casts that could throw, ``try_cast`` where text becomes a number).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values that count as missing once trimmed of spaces and upper-cased.
MISSING_TOKENS = ("", "NULL", "NONE", "NA")

# Default pattern of the pattern check: the value starts with an ASCII letter.
LEADING_LETTER = "^[A-Za-z]"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def wider_number(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The type that holds the numbers of both types (None: one is no number, or no type does)."""
    if not (is_numeric(a) and is_numeric(b)):
        return None
    if isinstance(a, (T.FloatType, T.DoubleType)) or isinstance(b, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
    sizes = [(t.precision - t.scale, t.scale) if isinstance(t, T.DecimalType) else (digits[type(t)], 0) for t in (a, b)]
    whole, scale = (max(part) for part in zip(*sizes))
    return T.DecimalType(whole + scale, scale) if whole + scale <= 38 else None


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Value as text for cross-type comparison.

    Text stays unchanged; integers and decimals are written as plain digits without
    leading zeros (Spark's cast of a decimal(10,0) never uses an exponent).
    """
    if is_string(dtype):
        return c
    return c.cast("string")


def pack_texts(texts: Sequence[Column]) -> Column:
    """All ``texts`` as one text, for rows that are shuffled: it takes much less room than many short columns.

    Packed texts are equal, or one is smaller, just as the texts are by code point, the first
    first and NULL lowest. ``unpack_texts`` gives the texts back.
    """
    escaped = [F.replace(F.replace(c, F.lit("\x01"), F.lit("\x01\x02")), F.lit("\x00"), F.lit("\x01\x01")) for c in texts]
    return F.concat_ws("\x00", *[F.coalesce(F.concat(F.lit("\x02"), c), F.lit("\x01")) for c in escaped])


def unpack_texts(packed: Column, number: int) -> list[Column]:
    """The texts, ``number`` in all, that ``pack_texts`` has packed."""
    # Splitting would replace bytes that are no UTF-8; cutting leaves them as they are.
    parts = [F.substring_index(F.substring_index(packed, "\x00", i + 1), "\x00", -1) for i in range(number)]
    escaped = [F.when(part != "\x01", F.substring(part, 2, 2**31 - 1)) for part in parts]
    return [F.replace(F.replace(c, F.lit("\x01\x01"), F.lit("\x00")), F.lit("\x01\x02"), F.lit("\x01")) for c in escaped]


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only (tabs and no-break spaces stay)."""
    return F.trim(c)


def is_missing(c: Column, dtype: T.DataType, match: str = "token") -> Column:
    """True when a value is missing.

    ``match="token"``: NULL, or text that trimmed of spaces and upper-cased is one of
    ``MISSING_TOKENS``. ``match="contains"``: NULL, empty text, text containing ``None``
    (exact case), or containing ``NULL`` or ``NA`` in any case. Floating-point NaN counts
    as missing; other non-text types are missing only when NULL.
    """
    missing = c.isNull()
    if is_string(dtype):
        if match == "token":
            missing = missing | F.upper(trim_spaces(c)).isin(*MISSING_TOKENS)
        elif match == "contains":
            up = F.upper(c)
            missing = missing | (c == F.lit("")) | c.contains("None") | up.contains("NULL") | up.contains("NA")
        else:
            raise ValueError(f"unknown match mode {match!r}; use 'token' or 'contains'")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        missing = missing | F.isnan(c)
    return F.coalesce(missing, F.lit(False))


def fails_pattern(c: Column, pattern: str = LEADING_LETTER) -> Column:
    """True for non-NULL values that do not match ``pattern`` (NULL passes)."""
    return F.coalesce(c.isNotNull() & ~c.rlike(pattern), F.lit(False))


def typed_literal(value, dtype: T.DataType) -> Column:
    """A literal of the column's own type (NULL if text does not fit it), so the column is never cast."""
    lit = F.lit(value)
    if isinstance(value, str) and not is_string(dtype):
        return lit.try_cast(dtype)
    return lit.cast(dtype)


def bound_literal(value, dtype: T.DataType) -> Column:
    """A range bound; beside a numeric column it keeps its decimals, and text that is no number raises."""
    if not is_numeric(dtype):
        return F.lit(value).cast(dtype)
    try:
        number = Decimal(str(value).strip())
    except InvalidOperation:
        number = Decimal("NaN")
    if not number.is_finite():
        raise ValueError(f"range bound {value!r} is no number")
    # A float column holds 0.1 less exactly than a double does, so bounds take the column's type.
    return F.lit(float(number)).cast(dtype) if isinstance(dtype, (T.FloatType, T.DoubleType)) else F.lit(number)


def fails_range(c: Column, dtype: T.DataType, low=None, high=None) -> Column:
    """True for non-NULL values below ``low`` or above ``high`` (both inclusive bounds).

    NaN is greater than every number, so it fails an upper bound.
    """
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < bound_literal(low, dtype))
    if high is not None:
        cond = cond | (c > bound_literal(high, dtype))
    return F.coalesce(c.isNotNull() & cond, F.lit(False))


def fails_allowed(c: Column, dtype: T.DataType, allowed) -> Column:
    """True for non-NULL values not exactly equal to one of ``allowed``.

    An allowed value that does not fit the column's type equals no value of the column.
    """
    values = [typed_literal(v, dtype) for v in allowed]
    if not values:
        return c.isNotNull()
    return c.isNotNull() & ~F.coalesce(c.isin(*values), F.lit(False))


def key_fingerprint(*parts: tuple[Column, T.DataType]) -> Column:
    """SHA-256 hex of a composite key, equal exactly when the keys are equal.

    Each part is written as ``N`` when NULL, else ``V<length>:<text>``, so (1, '23') and
    (12, '3') differ, NULL differs from empty text, and the result is never NULL.
    """
    pieces = []
    for c, dtype in parts:
        text = as_text(c, dtype)
        pieces.append(
            F.when(c.isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.sha2(F.concat_ws("", *pieces), 256)


def digits_only(c: Column, min_len: int, max_len: int) -> Column:
    """True when the whole text is min_len..max_len ASCII digits (NULL gives False)."""
    return F.coalesce(c.rlike(rf"^[0-9]{{{min_len},{max_len}}}\z"), F.lit(False))


def identifier_to_decimal(c: Column, dtype: T.DataType) -> Column:
    """decimal(10,0) of the text trimmed of spaces when it is 1-10 ASCII digits, else NULL."""
    if isinstance(dtype, T.DecimalType) or is_numeric(dtype):
        return c.cast(T.DecimalType(10, 0))
    t = trim_spaces(c)
    return F.when(digits_only(t, 1, 10), t.try_cast(T.DecimalType(10, 0)))


def upper_text(c: Column) -> Column:
    return F.upper(c)


def strip_phone_signs(c: Column) -> Column:
    """Remove every '+' and '-'; dots, brackets and extensions stay."""
    return F.translate(c, "+-", "")


def pad_cut(c: Column, width: int = 8, fill: str = "0") -> Column:
    """Right-pad with ``fill`` to ``width`` characters; longer text is cut to ``width``."""
    return F.rpad(c, width, fill)


def pad_no_cut(c: Column, width: int = 8, fill: str = "0") -> Column:
    """Append ``fill`` until ``width`` characters; text of ``width`` or more is unchanged."""
    return F.concat(c, F.repeat(F.lit(fill), F.greatest(F.lit(width) - F.length(c), F.lit(0))))
