"""Replace personal values by invented ones of the same format.

Under one key, equal values stay equal and different ones stay different, so joins, repeats
and counts behave as before. Letters become letters, digits become digits, and all else
stays in place. Upper case, outer blanks and punctuation play no part in what a letter or
digit becomes: two spellings of one phone number are two spellings of one masked number.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import shake_256

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions.values import MISSING_TOKENS, is_string

#: Words that stand for no value. They stay, and no real value becomes one.
PLACEHOLDERS = frozenset((*MISSING_TOKENS, "N/A"))
_ROUNDS = 4
_NUMBER = re.compile(r"( *[+-]?0*)([0-9]*) *")
_MONTH = re.compile(r"( *[0-9]{4}-?)([0-9]{1,2})( *)")
_LARGEST = {T.ByteType: 2**7 - 1, T.ShortType: 2**15 - 1, T.IntegerType: 2**31 - 1, T.LongType: 2**63 - 1}


def _cased(char: str) -> bool | None:
    """Whether a small letter has a capital; None for all that is no small or caseless letter."""
    upper = char.upper()
    return upper != char if char.isalpha() and char.lower() == char and len(upper) == 1 and upper.lower() == char else None


@lru_cache(maxsize=4096)
def _alphabet(char: str) -> str:
    """What may take the place of a character: digits or letters of its kind from its block of 64."""
    small = char.lower()
    start = ord(small[0]) & ~63
    block = [chr(c) for c in range(start, start + 64)]
    if char.isdecimal():
        return "".join(c for c in block if c.isdecimal())
    if len(small) > 1 or _cased(small) is None or char not in (small, small.upper()):
        return ""
    return "".join(c for c in block if _cased(c) == _cased(small))


class Masker:
    """Masks the values of one kind, such as phones, under a secret ``key``."""

    def __init__(self, key: bytes, kind: str, largest: int | None = None):
        self.secret = shake_256(len(key).to_bytes(8) + key + kind.encode()).digest(32)
        self.largest = largest

    def _stir(self, places: list[int], sizes: list[int], back: bool = False) -> list[int]:
        """A keyed permutation of all lists of ``places``: each half in turn is moved by a hash of the other."""
        halves, widths = [places[::2], places[1::2]], [sizes[::2], sizes[1::2]]
        told = self.secret + bytes(sizes)
        for step in reversed(range(_ROUNDS)) if back else range(_ROUNDS):
            side = step % 2
            moves = shake_256(told + bytes((step, *halves[1 - side]))).digest(len(halves[side]))
            moved = zip(halves[side], moves, widths[side], strict=True)
            halves[side] = [(p - m) % n for p, m, n in moved] if back else [(p + m) % n for p, m, n in moved]
        places = places.copy()
        places[::2], places[1::2] = halves
        return places

    def _next(self, places: list[int], sizes: list[int]) -> list[int]:
        """The value after this one on a single secret ring through all values of the format."""
        places = self._stir(places, sizes)
        for i, n in enumerate(sizes):
            places[i] = (places[i] + 1) % n
            if places[i]:
                break
        return self._stir(places, sizes, back=True)

    def mask(self, text: str) -> str:
        """The masked text. It differs from ``text`` unless no other value has its format.

        Placeholders and zeros stay. Whole numbers keep their leading zeros and their length,
        so text and number columns still join.
        """
        number = _NUMBER.fullmatch(text)
        fixed = len(number[1]) if number else 0
        alphabets = [(i, _alphabet(c)) for i, c in enumerate(text) if i >= fixed]
        alphabets = [(i, a) for i, a in alphabets if len(a) > 1]
        if not alphabets or text.strip(" ").upper() in PLACEHOLDERS:
            return text
        sizes = [len(a) for _, a in alphabets]
        places = [a.index(text[i].lower()) for i, a in alphabets]
        out = list(text)
        while True:
            places = self._next(places, sizes)
            for (i, a), p in zip(alphabets, places, strict=True):
                out[i] = a[p] if text[i] == text[i].lower() else a[p].upper()
            masked = "".join(out)
            if number and (out[fixed] == "0" or (self.largest and int(masked) > self.largest)):
                continue
            if masked.strip(" ").upper() not in PLACEHOLDERS:
                return masked

    def mask_month(self, text: str) -> str:
        """``yyyyMM`` (or ``yyyy-MM``, ``yyyyM``) with another month; all else stays."""
        found = _MONTH.fullmatch(text)
        months = 9 if found and len(found[2]) == 1 else 12
        if not found or not 1 <= int(found[2]) <= months:
            return text
        year = re.sub("[^0-9]", "", found[1])
        move = 1 + int.from_bytes(shake_256(self.secret + year.encode()).digest(8)) % (months - 1)
        month = (int(found[2]) - 1 + move) % months + 1
        return f"{found[1]}{month:0{len(found[2])}}{found[3]}"


@lru_cache(maxsize=64)
def _changed(key: bytes, kind: str, largest: int | None) -> Callable[[str], str]:
    """Masks values of one kind; names, towns and zip codes, which come again and again, only once."""
    masker = Masker(key, kind, largest)
    return lru_cache(maxsize=1 << 14)(masker.mask_month if kind == "month" else masker.mask)


def masked(c: Column, dtype: T.DataType, key: bytes, kind: str) -> Column:
    """Column ``c`` masked under ``key``; columns masked as one ``kind`` can still be joined.

    Takes text and whole numbers. The kind ``month`` changes only the month of a date.
    """
    if not is_string(dtype) and type(dtype) not in _LARGEST and not (isinstance(dtype, T.DecimalType) and dtype.scale == 0):
        raise ValueError(f"only text and whole numbers can be masked, not {dtype.simpleString()}")
    largest = _LARGEST.get(type(dtype))

    @F.pandas_udf("string")
    def mask(values: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(values)
        return pd.Series([*map(_changed(key, kind, largest), distinct), None], dtype=object).take(codes).reset_index(drop=True)

    return mask(c.cast("string")).cast(dtype)
