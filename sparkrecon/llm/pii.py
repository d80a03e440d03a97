"""Find personal data in texts, disguised or not, with the places of its characters.

Plain identifiers are found in the text as it is. Disguises are undone by rewriting rules:
look-alike characters become the ones they imitate, spelled-out digits become digits, and
"[at]" or "dot" become signs. Each rule remembers which characters it replaced, so what is
found in the rewritten text is reported by its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.llm.common import in_small_batches
from sparkrecon.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Cyrillic and Greek letters and the Latin letters they look like.
LOOKALIKES = dict(
    zip(
        "АВЕКМНОРСТУХІЈЅавекмнорстухіјѕԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧανορτυχι",
        "ABEKMHOPCTYXIJSabekmhopctyxijsdqwhABEZHIKMNOPTYXavoptuxi",
        strict=True,
    )
)
#: Digits from zero to nine as words, in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {word: str(n) for line in DIGIT_WORDS for n, word in enumerate(line.split())}
_WORD = "(?:" + "|".join(sorted(DIGITS, key=len, reverse=True)) + ")"
_FIRST = "".join(sorted({word[0] for word in [*DIGITS, "plus"]}))
_OPEN, _CLOSE = r"\s?[\[({<]\s?", r"\s?[\])}>]\s?"
_DOT = r"(?:dot|punto|punkt|point)"
#: Endings that make "name at place dot com" an address without any brackets.
_ENDING = r"(?:com|org|net|edu|gov|info|biz|io|co|eu|de|fr|es|uk|us|ch|at|it|nl|example|test)"
_REST = rf"(?=[\w-]+\s{_DOT}\s|{_ENDING}\b)"
#: What may hide an identifier: spelled digits in a row, signs as words, and characters
#: that imitate or separate others. The looks ahead before the groups change no match: they
#: pass over places where none can start, which are nearly all.
DISGUISE = re.compile(
    rf"\b(?=[{_FIRST}])(?=plus|{_WORD})"
    rf"(?P<digits>(?:\bplus[ -]?)?\b{_WORD}(?:[ -]?{_WORD}){{2,}}\b|(?<=[0-9] ){_WORD}\b|\b{_WORD}(?= [0-9])"
    rf"|\b{_WORD}(?:[ -]{_WORD})?(?=\sdot\s{_WORD}\b)|(?<=\sdot\s){_WORD}(?:[ -]{_WORD})?\b)"
    rf"|(?=[\s\[({{<&])(?=\s?[\[({{<&pad])(?:"
    rf"(?P<at>{_OPEN}(?:at|@|arroba){_CLOSE}|&#64;|\s(?:at|arroba)\s(?=[\w-]+(?:\s?[\[({{<]|\.\w|\s{_DOT}\s)))"
    rf"|(?P<dot>{_OPEN}(?:{_DOT}|\.){_CLOSE}|&#46;|(?<=\w)\s{_DOT}\s(?:{_REST}|(?=[0-9]|{_WORD}\b))))"
    r"|(?P<char>[Ͱ-ԯ！-～٠-٩۰-۹०-९\U0001d7ce-\U0001d7ff])"
    r"|(?P<gone>[\u00ad\u200b-\u200f\u2060\ufeff])",
    re.IGNORECASE,
)
#: "name at example.com" is an address after one of these words, or if the name looks like one;
#: "look at example.com" is not.
BARE_AT = re.compile(r"(?P<name>\S+)\s(?:at|arroba)\s[\w.-]+", re.IGNORECASE)
ADDRESS_WORDS = re.compile(
    r"\b(?:(?:e-?)?mails?|mailto|write|contact|reach|address|correo|escrib\w+|contact\w+|schreib\w+|kontakt\w*|adresse|courriel|"
    r"écri\w+)\b[^.!?\n]*$",
    re.IGNORECASE,
)
_PART = re.compile(rf"plus|{_WORD}", re.IGNORECASE)


def emails(text: str) -> list[Span]:
    """``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from the sign outwards.

    Starting at the sign keeps long runs of letters linear.
    """
    found, end = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, m.end()))
            end = m.end()
    return found


def ips(text: str) -> list[Span]:
    small = lambda part: len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255
    return [m.span() for m in IP.finditer(text) if all(map(small, m.groups()))]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def cards(text: str) -> list[Span]:
    found = []
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(m.span())
    return found


def phones(text: str) -> list[Span]:
    return [m.span() for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]


FINDERS = dict(zip(KINDS, (emails, ips, cards, phones), strict=True))


def plain(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every identifier that stands undisguised in the text."""
    found = []
    if "@" in text:
        found += [(a, b, "email") for a, b in emails(text)]
    if re.search("[0-9]", text):
        found += [(a, b, kind) for kind in KINDS[1:] for a, b in FINDERS[kind](text)]
    return found


def reveal(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and its replaced parts as places before and after.

    Each part is ``(new start, new end, old start, old end)``, in order.
    """
    out, parts, at, length = [], [], 0, 0
    for m in DISGUISE.finditer(text):
        kind = m.lastgroup
        if kind == "digits":
            new = "".join(DIGITS.get(w.lower(), "+") for w in _PART.findall(m[0]))
        elif kind == "char":
            new = LOOKALIKES.get(m[0]) or unicodedata.normalize("NFKC", m[0])
            new = str(unicodedata.digit(new)) if new.isdigit() and len(new) == 1 else new
        else:
            new = {"at": "@", "dot": ".", "gone": ""}[kind]
        if new == m[0]:
            continue
        out += [text[at : m.start()], new]
        length += m.start() - at
        parts.append((length, length + len(new), m.start(), m.end()))
        length += len(new)
        at = m.end()
    return "".join([*out, text[at:]]), parts


def disguised(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the identifiers that only show once disguises are undone."""
    clear, parts = reveal(text)
    if not parts:
        return []
    starts = [p[0] for p in parts]

    def back(at: int, is_end: bool) -> int:
        k = bisect_right(starts, at - is_end) - 1
        if k < 0:
            return at
        new_start, new_end, old_start, old_end = parts[k]
        if at - is_end < new_end:
            return old_end if is_end else old_start
        return old_end + at - new_end

    found = []
    for a, b, kind in plain(clear):
        first = bisect_right(starts, a)
        inside = (first < len(parts) and starts[first] < b) or (first > 0 and parts[first - 1][1] > a)
        if inside:
            start, end = back(a, False), back(b, True)
            # A sign may have taken the blank beside it along.
            while start < end and text[start].isspace():
                start += 1
            while end > start and text[end - 1].isspace():
                end -= 1
            if kind != "email" or is_address(text, start, end):
                found.append((start, end, kind))
    return found


def is_address(text: str, start: int, end: int) -> bool:
    """Whether a disguised e-mail address is more than a name of a site after the word "at"."""
    bare = BARE_AT.fullmatch(text, start, end)
    return not bare or bool(re.search("[0-9._+%-]", bare["name"]) or ADDRESS_WORDS.search(text, max(0, start - 60), start))


def spans_of(text: str) -> list[dict]:
    base = plain(text)
    known = set(base)
    both = [(*s, False) for s in base] + [(*s, True) for s in set(disguised(text)) - known]
    both.sort(key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return [{"kind": kind, "start": a, "end": b, "disguised": d} for a, b, kind, d in both]


SPANS = T.ArrayType(
    T.StructType().add("kind", "string").add("start", "long").add("end", "long").add("disguised", "boolean")
)


@F.pandas_udf(SPANS)
def find_personal_data(texts: pd.Series) -> pd.Series:
    """Spans of e-mail addresses, IP addresses, card and phone numbers, by start.

    Places count code points, ends are exclusive. NULL and empty texts have none.
    """
    return texts.map(lambda t: spans_of(t) if t else [])


@F.pandas_udf(T.StringType())
def mask_personal_data(texts: pd.Series) -> pd.Series:
    """The text with each span replaced by its kind in angle brackets; NULL stays NULL.

    Overlapping spans become one, named after the first.
    """

    def mask(text: str | None) -> str | None:
        if not text:
            return text
        out, at = [], 0
        for s in spans_of(text):
            if s["start"] >= at:
                out += [text[at : s["start"]], f"<{s['kind'].upper()}>"]
            at = max(at, s["end"])
        return "".join([*out, text[at:]])

    return texts.map(mask)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    in_small_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", find_personal_data("text").alias("found"))
    base = F.filter("found", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )
