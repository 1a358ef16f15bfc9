"""Pseudonyms for personal data that keep their format.

Card, account (IBAN) and telephone numbers, US and British national insurance
numbers, addresses of mail and machines, dates and access keys are found by
pattern and validated. Names, postal addresses and other countries' id numbers
are not looked for. Each value is replaced by another of
the same format through a keyed Feistel permutation: equal values get equal
pseudonyms in every document, different ones stay different, and nothing can
be traced back without the key. All of it is SQL expressions, text by text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import read_table

#: Used where the caller has no key of its own. Keep a real one secret.
DEFAULT_KEY = "farebox"
ROUNDS = 8

#: Countries by the length of their IBANs.
_IBANS = {15: "NO", 16: "BE", 18: "DK|FO|FI|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|XK|LT|LU", 21: "HR|LV|LI|CH",
          22: "BH|BG|CR|GE|DE|IE|ME|RS|GB|VA", 23: "GI|IQ|IL|TL|AE", 24: "AD|CZ|MD|PK|RO|SA|SK|ES|SE|TN|VG",
          25: "LY|PT|ST", 26: "IS|TR", 27: "FR|GR|IT|MR|MC|SM", 28: "AL|AZ|BY|CY|DO|SV|GT|HU|LB|PL",
          29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC", 32: "LC"}
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH = "(?:" + "|".join(m if len(m) == 3 else f"{m[:3]}(?:{m[3:]})?" for m in _MONTHS) + ")"
_YEAR = r"(?:19|20)\d\d"
_CALLING_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: What each kind of value looks like; the first that fits a place in the text counts.
PATTERNS = {
    "mail": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "machine": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])",
    "day": r"(?<![\w/.-])(?:" + "|".join(rf"\d{{1,2}}{c}\d{{1,2}}{c}{_YEAR}" for c in ("/", r"\.", "-")) + r")(?![\w/-]|\.\d)",
    "named day": rf"(?<![\w.-])(?:\d{{1,2}} {_MONTH} {_YEAR}|{_MONTH} \d{{1,2}},? {_YEAR})(?!\w)",
    "iban": r"(?<!\w)(?:" + "|".join(rf"(?:{c})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in _IBANS.items()) + r")(?!\w)",
    "social": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "insurance": r"(?<!\w)[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z] ?\d\d ?\d\d ?\d\d ?[A-D](?!\w)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<![\w+])\+[1-9](?:[ .()-]{0,2}\d){7,12}(?!\d)|(?<![\w+.,/=-])[2-9]\d{9}(?![\w/-]|[.,]\d)",
    "card": r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    "key": r"(?<![A-Z0-9])AKIA[A-Z0-9]{16}(?![A-Z0-9])|(?<=password=)[^\s\"']+"
           r"|(?<=[\"'])(?<=(?:password|passwd|secret|token|api[_-]?key) {0,1}[=:] {0,1}[\"'])[^\s\"']+",
}
_ANY = "|".join(PATTERNS.values())
_FIRST_DAY = "1900-01-01"


def _keyed(key: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), value.cast("string")), 256)


def _number(digest: Column, at: Column | int = 1, digits: int = 4) -> Column:
    return F.conv(F.substr(digest, F.lit(at) if isinstance(at, int) else at, F.lit(digits)), 16, 10).cast("long")


def _feistel(left: Column, right: Column, mixed) -> Column:
    """Struct (l, r) after ``ROUNDS`` rounds; ``mixed(turn, half, other)`` permutes a half under the other's key."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("l"), right.alias("r")),
                       lambda s, turn: F.struct(s["r"].alias("l"), mixed(turn, s["l"], s["r"]).alias("r")))


def permute_characters(value: Column, key: str) -> Column:
    """Permutes texts of one pattern: digits stay digits, letters letters of their case, all else as it is."""

    def mixed(turn, half, other):
        digest = _keyed(key, turn, other)

        def moved(c, i):
            code, by = F.ascii(c), _number(digest, i * 2 % 60 + 1)
            within = lambda first, size: F.char(F.lit(first) + (code - first + by) % size)
            return (F.when(c.rlike("^[0-9]$"), within(48, 10)).when(c.rlike("^[a-z]$"), within(97, 26))
                    .when(c.rlike("^[A-Z]$"), within(65, 26)).otherwise(c))

        return F.array_join(F.transform(F.split(half, ""), moved), "")

    middle = (F.length(value) / 2).cast("int")
    return _with(_feistel(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1), mixed),
                 lambda s: F.concat(s["l"], s["r"]))


def _permute_number(value: Column, key: str, high: int, low: int) -> Column:
    """Permutes the whole numbers under ``high * low``."""

    def mixed(turn, half, other):
        size = F.when(turn % 2 == 1, high).otherwise(low)
        return (half + _number(_keyed(key, turn, other), 1, 7)) % size

    return _with(_feistel((value / low).cast("long"), (value % low).cast("long"), mixed),
                 lambda s: s["l"] * low + s["r"])


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _without_signs(value: Column, use) -> Column:
    """``use`` of the value's letters and digits, written with the signs of the value.

    So one number gets one pseudonym, however its digits are grouped.
    """
    def written(new):
        chars = F.split(value, "")
        place = lambda c, i: F.size(F.filter(F.slice(chars, 1, i + 1), lambda x: x.rlike("^[A-Za-z0-9]$")))
        return F.array_join(F.transform(chars, lambda c, i: F.when(
            c.rlike("^[A-Za-z0-9]$"), F.substr(new, place(c, i), F.lit(1))).otherwise(c)), "")

    return _with(use(F.regexp_replace(value, "[^A-Za-z0-9]", "")), written)


def _passes_check(number: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(number, "[ -]", ""))


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the new check digit."""
    whole = lambda body: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                                  _passes_check)[0]
    new = lambda n: _with(permute_characters(F.substr(n, F.lit(1), F.length(n) - 1), key), whole)
    return F.when(_passes_check(value), _without_signs(value, new)).otherwise(value)


def _machine(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    number = ((parts[0] * 256 + parts[1]).cast("long") * 65536 + parts[2] * 256 + parts[3])
    octet = lambda n, shift: F.shiftright(n, shift).bitwiseAND(F.lit(255)).cast("string")
    new = _with(_permute_number(number, key, 65536, 65536).cast("long"),
                lambda n: F.concat_ws(".", *[octet(n, shift) for shift in (24, 16, 8, 0)]))
    return F.when(F.array_max(parts) <= 255, new).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Dates from 1900 on are permuted among 75,000 days; impossible ones stay."""
    day = F.date_diff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date"))
    new = F.date_add(F.lit(_FIRST_DAY).cast("date"), _permute_number(day, key, 300, 250).cast("int"))
    return F.coalesce(new.cast("string"), value)


def _other_day(day: Column, key: str, alike) -> Column:
    """Another date for which ``alike`` holds as it does for ``day``: the permutation is repeated until it is met."""
    at = lambda n: F.date_add(F.lit(_FIRST_DAY).cast("date"), n.cast("int"))
    step = lambda s: _with(_permute_number(s["n"], key, 300, 250).cast("long"),
                           lambda n: F.struct(n.alias("n"), alike(at(n)).alias("met")))
    start = F.struct(F.date_diff(day, F.lit(_FIRST_DAY).cast("date")).cast("long").alias("n"), F.lit(False).alias("met"))
    return at(F.aggregate(F.sequence(F.lit(1), F.lit(64)), start, lambda s, _: F.when(s["met"], s).otherwise(step(s)))["n"])


def _day(value: Column, key: str) -> Column:
    """Dates in numbers, day or month first. Where both may be meant, both may be in the pseudonym."""
    parts = F.transform(F.split(value, "[/.-]"), lambda p: p.cast("int"))
    sign, day_first, clear = F.regexp_extract(value, "[/.-]", 0), parts[0] > 12, F.greatest(parts[0], parts[1]) > 12
    day = F.try_to_date(F.concat_ws("-", parts[2], F.when(day_first, parts[1]).otherwise(parts[0]),
                                    F.when(day_first, parts[0]).otherwise(parts[1])), "yyyy-M-d")
    short = value.rlike(r"(?:^|[/.-])\d[/.-]")
    shown = lambda n: F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))
    new = _with(_other_day(day, key, lambda d: (F.dayofmonth(d) > 12) == clear), lambda d: F.concat(
        F.when(day_first, shown(F.dayofmonth(d))).otherwise(shown(F.month(d))), sign,
        F.when(day_first, shown(F.month(d))).otherwise(shown(F.dayofmonth(d))), sign, F.year(d).cast("string")))
    return F.when(day.isNotNull(), new).otherwise(value)


def _named_day(value: Column, key: str) -> Column:
    """Dates with the month's name, in full or by three letters."""
    name, number = F.regexp_extract(value, "[A-Za-z]+", 0), F.regexp_extract(value, r"\d+", 0)
    names = F.array(*[F.lit(m) for m in _MONTHS])
    month = F.array_position(F.transform(names, lambda m: F.substr(m, F.lit(1), F.lit(3))), F.substr(name, F.lit(1), F.lit(3)))
    first = value.rlike(r"^\d")
    day = F.try_to_date(F.concat_ws("-", F.substr(value, F.length(value) - 3), month, number), "yyyy-M-d")

    def shown(d):
        new = F.element_at(names, F.month(d))
        new = F.when((F.length(name) == 3) & (name != "May"), F.substr(new, F.lit(1), F.lit(3))).otherwise(new)
        of_month, year = F.dayofmonth(d).cast("string"), F.year(d).cast("string")
        return F.when(first, F.concat_ws(" ", of_month, new, year)).otherwise(
            F.concat(new, F.lit(" "), of_month, F.when(value.contains(","), ", ").otherwise(" "), year))

    return F.when(day.isNotNull(), _with(_other_day(day, key, lambda d: F.lit(True)), shown)).otherwise(value)


def _remainder(account: Column) -> Column:
    """Letters and digits as one number (A is 10, Z is 35), modulo 97."""
    return F.aggregate(F.filter(F.split(account, ""), lambda c: c.rlike("^[A-Z0-9]$")), F.lit(0), lambda r, c: F.when(
        c.rlike("[0-9]"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))


def _iban(value: Column, key: str) -> Column:
    """The account is permuted within its country and gets its new check digits."""
    country, account = F.substr(value, F.lit(1), F.lit(2)), F.substr(value, F.lit(5))
    new = lambda n: _with(permute_characters(F.substr(n, F.lit(5)), key), lambda a: F.concat(
        country, F.lpad((98 - _remainder(F.concat(a, country, F.lit("00")))).cast("string"), 2, "0"), a))
    return F.when(_remainder(F.concat(account, F.substr(value, F.lit(1), F.lit(4)))) == 1,
                  _without_signs(value, new)).otherwise(value)


def _social(value: Column, key: str) -> Column:
    """Permuted among the numbers that can be given out: no part is all zeros, none begins with 666 or 9."""
    parts = F.transform(F.split(value, "-"), lambda p: p.cast("long"))
    area = parts[0] - F.when(parts[0] > 666, 2).otherwise(1)
    number = area * (99 * 9999) + (parts[1] - 1) * 9999 + parts[2] - 1
    padded = lambda n, size: F.lpad(n.cast("long").cast("string"), size, "0")

    def shown(n):
        area = F.floor(n / (99 * 9999)) + 1
        return F.concat_ws("-", padded(area + F.when(area >= 666, 1).otherwise(0), 3),
                           padded(F.floor(n / 9999) % 99 + 1, 2), padded(n % 9999 + 1, 4))

    return _with(_permute_number(number, key, 898, 99 * 9999), shown)


def pseudonym(value: Column, key: str) -> Column:
    """The value's pseudonym; a value that fails its format's check stays."""
    fits = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    kept = F.regexp_extract(value, _CALLING_CODE, 0)
    ending = F.regexp_extract(value, r"\.[A-Za-z0-9-]+$", 0)
    return (F.when(fits("mail"), F.concat(permute_characters(
                F.substr(value, F.lit(1), F.length(value) - F.length(ending)), key), ending))
            .when(fits("machine"), _machine(value, key)).when(fits("date"), _date(value, key))
            .when(fits("day"), _day(value, key)).when(fits("named day"), _named_day(value, key))
            .when(fits("iban"), _iban(value, key)).when(fits("social"), _social(value, key))
            .when(fits("insurance"), F.concat(F.substr(value, F.lit(1), F.lit(2)), permute_characters(
                F.substr(value, F.lit(3), F.length(value) - 3), key), F.substr(value, F.length(value))))
            .when(fits("phone"), F.concat(kept, _without_signs(
                F.substr(value, F.length(kept) + 1), lambda n: permute_characters(n, key))))
            .when(fits("card"), _card(value, key)).otherwise(permute_characters(value, key)))


def pseudonymise(docs: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """Documents with their personal data replaced.

    Returns one row per input row: doc_id, text, and ``replaced``, the number
    of values that changed. All other text stays to the letter. A null text
    stays null with none replaced; repeated rows repeat, null ids stay, other
    columns are ignored, an empty input gives an empty result.
    """
    found = docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)).alias("values"))
    some = F.size("values") > 0
    renamed = found.withColumn("names", F.when(some, F.transform("values", lambda v: pseudonym(v, key))))
    pieces = F.split("text", _ANY, -1)
    joined = F.array_join(F.zip_with(pieces, "names", lambda p, n: F.concat(p, F.coalesce(n, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("values", "names", lambda v, n: v != n), lambda c: c))
    return renamed.select("doc_id", F.when(some, joined).otherwise(F.col("text")).alias("text"),
                          F.when(some, changed).otherwise(0).alias("replaced"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymise(read_table(spark, folder, "documents"))
