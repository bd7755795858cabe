"""Format-preserving pseudonyms for personal data in texts, with column expressions only.

Payment cards, bank accounts (IBAN), social security numbers, phone numbers, IPv4
addresses, dates and the names in e-mail addresses are found by pattern and validated.
A keyed Feistel network then permutes each value within its own format: the pseudonym
of a card number passes the Luhn check again, that of a date is a date of the same
century, and separators stay. Equal values get equal pseudonyms in all documents,
however they are punctuated; different values of a format get different ones.

Whoever has the key can find the values again, so keep it secret. It shows in query plans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
LETTERS = "abcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"

_YEAR, _DAY = "(?:19|20)[0-9]{2}", "[0-9]{1,2}"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
# No pattern matches a whole value of another kind, so a match tells its kind.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Z0-9])",
    "card": "[0-9]{13,19}|" + "|".join(f"[0-9]{{4}}(?:{s}[0-9]{{4}}){{3}}|[0-9]{{4}}{s}[0-9]{{6}}{s}[0-9]{{5}}" for s in " -"),
    "social": "[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|\+1[ .-]?[0-9]{3}[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
             r"|\+[2-9][0-9]{7,14}|\+[2-9][0-9]{0,2}(?:[ .-]\(?[0-9]{2,5}\)?){2,4}",
    "address": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "date": "|".join(f"{_YEAR}{s}{_DAY}{s}{_DAY}|{_DAY}{s}{_DAY}{s}{_YEAR}" for s in ("-", "/", r"\.")),
}
ANY = r"(?<![0-9A-Za-z])(?<![0-9][.,])(?:" + "|".join(PATTERNS.values()) + r")(?![0-9]|\.[0-9])"
# Country calling codes: one digit, two digits, and three for all others.
CALLING_CODE = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _keyed(*parts: Column | str) -> Column:
    """A keyed number of 60 bits from the given parts."""
    text = F.concat_ws(":", *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def _permute(left: Column, right: Column, sizes: tuple[Column, Column], key: str, tweak: Column | str) -> Column:
    """Permute the pairs (a, b) with a and b below ``sizes``; rounds change a and b in turn."""
    def step(s: Column, i: Column) -> Column:
        a = F.pmod(s["a"] + F.pmod(_keyed(key, tweak, i, s["b"]), sizes[0]), sizes[0])
        b = F.pmod(s["b"] + F.pmod(_keyed(key, tweak, i, s["a"]), sizes[1]), sizes[1])
        return F.struct(F.when(i % 2 == 1, a).otherwise(s["a"]).alias("a"), F.when(i % 2 == 0, b).otherwise(s["b"]).alias("b"))
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _permute_digits(digits: Column, key: str, tweak: Column | str) -> Column:
    """Permute the strings of 2 to 36 digits among those of the same length; shorter ones stay."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    padded = lambda number, n: F.lpad(number.cast("string"), n, "0")
    moved = _let(_permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), (size(half), size(rest)), key, tweak),
                 lambda s: F.concat(padded(s["a"], half), padded(s["b"], rest)))
    return F.when(F.length(digits) >= 2, moved).otherwise(digits)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _fill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    new = F.concat(F.regexp_extract_all(digits, F.lit("[0-9]"), F.lit(0)), F.array(F.lit("")))
    return F.array_join(F.zip_with(F.split(value, "[0-9]", -1), new, lambda gap, d: F.concat(gap, d)), "")


def _luhn(digits: Column) -> Column:
    """Luhn sum modulo 10."""
    def add(total: Column, i: Column) -> Column:
        doubled = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def _card(value: Column, key: str) -> Column:
    def valid(digits: Column) -> Column:
        body = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        checked = _let(body, lambda b: F.concat(b, F.pmod(10 - _luhn(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(_luhn(digits) == 0, _fill(value, checked))
    return _let(_digits(value), valid)


def _iban_remainder(account: Column) -> Column:
    """Remainder by 97 with the country and check digits at the end and letters as 10 to 35."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    number = lambda c: F.instr(F.lit(DIGITS + LETTERS.upper()), c) - 1
    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0),
                       lambda r, c: (r * F.when(number(c) > 9, 100).otherwise(10) + number(c)) % 97)


def _iban(value: Column, key: str) -> Column:
    def valid(account: Column) -> Column:
        inner, country = F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 2)
        # The letters are part of the tweak: they stay, so accounts that differ in them stay different.
        moved = _permute_digits(_digits(inner), key, F.concat(F.lit("iban"), F.regexp_replace(account, "[0-9]", "0")))
        check = lambda d: F.lpad((98 - _iban_remainder(F.concat(country, F.lit("00"), _fill(inner, d)))).cast("string"), 2, "0")
        return F.when(_iban_remainder(account) == 1, _let(moved, lambda d: _fill(value, F.concat(check(d), d))))
    return _let(F.regexp_replace(value, " ", ""), valid)


def _social(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01, serials from 0001: 898 * 99 by 9,999 numbers."""
    part = lambda start, size: F.substring(value, start, size).cast("int")
    area, group, serial = part(1, 3), part(5, 2), part(8, 4)
    index = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1
    def written(s: Column) -> Column:
        new_area = F.floor(s["a"] / 99) + 1
        parts = [(new_area + F.when(new_area >= 666, 1).otherwise(0), 3), (s["a"] % 99 + 1, 2), (s["b"] + 1, 4)]
        return F.concat_ws("-", *[F.lpad(p.cast("string"), n, "0") for p, n in parts])
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, _let(_permute(index, serial - 1, (F.lit(898 * 99), F.lit(9999)), key, "social"), written))


def _phone(value: Column, key: str) -> Column:
    """The calling code stays; numbers without one count as North American."""
    def valid(digits: Column) -> Column:
        code = F.when(value.startswith("+"), F.regexp_extract(digits, CALLING_CODE, 0)).otherwise("")
        named = F.when(value.startswith("+"), code).otherwise("1")
        moved = _permute_digits(F.substring(digits, F.length(code) + 1, F.length(digits)), key, F.concat(F.lit("phone"), named))
        return F.when(F.length(digits).between(8, 15), _fill(value, F.concat(code, moved)))
    return _let(_digits(value), valid)


def _address(value: Column, key: str) -> Column:
    def moved(parts: Column) -> Column:
        octet = lambda i: parts[i].cast("int")
        pair = _permute(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), (F.lit(65536), F.lit(65536)), key, "address")
        return _let(pair, lambda s: F.concat_ws(".", *[x.cast("string") for h in "ab" for x in (F.floor(s[h] / 256), s[h] % 256)]))
    return _let(F.split(value, r"\."), moved)


def _date(value: Column, key: str) -> Column:
    """Year first, day first, or month first where only that is a date."""
    number = "([0-9]+)[-/.]([0-9]+)[-/.]([0-9]+)"
    read = lambda order: F.regexp_replace(value, number, order).try_cast("date")
    year_first = value.rlike("^[0-9]{4}")
    day_first = read("$3-$2-$1")

    def moved(day: Column) -> Column:
        # A century has 36,524 = 92 * 397 days, or 36,525 = 75 * 487 from 2000 on.
        late = F.year(day) >= 2000
        first = F.when(late, F.lit("2000-01-01")).otherwise("1900-01-01").cast("date")
        sizes = F.when(late, 75).otherwise(92), F.when(late, 487).otherwise(397)
        index = F.datediff(day, first)
        pair = _permute(F.floor(index / sizes[1]), index % sizes[1], sizes, key, F.concat(F.lit("date"), first.cast("string")))
        return _let(pair, lambda s: F.date_add(first, (s["a"] * sizes[1] + s["b"]).cast("int")))

    def written(new: Column) -> Column:
        short = lambda x: F.when(F.length(value) == 10, F.lpad(x.cast("string"), 2, "0")).otherwise(x.cast("string"))
        year, month, day = F.year(new).cast("string"), short(F.month(new)), short(F.day(new))
        sign = F.regexp_extract(value, "[-/.]", 0)
        join = lambda *parts: F.concat(parts[0], sign, parts[1], sign, parts[2])
        return F.when(year_first, join(year, month, day)).when(day_first.isNotNull(), join(day, month, year)).otherwise(join(month, day, year))

    found = F.when(year_first, read("$1-$2-$3")).otherwise(F.coalesce(day_first, read("$3-$1-$2")))
    return _let(found, lambda day: F.when(day.isNotNull(), _let(moved(day), written)))


def _email(value: Column, key: str) -> Column:
    """Letters become letters and digits digits in the name, in lower case; the domain stays."""
    name, domain = F.lower(F.substring_index(value, "@", 1)), F.lower(F.substring_index(value, "@", -1))
    half = F.floor(F.length(name) / 2).cast("int")

    def shifted(part: Column, other: Column, i: Column) -> Column:
        def turn(c: Column, at: Column) -> Column:
            moved = lambda signs: F.substring(F.lit(signs), (F.instr(F.lit(signs), c) - 1 + _keyed(key, "email", domain, i, at, other)) % len(signs) + 1, F.lit(1))
            return F.when(c.rlike("[a-z]"), moved(LETTERS)).when(c.rlike("[0-9]"), moved(DIGITS)).otherwise(c)
        return F.array_join(F.transform(F.regexp_extract_all(part, F.lit("."), F.lit(0)), turn), "")

    step = lambda s, i: F.struct(F.when(i % 2 == 1, shifted(s["a"], s["b"], i)).otherwise(s["a"]).alias("a"),
                                 F.when(i % 2 == 0, shifted(s["b"], s["a"], i)).otherwise(s["b"]).alias("b"))
    start = F.struct(F.substring(name, F.lit(1), half).alias("a"), F.substring(name, half + 1, F.length(name)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["a"], s["b"], F.lit("@"), domain))


METHODS = {"email": _email, "iban": _iban, "card": _card, "social": _social, "phone": _phone, "address": _address, "date": _date}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value of one of the formats; null for any other text, also where a check digit or date is wrong."""
    chosen = F.lit(None).cast("string")
    for kind, method in reversed(METHODS.items()):
        chosen = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), method(value, key)).otherwise(chosen)
    return chosen


def replace_personal(documents: DataFrame, key: str, text: str = "text", replaced: str = "n_replaced") -> DataFrame:
    """``documents`` with pseudonyms in column ``text`` and their number in column ``replaced``.

    Null and empty texts stay as they are, with 0. Other columns pass through; one that is
    already named ``replaced`` is overwritten.
    """
    whole = F.col(text)
    new = F.transform(F.regexp_extract_all(whole, F.lit(ANY), F.lit(0)), lambda m: F.struct(m.alias("old"), pseudonym(m, key).alias("new")))
    joined = lambda pairs: F.array_join(F.zip_with(
        F.split(whole, ANY, -1), F.concat(F.transform(pairs, lambda p: F.coalesce(p["new"], p["old"])), F.array(F.lit(""))),
        lambda gap, value: F.concat(gap, value)), "")
    result = _let(new, lambda pairs: F.struct(joined(pairs).alias("text"), F.size(F.filter(pairs, lambda p: p["new"].isNotNull())).alias("n")))
    # Most texts hold nothing personal and are only searched once.
    done = F.when(whole.rlike(ANY), result).otherwise(F.struct(whole.alias("text"), F.lit(0).alias("n")))
    columns = [c for c in documents.columns if c not in (text, replaced)]
    return documents.select(*[F.col(f"`{c}`") for c in columns], F.inline(F.array(done)).alias(text, replaced))
