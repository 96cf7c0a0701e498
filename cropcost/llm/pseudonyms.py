"""Replace personal numbers, dates and addresses in texts by pseudonyms of the same format.

Each value is permuted by a keyed Feistel network within its own format: a
valid card number becomes another valid card number, a date another date. The
permutation depends only on the key and the value, not on its punctuation, so
equal values stay equal in all documents, different ones stay different, and
the text around them does not change.

Covered are payment card numbers with a valid check digit, North American
telephone numbers, IPv4 addresses, calendar dates from 1900 to 2099
(2001-12-31, 31.12.2001, 12/31/2001) and the local parts of e-mail addresses.
Numbers that fail their check stay as they are. Everything is a column
expression; null texts stay null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
IPV4 = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
PHONE = r"(?<![0-9])(?:1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
#: Neighbouring numbers with the digits of a card or more, up to where an address, or a date or number with dots or slashes, begins.
NUMBERS = rf"(?<![0-9])[0-9](?:(?:[ -](?![0-9]+[./][0-9]|{EMAIL}))?[0-9]){{12,}}+"
#: Where several card numbers could be read, the usual lengths come first.
CARD_DIGITS = (16, 15, 14, 13, 19, 18, 17)
DATE = r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9])"
ANY = "|".join((EMAIL, IPV4, PHONE, NUMBERS, DATE))

FIRST_DAY, DATE_RADICES = "1900-01-01", (17, 4297)  # 17 * 4297 days are the years 1900 to 2099


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def feistel(values: Column, radices: Column, key: str, form: str) -> Column:
    """Permute an array of whole numbers, each below its own radix.

    In turns, one half is shifted by numbers that a keyed hash draws from the
    other half, which can be undone and hence is one to one.
    """

    def turn(state: Column, step: Column, radices: Column) -> Column:
        half, left = F.floor(F.size(state) / 2).cast("int"), step % 2 == 1
        other = F.when(left, F.slice(state, half + 1, F.size(state) - half)).otherwise(F.slice(state, 1, half))
        seen = F.concat_ws("/", F.lit(f"{key}/{form}"), step.cast("string"), F.array_join(other.cast("array<string>"), ","))

        def shifted(seen: Column, value: Column, at: Column) -> Column:
            drawn = F.conv(F.substring(F.sha2(F.concat_ws("/", seen, at.cast("string")).cast("binary"), 256), 1, 12), 16, 10)
            moved = (value + drawn.cast("bigint")) % F.element_at(radices, at + 1)
            return F.when((at < half) == left, moved).otherwise(value)

        return _let(seen, lambda seen: F.transform(state, lambda value, at: shifted(seen, value, at)))

    steps = F.sequence(F.lit(1), F.lit(ROUNDS))
    return _let(radices, lambda r: F.aggregate(steps, values.cast("array<bigint>"), lambda state, step: turn(state, step, r)))


def _characters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.substring(text, i, 1))


def _digits(text: Column) -> Column:
    return F.transform(_characters(F.regexp_replace(text, "[^0-9]", "")), lambda c: c.cast("int"))


def _radices(values: Column, radix: int) -> Column:
    return F.transform(values, lambda _: F.lit(radix).cast("bigint"))


def _put_back(text: Column, symbols: Column, kind: str) -> Column:
    """``text`` with its last characters of a kind replaced, in order, by ``symbols``."""
    kept = F.length(F.regexp_replace(text, f"[^{kind}]", ""))

    def pick(symbols: Column, c: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), f"[^{kind}]", "")) - kept + F.size(symbols)
        return F.when(c.rlike(f"[{kind}]") & (nth > 0), F.element_at(symbols, F.greatest(nth, F.lit(1)))).otherwise(c)

    picked = _let(symbols, lambda s: F.transform(_characters(text), lambda c, i: pick(s, c, i)))
    return F.array_join(picked, "")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """The check sum of digits; ``doubled`` is 1 if the last one counts once and 0 if it counts double."""
    weighed = F.transform(
        F.reverse(digits), lambda d, i: F.when(i % 2 == doubled, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    )
    return F.aggregate(weighed, F.lit(0).cast("bigint"), lambda total, d: total + d)


def card_pseudonym(text: Column, key: str) -> Column:
    digits = _digits(text)
    body = F.slice(digits, F.lit(1), F.size(digits) - 1)
    moved = _let(
        feistel(body, _radices(body, 10), key, "card"),
        lambda m: F.concat(m, F.array((10 - _luhn_sum(m, 0) % 10) % 10)).cast("array<string>"),
    )
    return F.when(_luhn_sum(digits, 1) % 10 == 0, _put_back(text, moved, "0-9")).otherwise(text)


def phone_pseudonym(text: Column, key: str) -> Column:
    """Area codes and exchanges go on beginning with 2 to 9, or with 0 or 1 where they did."""
    digits = F.slice(_digits(text), F.lit(-10), F.lit(10))

    def least(d: Column, i: Column) -> Column:
        return F.when(i.isin(0, 3) & (d > 1), 2).otherwise(0)

    values = F.transform(digits, lambda d, i: d - least(d, i))
    radices = F.transform(digits, lambda d, i: F.when(~i.isin(0, 3), 10).when(d > 1, 8).otherwise(2).cast("bigint"))
    moved = F.zip_with(
        feistel(values, radices, key, "phone"), F.transform(digits, least), lambda v, low: (v + low).cast("string")
    )
    return _put_back(text, moved, "0-9")


def ipv4_pseudonym(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    moved = F.array_join(feistel(parts, _radices(parts, 256), key, "ipv4").cast("array<string>"), ".")
    return F.when(F.forall(parts, lambda p: p < 256), moved).otherwise(text)


def email_pseudonym(text: Column, key: str) -> Column:
    """Letters and digits before the @ change within their kind."""
    local = F.substring_index(text, "@", 1)
    symbols = _characters(F.regexp_replace(local, "[^A-Za-z0-9]", ""))
    symbols = F.when(local.rlike("[A-Za-z0-9]"), symbols).otherwise(F.array().cast("array<string>"))

    def least(c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).otherwise(65)

    values = F.transform(symbols, lambda c: F.ascii(c) - least(c))
    radices = F.transform(symbols, lambda c: F.when(c.rlike("[0-9]"), 10).otherwise(26).cast("bigint"))
    moved = F.zip_with(feistel(values, radices, key, "email"), symbols, lambda v, c: F.char(v + least(c)))
    return F.concat(_put_back(local, moved, "A-Za-z0-9"), F.substring(text, F.length(local) + 1, F.length(text)))


def date_pseudonym(text: Column, key: str) -> Column:
    out = text
    high, low = DATE_RADICES
    for mark, form in (("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), ("/", "MM/dd/yyyy")):
        day = F.datediff(F.try_to_date(text, form), F.lit(FIRST_DAY).cast("date"))
        split = F.array(F.floor(day / low), day % low)
        moved = feistel(split, F.array(F.lit(high).cast("bigint"), F.lit(low).cast("bigint")), key, "date")
        when = _let(moved, lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"), (m[0] * low + m[1]).cast("int")))
        out = F.when(text.contains(mark) & day.between(0, high * low - 1), F.date_format(when, form)).otherwise(out)
    return out


def numbers_pseudonym(text: Column, key: str) -> Column:
    """Neighbouring numbers with the dates, cards and telephone numbers among them replaced.

    Dates come first, then all digits as one card, then cards within them.
    What is replaced is kept in letters until the end, so that it is not read again.
    """

    def replaced(text: Column, values: Column, change: Callable[[Column, str], Column]) -> Column:
        def one(state: Column, value: Column) -> Column:
            place = F.concat(F.lit("(?<![0-9])"), value, F.lit("(?![0-9])"))
            return F.regexp_replace(state, place, F.translate(change(value, key), "0123456789", "abcdefghij"))

        return F.aggregate(values, text, one)

    def dates(text: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(DATE), 0)
        real = F.filter(found, lambda d: F.try_to_date(d, "yyyy-MM-dd").between("1900-01-01", "2099-12-31"))
        return replaced(text, real, date_pseudonym)

    def cards(text: Column) -> Column:
        inside = [
            F.regexp_extract_all(text, F.lit(rf"(?<![0-9])(?=([0-9](?:[ -]?[0-9]){{{n - 1}}})(?![0-9]))"), 1) for n in CARD_DIGITS
        ]
        whole = F.filter(F.array(text), lambda t: t.rlike(f"^{CARD}$"))
        valid = F.filter(F.concat(whole, *inside), lambda c: _luhn_sum(_digits(c), 1) % 10 == 0)
        return replaced(text, valid, card_pseudonym)

    def phones(text: Column) -> Column:
        return replaced(text, F.regexp_extract_all(text, F.lit(PHONE), 0), phone_pseudonym)

    return F.translate(_let(_let(_let(text, dates), cards), phones), "abcdefghij", "0123456789")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` has found."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(value.contains("@"), email_pseudonym(value, key))
        .when(whole(IPV4), ipv4_pseudonym(value, key))
        .when(whole(PHONE), phone_pseudonym(value, key))
        .when(whole(DATE), date_pseudonym(value, key))
        .otherwise(numbers_pseudonym(value, key))
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with all covered values in ``text`` replaced; rows and other columns stay as they are."""
    if not key:
        raise ValueError("a pseudonym key must not be empty")
    found = F.regexp_extract_all(F.col(text), F.lit(ANY), 0)
    between = F.split(F.col(text), ANY, -1)
    parts = F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(pseudonym(b, key), F.lit(""))))
    return docs.withColumn(text, F.when(F.col(text).rlike(ANY), F.array_join(parts, "")).otherwise(F.col(text)))
