"""Format-preserving pseudonyms for personal numbers and dates.

Each valid value is moved by a keyed permutation of all values of its format: a Feistel
network over two number ranges.  Equal values get equal pseudonyms in every document, and
different values never meet.  Everything is column expressions; only matches pay for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import spans

ROUNDS = 8

#: Digit groups, singly spaced or hyphenated, with 13 digits or more in all.  Cards are sought among them.
CARD = r"(?<![0-9A-Za-z])(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?![A-Za-z])(?:[ -][0-9]++(?![A-Za-z]))*+"
PHONE = r"(?<![0-9A-Za-z])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"
ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9A-Za-z])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9A-Za-z])"
#: Starts where a run of its characters does, or after the last match, so long runs are read once.
MAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,30}\.[A-Za-z]{2,}"


def permuted(left: Column, right: Column, left_size: Column | int, right_size: Column | int, key: str) -> tuple[Column, Column]:
    """A keyed permutation of the pairs below ``(left_size, right_size)``."""
    noise = lambda half, n: F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), n, half), 256), 1, 15), 16, 10).cast("long")

    def turn(pair: Column, n: Column) -> Column:
        new_left = F.pmod(pair["l"] + noise(pair["r"], n), F.lit(left_size))
        new_right = F.pmod(pair["r"] + noise(pair["l"], n), F.lit(right_size))
        odd = n % 2 == 1
        return F.struct(F.when(odd, new_left).otherwise(pair["l"]).alias("l"), F.when(odd, pair["r"]).otherwise(new_right).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    out = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return out["l"], out["r"]


def _digits_permuted(digits: Column, key: str) -> Column:
    """Digits of one length, permuted among all digit strings of that length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    left, right = permuted(
        F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest),
        F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), rest).cast("long"), key,
    )
    return F.concat(F.lpad(left.cast("string"), half, "0"), F.lpad(right.cast("string"), rest, "0"))


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, and everything else kept."""

    def filled(digits: Column) -> Column:
        step = lambda done, c: F.when(
            c.rlike("[0-9]"), F.struct((done["n"] + 1).alias("n"), F.concat(done["out"], F.substring(digits, done["n"], F.lit(1))).alias("out"))
        ).otherwise(F.struct(done["n"].alias("n"), F.concat(done["out"], c).alias("out")))
        return F.aggregate(F.split(value, ""), F.struct(F.lit(1).alias("n"), F.lit("").alias("out")), step, lambda done: done["out"])

    return spans.named(digits, filled)


def _check_sum(digits: Column) -> Column:
    """Luhn sum; digits at even places from the right count double."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0))


def card_valid(value: Column) -> Column:
    """Whether a number has 13 to 19 digits, not all zero, and a right check digit."""
    digits = _only_digits(value)
    return F.length(digits).between(13, 19) & digits.rlike("[1-9]") & (_check_sum(digits) % 10 == 0)


def _card(value: Column, key: str) -> Column:
    digits = _only_digits(value)
    body = _digits_permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), f"{key}|card")
    check = lambda body: F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    return _refilled(value, spans.named(body, lambda body: F.concat(body, check(body))))


def _cards(value: Column, key: str) -> Column:
    """Digit groups with each card number among them changed; of numbers that overlap, the longest.

    A card next to other numbers, such as its expiry date, has no group of one or two digits.
    """
    card = lambda i, run: F.struct(i.alias("first"), run["groups"].alias("groups"), run["value"].alias("value"))

    def within(groups: Column) -> Column:
        def longest(i: Column) -> Column:
            sizes = F.sequence(F.lit(1), F.least(F.lit(7), F.size(groups) - i))
            runs = F.transform(sizes, lambda n: F.struct(n.alias("groups"), F.array_join(spans.part(groups, i, n), "").alias("value")))
            valid = F.filter(runs, lambda r: card_valid(r["value"]) & ~r["value"].rlike("(?<![0-9])[0-9]{1,2}(?![0-9])"))
            last = spans.named(valid, lambda runs: F.get(runs, F.size(runs) - 1))
            return spans.named(last, lambda run: F.struct(F.length(_only_digits(run["value"])).alias("digits"), run.alias("run")))

        def add(done: Column, i: Column, found: Column) -> Column:
            here = found[i]
            later = F.coalesce(F.exists(spans.part(found, i + 1, F.least(here["run"]["groups"], F.size(found) - i) - 1), lambda other: F.coalesce(other["digits"] > here["digits"], F.lit(False))), F.lit(False))
            return (
                F.when((i < done["next"]) | here["run"].isNull() | later, done)
                .otherwise(F.struct((i + here["run"]["groups"]).alias("next"), F.concat(done["cards"], F.array(card(i, here["run"]))).alias("cards")))
            )

        def joined(cards: Column) -> Column:
            """The groups as text, with the cards among them changed."""
            end = lambda k: F.coalesce(F.get(cards, k - 1)["first"] + F.get(cards, k - 1)["groups"], F.lit(0))
            gap = lambda k: spans.part(groups, end(k), F.coalesce(F.get(cards, k)["first"], F.size(groups)) - end(k))
            piece = lambda k: F.concat(F.coalesce(F.array_join(gap(k), ""), F.lit("")), F.coalesce(_card(F.get(cards, k)["value"], key), F.lit("")))
            return F.array_join(F.transform(F.sequence(F.lit(0), F.size(cards)), piece), "")

        places = F.sequence(F.lit(0), F.size(groups) - 1)
        start = F.struct(F.lit(0).alias("next"), F.array().cast("array<struct<first:int,groups:int,value:string>>").alias("cards"))
        chosen = lambda found: F.aggregate(places, start, lambda done, i: add(done, i, found), lambda done: done["cards"])
        return spans.named(F.transform(places, longest), lambda found: spans.named(chosen(found), joined))

    return F.when(card_valid(value), _card(value, key)).otherwise(spans.named(F.split(value, "(?<=[ -])"), within))


def _phone(value: Column, key: str) -> Column:
    digits = _only_digits(value)
    country = F.length(digits) - 10
    number = F.substring(digits, country + 1, F.lit(10))
    return _refilled(value, F.concat(F.substring(digits, F.lit(1), country), _digits_permuted(number, f"{key}|phone")))


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    left, right = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], 65536, 65536, f"{key}|address")
    return F.concat_ws(".", *[x.cast("string") for half in (left, right) for x in (F.floor(half / 256), half % 256)])


def _date(value: Column, key: str) -> Column:
    """Dates from 1900 to 2099.  Leap days stay leap days; the others move among 200 years of 365 days."""
    day = F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date")
    year = F.year(day)
    plain = F.datediff(F.make_date(F.lit(2001), F.month(day), F.dayofmonth(day)), F.lit("2001-01-01").cast("date"))
    new_year, new_day = permuted(year - 1900, plain, 200, 365, f"{key}|date")
    moved = F.date_add(F.lit("2001-01-01").cast("date"), new_day.cast("int"))
    leap, _ = permuted(F.floor((year - 1904) / 4), F.lit(0), 49, 1, f"{key}|leap")
    return (
        F.when(day.isNull(), value)
        .when(value.endswith("-02-29"), F.concat((leap * 4 + 1904).cast("string"), F.lit("-02-29")))
        .otherwise(F.concat((new_year + 1900).cast("string"), F.date_format(moved, "-MM-dd")))
    )


def _mail(value: Column, key: str) -> Column:
    """Mail addresses have no fixed format to permute; a keyed hash of the address links equal ones."""
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(f"{key}|mail|"), F.lower(value)), 256), 1, 16), F.lit("@mail.invalid"))


FORMATS: dict[str, tuple[str, Callable[[Column, str], Column]]] = {
    "mails": (MAIL, _mail), "cards": (CARD, _cards), "phones": (PHONE, _phone), "addresses": (ADDRESS, _address), "dates": (DATE, _date),
}


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The documents with personal values in ``text`` replaced, and the other columns unchanged.

    Card numbers need a right check digit and keep one; dates must exist.  Values that fail
    stay as they are.  A missing text stays missing, an empty one empty.
    """
    text = F.col("text")
    for pattern, change in FORMATS.values():
        docs = docs.withColumn("text", spans.replaced(text, pattern, lambda value, change=change: change(value, key)))
    return docs
