"""Replacing personal data by keyed pseudonyms of the same format.

Validated e-mail addresses, payment card and telephone numbers, IPv4 addresses and dates go through a keyed Feistel
network whose halves are added modulo their range, so each pseudonym is a valid value of the same format,
different values get different pseudonyms, and equal values stay equal in every document.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus
from panelcast.llm.spans import once, replace_matches

# Session setting that holds the secret key. Pseudonyms made with the default key can be reversed by anyone.
KEY_CONF, DEFAULT_KEY = "spark.panelcast.pseudonymKey", "change-me"
ROUNDS = 8

# Punctuation before an address, as in _ann@example.com_, is matched with it but stays. Mail allows 64 characters before the
# @ and 127 labels after it.
EMAIL = r"(?<![A-Za-z0-9._%+-])[._%+-]*+[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,126}\.[A-Za-z]{2,}"
# 13 to 19 digits, in one piece or grouped as on cards: by fours, or 4-6-4 and 4-6-5.
CARD = (r"(?<![0-9])(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}(?:[ -]?[0-9]{1,3}(?![0-9A-Za-z@_]|[ .,/-][0-9]))?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
        r"|[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,3}(?![0-9A-Za-z@_]|[ .,/-][0-9])|[0-9]{13,19})(?![0-9])")
PHONE = r"(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
# Without country code or brackets: 3-3-4 digits, or an area code with its leading zero and 5 to 8 digits or pairs.
NATIONAL = (r"(?<![0-9A-Za-z])(?<![0-9][.,/-])(?:(?:1[ .-])?(?:[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}|[2-9][0-9]{2} [2-9][0-9]{2}[ -][0-9]{4})"
            r"|0[1-9][0-9]{1,3}(?:[ /-][0-9]{5,8}|[ -][0-9]{3,4}[ -][0-9]{3,4})|0[1-9](?:[ .-][0-9]{2}){4})(?![0-9]|[.,/-][0-9])")
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = (r"(?<![0-9.-])(?:(?:19|20)[0-9]{2}-[01]?[0-9]-[0-3]?[0-9]|[0-3]?[0-9]\.[01]?[0-9]\.(?:19|20)[0-9]{2}"
        r"|(?<!/)(?:(?:19|20)[0-9]{2}/[01]?[0-9]/[0-3]?[0-9]|[0-3]?[0-9]/[0-3]?[0-9]/(?:19|20)[0-9]{2})(?!/))(?![0-9]|[.-][0-9])")
PERSONAL = f"{EMAIL}|{CARD}|{PHONE}|{ADDRESS}|{DATE}|{NATIONAL}"
# A character that every match holds; texts without one are not searched further.
PERSONAL_SIGN = "[0-9@]"

# Days from 1900-01-01 to 2099-12-31, as the product of the two halves' ranges.
FIRST_DAY, DAY_HALVES = "1900-01-01", (229, 319)


def keyed_number(key: str, *parts: Column) -> Column:
    """A number below 2^60 that only the key's holder can tell from the parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(part.cast("string") for part in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute_number(number: Column, halves: tuple[int, int], key: str, rounds: int = ROUNDS) -> Column:
    """A keyed permutation of the numbers below the product of ``halves``."""
    one, two = halves

    def step(state: Column, turn: Column) -> Column:
        a, b = state["a"], state["b"]
        odd = turn % 2 == 1
        return F.struct(F.when(odd, (a + keyed_number(key, turn, b)) % one).otherwise(a).alias("a"),
                        F.when(odd, b).otherwise((b + keyed_number(key, turn, a)) % two).alias("b"))

    start = F.struct(F.floor(number / two).cast("long").alias("a"), (number % two).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step, lambda state: state["a"] * two + state["b"])


def permute_text(text: Column, key: str, rounds: int = ROUNDS) -> Column:
    """A keyed permutation of texts of one form: digits stay digits, letters keep their case, the rest stays."""
    zero, capital, small = ord("0"), ord("A"), ord("a")

    def moved(half: Column, other: Column, turn: Column) -> Column:
        def move(char: Column, place: Column) -> Column:
            by = keyed_number(key, turn, place, F.length(half), other)

            def around(first: int, size: int) -> Column:
                return F.char(F.lit(first) + (F.ascii(char) - first + by) % size)

            return (F.when(char.between("0", "9"), around(zero, 10)).when(char.between("A", "Z"), around(capital, 26))
                    .when(char.between("a", "z"), around(small, 26)).otherwise(char))

        chars = F.transform(F.sequence(F.lit(1), F.length(half)), lambda place: move(F.substring(half, place, 1), place))
        return F.when(F.length(half) > 0, F.array_join(chars, "")).otherwise("")

    def step(state: Column, turn: Column) -> Column:
        a, b, odd = state["a"], state["b"], turn % 2 == 1
        return F.struct(F.when(odd, moved(a, b, turn)).otherwise(a).alias("a"),
                        F.when(odd, b).otherwise(moved(b, a, turn)).alias("b"))

    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), middle).alias("a"), F.substring(text, middle + 1, F.length(text)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step, lambda state: F.concat(state["a"], state["b"]))


def luhn_digit(digits: Column) -> Column:
    """The check digit that completes ``digits`` by the Luhn formula."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, 1).cast("int")
        return total + F.when(place % 2 == 1, F.floor(digit / 5).cast("int") + digit * 2 % 10).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add, lambda total: ((10 - total % 10) % 10).cast("string"))


def respaced(digits: Column, like: Column) -> Column:
    """``digits`` with the separators of ``like``, which has as many digits."""

    def add(state: Column, place: Column) -> Column:
        char = F.substring(like, place, 1)
        digit = char.between("0", "9")
        return F.struct((state["used"] + digit.cast("int")).alias("used"),
                        F.concat(state["text"], F.when(digit, F.substring(digits, state["used"] + 1, 1))
                                 .otherwise(char)).alias("text"))

    return F.aggregate(F.sequence(F.lit(1), F.length(like)), F.struct(F.lit(0).alias("used"), F.lit("").alias("text")),
                       add, lambda state: state["text"])


def only_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; values that fail their format's check stay as they are."""

    def valid(digits: Column) -> Column:
        return luhn_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1))

    def new_card(digits: Column) -> Column:
        # Up to three digits behind a card of 16 may be no part of it; they stay then.
        apart = match.rlike("^[0-9]{4}(?:[ -]?[0-9]{4}){3}[ -]")
        size = F.when(apart & valid(F.substring(digits, 1, 16)), 16).when(valid(digits), F.length(digits))

        def renumber(count: Column) -> Column:
            new = once(permute_text(F.substring(digits, F.lit(1), count - 1), f"{key}|card"),
                       lambda payload: F.concat(payload, luhn_digit(payload)))
            return once(F.concat(new, F.substring(digits, count + 1, F.length(digits))), lambda made: respaced(made, match))

        return once(size, lambda count: F.when(count > 0, renumber(count)).otherwise(match))

    country = F.regexp_extract(match, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    number = F.substring(match, F.length(country) + 1, F.length(match))
    phone = F.concat(country, once(permute_text(only_digits(number), f"{key}|phone"),
                                   lambda new: once(number, lambda old: respaced(new, old))))

    octets = F.transform(F.split(match, r"\."), lambda octet: octet.cast("long"))
    value = F.aggregate(octets, F.lit(0).cast("long"), lambda total, octet: total * 256 + octet)
    new_value = permute_number(value, (1 << 16, 1 << 16), f"{key}|address")
    address = F.when(F.array_max(octets) > 255, match).otherwise(once(new_value, lambda n: F.concat_ws(
        ".", *(F.shiftright(n, shift).bitwiseAND(F.lit(255).cast("long")).cast("string") for shift in (24, 16, 8, 0)))))

    # Of dates with slashes, the month comes first unless the first number is too high for one.
    padded = match.rlike("^(?:[0-9]{4}.[0-9]{2}.[0-9]{2}|[0-9]{2}.[0-9]{2}.[0-9]{4})$")
    month, day = F.when(padded, "MM").otherwise("M"), F.when(padded, "dd").otherwise("d")
    form = (F.when(match.rlike("^[0-9]{4}-"), F.concat_ws("-", F.lit("yyyy"), month, day))
            .when(match.rlike("^[0-9]{4}/"), F.concat_ws("/", F.lit("yyyy"), month, day))
            .when(match.contains("."), F.concat_ws(".", day, month, F.lit("yyyy")))
            .when(F.split_part(match, F.lit("/"), F.lit(1)).try_cast("int") > 12, F.concat_ws("/", day, month, F.lit("yyyy")))
            .otherwise(F.concat_ws("/", month, day, F.lit("yyyy"))))

    def dated(form: Column) -> Column:
        number = F.datediff(F.to_date(F.try_to_timestamp(match, form)), F.lit(FIRST_DAY).cast("date"))
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(number, DAY_HALVES, f"{key}|date").cast("int"))
        return F.coalesce(F.call_function("date_format", new, form), match)

    local, domain = F.split_part(match, F.lit("@"), F.lit(1)), F.split_part(match, F.lit("@"), F.lit(2))
    # A letter's case doesn't tell addresses apart, so both spellings get the same pseudonym.
    lead = F.regexp_extract(local, "^[._%+-]*", 0)
    name = F.substring(F.lower(local), F.length(lead) + 1, F.length(local))
    email = F.concat(lead, permute_text(name, f"{key}|email"), F.lit("@"), domain)
    return (F.when(match.contains("@"), email).when(match.rlike(f"^(?:{CARD})$"), once(only_digits(match), new_card))
            .when(match.rlike(f"^(?:{ADDRESS})$"), address).when(match.rlike(f"^(?:{DATE})$"), once(form, dated)).otherwise(phone))


def session_key(spark: SparkSession) -> str:
    """The session's secret key; without one, a warning and the default key."""
    key = spark.conf.get(KEY_CONF, None)
    if not key:
        logging.getLogger("panelcast").warning("%s is not set: pseudonyms made with the default key are not protected", KEY_CONF)
    return key or DEFAULT_KEY


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; rows, other columns and their order stay as they are.

    Unless given, ``key`` is the session's (see ``session_key``). Whoever holds ``key`` can link values across runs. A null or empty text stays as it is, and text without
    personal data is returned unchanged.
    """
    secret = key or session_key(docs.sparkSession)
    replaced = replace_matches(F.col("text"), PERSONAL, lambda match: pseudonym(match, secret))
    return docs.withColumn("text", F.when(F.col("text").rlike(PERSONAL_SIGN), replaced).otherwise(F.col("text")))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced by linked pseudonyms."""
    return pseudonymise(read_corpus(spark, data_dir, "documents"))
