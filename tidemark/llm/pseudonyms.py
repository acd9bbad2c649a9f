"""Pseudonyms for personal data that keep the format of the value they replace."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.numbering import bound, permuted_number
from tidemark.sources.tables import read_table

# Dates have one separator throughout and the year first or last.
_DATES = "|".join(rf"\d{{4}}{s}\d{{1,2}}{s}\d{{1,2}}|\d{{1,2}}{s}\d{{1,2}}{s}\d{{4}}" for s in ("-", "/", r"\."))
# What counts as a candidate, by kind; the first kind that matches a value names it.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key))\s{0,3}[=:]\s{0,3}[\"']?"
              r"(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+",
    "date": rf"(?<![\d./-])(?:{_DATES})(?![\d/-]|\.\d)",
    # Four single digits, and what follows a word like version, number a release or a section.
    "ip": r"(?<![\d.]|[vV])(?<!(?i:version|release|build|section|chapter)[ :]{1,2})(?=[\d.]{0,6}\d\d)"
          r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\d|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    # Groups of digits alone are a phone number only with a country code, brackets, or in the form 234-555-0123.
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3}[ .-]?\d{3,4}(?![\d-])"
             r"|(?<![\d.+-])[2-9]\d\d(?:-[2-9]\d\d-|\.[2-9]\d\d\.)\d{4}(?![\d-]|\.\d)"
             r"|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
# The look-aheads on a first character spare the regex engine most places of a text.
NUMERIC = "|".join(f"(?:{PATTERNS[kind]})" for kind in ("date", "ip", "ssn", "phone", "card"))
ANY = f"(?=[0-9(+])(?:{NUMERIC})|(?=[tspaTSPA])(?:{PATTERNS['secret']})|{PATTERNS['email']}"
# Leading digits of the card networks: Visa; Mastercard and Maestro; Discover, UnionPay, RuPay and Maestro (6, 81, 82);
# Mir (220); American Express; JCB; Diners; Troy (9792).
CARD_PREFIX = (r"^(?:4|5[0-8]|222[1-9]|22[3-9]|2[3-6]|27[01]|2720|6|8[12]|220[0-4]"
               r"|3[47]|35|30[0-5]|3095|3[689]|9792)")
FIRST_DAY, DAYS = "1900-01-01", 73_049  # up to 2099-12-31
ROUNDS = 4


def _only(value: Column, kind: str) -> Column:
    return F.regexp_replace(value, f"[^{kind}]", "")


def _shifted(half: Column, other: Column, key: str) -> Column:
    """Move each character of ``half`` within its class, by amounts that ``other`` and the key give."""
    def moved(amounts: Column, char: Column, i: Column) -> Column:
        by = F.conv(F.substring(amounts, F.pmod(i, F.lit(32)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        code = F.ascii(char)
        turn = lambda first, n: F.chr(F.pmod(code - ord(first) + by, F.lit(n)) + ord(first))
        return (
            F.when(char.between("0", "9"), turn("0", 10))
            .when(char.between("a", "z"), turn("a", 26))
            .otherwise(turn("A", 26))
        )

    characters = F.regexp_extract_all(half, F.lit("(.)"), 1)
    return bound(
        F.sha2(F.concat(F.lit(f"{key}|"), F.lower(other)), 256),
        lambda amounts: F.array_join(F.transform(characters, lambda char, i: moved(amounts, char, i)), ""),
    )


def permuted_characters(value: Column, key: str) -> Column:
    """A keyed permutation of the strings of letters and digits that have the same pattern.

    Digits stay digits and letters letters of their case; values that differ
    only in case get pseudonyms that differ only in case.  The halves take
    turns in a Feistel network, so different values never meet.  A single
    character is only moved by a constant.
    """
    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("a"),
                      F.substring(value, middle + 1, F.length(value)).alias("b"))
    def turn(s: Column, i: Column) -> Column:
        """One round: the second half takes in the first, then they change places."""
        return F.struct(s["b"].alias("a"), _shifted(s["a"], F.concat(i, s["b"]), key).alias("b"))

    rounds = F.array(*[F.lit(f"{i}|") for i in range(ROUNDS)])
    return F.aggregate(rounds, halves, turn, lambda s: F.concat(s["a"], s["b"]))


def _laid_out(layout: Column, characters: Column, kind: str) -> Column:
    """Put ``characters`` in the places of the letters and digits of ``layout``."""
    def at(new: Column, char: Column, i: Column) -> Column:
        place = F.length(_only(F.substring(layout, F.lit(1), i + 1), kind))
        return F.when(char.rlike(f"[{kind}]"), F.substring(new, place, F.lit(1))).otherwise(char)

    old = F.regexp_extract_all(layout, F.lit("(?s)(.)"), 1)
    return bound(characters, lambda new: F.array_join(F.transform(old, lambda char, i: at(new, char, i)), ""))


def _luhn_sum(digits: Column, doubled_last: bool) -> Column:
    """Sum of the digits from the right, each second one doubled; the last one too if ``doubled_last``."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(F.pmod(i, F.lit(2)) == (0 if doubled_last else 1), twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    """First digit kept, check digit made to fit again; a number that fails the check is no card."""
    digits = _only(value, "0-9")
    inner = permuted_characters(F.substring(digits, F.lit(2), F.length(digits) - 2), f"{key}/card")
    check = lambda body: F.pmod(F.lit(10) - F.pmod(_luhn_sum(body, True), F.lit(10)), F.lit(10)).cast("string")
    card = bound(F.concat(F.substring(digits, F.lit(1), F.lit(1)), inner), lambda body: F.concat(body, check(body)))
    valid = digits.rlike(CARD_PREFIX) & (F.pmod(_luhn_sum(digits, False), F.lit(10)) == 0)
    return F.when(valid, _laid_out(value, card, "0-9")).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    octet = lambda i: F.get(parts, F.lit(i)).cast("long")
    moved = permuted_number(((octet(0) * 256 + octet(1)) * 256 + octet(2)) * 256 + octet(3), 2**32, f"{key}/ip")
    out = bound(moved, lambda x: F.concat_ws(
        ".", *[F.pmod(F.shiftright(x, bits), F.lit(256)).cast("string") for bits in (24, 16, 8, 0)]))
    return F.when(F.forall(parts, lambda p: p.cast("int") <= 255), out).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """A date of two centuries, written alike; one that ends in the year is read day first, else month first.

    Dates that can only be read month first have a day beyond the 12th.  They
    are moved on until they have one again, so no other date shares their new text.
    """
    first, dashed = F.lit(FIRST_DAY).cast("date"), F.translate(value, "./", "--")
    read = {written: F.try_to_date(dashed, layout) for layout, written in (
        ("yyyy-M-d", "yyyy-MM-dd"), ("d-M-yyyy", "dd-MM-yyyy"), ("M-d-yyyy", "MM-dd-yyyy"))}
    month_first = F.coalesce(*list(read.values())[:2]).isNull()
    permuted = lambda day: permuted_number(day, DAYS, f"{key}/date")
    late = lambda day: F.dayofmonth(F.date_add(first, day.cast("int"))) > 12

    def moved(day: Column) -> Column:
        # Three days in five lie beyond the 12th, so 64 steps are always enough.
        walked = F.aggregate(F.sequence(F.lit(1), F.lit(64)), permuted(day), lambda x, _: F.when(late(x), x).otherwise(permuted(x)))
        new = F.date_add(first, F.when(month_first, walked).otherwise(permuted(day)).cast("int"))
        text = bound(new, lambda x: F.coalesce(*[F.when(r.isNotNull(), F.date_format(x, w)) for w, r in read.items()]))
        # Ten characters have two digits for day and month; shorter dates are written without leading zeros.
        text = F.when(F.length(value) == 10, text).otherwise(F.regexp_replace(text, r"\b0", ""))
        return F.when(day.between(0, DAYS - 1), F.replace(text, F.lit("-"), F.regexp_extract(value, "[./-]", 0))).otherwise(value)

    return bound(F.date_diff(F.coalesce(*read.values()), first).cast("long"), moved)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one candidate value, or the value itself if it proves not to be personal."""
    def rest(kept: Column, kind: str, name: str) -> Column:
        """Keep the start ``kept`` and permute what follows it."""
        tail = F.substring(value, F.length(kept) + 1, F.length(value))
        return F.concat(kept, _laid_out(tail, permuted_characters(_only(tail, kind), f"{key}/{name}"), kind))

    letters = "0-9A-Za-z"
    local = F.substring_index(value, "@", 1)
    email = F.concat(_laid_out(local, permuted_characters(_only(local, letters), f"{key}/email"), letters),
                     F.substring(value, F.length(local) + 1, F.length(value)))
    lead = F.regexp_extract(value, r"^(\w+\s*[=:]\s*[\"']?|[\w-]+\s*[=:]\s*[\"']?)", 1)
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-])|\+\d)?", 0)
    is_kind = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (
        F.when(is_kind("email"), email)
        .when(is_kind("secret"), rest(lead, letters, "secret"))
        .when(is_kind("date"), _date(value, key))
        .when(is_kind("ip"), _ip(value, key))
        .when(is_kind("ssn"), F.when(value.rlike("^(?:000|666|9)"), value).otherwise(
            rest(F.lit(""), "0-9", "ssn")))
        .when(is_kind("phone"), rest(country, "0-9", "phone"))
        .otherwise(_card(value, key))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced by its pseudonym; other texts come back unchanged."""
    between = F.split(text, ANY, -1)
    values = F.regexp_extract_all(text, F.lit(f"({ANY})"), 1)
    after = F.transform(values, lambda v, i: F.concat(pseudonym(v, key), F.get(between, i + 1)))
    # Most texts hold neither a digit nor an @, and every personal value holds one of them.
    return F.when(text.rlike("[0-9@]") & text.rlike(ANY), F.concat(F.get(between, F.lit(0)), F.array_join(after, ""))).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal values in a text column by pseudonyms of the same format.

    Covered: e-mail addresses (the name before the @), card numbers of 13 to 19
    digits that pass the check digit, phone numbers written in groups, IPv4
    addresses, social security numbers, calendar dates from 1900 to 2099 in
    digits with the whole year, and secrets after ``token =`` and the like.  The
    same value gets the same pseudonym in every document under one ``key``, so
    links between documents survive, and different values get different ones.
    Whoever has the key can undo it, so keep it secret.  Null and empty texts, and texts without such values, are kept as
    they are.  All other columns are kept.
    """
    return docs.withColumn(text_col, pseudonymised(F.col(text_col), key))


def documents_with_pseudonyms(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The whole corpus with its personal data replaced, and whether a document changed.

    Without a ``key`` one is made for this run and forgotten, so nobody can undo it.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("_before", F.col("text"))
    out = pseudonymise(docs, key or secrets.token_hex(16))
    return out.select(
        "doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"),
        (~F.col("text").eqNullSafe(F.col("_before"))).alias("changed"),
    )
