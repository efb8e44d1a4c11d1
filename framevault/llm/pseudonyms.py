"""Format-preserving pseudonyms for personal data.

Card, phone, account and social security numbers, network addresses, dates,
e-mail addresses and secret keys are found and validated in the text, then replaced by a keyed
permutation of the same format: a Feistel network whose halves are the value's
own symbols. Equal values get equal pseudonyms in every document, so records
stay linked, and different values never share one. Everything runs as Spark
expressions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.sources.tables import table

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters of European languages outside ASCII, so that names in addresses are covered whole.
ACCENTED = "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœßąćęłńśźżčďěňřšťůžőűğış"

#: Days after the 12th in any year, as they start a date that names the day first: 13 * 17 of them.
DAY_FIRST = [f"{d}/{m:02}/" for m, n in enumerate((31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31), 1) for d in range(13, n + 1)]

#: What counts as a candidate. Word characters on either side rule one out.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "account": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    # Global, local and multicast ranges, in full or with one run of zeros left out.
    "address6": r"(?:[23][0-9A-Fa-f]{3}|[Ff][C-Fc-f][0-9A-Fa-f]{2})(?:(?::[0-9A-Fa-f]{1,4}){7}|(?::[0-9A-Fa-f]{1,4}){0,5}:(?::[0-9A-Fa-f]{1,4}){1,6})",
    "social": r"\d{3}-\d\d-\d{4}",
    "local phone": r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}",
    "address": r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "date": r"(?:19|20)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:19|20)\d\d|\d\d/\d\d/(?:19|20)\d\d",
    "phone": r"\+\d{1,3}[ .-]?\(\d{1,4}\)[ .-]?\d{2,4}[ .-]?\d{2,4}(?:-\d{2,4})?|\+\d{1,3}(?:[ .-]\d{2,4}){2,4}|\+\d{8,15}",
    "card": r"3[47]\d\d(?: \d{6} |-\d{6}-)\d{5}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{13,19}",
    "secret": r"[0-9a-f]{32,64}|[0-9A-F]{32,64}",
}
ANY = r"(?<![\p{L}\p{N}.])(?:" + "|".join(PATTERNS.values()) + r")(?![\p{L}\p{N}])"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, inside lambdas too."""
    return F.element_at(F.transform(F.array(value), use), 1)


def feistel(values: Column, sizes: Column, key: str, tweak: str) -> Column:
    """Permute arrays of numbers, ``values[i]`` staying under ``sizes[i]``.

    Each round adds a keyed hash of one half of the positions to the other
    half, modulo each position's size; subtracting in reverse undoes it."""
    half = F.floor((F.size(values) + 1) / 2)

    def mix(state: Column, turn: Column) -> Column:
        moves = lambda i: (i < half) == (turn % 2 == 0)
        fixed = F.array_join(F.filter(state, lambda x, i: ~moves(i)).cast("array<string>"), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), turn.cast("string"), F.size(values).cast("string"), fixed), 512)
        word = lambda h, i: F.conv(F.substr(h, (i % 16) * 8 + 1, F.lit(8)), 16, 10).cast("long")
        return _let(digest, lambda h: F.transform(state, lambda x, i: F.when(moves(i), F.pmod(x + word(h, i), F.get(sizes, i))).otherwise(x)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values.cast("array<bigint>"), mix)


def _permute_symbols(value: Column, alphabets: tuple[str, ...], key: str, tweak: str) -> Column:
    """Permute the characters found in ``alphabets`` within their alphabet."""
    chars = F.split(value, "")
    alphabet = lambda c: F.coalesce(*(F.when(F.instr(F.lit(a), c) > 0, F.lit(a)) for a in alphabets))
    held = F.filter(chars, lambda c: alphabet(c).isNotNull())
    places = F.transform(held, lambda c: F.instr(alphabet(c), c).cast("bigint") - 1)
    sizes = F.transform(held, lambda c: F.length(alphabet(c)).cast("bigint"))

    def rebuild(new: Column) -> Column:
        """Put the permuted characters back between those outside the alphabets."""
        step = lambda a, c: F.when(alphabet(c).isNull(), F.struct(F.concat(a.done, c).alias("done"), a.at.alias("at"))).otherwise(
            F.struct(F.concat(a.done, F.substr(alphabet(c), F.get(new, a.at).cast("int") + 1, F.lit(1))).alias("done"), (a.at + 1).alias("at"))
        )
        return F.aggregate(chars, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")), step).done

    return _let(F.struct(places.alias("v"), sizes.alias("n")), lambda s: _let(feistel(s.v, s.n, key, tweak), rebuild))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit is the check digit."""
    weigh = lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.transform(F.reverse(F.split(digits, "")).cast("array<int>"), weigh), F.lit(0), lambda a, x: a + x)


def _card(value: Column, key: str) -> Column:
    """Permute all digits but the last, which then makes the Luhn sum right."""
    return _let(
        _permute_symbols(F.substr(value, F.lit(1), F.length(value) - 1), (DIGITS,), key, "card"),
        lambda head: F.concat(head, F.pmod(-_luhn_sum(F.concat(F.regexp_replace(head, r"\D", ""), F.lit("0"))), F.lit(10)).cast("string")),
    )


def _day(start: str, high: int) -> Callable[[Column], Column]:
    """The date ``parts[0] * high + parts[1]`` days after ``start``."""
    return lambda parts: F.date_add(F.lit(start).cast("date"), (F.get(parts, 0) * high + F.get(parts, 1)).cast("int"))


def _date(value: Column, key: str) -> Column:
    """Permute the day within 1900-1999 or 2000-2099, keeping the notation."""
    result = F.lit(None).cast("string")
    for form, shape in (("yyyy-MM-dd", "^....-"), ("dd.MM.yyyy", r"^..\."), ("MM/dd/yyyy", "^../")):
        day = F.try_to_timestamp(value, F.lit(form)).cast("date")
        moved = F.lit(None).cast("date")
        # Days of each century, split in two factors: 36,524 = 92 * 397 and 36,525 = 75 * 487.
        for start, low, high in (("1900-01-01", 92, 397), ("2000-01-01", 75, 487)):
            n = F.datediff(day, F.lit(start).cast("date"))
            parts = feistel(F.array(F.floor(n / high), n % high), F.array(F.lit(low), F.lit(high)), key, "date" + start)
            moved = F.when(n.between(0, low * high - 1), _let(parts, _day(start, high))).otherwise(moved)
        result = F.when(value.rlike(shape), F.date_format(moved, form)).otherwise(result)
    return result


def _day_first(value: Column, key: str) -> Column:
    """Permute a date like 25/12/1990 among those of its century that can't name the month first either."""
    days, century, year = F.lit(DAY_FIRST), F.substring(value, 7, 2), F.substring(value, 9, 2).cast("bigint")
    at, two = F.array_position(days, F.substring(value, 1, 6)) - 1, lambda x: F.lpad(x.cast("string"), 2, "0")
    parts = feistel(F.array(year, F.floor(at / 17), at % 17), F.array(F.lit(100), F.lit(13), F.lit(17)), key, "day first")
    moved = _let(parts, lambda x: F.concat(F.get(days, (F.get(x, 1) * 17 + F.get(x, 2)).cast("int")), century, two(F.get(x, 0))))
    # 29 February moves among leap years; 1900 was none.
    least = F.when(century == "19", 1).otherwise(0)
    leap = feistel(F.array(F.floor(year / 4) - least), F.array(25 - least), key, "leap day")
    is_leap = value.startswith("29/02/") & (year % 4 == 0) & (year >= 4 * least)
    return F.when(at >= 0, moved).when(is_leap, F.concat(F.lit("29/02/"), century, two((F.get(leap, 0) + least) * 4)))


def _social(value: Column, key: str) -> Column:
    """Permute a social security number among those that can be issued."""
    parts = F.split(value, "-").cast("array<bigint>")
    area, group, serial = (F.get(parts, i) for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    places = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    padded = lambda x, n: F.lpad(x.cast("string"), n, "0")
    return F.when(valid, _let(feistel(places, F.array(F.lit(898), F.lit(99), F.lit(9999)), key, "social"), lambda x: F.concat_ws(
        "-", padded(F.get(x, 0) + F.when(F.get(x, 0) > 664, 2).otherwise(1), 3), padded(F.get(x, 1) + 1, 2), padded(F.get(x, 2) + 1, 4))))


def _local_phone(value: Column, key: str) -> Column:
    """Permute a ten-digit number; area and exchange keep starting with 2 to 9."""
    digits = F.split(F.regexp_replace(value, r"\D", ""), "").cast("array<bigint>")
    least = F.lit([2, 0, 0, 2, 0, 0, 0, 0, 0, 0])
    shifted = F.zip_with(digits, least, lambda x, y: x - y)
    new = F.zip_with(feistel(shifted, F.transform(least, lambda x: F.lit(10) - x), key, "local phone"), least, lambda x, y: x + y)
    return _let(F.array_join(new.cast("array<string>"), ""), lambda x: F.concat(
        F.regexp_extract(value, r"^\(?", 0), F.substring(x, 1, 3), F.regexp_extract(value, r"^\(?\d{3}(\D+)", 1), F.substring(x, 4, 3),
        F.regexp_extract(value, r"(\D)\d{4}$", 1), F.substring(x, 7, 4)))


def _remainder97(account: Column) -> Column:
    """An account number modulo 97, with the country and check digits last and letters as 10 to 35."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    places = F.transform(F.split(F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4)), ""), lambda c: F.instr(F.lit(DIGITS + UPPER), c) - 1)
    return F.aggregate(places, F.lit(0), lambda a, x: (a * F.when(x > 9, 100).otherwise(10) + x) % 97)


def _account(value: Column, key: str) -> Column:
    """Permute an international account number within its country, with new check digits."""
    country = F.substring(value, 1, 2)
    moved = _let(_permute_symbols(F.substr(value, F.lit(5)), (DIGITS, UPPER), key, "account"), lambda rest: F.concat(
        country, F.lpad((98 - _remainder97(F.concat(country, F.lit("00"), rest))).cast("string"), 2, "0"), rest))
    return F.when(_remainder97(value) == 1, moved)


def _address6(value: Column, key: str) -> Column:
    """Permute all but the first group, written in full, so that every notation of an address gets the same pseudonym."""
    sides = F.transform(F.split(value, "::"), lambda x: F.split(x, ":"))
    before, after = F.get(sides, 0), F.coalesce(F.get(sides, 1), F.array().cast("array<string>"))
    missing = 8 - F.size(before) - F.size(after)
    groups = F.transform(F.concat(before, F.array_repeat(F.lit("0"), missing), after), lambda x: F.conv(x, 16, 10).cast("bigint"))
    moved = feistel(F.slice(groups, 2, 7), F.array_repeat(F.lit(65536), 7), key, "address6")
    return F.when((missing > 0) == F.contains(value, F.lit("::")), F.concat_ws(
        ":", F.lower(F.substring(value, 1, 4)), F.transform(moved, lambda x: F.lower(F.hex(x)))))


def pseudonym(value: Column, key: str) -> Column:
    """Kind and pseudonym of a candidate; both null if it fails validation."""
    octets = F.split(value, r"\.").cast("array<bigint>")
    digits = F.regexp_replace(value, r"\D", "")
    is_a = lambda kind: value.rlike(rf"^(?:{PATTERNS[kind]})$")
    new = lambda kind, replaced: F.struct(F.lit(kind).alias("kind"), replaced.alias("value"))
    at = F.instr(value, "@")
    return (
        F.when(at > 0, new("email", F.concat(_permute_symbols(F.substr(value, F.lit(1), at - 1), (DIGITS, LOWER, UPPER, ACCENTED, ACCENTED.upper().replace("SS", "")), key, "email"), F.substr(value, at))))
        .when(value.startswith("+"), new("phone", F.concat(F.regexp_extract(value, r"^\+\d{1,3}", 0), _permute_symbols(F.regexp_extract(value, r"^\+\d{1,3}(.*)$", 1), (DIGITS,), key, "phone"))))
        .when(is_a("date"), new("date", F.coalesce(_date(value, key), _day_first(value, key))))
        .when(is_a("social"), new("social", _social(value, key)))
        .when(is_a("local phone"), new("phone", _local_phone(value, key)))
        .when(is_a("address6"), new("address", _address6(value, key)))
        .when(is_a("address"), F.when(F.array_max(octets) < 256, new("address", F.array_join(feistel(octets, F.array_repeat(F.lit(256), 4), key, "address").cast("array<string>"), "."))))
        .when(is_a("card"), F.when(_luhn_sum(digits) % 10 == 0, new("card", _card(value, key))))
        .when(is_a("account"), new("account", _account(value, key)))
        .otherwise(new("secret", _permute_symbols(value, (DIGITS, "abcdef", "ABCDEF"), key, "secret")))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Replace the personal data in each text by pseudonyms made with ``key``.

    Returns ``id_column``, ``text``, ``n_replaced`` and ``kinds``, a map from
    kind to count. Numbers that fail their check (Luhn sum, address range,
    calendar) stay as they are, as does the rest of the text. Null text stays
    null with nothing replaced. Repeated rows are treated alike.
    """
    rows = docs.select(F.col(id_column).alias("key"), F.col(text).alias("text"))
    found = rows.withColumn("found", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    made = found.withColumn("made", F.when(F.size("found") > 0, F.transform("found", lambda x: pseudonym(x, key))))
    between = F.split("text", ANY)
    joined = F.array_join(F.flatten(F.transform(between, lambda x, i: F.array(x, F.coalesce(F.get("made", i).value, F.get("found", i), F.lit(""))))), "")
    kept = F.filter("made", lambda x: x.value.isNotNull())
    kinds = F.transform(kept, lambda x: x.kind)
    return made.select(
        F.col("key").alias(id_column),
        F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size(kept), F.lit(0)).cast("long").alias("n_replaced"),
        F.coalesce(F.map_from_arrays(F.array_distinct(kinds), F.transform(F.array_distinct(kinds), lambda k: F.size(F.filter(kinds, lambda x: x == k)))),
                   F.create_map().cast("map<string,int>")).alias("kinds"),
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced. The key comes from the
    session setting ``spark.framevault.pseudonymKey``. Without one, each call
    makes a random key and forgets it: values stay linked within its result,
    and nobody can undo them."""
    key = spark.conf.get("spark.framevault.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonymise(table(spark, tables_dir, "documents"), key)
