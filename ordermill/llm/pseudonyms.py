"""Replace personal data in texts by pseudonyms of the same format.

Numbers and dates are permuted within their own format by a keyed Feistel
network: a card number that passes its checksum becomes another that does, an
address another address, a date another date. A permutation maps equal values
to equal pseudonyms and different ones to different pseudonyms, so records stay
linked across documents while the values themselves are gone. E-mail addresses
and secrets, which have no such small format, get keyed hashes of their shape.

Everything is column expressions. Arrays and folds work on the few matches of a
text, never on its characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
# Days in a full cycle of the Gregorian calendar, 400 years; 189 * 773.
CYCLE_DAYS, CYCLE_A, CYCLE_B = 146_097, 189, 773
CYCLE_START = "1800-01-01"

YEAR, MONTH, DAY = "(?:1[89]|20|21)[0-9]{2}", "(?:0[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])"
DATE = "(?:" + "|".join(f"{YEAR}{s}{MONTH}{s}(?:0[1-9]|[12][0-9]|3[01])|{DAY}{s}{DAY}{s}{YEAR}" for s in ("-", "/", r"\.")) + ")"
TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:[.,][0-9]{1,9})?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?"

# Account numbers (IBAN) have a fixed length in each country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())

# Country calling codes; all others have three digits.
CALLING_CODE = "^(?:00)?(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
PHONES = [
    r"\+?(?:[0-9]{1,3}[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    r"\+1[ .-]?[0-9]{3}[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
    r"[2-9][0-9]{2}[2-9][0-9]{6}",
    # Nine digits after the code in France and Spain, ten in Britain, an area and a number in Germany; elsewhere the length varies.
    r"(?:\+|00)3[34][ .-]?(?:\(0\) ?)?[1-9](?:[ .-]?[0-9]){8}",
    r"(?:\+|00)44[ .-]?(?:\(0\) ?)?[1-9](?:[ .-]?[0-9]){9}",
    r"(?:\+|00)49[ .-]?(?:\(0\) ?)?[1-9][0-9]{1,3}[ /-](?:[0-9]{4,8}|[0-9]{2,3}(?: [0-9]{2,3}){2})",
    r"(?:\+|00(?=[1-9][0-9]{1,2}[ .(-]))[1-9](?:[ .()/-]{0,2}[0-9]){6,14}",
    # Without a country code: France, Germany, Spain.
    r"0[1-9](?:[ .-]?[0-9]{2}){4}",
    r"\(?0[1-9][0-9]{1,3}(?:\) ?|[ /-])(?:[0-9]{4,8}|[0-9]{2,3}(?: [0-9]{2,3}){2})",
    r"[6-9][0-9]{2}(?: [0-9]{3}){2}|[6-9][0-9]{2}(?: [0-9]{2}){3}",
]

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "secret": r"(?<![A-Za-z0-9])(?:(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}|(?:AKIA|ASIA)[0-9A-Z]{16}|(?:ghp_|sk-|xox[bp]-)[0-9A-Za-z_-]{16,})(?![A-Za-z0-9])",
    "ip": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?![\w]|\.[0-9])",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])",
    "timestamp": rf"(?<![\w/.-]){DATE}[T ]{TIME}(?![\w:])",
    "date": rf"(?<![\w/.-]){DATE}(?![\w/-]|\.[0-9])",
    "phone": rf"(?<![\w+.-])(?:{'|'.join(PHONES)})(?![\w-]|[.][0-9])",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "number": r"(?<![\w.-])[0-9](?:[ -]?[0-9]){11,18}(?![\w]|[.-][0-9])",
}
# All kinds in one pattern; the first character already rules most of them out.
NUMERIC = "|".join(PATTERNS[k] for k in ("ip", "timestamp", "date", "phone", "ssn", "number"))
ANY = rf"{PATTERNS['email']}|(?<![A-Za-z0-9])(?:{PATTERNS['secret']}|{PATTERNS['iban']}|(?=[0-9+(])(?:{NUMERIC}))"
# Every match holds a digit, an @ or the known start of a secret.
MAY_MATCH = "[0-9@]|AKIA|ASIA|ghp_|sk-|xox[bp]-"


def _feistel(a: Column, b: Column, size_a: Column, size_b: Column, tweak: Column) -> Column:
    """Permute the pair (a, b) with 0 <= a < size_a and 0 <= b < size_b, keyed by `tweak`."""

    def turn(pair: Column, k: Column) -> Column:
        return F.when(
            k % 2 == 0,
            F.struct(F.pmod(pair.a + F.pmod(F.xxhash64(tweak, k, pair.b), size_a), size_a).alias("a"), pair.b.alias("b")),
        ).otherwise(F.struct(pair.a.alias("a"), F.pmod(pair.b + F.pmod(F.xxhash64(tweak, k, pair.a), size_b), size_b).alias("b")))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _let(value: Column, body) -> Column:
    """`body(value)`, with the value worked out once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _power(digits: Column) -> Column:
    return F.pow(F.lit(10.0), digits).cast("long")


def _permute_digits(digits: Column, tweak: Column) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = (F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    start = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest)
    pair = _feistel(start[0], start[1], _power(half), _power(rest), F.concat(tweak, F.length(digits).cast("string")))
    return _let(pair, lambda p: F.concat(F.lpad(p.a.cast("string"), half, "0"), F.lpad(p.b.cast("string"), rest, "0")))


def _refill(template: Column, digits: Column) -> Column:
    """The template with its digits replaced, in order, by the given ones."""

    def step(state: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        return F.struct(
            F.concat(state.out, F.when(digit, F.substring(digits, state.at, F.lit(1))).otherwise(char)).alias("out"),
            (state.at + digit.cast("int")).alias("at"),
        )

    return F.aggregate(F.split(template, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), step, lambda s: s.out)


def _check_digit(digits: Column) -> Column:
    """The last digit that makes `digits` followed by it pass the Luhn check."""

    def add(state: Column, char: Column) -> Column:
        d = char.cast("int") * F.when(state.double, 2).otherwise(1)
        return F.struct((state.sum + d - F.when(d > 9, 9).otherwise(0)).alias("sum"), (~state.double).alias("double"))

    start = F.struct(F.lit(0).alias("sum"), F.lit(True).alias("double"))
    return F.aggregate(F.split(F.reverse(digits), ""), start, add, lambda s: ((10 - s.sum % 10) % 10).cast("string"))


def _number(value: Column, key: Column) -> Column:
    def mapped(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        valid = _check_digit(body) == F.right(digits, F.lit(1))
        checked = _let(_permute_digits(body, F.concat(key, F.lit("card"))), lambda b: F.concat(b, _check_digit(b)))
        # A number that fails the check becomes one that fails it by as much, so the two kinds never meet.
        plain = _permute_digits(body, F.concat(key, F.lit("number")))
        shift = F.pmod(F.right(digits, F.lit(1)).cast("int") - _check_digit(body).cast("int"), F.lit(10))
        unchecked = _let(plain, lambda b: F.concat(b, F.pmod(_check_digit(b).cast("int") + shift, F.lit(10)).cast("string")))
        return F.when(valid, checked).otherwise(unchecked)

    return _let(F.regexp_replace(value, "[^0-9]", ""), lambda digits: _refill(value, mapped(digits)))


def _phone(value: Column, key: Column) -> Column:
    """Permute the digits after the country code, or the last ten of a number that does not mark its code."""

    def mapped(digits: Column) -> Column:
        marked = F.length(F.regexp_extract(digits, CALLING_CODE, 0))
        n = F.when(value.rlike(r"^(?:\+|00)"), marked).otherwise(F.greatest(F.length(digits) - 10, F.lit(0)))
        return _let(n, lambda code: F.concat(
            F.substring(digits, F.lit(1), code),
            _permute_digits(F.substring(digits, code + 1, F.length(digits) - code), F.concat(key, F.lit("phone")))))

    return _let(F.regexp_replace(value, "[^0-9]", ""), lambda digits: _refill(value, mapped(digits)))


def _iban_rest(account: Column, check: Column) -> Column:
    """The remainder by 97 of an account number without spaces, with the given check digits; 1 if they are right."""

    def add(rest: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        return (rest * F.when(digit, 10).otherwise(100) + F.when(digit, F.ascii(char) - 48).otherwise(F.ascii(char) - 55)) % 97

    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.left(account, F.lit(2)), check)
    return F.aggregate(F.split(moved, ""), F.lit(0), add)


def _iban(value: Column, key: Column) -> Column:
    """Permute the digits after the check digits and set these anew; country and letters stay.

    What fails the check is no account number; only a long number in it is replaced.
    """

    def mapped(account: Column) -> Column:
        body = F.substring(account, F.lit(5), F.length(account))
        digits = _permute_digits(F.regexp_replace(body, "[^0-9]", ""), F.concat(key, F.lit("iban")))
        new = F.concat(F.left(account, F.lit(4)), _refill(body, digits))
        return _let(new, lambda n: F.concat(
            F.lpad((98 - _iban_rest(n, F.lit("00"))).cast("string"), 2, "0"), F.regexp_replace(F.substring(n, F.lit(5), F.length(n)), "[^0-9]", "")))

    number = F.regexp_extract(value, r"(?<= )[0-9](?:[ -]?[0-9]){11,18}$", 0)
    other = F.when(number == "", value).otherwise(F.concat(F.left(value, F.length(value) - F.length(number)), _number(number, key)))
    return _let(F.regexp_replace(value, " ", ""), lambda account: F.when(
        _iban_rest(account, F.substring(account, 3, 2)) == 1, _refill(value, mapped(account))).otherwise(other))


def _ssn(value: Column, key: Column) -> Column:
    return _refill(value, _permute_digits(F.regexp_replace(value, "-", ""), F.concat(key, F.lit("ssn"))))


def _ip(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    pair = _let(octets, lambda o: _feistel(
        o[0] * 256 + o[1], o[2] * 256 + o[3], F.lit(65536), F.lit(65536), F.concat(key, F.lit("ip"))))
    return _let(pair, lambda p: F.concat_ws(
        ".", *(x.cast("long").cast("string") for x in (F.floor(p.a / 256), p.a % 256, F.floor(p.b / 256), p.b % 256))))


def _permute_day(day: Column, key: Column) -> Column:
    pair = _feistel(F.floor(day / CYCLE_B), day % CYCLE_B, F.lit(CYCLE_A), F.lit(CYCLE_B), F.concat(key, F.lit("date")))
    return _let(pair, lambda p: p.a * CYCLE_B + p.b)


def _day_to_date(day: Column) -> Column:
    return F.date_add(F.lit(CYCLE_START).cast("date"), day.cast("int"))


def _date(value: Column, key: Column) -> Column:
    """Permute valid dates of 1800 to 2199 in their own order of day, month and year; what only looks like a date stays.

    A date that can be read with the day first is. One that cannot, as 03/14/1985,
    is permuted until the result cannot either, so the two kinds never meet.
    """

    def day_of(year: Column, month: Column, day: Column) -> Column:
        return F.datediff(F.concat_ws("-", year, month, day).try_cast("date"), F.lit(CYCLE_START).cast("date")).cast("long")

    def written(day: Column, order: tuple[str, str, str]) -> Column:
        parts = _let(_day_to_date(day), lambda d: F.concat(*(F.date_format(d, part) for part in order)))
        padded = _refill(F.lit("0000-00-00" if order[0] == "yyyy" else "00-00-0000"), parts)
        short = F.when(value.rlike("(?:^|[/.-])[1-9][/.-]"), F.regexp_replace(padded, "(^|-)0", "$1")).otherwise(padded)
        return F.replace(short, F.lit("-"), F.regexp_extract(value, "[/.-]", 0))

    def until_day_13(day: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(64)), _permute_day(day, key), lambda at, _: F.when(
            F.dayofmonth(_day_to_date(at)) > 12, at).otherwise(_permute_day(at, key)))

    def moved(parts: Column) -> Column:
        year_first = F.length(parts[0]) == 4
        day = F.when(year_first, day_of(parts[0], parts[1], parts[2])).otherwise(day_of(parts[2], parts[1], parts[0]))
        month_first = day_of(parts[2], parts[0], parts[1])
        return (
            F.when(year_first & day.isNotNull(), written(_permute_day(day, key), ("yyyy", "MM", "dd")))
            .when(day.isNotNull(), written(_permute_day(day, key), ("dd", "MM", "yyyy")))
            .when(~year_first & month_first.isNotNull(), written(until_day_13(month_first), ("MM", "dd", "yyyy")))
            .otherwise(value)
        )

    return _let(F.split(value, "[/.-]"), moved)


def _timestamp(value: Column, key: Column) -> Column:
    """Permute the date, and the time within the day; fractions of a second and the time zone stay."""

    def time(clock: Column) -> Column:
        digits = F.regexp_replace(clock, ":", "")
        first, second, third = (F.substring(digits, k, 2).try_cast("long") for k in (1, 3, 5))
        tweak = F.concat(key, F.lit("time"))
        minutes = _feistel(first, second, F.lit(24), F.lit(60), tweak)
        seconds = _feistel(first * 60 + second, third, F.lit(1440), F.lit(60), tweak)
        two = lambda n: F.lpad(n.cast("long").cast("string"), 2, "0")
        return F.when(F.length(clock) == 5, _let(minutes, lambda p: F.concat_ws(":", two(p.a), two(p.b)))).otherwise(
            _let(seconds, lambda p: F.concat_ws(":", two(F.floor(p.a / 60)), two(p.a % 60), two(p.b))))

    day, clock = (F.regexp_extract(value, rf"^({DATE}[T ])([0-9:]{{5,8}})", k) for k in (1, 2))
    rest = F.substring(value, F.length(day) + F.length(clock) + 1, F.length(value))
    moved = _let(F.left(day, F.length(day) - 1), lambda d: F.concat(_date(d, key), F.right(day, F.lit(1))))
    return F.concat(moved, _let(clock, time), rest)


def _email(value: Column, key: Column) -> Column:
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(key, F.lower(value)), 256), 1, 16), F.lit("@example.org"))


def _secret(value: Column, key: Column) -> Column:
    """As many hexadecimal digits as the secret has characters, in its case."""
    digest = F.repeat(F.sha2(F.concat(key, F.lower(value)), 256), F.ceil(F.length(value) / 64).cast("int"))
    cut = F.substring(digest, F.lit(1), F.length(value))
    return F.when(value == F.upper(value), F.upper(cut)).otherwise(cut)


def pseudonymized(text: Column, key: str) -> Column:
    """A struct of the text with its personal data replaced and the number of matches.

    Fields: `text` (string) and `n_replaced` (long). A NULL text stays NULL with
    0 matches; a text without personal data stays as it is. The same key gives
    the same pseudonyms in every run; keep it as secret as the data.
    """
    secret = F.lit(key)
    kinds = {
        "email": _email, "secret": _secret, "ip": _ip, "iban": _iban, "timestamp": _timestamp, "date": _date, "phone": _phone,
        "ssn": _ssn, "number": _number,
    }

    def pseudonym(value: Column) -> Column:
        # The first kind whose pattern matches, tried in the order in which the joint pattern tries them.
        chosen = None
        for kind, replace in kinds.items():
            test = value.rlike(f"^(?:{PATTERNS[kind]})$")
            chosen = F.when(test, replace(value, secret)) if chosen is None else chosen.when(test, replace(value, secret))
        return chosen.otherwise("")

    def replaced(between: Column, found: Column) -> Column:
        new = F.concat(F.transform(found, pseudonym), F.array(F.lit("")))
        return F.struct(
            F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, b)), "").alias("text"),
            F.size(found).cast("long").alias("n_replaced"),
        )

    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    return F.when(text.rlike(MAY_MATCH), replaced(F.split(text, ANY, -1), found)).otherwise(
        F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced"))
    )
