"""Personal values replaced by keyed pseudonyms of the same format.

E-mail addresses, phone and card numbers, social security numbers, IP addresses,
dates and hexadecimal secrets are found by their form and validated: a card number
needs a right check digit, an address numbers up to 255, a date a day that exists.
Each is replaced by another valid value of its format.

The replacement is a Feistel network: the value is cut in two halves, and each half
in turn is shifted by a keyed hash of the other.  That is a permutation of all values
of the format, so one value has the same pseudonym in every document, two values
never share one, and only who has the key can undo it.  The network works on
characters: each moves within its alphabet, and everything runs as column
expressions inside the scan.

The key is part of the query plan, so keep plans and event logs as safe as the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS, HEX, LETTERS_AND_DIGITS = "0123456789", "0123456789abcdef", "0123456789abcdefghijklmnopqrstuvwxyz"
#: Small Latin letters with accents, and the Greek and Cyrillic ones.
OTHER_LETTERS = "".join(chr(code) for code in range(0xDF, 0x530) if chr(code).islower() and len(chr(code).upper()) == 1)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Letters with accents belong to names and hosts too.  Repeats never give back what they took, so long ones need no stack.
_SIGN = r"\p{L}\p{M}\p{N}_"
EMAIL = rf"(?<![{_SIGN}.+-])[{_SIGN}.+-]++@[{_SIGN}-]++(?:\.[{_SIGN}-]++)++"
ADDRESS = rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)"
#: Twelve month names each; the first list with a name tells how the new month is written.
_GERMAN = ("januar februar märz april mai juni juli august september oktober november dezember "
           "jan feb mär apr mai jun jul aug sep okt nov dez").split()
_MONTHS = ("january february march april may june july august september october november december "
           "jan feb mar apr may jun jul aug sep oct nov dec jan feb mar apr may jun jul aug sept oct nov dec "
           "janvier février mars avril mai juin juillet août septembre octobre novembre décembre "
           "janv févr mars avr mai juin juil août sept oct nov déc "
           "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre "
           "ene feb mar abr may jun jul ago sep oct nov dic").split() + _GERMAN
_DAY, _MONTH, _YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])", r"(?:19|20)\d\d"
_NAME = "(?:" + "|".join(sorted(set(_MONTHS), key=lambda name: (-len(name), name))) + r")\.?"
_NUMBERS = "|".join(f"{_YEAR}{mark}{_MONTH}{mark}{_DAY}|(?:{_DAY}{mark}{_MONTH}|{_MONTH}{mark}{_DAY}){mark}{_YEAR}"
                    for mark in ("-", "/", r"\."))
_NAMED = (rf"(?iu:{_DAY}(?:\.|st|nd|rd|th|er)?(?: of| de)?[ -]{_NAME}(?: de|,)?[ -]{_YEAR}"
          rf"|{_NAME} {_DAY}(?:st|nd|rd|th)?,? {_YEAR})")
DATE = rf"(?<![\w-])(?<!\d\.)(?:{_NUMBERS}|{_NAMED})(?!-|\.\d|(?!T\d)\w)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
SECRET = r"(?<!\w)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?!\w)"
#: Card layouts: solid; 4-6-5 and 4-6-4; fours, with the fours and threes beside them, which may be a year or a security code.
_CARD_GROUPS = "|".join(
    rf"\d{{4}}{mark}\d{{6}}{mark}\d{{4,5}}(?!\w)|\d{{4}}(?:{mark}\d{{4}}){{3}}(?!\w)"
    rf"(?:{mark}\d{{4}}(?!\w|[./-]\d))*+(?:{mark}\d{{3}}(?!\w|[ ./-]\d))?" for mark in " -")
CARD = rf"(?<![\w+])(?:\d{{13,19}}(?!\w)|{_CARD_GROUPS})"
_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
#: Numbers after a country code: pairs, a short area code with threes, three groups or one, and any other groups.
_ABROAD = (r"(?:\d{1,3}(?:[ .-]\d{2,3}){1,2}(?:[ .-]\d\d){2,3}|\d[ .-]\d{3}[ .-]\d{3}[ .-]\d\d"
           r"|\(?\d{1,5}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}|(?=(?:\d[ .-]?){7})\d{1,5}(?:[ .-]\d{2,5}){1,4})")
#: Numbers without one: area code in brackets, 3-3-4, and groups or pairs after a leading 0 or as in Spain.
_AT_HOME = "|".join([
    r"\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}", r"\(0\d\)(?:[ .-]\d\d){4}",
    r"1[ .-]\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}", r"\d{3}[ .-]\d{3}[ .-]\d{4}",
    r"0\d{1,4}[ .-]\d{3,4}[ .-]\d{3,4}", r"0\d{1,5}[ /-]\d{5,8}", r"0\d(?:[ .-]\d\d){4}",
    r"(?:0\d{2,3}|[6-9]\d\d)(?:[ -]\d\d){3}", r"(?:0\d{1,2}|9\d)[ -]\d{3}(?:[ -]\d\d){2}"])
PHONE = (rf"(?<!\w)(?:\+\d{{8,15}}|(?:\+{_CODE}[ .-]?|00 ?{_CODE}[ .-])(?:\(0\)[ .-]?)?{_ABROAD}"
         rf"|(?<!\d[.-])(?!\d+[ -]\d{{4}}(?:[ -]\d{{4}}){{3}}(?!\w))(?:{_AT_HOME}))(?!\w|[.-]\d)")
ANY = "|".join([EMAIL, ADDRESS, DATE, SOCIAL, SECRET, CARD, PHONE])

#: Dates are permuted among these days from 1900-01-01 on, as two digits of a mixed base.
DATE_HIGH, DATE_LOW = 250, 292
#: A permutation of so few days does not leave a part of the month for this many steps in a row.
DATE_STEPS = 80


def hashed(key: str, purpose: str | Column, turn: Column, value: Column) -> Column:
    """64 hexadecimal digits that depend on all arguments."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(purpose), turn.cast("string"), value), 256)


def shifted(half: Column, digest: Column, alphabet: str) -> Column:
    """``half`` with each character moved along ``alphabet`` by two digits of ``digest``, reused every 32."""
    def move(character: Column, at: Column) -> Column:
        by = F.conv(F.substr(digest, (at % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        place = (F.instr(F.lit(alphabet), character) - 1 + by) % len(alphabet)
        return F.substr(F.lit(alphabet), place + 1, F.lit(1))

    return F.array_join(F.transform(F.regexp_extract_all(half, F.lit("(?s)."), F.lit(0)), move), "")


def permuted(value: Column, alphabet: str, key: str, purpose: str | Column) -> Column:
    """Another string of the same length over ``alphabet``; distinct values stay distinct."""
    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1).alias("b"))

    def turn(state: Column, number: Column) -> Column:
        digest = hashed(key, purpose, number, state["b"])
        return F.struct(state["b"].alias("a"), shifted(state["a"], digest, alphabet).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda end: F.concat(end["a"], end["b"]))


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def refilled(form: Column, digits: Column, replaced: str = r"\d") -> Column:
    """``form`` with its digits, or what else is ``replaced``, exchanged in turn, so spaces, dashes and brackets stay."""
    def fill(state: Column, character: Column) -> Column:
        is_digit = character.rlike(replaced)
        return F.struct(
            F.concat(state["done"], F.when(is_digit, F.substr(state["left"], F.lit(1), F.lit(1))).otherwise(character)).alias("done"),
            F.when(is_digit, F.substr(state["left"], F.lit(2))).otherwise(state["left"]).alias("left"))

    start = F.struct(F.lit("").alias("done"), digits.alias("left"))
    return F.aggregate(F.regexp_extract_all(form, F.lit("(?s)."), F.lit(0)), start, fill, lambda end: end["done"])


def check_digit(digits: Column) -> Column:
    """The digit that completes a card number: doubled digits, from the last one back, must add up to tens."""
    def worth(digit: Column, at: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(at % 2 == 0, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit.cast("int"))

    worths = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit(r"\d"), F.lit(0)), worth)
    return ((10 - F.aggregate(worths, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def is_card(value: Column) -> Column:
    """Whether the digits of ``value`` are as many as a card number has and end in the right check digit."""
    digits = only_digits(value)
    return F.length(digits).between(13, 19) & (check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1)))


def card_pseudonym(value: Column, key: str) -> Column:
    """Another valid card number; a number whose check digit is wrong stays as it is.

    Among groups of four digits, each four that make a valid number are a card and the others stay.
    """
    def other(card: Column) -> Column:
        digits = only_digits(card)
        body = permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), DIGITS, key, "card")
        return refilled(card, F.concat(body, check_digit(body)))

    def add(state: Column, group: Column) -> Column:
        last = F.concat(state["last"], group)
        full = F.length(only_digits(last)) == 16
        return F.struct(
            F.concat(state["done"], F.when(full & is_card(last), other(last)).when(full, F.substr(last, F.lit(1), F.lit(5)))
                     .otherwise("")).alias("done"),
            F.when(full & is_card(last), "").when(full, F.substr(last, F.lit(6))).otherwise(last).alias("last"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("last"))
    by_fours = F.aggregate(F.regexp_extract_all(value, F.lit(r"\d+\D?"), F.lit(0)), start, add,
                           lambda end: F.concat(end["done"], end["last"]))
    whole = F.when(is_card(value), other(value)).otherwise(value)
    return F.when(value.rlike(r"^\d{4}\D\d{4}\D") & (by_fours != value), by_fours).otherwise(whole)


def phone_pseudonym(value: Column, key: str) -> Column:
    """Another number under the same country code; a leading 0 stays, and no other number gets one."""
    code = F.regexp_extract(value, rf"^(?:(?:\+|00 ?){_CODE}(?:[ .-]?\(0\))?|1(?=[ .-]))", 0)
    rest = F.substr(value, F.length(code) + 1)
    first, others = F.left(only_digits(rest), F.lit(1)), F.substr(only_digits(rest), F.lit(2))
    mixed = permuted(shifted(others, hashed(key, "phone", F.lit("first"), first), DIGITS), DIGITS, key, "phone")

    def with_first(others: Column) -> Column:
        moved = shifted(first, hashed(key, "phone", F.lit("others"), others), DIGITS[1:])
        return F.concat(F.when(first == "0", first).otherwise(moved), others)

    return F.concat(code, refilled(rest, F.get(F.transform(F.array(mixed), with_first), F.lit(0))))


def email_pseudonym(value: Column, key: str) -> Column:
    """Another name at the same host; upper and lower case are one name, and dots and other signs keep their places.

    Letters beyond a to z become other such letters.  Latin, Greek and Cyrillic names stay
    apart; two names of another script could share a pseudonym.
    """
    name, host = F.lower(F.substring_index(value, "@", 1)), F.substring_index(value, "@", -1)
    plain, others = F.regexp_replace(name, "[^0-9a-z]", ""), F.regexp_replace(name, r"[0-9a-z]|[^\p{L}\p{N}]", "")
    form = F.regexp_replace(F.regexp_replace(name, "[0-9a-z]", "0"), r"[\p{L}\p{N}&&[^0]]", "1")
    new_plain = permuted(plain, LETTERS_AND_DIGITS, key, F.concat(F.lit("email"), form, others))
    new_others = permuted(others, OTHER_LETTERS, key, F.concat(F.lit("email"), form))
    return F.concat(refilled(refilled(form, new_others, "1"), new_plain, "0"), F.lit("@"), host)


def address_pseudonym(value: Column, key: str) -> Column:
    """Another IP address."""
    digits = F.array_join(F.transform(F.split(value, r"\."), lambda part: F.lpad(F.lower(F.conv(part, 10, 16)), 2, "0")), "")
    pairs = F.regexp_extract_all(permuted(digits, HEX, key, "address"), F.lit(".."), F.lit(0))
    return F.array_join(F.transform(pairs, lambda pair: F.conv(pair, 16, 10)), ".")


def other_day(day: Column, key: str) -> Column:
    """Another day, both as numbers from 1900-01-01 on.

    Days up to the 12th stay among themselves.  So 31/12/1984, which can only start with
    the day, never gets the pseudonym of a date that starts with the month.
    """
    def drawn(turn: Column, value: Column) -> Column:
        return F.conv(F.substr(hashed(key, "date", turn, value.cast("string")), F.lit(1), F.lit(7)), 16, 10).cast("int")

    def turn(state: Column, number: Column) -> Column:
        high = (state["high"] + drawn(number, state["low"]) % DATE_HIGH) % DATE_HIGH
        return F.struct(F.when(number % 2 == 0, high).otherwise(state["high"]).alias("high"),
                        F.when(number % 2 == 0, state["low"]).otherwise(
                            (state["low"] + drawn(number, state["high"]) % DATE_LOW) % DATE_LOW).alias("low"))

    def is_early(day: Column) -> Column:
        return F.dayofmonth(F.date_add(F.lit("1900-01-01").cast("date"), day)) <= 12

    def walk(now: Column, step: Column) -> Column:
        parts = F.struct(F.floor(now / DATE_LOW).cast("int").alias("high"), (now % DATE_LOW).alias("low"))
        following = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), parts, turn, lambda end: end["high"] * DATE_LOW + end["low"])
        return F.when((step == 1) | (is_early(now) != is_early(day)), following).otherwise(now)

    return F.aggregate(F.sequence(F.lit(1), F.lit(DATE_STEPS)), day, walk)


def date_pseudonym(value: Column, key: str) -> Column:
    """Another day of the 20th or 21st century in the same writing; days that do not exist stay as they are.

    Where day and month could be either, the day comes first between dots and the month otherwise.
    """
    numbers, word = F.regexp_extract_all(value, F.lit(r"\d+"), F.lit(0)), F.regexp_extract(value, r"\p{L}{3,}", 0)
    names = F.when(value.rlike(r"^\d+\. "), F.array(*map(F.lit, _GERMAN))).otherwise(F.array(*map(F.lit, _MONTHS)))
    named, year_first = word != "", value.rlike(r"^\d{4}")
    one, two = F.get(numbers, F.when(year_first, 1).otherwise(0)), F.get(numbers, F.when(year_first, 2).otherwise(1))
    year = F.when(year_first, F.get(numbers, F.lit(0))).otherwise(F.element_at(numbers, -1))
    place = (F.array_position(names, F.lower(word)) - 1).cast("int")
    dots = value.contains(".")
    day_first = ~year_first & (named | F.when(dots, two.cast("int") <= 12).otherwise(one.cast("int") > 12))
    month = F.when(named, (place % 12 + 1).cast("string")).when(day_first, two).otherwise(one)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(F.when(day_first, one).otherwise(two), 2, "0"))
    first = F.lit("1900-01-01").cast("date")
    day = F.datediff(F.to_date(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd"))), first)

    def in_numbers(new: Column) -> Column:
        def written(number: Column, old: Column) -> Column:
            return F.when(F.length(old) == 1, number.cast("string")).otherwise(F.lpad(number.cast("string"), 2, "0"))

        mark, new_day, new_month = F.regexp_extract(value, r"\D", 0), F.dayofmonth(new), F.month(new)
        pair = F.concat(written(F.when(day_first, new_day).otherwise(new_month), one), mark,
                        written(F.when(day_first, new_month).otherwise(new_day), two))
        return F.when(year_first, F.concat(F.year(new), mark, pair)).otherwise(F.concat(pair, mark, F.year(new)))

    def in_words(new: Column) -> Column:
        name = F.get(names, place - place % 12 + F.month(new) - 1)
        name = (F.when(word == F.upper(word), F.upper(name)).when(word == F.lower(word), name).otherwise(F.initcap(name)))
        number, ending = F.dayofmonth(new), F.lower(F.regexp_extract(value, r"\d(\p{L}\p{L})", 1))
        english = (F.when(number.isin(1, 21, 31), "st").when(number.isin(2, 22), "nd").when(number.isin(3, 23), "rd").otherwise("th"))
        ending = F.when(ending == "", "").when(ending == "er", F.when(number == 1, "er").otherwise("")).otherwise(english)
        text = F.regexp_replace(value, F.lit(r"\p{L}{3,}"), name)
        text = F.regexp_replace(text, F.lit(r"(?<!\d)\d{1,2}(?!\d)(?:\p{L}\p{L})?"), F.concat(number.cast("string"), ending))
        return F.regexp_replace(text, F.lit(r"\d{4}"), F.year(new).cast("string"))

    def written(other: Column) -> Column:
        new = F.date_add(first, other)
        return F.when(named, in_words(new)).otherwise(in_numbers(new))

    new = F.get(F.transform(F.array(other_day(day, key)), written), F.lit(0))
    return F.when(day.isNotNull() & (day < DATE_HIGH * DATE_LOW), new).otherwise(value)


def secret_pseudonym(value: Column, key: str) -> Column:
    """Another secret of the same length and case."""
    other = permuted(F.lower(value), HEX, key, "secret")
    return F.when(value == F.upper(value), F.upper(other)).otherwise(other)


PSEUDONYMS = [(EMAIL, email_pseudonym), (ADDRESS, address_pseudonym), (DATE, date_pseudonym), (SECRET, secret_pseudonym),
              (SOCIAL, lambda value, key: refilled(value, permuted(only_digits(value), DIGITS, key, "social"))),
              (CARD, card_pseudonym), (PHONE, phone_pseudonym)]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``ANY``, by the first form that matches all of it."""
    branches = [(value.rlike(f"^(?:{form})$"), replace(value, key)) for form, replace in PSEUDONYMS]
    return reduce(lambda rest, branch: F.when(branch[0], branch[1]).otherwise(rest), reversed(branches), value)


def with_pseudonyms(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced; null stays null."""
    values = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    between = F.split(text, ANY, -1)
    ends = F.concat(F.transform(values, lambda value: pseudonym(value, key)), F.array(F.lit("")))
    return F.when(F.size(values) > 0, F.array_join(F.zip_with(between, ends, lambda a, b: F.concat(a, b)), "")).otherwise(text)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; all other columns, and texts without personal values, stay as they are.

    Null and empty texts stay too.  Rows are neither moved nor dropped.
    """
    return docs.withColumn("text", with_pseudonyms(F.col("text"), key))
