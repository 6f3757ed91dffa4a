"""Replace personal data by pseudonyms of the same format.

Each value is permuted within its own format by a keyed Feistel network: a
card number becomes another valid card number, a date another date, a letter
another letter.  The permutation depends only on the key and the value, so one
person's number gets one pseudonym in all documents (whatever its punctuation),
different values stay different, and the key's owner can reverse it.  Only where
a date with slashes had its day first can its pseudonym be read either way.

Everything is a column expression; only documents with a digit or an ``@`` are
searched for values at all.
"""

from __future__ import annotations

import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Session setting with the secret key; unset, each run draws its own.
KEY_SETTING = "webhealth.llm.pseudonymKey"

EMAIL = r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
_KEYWORD = "(?i:password|passwd|secret|token|api_key|apikey)[\"']?"
#: Values given to a password, token or key, up to white space or the closing quote, and
#: access key ids.  After a colon without quotes, prose may follow, so a digit is asked for.
SECRET = (rf"(?<={_KEYWORD}[ ]?[=:][ ]?[\"'])[^\s\"']{{4,}}+"
          rf"|(?<={_KEYWORD}[ ]?=[ ]?)(?!(?i:none|null|true|false)\b|[\w.]{{1,63}}\()[^\s\"']{{4,}}+"
          rf"|(?<={_KEYWORD}[ ]?:[ ]?)(?=[^\s\"'0-9]{{0,63}}[0-9])[^\s\"']{{8,}}+"
          r"|(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
PHONE = (r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
         r"|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
         r"|(?<![\w.-]|\d )(?:1[ .-])?[2-9]\d{2}(?:-\d{3}-|\.\d{3}\.| [2-9]\d{2} )\d{4}(?![\w-]|[. ]\d)")
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
#: A time may follow an ISO date.
DATE = (r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}(?=[Tt]\d{2})|(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4})"
        r"(?![\w-]|\.\d))")
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
#: IPv6 addresses of eight groups, or with one gap.
ADDRESS6 = (r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"
            r"|(?<![\w:.])(?=[0-9A-Fa-f:]{0,39}[0-9])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6}::"
            r"(?:[0-9A-Fa-f]{1,4}:){0,5}[0-9A-Fa-f]{1,4}(?![\w:])")
#: Bank accounts: country, two check digits and up to 30 letters or digits, also in fours.
ACCOUNT = r"(?<![\w])[A-Z]{2}\d{2}(?:(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[A-Z0-9]{11,30})(?!\w)"
CARD = r"(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w]|\.\d)"
ANY_VALUE = "|".join([EMAIL, DATE, SOCIAL, ADDRESS6, ADDRESS, ACCOUNT, PHONE, CARD])

FIRST_DAY, DAY_BASE = "1900-01-01", 270  # 270 * 270 days, to August 2099


def _symbol(value: Column, base: Column | int, low: Column | int) -> Column:
    """A number below ``base``, written as ``low + value``."""
    return F.struct(value.cast("int").alias("v"), F.lit(base).cast("int").alias("base"),
                    F.lit(low).cast("int").alias("low"))


def permute(symbols: Column, key: Column, kind: str) -> Column:
    """Permute an array of symbols; each keeps its range, so the format stays.

    Arrays with the same ranges are exchanged among each other, one for one.
    """
    def shifted(part: Column, other: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(kind), step.cast("string"), F.array_join(
            F.transform(other, lambda s: s["v"].cast("string")), ",")), 512)
        return F.transform(F.array(digest), lambda d: F.transform(part, lambda s, i: _symbol(
            (s["v"] + F.conv(F.substr(d, i % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int"))
            % s["base"], s["base"], s["low"])))[0]

    half = F.floor(F.size(symbols) / 2).cast("int")
    start = F.struct(F.slice(symbols, F.lit(1), half).alias("a"),
                     F.slice(symbols, half + 1, F.size(symbols)).alias("b"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda acc, step: F.struct(
        acc["b"].alias("a"), shifted(acc["a"], acc["b"], step).alias("b")))
    return F.concat(done["a"], done["b"])


def _letters(value: Column) -> Column:
    """Symbols of the letters and digits of a string."""
    return F.transform(F.regexp_extract_all(value, F.lit("[A-Za-z0-9]"), F.lit(0)), lambda c: (
        F.when(c.between("0", "9"), _symbol(F.ascii(c) - 48, 10, 48))
        .when(c.between("a", "z"), _symbol(F.ascii(c) - 97, 26, 97))
        .otherwise(_symbol(F.ascii(c) - 65, 26, 65))))


def _digits(value: Column, national: bool = False) -> Column:
    """Symbols of the digits; in a national phone number, area codes start with 0 or 1 only if they did."""
    def symbol(c: Column, i: Column) -> Column:
        v = c.cast("int")
        if national:
            return (F.when(~i.isin(0, 3), _symbol(v, 10, 48)).when(v > 1, _symbol(v - 2, 8, 50))
                    .otherwise(_symbol(v, 2, 48)))
        return _symbol(v, 10, 48)
    return F.transform(F.regexp_extract_all(value, F.lit("[0-9]"), F.lit(0)), symbol)


def _written(symbols: Column) -> Column:
    return F.transform(symbols, lambda s: F.char(s["low"] + s["v"]))


def _refill(value: Column, chars: Column) -> Column:
    """Put new letters and digits in the places of the old ones."""
    places = F.transform(F.split(value, ""), lambda c: F.when(c.rlike("[A-Za-z0-9]"), 1).otherwise(0))
    bound = F.array(F.struct(chars.alias("new"), places.alias("is"), F.split(value, "").alias("old")))
    return F.transform(bound, lambda b: F.aggregate(
        b["old"], F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda acc, c: F.when(c.rlike("[A-Za-z0-9]"), F.struct(
            F.concat(acc["text"], F.get(b["new"], acc["at"])).alias("text"),
            (acc["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(acc["text"], c).alias("text"), acc["at"].alias("at"))))["text"])[0]


def _luhn(digits: Column) -> Column:
    """The Luhn sum of an array of digits, whose last one counts singly."""
    return F.aggregate(F.reverse(digits), F.struct(F.lit(0).alias("sum"), F.lit(0).alias("i")), (
        lambda acc, d: F.struct(
            (acc["sum"] + F.when(acc["i"] % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
            .alias("sum"), (acc["i"] + 1).alias("i"))))["sum"]


def _valid_card(value: Column) -> Column:
    digits = F.transform(F.regexp_extract_all(value, F.lit("[0-9]"), F.lit(0)), lambda c: c.cast("int"))
    return F.size(digits).between(13, 19) & (_luhn(digits) % 10 == 0)


def _new_card(value: Column, key: Column) -> Column:
    body = F.transform(permute(F.slice(_digits(value), F.lit(1), F.size(_digits(value)) - 1),
                               key, "card"), lambda s: s["v"])
    full = F.transform(F.array(body), lambda b: F.concat(b, F.array(
        (F.lit(10) - _luhn(F.concat(b, F.array(F.lit(0)))) % 10) % 10)))[0]
    return _refill(value, F.transform(full, lambda d: d.cast("string")))


def _card(value: Column, key: Column) -> Column:
    """Another card number for the longest valid one; groups of digits around it stay."""
    size = F.char_length(value)
    edge = lambda at: ~F.substr(value, at, F.lit(1)).rlike("[0-9]")  # also before and after the value
    places = F.sequence(F.lit(1), size)
    starts = F.filter(places, lambda i: (i == 1) | edge(i - 1))
    stops = F.filter(places, lambda i: (i == size) | edge(i + 1))
    spans = F.flatten(F.transform(starts, lambda a: F.transform(
        F.filter(stops, lambda b: b - a >= 12), lambda b: F.struct((b - a + 1).alias("n"), (-a).alias("at")))))
    part = lambda s: F.substr(value, -s["at"], s["n"])
    best = F.array_max(F.filter(spans, lambda s: _valid_card(part(s))))
    return F.when(_valid_card(value), _new_card(value, key)).otherwise(F.coalesce(
        F.transform(F.array(best), lambda s: F.concat(
            F.substr(value, F.lit(1), -s["at"] - 1), _new_card(part(s), key),
            F.substr(value, s["n"] - s["at"])))[0], value))


def _date(value: Column, key: Column) -> Column:
    """Another date in the same notation; with slashes, the day comes first only if it must.

    Days and months get two digits.
    """
    slashed = r"^(\d\d?)/(\d\d?)/(\d{4})$"
    iso = F.regexp_replace(F.regexp_replace(value, r"^(\d\d)\.(\d\d)\.(\d{4})$", "$3-$2-$1"),
                           slashed, "$3-$1-$2")
    day_first = value.rlike(r"^(?:1[3-9]|[23]\d)/")
    iso = F.when(day_first, F.regexp_replace(value, slashed, "$3-$2-$1")).otherwise(iso)
    day = F.datediff(iso.try_cast("date"), F.lit(FIRST_DAY).cast("date"))
    halves = permute(F.array(_symbol(F.floor(day / DAY_BASE), DAY_BASE, 0),
                             _symbol(day % DAY_BASE, DAY_BASE, 0)), key, "date")
    moved = F.transform(halves, lambda s: s["v"])
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), moved[0] * DAY_BASE + moved[1])
    shown = (F.when(value.contains("."), F.date_format(new, "dd.MM.yyyy"))
             .when(day_first, F.date_format(new, "dd/MM/yyyy"))
             .when(value.contains("/"), F.date_format(new, "MM/dd/yyyy"))
             .otherwise(F.date_format(new, "yyyy-MM-dd")))
    return F.when(day.between(0, DAY_BASE ** 2 - 1), shown).otherwise(value)


def _address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda c: c.cast("int"))
    symbols = F.transform(parts, lambda v, i: F.when((i == 0) & v.between(1, 223),
                                                     _symbol(v - 1, 223, 1))
                          .when((i == 0) & (v == 0), _symbol(v, 1, 0))
                          .when(i == 0, _symbol(v - 224, 32, 224))
                          .otherwise(_symbol(v, 256, 0)))
    new = F.array_join(F.transform(permute(symbols, key, "address"),
                                   lambda s: (s["low"] + s["v"]).cast("string")), ".")
    return F.when(F.array_max(parts) <= 255, new).otherwise(value)


def _address6(value: Column, key: Column) -> Column:
    """Another IPv6 address, in small letters; the gap and the size of the first digit of a group stay."""
    chars = F.split(F.lower(value), "")
    digit = lambda c: F.conv(c, 16, 10).cast("int")
    leads = lambda i: (i == 0) | (F.get(chars, i - 1) == ":")
    places = F.filter(F.transform(chars, lambda c, i: F.struct(
        c.alias("c"), leads(i).alias("leads"))), lambda p: p["c"] != ":")
    symbols = F.transform(places, lambda p: F.when(~p["leads"], _symbol(digit(p["c"]), 16, 0))
                          .when(p["c"] == "0", _symbol(F.lit(0), 1, 0)).otherwise(_symbol(digit(p["c"]) - 1, 15, 1)))
    new = F.transform(permute(symbols, key, "address6"), lambda s: F.lower(F.hex(s["low"] + s["v"])))
    return _refill(F.lower(value), new)


def _remainder(account: Column) -> Column:
    """An account number's remainder by 97, read with the first four signs last and A as 10."""
    turned = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c.between("0", "9"), (rest * 10 + c.try_cast("int")) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def _account(value: Column, key: Column) -> Column:
    """Another valid bank account of the same country; what is no valid one stays."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    rest = F.array_join(_written(permute(_letters(F.substr(plain, F.lit(5))), key, "account")), "")
    land = F.left(plain, F.lit(2))
    check = F.lpad((98 - _remainder(F.concat(land, F.lit("00"), rest))).cast("string"), 2, "0")
    # Placed over the old one, sign by sign.
    new = F.transform(F.array(F.concat(land, check, rest)), lambda t: _refill(value, F.split(t, "")))[0]
    return F.when(_remainder(plain) == 1, new).otherwise(value)


def _text(value: Column, key: Column) -> Column:
    """Other letters and digits in the places of the old ones."""
    return _refill(value, _written(permute(_letters(value), key, "text")))


def _secret(value: Column, key: Column) -> Column:
    kept = F.regexp_extract(value, "^(?:AKIA(?=[A-Z0-9]{16}$))?", 0)
    return F.concat(kept, _text(F.substr(value, F.length(kept) + 1), key))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; a number or date that is not valid stays."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    kept = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-])|\+1)?(.*)$", 1)
    rest = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-])|\+1)?(.*)$", 2)
    national = F.right(value, F.lit(12))
    return (F.when(value.contains("@"), F.concat(
                _text(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1)))
            .when(whole(r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d?/\d\d?/\d{4}"), _date(value, key))
            .when(whole(ADDRESS6), _address6(value, key))
            .when(whole(ACCOUNT), _account(value, key))
            .when(whole(r"(?:\d{1,3}\.){3}\d{1,3}"), _address(value, key))
            .when(whole(r"\d{3}-\d{2}-\d{4}"),
                  _refill(value, _written(permute(_digits(value), key, "social"))))
            .when(whole(r"[+(][\d ().-]+"), F.concat(
                kept, _refill(rest, _written(permute(_digits(rest, True), key, "phone")))))
            .when(whole(r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}"), F.concat(
                F.regexp_extract(value, "^(?:1[ .-])?", 0),
                _refill(national, _written(permute(_digits(national, True), key, "phone")))))
            .otherwise(_card(value, key)))


def _replaced(text: Column, pattern: str, new, worth: str) -> Column:
    """``text`` with ``new`` of each match of ``pattern``, and ``n`` matches; searched if ``worth`` is in it."""
    found = F.when(text.rlike(worth), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return F.transform(F.array(found), lambda values: F.when(F.size(values) > 0, F.struct(
        F.array_join(F.zip_with(F.split(text, pattern, -1), F.transform(values, new),
                                lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
        .alias("text"), F.size(values).alias("n")))
        .otherwise(F.struct(text.alias("text"), F.lit(0).alias("n"))))[0]


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text",
                 count_col: str | None = None) -> DataFrame:
    """Replace every personal value in ``text_col``; all rows and columns stay.

    Found are e-mail addresses, phone, card (Luhn), bank account (IBAN) and social
    security numbers, IP addresses, numeric dates from 1900 to August 2099, access keys
    and the values of passwords and tokens.  ``count_col``, if given, is added with the
    number of values found, valid or not.  A null text stays null (count 0), an empty one empty.

    The key is read from a table of one row, so that no query plan or event log shows it.
    """
    secret = F.col(f"`{KEY_SETTING}`")
    first = _replaced(F.col(text_col), SECRET, lambda v: _secret(v, secret), "(?i)pass|secret|token|api_?key|akia")
    both = F.transform(F.array(first), lambda one: F.transform(
        F.array(_replaced(one["text"], ANY_VALUE, lambda v: pseudonym(v, secret), "[0-9@]")),
        lambda two: F.struct(two["text"].alias("text"), (one["n"] + two["n"]).alias("n")))[0])[0]
    changed = {text_col: both["text"]}
    if count_col:
        changed[count_col] = both["n"]
    keyed = docs.withColumn(KEY_SETTING, docs.sparkSession.createDataFrame(pa.table({"key": [key]})).scalar())
    return keyed.withColumns(changed).drop(KEY_SETTING)


def session_key(spark: SparkSession) -> str:
    """The key of the session, or a random one: values are then linked within one run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text, n_values``: every document with its personal data replaced."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymize(docs, session_key(spark), count_col="n_values")
