"""Replace personal data by keyed pseudonyms of the same format.

Card numbers, phone and identity numbers, network addresses, dates, e-mail addresses and
credentials go through Feistel rounds within their own format. So a card number becomes
another valid card number, and equal values get equal pseudonyms in all documents, while
nobody can tell the old value without the key. All of it is Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What may be personal data, by kind. A value is of the first kind that matches all of it.
PATTERNS = {
    "credential": r"""(?i:\b(?:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}["']?[^\s"']{8,}+)|\bAKIA[0-9A-Z]{16}\b""",
    "email": r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}",
    "address": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",
    "date": r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])|(?<![\d./])\d\d([./])\d\d\1\d{4}(?![\d/])",
    "identity": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    "card": r"\d(?:[ -]?\d){12,}+",  # possessive, or thousands of digits would overflow the stack
}
#: All kinds but cards, which a pattern can't tell from other numbers: see ``card_pattern``.
PATTERN = "|".join(p.replace(r"([./])", r"(?<mark>[./])").replace(r"\1", r"\k<mark>") for kind, p in PATTERNS.items() if kind != "card")
#: The usual groups of a card's digits, at any place in a row of numbers. A first group like 1999 or 2025 is a year.
CARD_FORMS = (
    r"(?<!\d)(?=((?![01]|20)\d{4}(?:[ -]\d{4}){3}[ -]\d{3})(?!\d))",
    r"(?<!\d)(?=((?![01]|20)\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d{4}|\d{6}[ -]\d{4,5}))(?!\d))",
    r"(?<![\d-])(?=(\d{13,19})(?![\d-]))",
)
#: Other groups, as far as they go.
ANY_CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])"
#: The Gregorian calendar repeats after 146,097 days, which is 189 times 773.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once and not again for each element that ``use`` visits."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shift(char: Column, by: Column) -> Column:
    """The character ``by`` places on among digits, small or capital letters; others stay."""
    code, out = F.ascii(char), char
    for low, size in ((48, 10), (65, 26), (97, 26)):
        out = F.when(code.between(low, low + size - 1), F.char(F.pmod(code - low + by, F.lit(size)) + low)).otherwise(out)
    return out


def permute_text(text: Column, key: str) -> Column:
    """Feistel rounds over the two halves of a text; each character keeps its class."""
    half = (F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def turn(s: Column, k: Column) -> Column:
        digest = F.sha2(F.concat_ws("\x1f", F.lit(key), k.cast("string"), s.b).cast("binary"), 256)
        shift = lambda d: F.transform(F.split(s.a, ""), lambda c, i: _shift(c, F.pmod(F.xxhash64(d, i), F.lit(260)).cast("int")))
        return F.struct(s.b.alias("a"), F.array_join(_once(digest, shift), "").alias("b"))

    return F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s.a, s.b))


def permute_number(value: Column, sizes: tuple[int, int], key: str) -> Column:
    """Feistel rounds that map 0 to ``sizes[0] * sizes[1] - 1`` onto themselves."""
    a, b = sizes

    def turn(s: Column, k: Column) -> Column:
        def by(other: Column) -> Column:
            return F.xxhash64(F.sha2(F.concat_ws("\x1f", F.lit(key), k.cast("string"), other.cast("string")).cast("binary"), 256))

        odd = k % 2 == 1
        return F.struct(
            F.when(odd, F.pmod(s.a + F.pmod(by(s.b), F.lit(a)), F.lit(a))).otherwise(s.a).alias("a"),
            F.when(odd, s.b).otherwise(F.pmod(s.b + F.pmod(by(s.a), F.lit(b)), F.lit(b))).alias("b"),
        )

    value = value.cast("long")
    start = F.struct(F.floor(value / b).cast("long").alias("a"), F.pmod(value, F.lit(b)).cast("long").alias("b"))
    return F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s.a * b + s.b)


def luhn_sum(digits: Column) -> Column:
    """Sum of a number's digits by Luhn's rule, in which every second from the right counts double."""
    turned = F.split(F.reverse(digits), "")
    each = F.transform(turned, lambda d, i: F.when(i % 2 == 1, F.floor(d.cast("int") / 5) + d.cast("int") * 2 % 10).otherwise(d.cast("int")).cast("long"))
    return F.reduce(each, F.lit(0).cast("long"), lambda a, b: a + b)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn, so that spaces and signs stay in place."""
    fill = lambda new: F.transform(F.split(value, r"\d"), lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit(""))))
    return F.array_join(_once(F.split(digits, ""), fill), "")


def _one_of(cards: Column) -> Column:
    """A pattern of these numbers. Where some overlap, it takes all of them as one, so that no rest stays."""
    any_of = F.concat(F.lit("(?:"), F.array_join(cards, "|"), F.lit(r")(?!\d)"))
    return F.concat(F.lit(r"(?<!\d)(?:(?="), any_of, F.lit(r")(?:\d+[ -]){1,3}(?="), any_of, F.lit("))*+"), any_of)


def card_pattern(text: Column) -> Column:
    """A pattern of the numbers in ``text`` that pass Luhn's check; null if there are none.

    A card number may stand beside other numbers, so each usual grouping is tried from each
    number on. Only what these leave over is searched for other groupings.
    """
    passing = lambda found: F.array_sort(F.array_distinct(F.filter(found, lambda v: luhn_sum(_digits(v)) % 10 == 0)), lambda a, b: F.length(b) - F.length(a))
    usual = passing(F.concat(*[F.regexp_extract_all(text, F.lit(form), F.lit(1)) for form in CARD_FORMS]))

    def with_others(usual: Column) -> Column:
        rest = F.when(F.size(usual) > 0, F.regexp_replace(text, _one_of(usual), F.lit("#"))).otherwise(text)
        return F.concat(usual, passing(F.regexp_extract_all(rest, F.lit(ANY_CARD), F.lit(0))))

    pattern = _once(_once(usual, with_others), lambda cards: F.when(F.size(cards) > 0, _one_of(cards)))
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}"), pattern)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    head = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    checked = lambda head: F.concat(head, F.pmod(-luhn_sum(F.concat(head, F.lit("0"))), F.lit(10)).cast("string"))
    return _refill(value, _once(head, checked))


def _phone(value: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-]))?", 0)
    own = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _refill(own, permute_text(_digits(own), key)))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    moved = permute_number(F.reduce(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p), (65536, 65536), key)
    return F.array_join(F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: F.pmod(F.floor(moved / F.pow(F.lit(2.0), s)).cast("long"), F.lit(256)).cast("string")), ".")


def _day(value: Column) -> Column:
    """Days since FIRST_DAY; null for what isn't a day in its 400 years."""
    forms = [F.try_to_timestamp(value, F.lit(form)) for form in ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy")]
    day = F.date_diff(F.coalesce(*forms).cast("date"), F.lit(FIRST_DAY).cast("date"))
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), day)


def _date(value: Column, key: str) -> Column:
    """Another day of the same 400 years, written alike."""
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(_day(value), DAYS, key).cast("int")).cast("string")
    day_first = F.concat_ws(".", F.substring(moved, 9, 2), F.substring(moved, 6, 2), F.substring(moved, 1, 4))
    return F.when(value.contains("-"), moved).when(value.contains("."), day_first).otherwise(F.replace(day_first, F.lit("."), F.lit("/")))


def _after(value: Column, prefix: str, key: str) -> Column:
    """What ``prefix`` matches stays, the rest is permuted."""
    start = F.regexp_extract(value, prefix, 0)
    return F.concat(start, permute_text(F.substring(value, F.length(start) + 1, F.length(value)), key))


def pseudonym(value: Column, key: str) -> Column:
    """``kind`` and ``new`` of a value that PATTERN or ``card_pattern`` found; ``kind`` is null if it isn't valid."""
    at = F.instr(value, "@")
    domain = F.regexp_extract(value, r"@(.*)\.", 1)
    new = {
        "credential": _after(value, r"""^(?:AKIA|[A-Za-z_]+\s*[=:]\s*["']?)""", key),
        "email": F.concat(permute_text(F.substring(value, F.lit(1), at - 1), key), F.lit("@"), permute_text(domain, key), F.regexp_extract(value, r"\.[A-Za-z]+$", 0)),
        "address": _address(value, key),
        "date": _date(value, key),
        "identity": _identity(value, key),
        "phone": _phone(value, key),
        "card": _card(value, key),
    }
    valid = {"date": _day(value).isNotNull()}
    found = F.struct(F.lit(None).cast("string").alias("kind"), value.alias("new"))
    for kind, pattern in reversed(PATTERNS.items()):
        is_kind = value.rlike(f"^(?:{pattern})$")
        found = F.when(is_kind & valid.get(kind, F.lit(True)), F.struct(F.lit(kind).alias("kind"), new[kind].alias("new"))).otherwise(found)
    return found


def _identity(value: Column, key: str) -> Column:
    """Area 001 to 899 but 666, group 01 to 99, serial 0001 to 9999: each stays in its range."""
    area, group, serial = (F.regexp_extract(value, r"(\d+)-(\d+)-(\d+)", i).cast("long") for i in (1, 2, 3))
    rank = area - 1 - (area > 666).cast("int")
    moved = permute_number((rank * 99 + group - 1) * 9999 + serial - 1, (898, 99 * 9999), key)
    new_area = F.floor(moved / (99 * 9999)).cast("int") + 1
    new_area = new_area + (new_area >= 666).cast("int")
    return F.format_string("%03d-%02d-%04d", new_area, (F.floor(moved / 9999) % 99 + 1).cast("int"), (moved % 9999 + 1).cast("int"))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_values`` and ``kinds`` of it.

    Numbers that fail their check, such as card numbers by Luhn's rule, stay as they are.
    Null texts stay null and have no values. ``key`` should be long, random and kept: the
    same key links values across runs. It is part of the query plan, so keep plans private.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    some = text.rlike("[0-9@=:]")  # every kind has one of these
    pattern = F.col("_pattern")
    found = F.when(some, F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(F.array().cast("array<string>"))
    rows = docs.withColumn("_pattern", F.concat_ws("|", F.lit(PATTERN), card_pattern(text))).withColumn("_found", F.transform(found, lambda v: pseudonym(v, key)))
    gaps = F.split("text", pattern, -1)
    new_text = F.array_join(F.transform(gaps, lambda g, i: F.concat(g, F.coalesce(F.get(F.col("_found"), i).new, F.lit("")))), "")
    kinds = F.filter(F.col("_found.kind"), lambda k: k.isNotNull())
    columns = [c for c in docs.columns if c not in ("text", "n_values", "kinds")]
    return rows.select(*columns, F.when(F.size("_found") > 0, new_text).otherwise(F.col("text")).alias("text"), F.size(kinds).cast("long").alias("n_values"), F.array_sort(F.array_distinct(kinds)).alias("kinds"))
