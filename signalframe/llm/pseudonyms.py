"""Pseudonyms for personal data that keep its format.

E-mail addresses, IPv4 addresses, dates, phone numbers, card numbers and hexadecimal access tokens are
replaced by others of the same shape. Each value goes through a keyed Feistel network over exactly the
values of its format: two halves take turns, each shifted by a keyed hash of the other. That is a
permutation, so equal values get equal pseudonyms in every document, different values stay different,
and nobody can undo it without the key. Numbers and dates are validated: a card number needs its check
digit and gets a right one again, a date must exist and becomes another real date. Card numbers are looked
for at every group of digits, so an expiry month or a security code beside one doesn't hide it.

Everything is built-in expressions; no Python runs on rows.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.sources.tables import read_table

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

#: A card number doesn't start or end inside a group of digits, nor beside a hyphen that joins it to something else.
_CARD_START, _CARD_END = r"(?<!\d)(?<!(?:^|[^\d])-)", r"(?!\d)(?!-(?:[^\d]|$))"

#: What each kind of value looks like. Earlier kinds go first.
PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "token": r"(?<![0-9A-Za-z])(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,64}(?![0-9A-Za-z])",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "date": r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])",
    "card": rf"{_CARD_START}\d(?:[ -]?\d){{12,18}}{_CARD_END}",
    "phone": r"(?<![\w+])(?:\+\d(?:[ .()-]{0,2}\d){7,14}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4})(?!\d)",
}
ANY = "|".join(PATTERNS.values())

#: Digits in a card number, the usual lengths first.
CARD_LENGTHS = (16, 15, 14, 13, 19, 18, 17)

ROUNDS = 8

#: Dates from 1800 to 2199, four hundred years of 146,097 days, which is 189 times 773.
FIRST_DAY, DAYS = "date'1800-01-01'", (189, 773)


def _turns(left: str, right: str, sizes: tuple[str, str], secret: str, kind: str) -> str:
    """SQL for the Feistel network on two numbers, each below its size: a struct of ``a`` and ``b``."""
    def part(of: str) -> str:
        return f"conv(left(sha2(concat('{secret}/{kind}/', i, '/', {of}), 256), 12), 16, 10)"
    return (f"aggregate(sequence(1, {ROUNDS}), named_struct('a', cast({left} as bigint), 'b', cast({right} as bigint)), (s, i) -> "
            f"if(i % 2 = 1, named_struct('a', (s.a + cast({part('s.b')} as bigint)) % cast({sizes[0]} as bigint), 'b', s.b), "
            f"named_struct('a', s.a, 'b', (s.b + cast({part('s.a')} as bigint)) % cast({sizes[1]} as bigint))))")


def _digits(number: str, secret: str, kind: str) -> str:
    """SQL for the permutation of a string of 2 to 18 digits among those of its length."""
    half = f"cast(length({number}) / 2 as int)"
    turned = _turns(f"left({number}, {half})", f"substr({number}, {half} + 1)",
                    (f"power(10, {half})", f"power(10, length({number}) - {half})"), secret, kind)
    return (f"transform(array({turned}), t -> concat(lpad(cast(t.a as string), {half}, '0'), "
            f"lpad(cast(t.b as string), length({number}) - {half}, '0')))[0]")


def _check_sum(number: str, first: int) -> str:
    """SQL for the sum of a card number's digits from the right, every second doubled; ``first`` 1 doubles the last."""
    return (f"aggregate(sequence(1, length({number})), 0, (n, i) -> n + element_at(array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9, "
            f"0, 2, 4, 6, 8, 1, 3, 5, 7, 9), 1 + cast(substr({number}, length({number}) + 1 - i, 1) as int) + 10 * ((i + {first + 1}) % 2)))")


def _shaped(value: str, digits: str) -> str:
    """SQL for ``value`` with its digits replaced, in order, by ``digits``."""
    return (f"aggregate(split({value}, ''), named_struct('out', '', 'left', {digits}), (s, c) -> if(c rlike '[0-9]', "
            f"named_struct('out', concat(s.out, left(s.left, 1)), 'left', substr(s.left, 2)), "
            f"named_struct('out', concat(s.out, c), 'left', s.left))).out")


def _letters(value: str, secret: str, kind: str, alphabets: tuple[str, ...]) -> str:
    """SQL for the network on a string's halves; each character is shifted within its alphabet, others stay."""
    def shifted(half: str, other: str) -> str:
        turn = f"cast(conv(left(sha2(concat('{secret}/{kind}/', i, '/', p, '/', length({half}), '/', {other}), 256), 8), 16, 10) as bigint)"
        cases = " ".join(
            f"when instr('{a}', substr({half}, p, 1)) > 0 then substr('{a}', 1 + cast((instr('{a}', substr({half}, p, 1)) - 1 + {turn}) % {len(a)} as int), 1)"
            for a in alphabets)
        return (f"if({half} = '', '', array_join(transform(sequence(1, greatest(1, length({half}))), p -> "
                f"case {cases} else substr({half}, p, 1) end), ''))")
    half = f"cast(length({value}) / 2 as int)"
    return (f"transform(array(aggregate(sequence(1, {ROUNDS}), named_struct('a', left({value}, {half}), 'b', substr({value}, {half} + 1)), "
            f"(s, i) -> if(i % 2 = 0, named_struct('a', {shifted('s.a', 's.b')}, 'b', s.b), "
            f"named_struct('a', s.a, 'b', {shifted('s.b', 's.a')})))), t -> concat(t.a, t.b))[0]")


def _pseudonym(value: str, secret: str) -> str:
    """SQL for the pseudonym of one found value; a value that isn't valid is returned as it is."""
    lower, upper, numbers = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    whole = {kind: f"{value} rlike r'^(?:{pattern})$'" for kind, pattern in PATTERNS.items()}
    plain = f"regexp_replace({value}, '[^0-9]', '')"
    email = f"concat({_letters(f'substring_index({value}, "@", 1)', secret, 'email', (lower, upper, numbers))}, '@', substring_index({value}, '@', -1))"
    octet = [f"cast(split({value}, '[.]')[{i}] as int)" for i in range(4)]
    ip = (f"transform(array({_turns(f'{octet[0]} * 256 + {octet[1]}', f'{octet[2]} * 256 + {octet[3]}', ('65536', '65536'), secret, 'ip')}), "
          f"t -> concat_ws('.', t.a div 256, t.a % 256, t.b div 256, t.b % 256))[0]")
    day = f"datediff(cast(try_to_timestamp({value}, 'yyyy-MM-dd') as date), {FIRST_DAY})"
    days = f"{day} between 0 and {DAYS[0] * DAYS[1] - 1}"
    date = (f"transform(array({_turns(f'{day} div {DAYS[1]}', f'{day} % {DAYS[1]}', tuple(map(str, DAYS)), secret, 'date')}), "
            f"t -> cast(date_add({FIRST_DAY}, cast(t.a * {DAYS[1]} + t.b as int)) as string))[0]")
    body = _digits(f"left({plain}, length({plain}) - 1)", secret, "card")
    card = _shaped(value, f"transform(array({body}), d -> concat(d, (10 - {_check_sum('d', 1)} % 10) % 10))[0]")
    # The country code stays: one digit for +1 and +7, else two or three.
    code = f"if({value} like '+%', least(3, greatest(length({plain}) - 10, if(left({plain}, 1) in ('1', '7'), 1, 2))), 0)"
    phone = _shaped(value, f"concat(left({plain}, {code}), {_digits(f'substr({plain}, 1 + {code})', secret, 'phone')})")
    return (f"case when {whole['email']} then {email} "
            f"when {whole['token']} then {_letters(value, secret, 'token', ('0123456789abcdef',))} "
            f"when {whole['ip']} then {ip} "
            f"when {whole['date']} then if({days}, {date}, {value}) "
            f"when {whole['card']} then if({_check_sum(plain, 0)} % 10 = 0, {card}, {value}) "
            f"else {phone} end")


def _cards(text: str) -> str:
    """SQL for the valid card numbers in ``text``, as written there.

    Every group of digits may start one and every group may end it. Of overlapping ones, that of the more usual length counts.
    """
    found = ", ".join(rf"regexp_extract_all({text}, r'{_CARD_START}(?=(\d(?:[ -]?\d){{{n - 1}}}){_CARD_END})', 1)" for n in CARD_LENGTHS)
    valid = f"filter(concat({found}), c -> {_check_sum("regexp_replace(c, '[^0-9]', '')", 0)} % 10 = 0)"
    return (f"aggregate({valid}, named_struct('rest', {text}, 'cards', cast(array() as array<string>)), (s, c) -> if(instr(s.rest, c) > 0, "
            f"named_struct('rest', replace(s.rest, c, '|'), 'cards', array_append(s.cards, c)), s)).cards")


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, how many values of the text changed.

    ``secret`` (letters and digits) keys the permutations: the same secret gives
    the same pseudonyms in every run. It is part of the query plan, so treat
    plans and event logs as secret too. Other columns pass through; one already
    named ``n_replaced`` is replaced. Null texts stay null, with no values
    replaced; texts without personal data stay as they are.
    """
    if not secret.isalnum():
        raise ValueError("the secret must be letters and digits")
    # Most texts have neither a digit nor an address sign and are told apart by that alone.
    marked = F.col("text").rlike("[0-9@]") & F.col("text").rlike(ANY)
    # Only valid card numbers are cut out, so each text has a pattern with its own.
    before, after = ("|".join(PATTERNS[k] for k in kinds) for kinds in (("email", "token", "ip", "date"), ("phone",)))
    cards = F.when(marked & F.col("text").rlike(PATTERNS["card"]), F.expr(_cards("text")))
    found = (docs.withColumn("__cards", cards)
             .withColumn("__any", F.when(F.size("__cards") > 0, F.concat(
                 F.lit(rf"{before}|(?<!\d)(?:"), F.array_join("__cards", "|"), F.lit(rf")(?!\d)|{after}"))).otherwise(F.lit(f"{before}|{after}")))
             .withColumn("__old", F.when(marked, F.regexp_extract_all("text", F.col("__any"), F.lit(0))))
             .withColumn("__new", F.expr(f"transform(__old, v -> {_pseudonym('v', secret)})")))
    between = F.split("text", F.col("__any"), -1)
    text = F.concat(between[0], F.array_join(F.zip_with(
        "__new", F.slice(between, 2, F.size("__new")), lambda new, after: F.concat(new, after)), ""))
    changed = F.size(F.filter(F.zip_with("__old", "__new", lambda old, new: old != new), lambda x: x))
    return (found.withColumn("n_replaced", F.when(F.col("__old").isNull(), 0).otherwise(changed))
            .withColumn("text", F.when(F.col("__old").isNull(), F.col("text")).otherwise(text)).drop("__cards", "__any", "__old", "__new"))


def pseudonymize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data replaced: ``doc_id``, ``text``, ``n_replaced``.

    The secret is the session setting ``spark.signalframe.pseudonyms.secret``; without it, a new one is drawn.
    """
    secret = spark.conf.get("spark.signalframe.pseudonyms.secret", None) or secrets.token_hex(16)
    return pseudonymize(read_table(spark, tables, "documents").select("doc_id", "text"), secret)
