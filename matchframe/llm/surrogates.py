"""Personal data replaced by keyed surrogates of the same kind and format.

The same value gets the same surrogate everywhere, so mentions stay linked,
and different values get different ones.  People are found by a title, a known
given name, or words around a full name that tell of a person.  Numbers go through a keyed
permutation of all numbers of their length, which cannot collide; they keep
their separators, country code and whether their check digit is right.  Names
keep their gender and script.  Known given names are permuted among each other
too.  Other given names, surnames, mail names and secrets come from a keyed
hash; before any text is changed, all values of the corpus are
checked for surrogates that are equal to each other or to a real value, and
those are drawn again.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.given_names import GIVEN
from matchframe.llm.tasks import ship, stored

MOST_REDRAWN = 1_000_000  # values in the table that tasks hold; surrogates have 2**38 forms

TITLES = {"Mr": "m", "Herr": "m", "Señor": "m", "Monsieur": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f",
          "Señora": "f", "Madame": "f", "Mme": "f", "Dr": "", "Prof": ""}
_GENDER = {name: (script, gender) for (script, gender), names in GIVEN.items() for name in names}
_ENDINGS = {("latin", "f"): "na", ("latin", "m"): "n", ("cyrillic", "f"): "на", ("cyrillic", "m"): "н"}
_SOUNDS = {"latin": ("bdfghklmnprstvwz", "aeiou"), "cyrillic": ("бвгдзклмнпрстфхш", "аеиоу")}

_UPPER, _LOWER = "A-ZÀ-ÖØ-ÞĆČĎĐĘĚĞİŁŃŇŐŘŚŞŠŤŮŰŹŻŽЁА-Я", "a-zß-öø-ÿĀ-ſа-яё"
_NAME = rf"[{_UPPER}](?:[{_LOWER}]|-(?=[^\W\d_])|['’](?=[{_UPPER}])|(?<=[{_LOWER}'’-])[{_UPPER}](?=[{_LOWER}]))+"
PERSON = re.compile(rf"\b({_NAME})\.? (?=(?:[{_UPPER}]\. )?({_NAME})(?: ({_NAME}))?)")
# What stands before and after a full name whatever the name is: speech, salutations, signatures, mail headers.
_SPEECH = ("said|says|asked|asks|told|tells|replied|replies|added|adds|wrote|writes|explained|explains|recalled|recalls|sagte|sagt|"
           "erklärte|schrieb|fragte|dit|déclare|explique|dijo|dice|explicó|escribió|сказал|сказала|написал|написала")
BEFORE = re.compile(rf"(?:\b(?:{_SPEECH}|[Aa]ccording to|[Mm]y name is|I am|I'm|[Dd]ear|Hi|Liebe|Lieber|Cher|Chère|Querido|Querida)"
                    r"|\b(?:[Rr]egards|[Ww]ishes|[Ss]incerely|[Yy]ours|[Tt]ruly|[Ff]aithfully|Cheers|Thanks|[Tt]hank you|Grüßen|Grüße|"
                    r"[Cc]ordialement|[Aa]tentamente|[Ss]aludos|[Уу]важением),?\s*\n|\b[Уу]важением,"
                    r"|\b(?:From|To|Cc|Name|Author|Contact|Signed|Von|An|De|Nombre|Nom):)\s*\Z")
AFTER = re.compile(rf",? (?:{_SPEECH})\b| ?<[\w.%+-]+@")
# Capitalised words that begin or end the names of places and bodies.
NOT_PEOPLE = frozenset("""
    A An And As At But By Central Dear East Eastern For From General Great He Her High His I If In International It National
    New North Northern On Our Red Royal San She South Southern Supreme That The Their They This To United We West Western
    White World You Your
    Agency Airlines Army Association Bank Bureau Center Centre Church City College Commission Committee Company Corporation
    Council Country County Court Cross Customer Customers Department Force Foundation Government Group House Inc Institute
    Journal Madam Magazine Ministry Motors News Office Party Police Post Press Report School Service Sir Society State States
    Street Team Times Today Union University
""".split())
MAIL_DOMAIN = re.compile(r"@[\w-]+(?:\.[\w-]+)+")
SECRET = re.compile(r"(?i)(?:token|secret|passw(?:or)?d|key)\b[\"']?\s*[:=]\s*[\"']?([\w+/=-]{12,})")
KNOWN_SECRET = re.compile(r"\b(?:AKIA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{30,}|sk-[0-9A-Za-z-]{20,})\b")
IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
ADDRESS = re.compile(r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)")
NUMBER = re.compile(r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?![\w])")
_GAP = r"[ \u00a0\u202f.-]"
_NEXT = r"[ \u00a0\u202f()./-]{0,3}\d"
PHONE = re.compile(
    rf"(?<![\w.])(?:\+\d{{10,15}}|\+1(?:{_NEXT}){{10}}|\+\d(?:{_NEXT}){{6,14}}(?![.-]\d)"
    rf"|0\d(?:{_GAP}\d\d){{4}}|[6-9]\d\d(?:{_GAP}\d\d){{3}}"  # groups of two digits
    rf"|(?:\(\d{{2,5}}\)|\d{{2,5}}){_GAP}\d{{3,4}}{_GAP}?\d{{3,4}})(?!\w)")
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
_ANY_NUMBER = re.compile(r"\d")
_WORD = re.compile(r"\w+")

Finding = tuple[int, int, str, str]  # start, end, kind, value


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found by their domain, so that long runs of letters are read once."""
    end = 0
    for m in MAIL_DOMAIN.finditer(text):
        start = m.start()
        while start > end and (text[start - 1].isalnum() or text[start - 1] in "_.%+-"):
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def _mentions(text: str, names: set[str]) -> Iterator[tuple[int, int, str]]:
    """All places where one of the names stands as whole words, in one pass."""
    heads: dict[str, list[str]] = {}
    for name in names:
        heads.setdefault(_WORD.match(name)[0], []).append(name)
    for m in _WORD.finditer(text) if names else ():
        for name in heads.get(m[0], ()):
            end = m.start() + len(name)
            if text.startswith(name, m.start()) and not _WORD.match(text, end):
                yield m.start(), end, name


def same(kind: str, value: str) -> str:
    """One form for all spellings of a value: mail addresses in lower case, account numbers without spaces."""
    return value.lower() if kind == "email" else value.replace(" ", "") if kind == "iban" else value


def find(text: str) -> list[Finding]:
    """Personal data in the text, in order and without overlaps."""
    found: list[Finding] = []

    def add(kind: str, pattern: re.Pattern, group: int = 0) -> None:
        found.extend((*m.span(group), kind, m.group(group)) for m in pattern.finditer(text))
    if "@" in text:
        found.extend((start, end, "email", text[start:end]) for start, end in _emails(text))
    if "=" in text or ":" in text:
        add("secret", SECRET, 1)
    if _ANY_NUMBER.search(text):
        add("secret", KNOWN_SECRET)
        add("iban", IBAN)
        add("address", ADDRESS)
        add("number", NUMBER)
        add("phone", PHONE)
    surnames = set()
    for m in PERSON.finditer(text):
        first, second, third = m.groups()
        if first in TITLES:
            given, surname = (2, 3) if third else (None, 2)
        elif first in _GENDER or _named(text, m):
            given, surname = 1, 2
        else:
            continue
        if given:
            script, gender = _GENDER.get(m[given], (_script(m[given]), TITLES.get(first, "")))
            found.append((*m.span(given), f"given {script} {gender or 'f'}", m[given]))
        found.append((*m.span(surname), f"surname {_script(m[surname])}", m[surname]))
        surname = m[surname]
        surnames.add(surname)
    # Later mentions by surname alone.
    found.extend((start, end, f"surname {_script(name)}", name) for start, end, name in _mentions(text, surnames))
    kept, end = [], 0
    for item in sorted(found, key=lambda x: (x[0], -x[1])):
        if item[0] >= end:
            kept.append(item)
            end = item[1]
    return kept


def _named(text: str, m: re.Match) -> bool:
    """Whether the words around two capitalised words tell that they name a person."""
    return (m[1] not in NOT_PEOPLE and m[2] not in NOT_PEOPLE
            and bool(AFTER.match(text, m.end(2)) or BEFORE.search(text[max(0, m.start() - 30):m.start()])))


def _script(name: str) -> str:
    return "cyrillic" if "Ѐ" <= name[:1] <= "ӿ" else "latin"


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=key, digest_size=16).digest(), "big")


def _permuted(value: int, left: int, right: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``left * right``."""
    a, b = divmod(value, right)
    for turn in range(4):
        a = (a + _number(key, kind, turn, "a", b)) % left
        b = (b + _number(key, kind, turn, "b", a)) % right
    return a * right + b


def _digits(digits: str, key: bytes, kind: str) -> str:
    half = len(digits) // 2
    value = _permuted(int(digits), 10 ** half, 10 ** (len(digits) - half), key, f"{kind} {len(digits)}")
    return str(value).zfill(len(digits))


def _check_digit(digits: str) -> int:
    return -sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10


def _filled(text: str, digits: Iterable[str]) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdecimal() else c for c in text)


def _name(number: int, script: str, syllables: int = 6) -> str:
    consonants, vowels = _SOUNDS[script]
    out = ""
    for _ in range(syllables):
        number, i = divmod(number, len(consonants) * len(vowels))
        out += consonants[i // len(vowels)] + vowels[i % len(vowels)]
    return out


_orders: dict[tuple[bytes, str, str], dict[str, str]] = {}


def _dealt(key: bytes, script: str, gender: str) -> dict[str, str]:
    """Every known given name and the next one in a keyed order: no two get the same, none its own."""
    if (key, script, gender) not in _orders:
        names = sorted(GIVEN[script, gender], key=lambda n: _number(key, "given", n))
        _orders[key, script, gender] = dict(zip(names, names[1:] + names[:1]))
    return _orders[key, script, gender]


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of a value; ``attempt`` counts the collisions before."""
    if kind in ("number", "phone"):
        digits = "".join(str(int(c)) for c in value if c.isdecimal())
        if kind == "number" and len(digits) > 12:
            new = _digits(digits[:-1], key, "card")
            return _filled(value, new + str((_check_digit(new) + int(digits[-1]) - _check_digit(digits[:-1])) % 10))
        code = len(COUNTRY.match("+" + digits)[0]) - 1 if value[0] == "+" else 0
        return _filled(value, digits[:code] + _digits(digits[code:], key, kind))
    if kind == "address":
        try:
            return str(ipaddress.ip_address(_permuted(int(ipaddress.ip_address(value)), 1 << 16, 1 << 16, key, kind)))
        except ValueError:  # not an address; a number with dots all the same
            return _filled(value, _digits("".join(c for c in value if c.isdecimal()), key, "dotted"))
    if kind.startswith("given"):
        _, script, gender = kind.split()
        known = _dealt(key, script, gender).get(value)
        # Generated names are longer than any known one, and their endings tell the gender.
        return known or (_name(_number(key, kind, value, attempt), script) + _ENDINGS[script, gender]).capitalize()
    if kind.startswith("surname"):
        return _name(_number(key, kind, value, attempt), kind.split()[1]).capitalize()
    if kind == "email":
        local, domain = value.split("@", 1)
        start = len(local)
        while start and local[start - 1].isdecimal():
            start -= 1
        while start and not local[start - 1].isalnum():
            start -= 1
        value = same(kind, value)
        tail = _filled(local[start:], cycle(str(_number(key, value)).zfill(40)))
        return f"{_name(_number(key, kind, value, attempt), 'latin')}{tail}@{domain}"
    if kind == "iban" and " " in value:
        new = iter(surrogate(kind, same(kind, value), key, attempt))
        return "".join(c if c == " " else next(new) for c in value)
    # Secrets and account numbers keep the class of every character.
    stream, out = _number(key, kind, value, attempt) | 1 << 130, []
    hexadecimal = re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value)
    for i, c in enumerate(value):
        classes = [("0123456789abcdef" if value.islower() else "0123456789ABCDEF")] if hexadecimal and kind == "secret" else [
            "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
        own = next((x for x in classes if c in x), None)
        if own is None or kind == "iban" and i < 2:
            out.append(c)
            continue
        if stream < 1 << 20:
            stream = _number(key, kind, value, attempt, i) | 1 << 130
        stream, step = divmod(stream, len(own))
        out.append(own[step])
    return "".join(out)


DRAWN = ("email", "secret", "iban", "surname latin", "surname cyrillic", *(f"given {script} {gender}" for script, gender in GIVEN))


def replace(text: str, key: bytes, redrawn: dict[tuple[str, str], int]) -> tuple[str, int]:
    """The text with surrogates, and how many values were replaced."""
    found, out, end = find(text), [], 0
    for start, stop, kind, value in found:
        out += text[end:start], surrogate(kind, value, key, redrawn.get((kind, same(kind, value)), 0))
        end = stop
    return "".join([*out, text[end:]]), len(found)


def _batches(make: Callable[[pa.RecordBatch], pa.RecordBatch]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield make(batch)
    return run


def _redrawn(docs: DataFrame, key: bytes) -> dict[tuple[str, str], int]:
    """Attempts of the values whose first surrogate another value has, or is itself a value."""
    def values(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = {(k, same(k, v)) for t in batch.column("text").to_pylist() if t for _, _, k, v in find(t)
                 if k in DRAWN and not (k.startswith("given") and v in _GENDER)}
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], ["kind", "value"])

    schema = "kind string, value string"
    every = stored(docs.select("text").mapInArrow(_batches(values), schema).distinct(), "values")
    attempts: dict[tuple[str, str], int] = {}
    while True:
        def drawn(batch: pa.RecordBatch, attempts=dict(attempts)) -> pa.RecordBatch:
            pairs = list(zip(batch.column("kind").to_pylist(), batch.column("value").to_pylist()))
            new = [surrogate(k, v, key, attempts.get((k, v), 0)) for k, v in pairs]
            return pa.RecordBatch.from_arrays([batch.column("kind"), batch.column("value"), pa.array(new, pa.string())],
                                              ["kind", "value", "new"])
        given = every.mapInArrow(_batches(drawn), schema + ", new string")
        # A surrogate that is some value's own text is as bad as one given twice.
        taken = given.select("kind", "new", "value", F.lit(0).alias("real")).unionAll(
            every.select("kind", F.col("value").alias("new"), "value", F.lit(1)))
        clashes = (taken.groupBy("kind", "new").agg(F.count("*").alias("n"), F.max("real").alias("real"), F.min("value").alias("least"))
                   .where("n > 1"))
        again = (given.join(clashes, ["kind", "new"]).where("real = 1 or value != least").select("kind", "value")
                 .limit(MOST_REDRAWN + 1).collect())
        if not again:
            return attempts
        for row in again:
            attempts[row.kind, row.value] = attempts.get((row.kind, row.value), 0) + 1
        if len(attempts) > MOST_REDRAWN:
            raise ValueError("too many values share surrogates; give names more syllables")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``.

    All other columns stay as they are, and so do null and empty texts and
    texts without personal data.  The same ``key`` gives the same surrogates.
    """
    ship()
    secret = hashlib.sha256(key.encode()).digest()
    redrawn = docs.sparkSession.sparkContext.broadcast(_redrawn(docs, secret))
    docs = docs.drop("n_replaced")

    def changed(batch: pa.RecordBatch) -> pa.RecordBatch:
        new = [(None, 0) if t is None else replace(t, secret, redrawn.value) for t in batch.column("text").to_pylist()]
        columns = [pa.array([t for t, _ in new], pa.string()) if name == "text" else batch.column(name)
                   for name in batch.schema.names]
        return pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in new], pa.int32())],
                                          [*batch.schema.names, "n_replaced"])
    return docs.mapInArrow(_batches(changed), docs.withColumn("n_replaced", F.lit(0)).schema)
