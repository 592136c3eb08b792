"""Replace personal data by keyed pseudonyms of the same format.

Card numbers, phone numbers, account numbers, dates, addresses and secrets are
found by their form and, where they have one, by their check digits. Each is
read as a number within its format and moved by a keyed Feistel permutation of
that range. Equal values therefore get equal pseudonyms in all documents, no
two values share one, and no value stays as it was.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
HEX = ("0123456789abcdef", "0123456789ABCDEF")

FIRST_YEAR, YEARS = 1900, 200
# Days after the 12th, which no notation can take for a month.
LATE_DAYS = [
    day
    for day in range(date(FIRST_YEAR, 1, 1).toordinal(), date(FIRST_YEAR + YEARS, 1, 1).toordinal())
    if date.fromordinal(day).day > 12
]
PAIRS = [(low, high) for low in range(1, 13) for high in range(low + 1, 13)]

# Longer values are moved in pieces of so many characters.
PIECE = 64


class Permuter:
    """A keyed permutation of ``range(size)`` without fixed points."""

    def __init__(self, key: bytes):
        self.key = key

    def __call__(self, value: int, size: int, kind: str) -> int:
        if size < 2:
            return value
        # One step along the order that the permutation gives to the range:
        # every value moves, and no two values meet.
        return self._walk((self._walk(value, size, kind, 1) + 1) % size, size, kind, -1)

    def _walk(self, value: int, size: int, kind: str, direction: int) -> int:
        """Encrypt (1) or decrypt (-1), repeated until the value is back in range."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in range(ROUNDS)[::direction]:
                if direction == 1:
                    left, right = right, left ^ self._round(right, turn, size, kind) & mask
                else:
                    left, right = right ^ self._round(left, turn, size, kind) & mask, left
            value = left << half | right
            if value < size:
                return value

    def _round(self, value: int, turn: int, size: int, kind: str) -> int:
        text = f"{kind}:{size}:{turn}:{value}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=32).digest(), "big")


def permute_characters(text: str, kind: str, permuter: Permuter, letters: str | None = None) -> str:
    """Move a string within its format: digits stay digits, letters stay letters of their case.

    With ``letters``, all characters of that alphabet move within it instead.
    Anything else stays in its place. In a long string each piece moves in a way
    that depends on all before it, so different strings stay different.
    """
    if len(text) > PIECE:
        before, pieces = hashlib.blake2b(digest_size=16), []
        for start in range(0, len(text), PIECE):
            piece = text[start : start + PIECE]
            pieces.append(permute_characters(piece, f"{kind}:{before.hexdigest()}", permuter, letters))
            before.update(piece.encode())
        return "".join(pieces)
    alphabets = []
    for character in text:
        if letters and character in letters:
            alphabets.append(letters)
        else:
            alphabets.append(next((a for a in (DIGITS, LOWER, LOWER.upper()) if character in a), character))
    value, size = 0, 1
    for character, alphabet in zip(text, alphabets, strict=True):
        value = value * len(alphabet) + alphabet.index(character)
        size *= len(alphabet)
    value = permuter(value, size, kind)
    out = []
    for alphabet in reversed(alphabets):
        value, place = divmod(value, len(alphabet))
        out.append(alphabet[place])
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that belongs after these digits."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 else sum(divmod(2 * digit, 10))
    return str(-total % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of an international account number."""
    number = "".join(str(int(c, 36)) for c in f"{account}{country}00".upper())
    return f"{98 - int(number) % 97:02d}"


def _into(form: str, characters: str) -> str:
    """Put new letters and digits into the places of the old ones."""
    fresh = iter(characters)
    return "".join(next(fresh) if c.isalnum() else c for c in form)


def _card(text: str, permuter: Permuter) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return _account(text, permuter)
    body = permute_characters(digits[:-1], "card", permuter)
    return _into(text, body + luhn_digit(body))


def _account(text: str, permuter: Permuter) -> str | None:
    return _into(text, permute_characters(re.sub(r"\D", "", text), "account", permuter))


def _phone(text: str, permuter: Permuter) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 9 <= len(digits) <= 15:
        return None
    # The country code stays, so that the number keeps its plan.
    code = _country_code(digits) if text.startswith("+") else max(0, len(digits) - 10) if digits[0] == "1" else 0
    return _into(text, digits[:code] + permute_characters(digits[code:], "phone", permuter))


def _iban(text: str, permuter: Permuter) -> str | None:
    plain = text.replace(" ", "")
    if iban_digits(plain[:2], plain[4:]) != plain[2:4]:
        return None
    account = permute_characters(plain[4:], "iban", permuter)
    return _into(text, plain[:2] + iban_digits(plain[:2], account) + account)


def _country_code(digits: str) -> int:
    """How many digits the country code has."""
    return 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_CODES else 3


def _day(text: str, permuter: Permuter) -> str | None:
    """Move a date, in whichever order it is written.

    Where day and month can be told apart, they still can afterwards. Where both
    could be a month, exchanging them exchanges them in the pseudonym too. So a
    day has one pseudonym in all notations.
    """
    parts = re.split(r"(\D)", text)
    year_first = len(parts[0]) == 4
    year, second, third = (int(parts[i]) for i in ((0, 2, 4) if year_first else (4, 2, 0)))
    if not FIRST_YEAR <= year < FIRST_YEAR + YEARS or min(second, third) < 1:
        return None
    if max(second, third) > 12:
        try:
            number = date(year, min(second, third), max(second, third)).toordinal()
        except ValueError:
            return None
        moved = date.fromordinal(LATE_DAYS[permuter(bisect_left(LATE_DAYS, number), len(LATE_DAYS), "date")])
        year, low, high = moved.year, moved.month, moved.day
    elif second == third:
        year, low = divmod(permuter((year - FIRST_YEAR) * 12 + second - 1, YEARS * 12, "equal"), 12)
        year, low, high = year + FIRST_YEAR, low + 1, low + 1
    else:
        pair = PAIRS.index((min(second, third), max(second, third)))
        year, pair = divmod(permuter((year - FIRST_YEAR) * len(PAIRS) + pair, YEARS * len(PAIRS), "pair"), len(PAIRS))
        year, (low, high) = year + FIRST_YEAR, PAIRS[pair]
    values = [f"{year:04d}", *(f"{v:02d}" for v in ((low, high) if second < third else (high, low)))]
    if not year_first:
        values.reverse()
    return values[0] + parts[1] + values[1] + parts[3] + values[2]


def _network(text: str, permuter: Permuter) -> str | None:
    octets = [int(part) for part in text.split(".")]
    if max(octets) > 255:
        return None
    moved = permuter(int.from_bytes(bytes(octets), "big"), 1 << 32, "network")
    return ".".join(map(str, moved.to_bytes(4, "big")))


def _mail(text: str, permuter: Permuter) -> str | None:
    name, _, host = text.rpartition("@")
    return f"{permute_characters(name, 'mail', permuter)}@{host}"


def _secret(text: str, permuter: Permuter) -> str | None:
    head, value = re.fullmatch(r"((?:AKIA|ASIA)|.*?[=:]\s*[\"']?)(.+)", text, re.DOTALL).groups()
    letters = next((alphabet for alphabet in HEX if set(value) <= set(alphabet)), None)
    return head + permute_characters(value, "secret", permuter, letters)


# Form and treatment of each kind, in the order in which they are tried. A
# treatment returns None for a text that has the form but fails its check.
KINDS: dict[str, tuple[str, Callable[[str, Permuter], str | None]]] = {
    "mail": (r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+", _mail),
    "secret": (
        r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b"
        r"|\b(?i:password|passwd|pwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[\w+/-]{8,}",
        _secret,
    ),
    "iban": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
    "date": (r"(?<![\d./-])(?:\d{4}([-/.])\d{2}\1\d{2}|\d{2}([-/.])\d{2}\2\d{4})(?![\d/-])", _day),
    "network": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _network),
    "card": (r"(?<![\w-])(?:\d[ -]?){12,18}\d(?![\w-])", _card),
    "phone": (
        r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]\d{2,4}){1,4}(?![\w-]|\.\d)"
        # With a country code, groups have any length.
        r"|(?<!\w)\+\d{1,3}+(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d++){1,6}+(?![\w-])",
        _phone,
    ),
    "account": (r"(?<![\w-])(?:\d{3}-\d{2}-\d{4}|\d{9,}+)(?![\w-])", _account),
}

# Characters of an account number by country, and digits of a phone number
# after the country code, where the numbering plan has a single length.
IBAN_LENGTHS = dict(
    AD=24, AE=23, AL=28, AT=20, AZ=28, BA=20, BE=16, BG=22, BH=22, BI=27, BR=29, BY=28, CH=21, CR=22, CY=28, CZ=24, DE=22,
    DJ=27, DK=18, DO=28, EE=20, EG=29, ES=24, FI=18, FK=18, FO=18, FR=27, GB=22, GE=22, GI=23, GL=18, GR=27, GT=28, HR=21,
    HU=28, IE=22, IL=23, IQ=23, IS=26, IT=27, JO=30, KW=30, KZ=20, LB=28, LC=32, LI=21, LT=20, LU=20, LV=21, LY=25, MC=27,
    MD=24, ME=22, MK=19, MN=20, MR=27, MT=31, MU=30, NI=28, NL=18, NO=15, OM=23, PK=24, PL=28, PS=29, PT=25, QA=29, RO=24,
    RS=22, RU=33, SA=24, SC=31, SD=18, SE=24, SI=19, SK=24, SM=27, SO=23, ST=25, SV=28, TL=23, TN=24, TR=26, UA=29, VA=22,
    VG=24, XK=20, YE=30,
)
# Country codes of two digits; 1 and 7 have one, all others three.
TWO_DIGIT_CODES = set(
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92"
    " 93 94 95 98".split()
)
PHONE_LENGTHS = {"1": 10, "7": 10, "33": 9, "34": 9, "41": 9, "45": 8, "47": 8, "48": 9, "61": 9, "86": 11, "91": 10}


def _beginnings(text: str) -> dict[int, int]:
    """Where a match can end, by the letters and digits up to there; the longest comes first."""
    ends = [m.end() for m in re.finditer(r"[A-Za-z0-9]+", text)]
    return {sum(map(str.isalnum, text[:end])): end for end in reversed(ends)}


def _iban_end(text: str) -> int:
    end = _beginnings(text).get(IBAN_LENGTHS.get(text[:2]), len(text))
    plain = text[:end].replace(" ", "")
    return end if iban_digits(plain[:2], plain[4:]) == plain[2:4] else len(text)


def _card_end(text: str) -> int:
    """The end of the card number: of its usual length, or else the longest one whose check digit is right."""
    ends = _beginnings(text)
    usual = 15 if text[:2] in ("34", "37") else 16 if text[0] in "245" else 0
    for length in sorted(ends, key=lambda n: (n != usual, -n)):
        digits = re.sub(r"\D", "", text[: ends[length]])
        if length >= 13 and luhn_digit(digits[:-1]) == digits[-1]:
            return ends[length]
    return len(text)


def _phone_end(text: str) -> int:
    ends = _beginnings(text)
    if not text.startswith("+"):
        # Area, exchange and line.
        form = re.match(r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)", text)
        return form.end() if form else len(text)
    digits = re.sub(r"\D", "", text)
    code = next((digits[:n] for n in (1, 2) if digits[:n] in PHONE_LENGTHS), None)
    return ends.get(len(code) + PHONE_LENGTHS[code], len(text)) if code else len(text)


# How much of a match is the value; what follows it can be a value of its own.
ENDS: dict[str, Callable[[str], int]] = {"iban": _iban_end, "card": _card_end, "phone": _phone_end}

# No kind lacks all of these characters, so most texts need only one quick look.
_SIGNS = re.compile(r"[0-9@=:]")


def _pattern() -> re.Pattern[str]:
    """All kinds in one pattern; separators inside dates are matched by name."""
    parts = []
    for kind, (form, _) in KINDS.items():
        form = form.replace(r"([-/.])\d{2}\1", r"(?P<d1>[-/.])\d{2}(?P=d1)")
        form = form.replace(r"([-/.])\d{2}\2", r"(?P<d2>[-/.])\d{2}(?P=d2)")
        parts.append(f"(?P<{kind}>{form})")
    return re.compile("|".join(parts))


def pseudonymise(text: str, permuter: Permuter, pattern: re.Pattern[str]) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not _SIGNS.search(text):
        return text, 0
    count = done = 0
    parts = []
    while match := pattern.search(text, done):
        kind = next(name for name in KINDS if match[name] is not None)
        value = match[0][: ENDS.get(kind, len)(match[0])]
        new = KINDS[kind][1](value, permuter)
        count += new is not None
        parts += [text[done : match.start()], value if new is None else new]
        done = match.start() + len(value)
    return "".join([*parts, text[done:]]), count


def pseudonymise_texts(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """Replace personal data in the whole texts of ``docs``; all other columns stay.

    ``key`` decides the pseudonyms: the same key links equal values between
    tables and runs. With ``count_col`` the number of replaced values is added.
    Null texts stay null with a count of 0, and texts without personal data
    stay as they are. The time grows with the length of a text, whatever words
    or numbers it holds.
    """
    secret = hashlib.blake2b(key.encode()).digest()
    names = {field.name: f"c{i}" for i, field in enumerate(docs.schema)}
    plain = docs.toDF(*names.values())
    place = list(names).index(text_col)
    schema = ", ".join(f"{names[f.name]} {f.dataType.simpleString()}" for f in docs.schema) + ", found int"

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permuter, pattern = Permuter(secret), _pattern()
        for batch in batches:
            texts, counts = [], []
            for text in batch.column(place).to_pylist():
                new, count = (None, 0) if text is None else pseudonymise(text, permuter, pattern)
                texts.append(new), counts.append(count)
            columns = list(batch.columns)
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())], [*names.values(), "found"])

    done = plain.mapInArrow(replaced, schema)
    kept = [F.col(new).alias(old) for old, new in names.items()]
    return done.select(*kept, *([F.col("found").alias(count_col)] if count_col else []))
