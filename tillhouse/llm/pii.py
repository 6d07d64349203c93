"""Format-preserving pseudonymization of PII and secrets.

Values are detected by regex, validated (check digits, ranges, calendar dates), and mapped to
another valid value of the same format by a keyed Feistel permutation. The mapping depends only on
the key, so equal values get equal pseudonyms across documents and runs, without a lookup table or
a shuffle. Distinct values get distinct pseudonyms, and anyone with the key can reverse them: this
is not anonymization.
"""

import functools
import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.batches import Columns, with_columns
from tillhouse.llm.feistel import FeistelCipher

# Patterns in priority order. At a given position, the first match that passes validation is used.
PII_REGEXES = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}(?!\w)",
    "access_key": r"\b(?:AKIA|ASIA|gh[pousr]_|sk_live_|xox[bp]-)[A-Za-z0-9]{16,128}\b",
    "secret": (
        r"(?i:passw(?:or)?d|secret|token|api[_-]?key)[\"']?[^\w\n=:]{0,6}[=:][^\w\n]{0,8}"
        r"[A-Za-z0-9][A-Za-z0-9_+/-]{7,255}(?![A-Za-z0-9])"
    ),
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": (
        r"(?<![\w+])[1-9][0-9]{3}"
        r"(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})(?!\w)"
    ),
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "date": (
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}"
        r"|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9])"
    ),
    "ip": r"(?<!\w)(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])",
    "phone": (
        r"(?<![\w+])(?:(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[1-9][0-9]{0,2}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){7,12})(?!\w)"
    ),
}

# Positions of the year, month and day fields, keyed by date separator.
_DATE_FIELDS = {"-": (0, 1, 2), ".": (2, 1, 0), "/": (2, 0, 1)}
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_FIELDS = [
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
]

_PATTERNS = {kind: re.compile(regex) for kind, regex in PII_REGEXES.items()}
_ANY_PII_PATTERN = re.compile("|".join(PII_REGEXES.values()))
# Every PII match contains one of these and never spans multiple lines.
_PREFILTER_PATTERN = re.compile(r"[0-9@=:_]|A[KS]IA|xox")

FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def pseudonymize(
    docs: DataFrame, key: bytes, findings: str | None = "pii"
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms of the same length.

    Unless None, ``findings`` names a column listing each match's ``kind``, ``start`` and ``end`` in
    code points. Values that fail validation are left unchanged. A null text stays null and has no
    findings. Rows are processed independently, so duplicates are preserved.
    """
    return _rewrite(docs, FeistelCipher(key), findings)


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _rewrite(docs, FeistelCipher(key, backwards=True), None)


def rewrite_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its PII replaced, and the ``(kind, start, end)`` of each replacement."""
    parts, spans, last_end = [], [], 0
    for kind, start, replacement in _iter_replacements(text, cipher):
        parts += [text[last_end:start], replacement]
        last_end = start + len(replacement)
        spans.append((kind, start, last_end))
    return "".join([*parts, text[last_end:]]), spans


def _rewrite(docs: DataFrame, cipher: FeistelCipher, findings: str | None) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> Columns:
        results = [
            rewrite_text(text, cipher) if text else (text, [])
            for text in texts.to_pylist()
        ]
        return [*zip(*results)][: 2 if findings else 1]

    schema = f"text string, {findings} {FINDINGS_TYPE}" if findings else "text string"
    return with_columns(docs, col("text").cast("string"), rewrite_batch, schema)


def _iter_replacements(
    text: str, cipher: FeistelCipher
) -> Iterable[tuple[str, int, str]]:
    line_end = 0
    while prefilter_match := _PREFILTER_PATTERN.search(text, line_end):
        pos = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) % (len(text) + 1)
        while candidate := _ANY_PII_PATTERN.search(text, pos, line_end):
            pos = candidate.start() + 1
            for kind, pattern in _PATTERNS.items():
                match = pattern.match(text, candidate.start(), line_end)
                if match and (replacement := _REWRITERS[kind](match[0], cipher)):
                    yield kind, match.start(), replacement
                    pos = match.end()
                    break


def _rewrite_card(value: str, cipher: FeistelCipher) -> str | None:
    """Rewrite a card number, keeping the leading network digit and recomputing the check digit."""
    digits = re.sub("[ -]", "", value)
    if _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_alphanumerics(digits[1:-1], cipher, "card")
    return _replace_alphanumerics(value, payload + _luhn_digit(payload))


def _luhn_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(term // 10 + term % 10 for term in weighted) % 10)


def _rewrite_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Rewrite an IBAN, keeping the country code and recomputing the check digits."""
    normalized = value.replace(" ", "")
    country = normalized[:2]
    check_digits = normalized[2:4]
    account = normalized[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_alphanumerics(account, cipher, "iban")
    return _replace_alphanumerics(
        value, country + _iban_check_digits(country, account) + account
    )


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _rewrite_ssn(value: str, cipher: FeistelCipher) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if not all(field in allowed for field, allowed in zip(fields, _SSN_FIELDS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.move_symbols(fields, _SSN_FIELDS, "ssn"))


def _rewrite_date(value: str, cipher: FeistelCipher) -> str | None:
    """Rewrite a date. The same date maps to the same pseudonym in every supported format."""
    separator = next(symbol for symbol in value if symbol in _DATE_FIELDS)
    fields = value.split(separator)
    positions = _DATE_FIELDS[separator]
    try:
        ordinal = date(*(int(fields[pos]) for pos in positions)).toordinal()
    except ValueError:
        return None
    if ordinal not in _DAYS:
        return None
    new_date = date.fromordinal(*cipher.move_symbols([ordinal], [_DAYS], "date"))
    return separator.join(
        field for _, field in sorted(zip(positions, str(new_date).split("-")))
    )


def _rewrite_ip(value: str, cipher: FeistelCipher) -> str | None:
    """Rewrite an IPv4 address, keeping the number of digits in each octet."""
    octets = [int(field) for field in value.split(".")]
    ranges = [_OCTETS[len(field)] for field in value.split(".")]
    if not all(octet in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, cipher.move_symbols(octets, ranges, "ip")))


def _rewrite_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Rewrite a phone number, keeping the country code's first digit so that +1 is optional."""
    if len(re.findall("[0-9]", value)) > 15:
        return None
    prefix_len = 2 if value[0] == "+" else 0
    return value[:prefix_len] + _permute_alphanumerics(
        value[prefix_len:], cipher, "phone"
    )


def _rewrite_email(value: str, cipher: FeistelCipher) -> str:
    """Rewrite an email address, keeping the top-level domain and mapping hosts consistently."""
    local_part, _, domain = value.partition("@")
    host, _, tld = domain.rpartition(".")
    return f"{_permute_alphanumerics(local_part, cipher, 'mailbox')}@{_permute_alphanumerics(host, cipher, 'host')}.{tld}"


def _rewrite_access_key(value: str, cipher: FeistelCipher) -> str:
    """Rewrite an access key, keeping the issuer prefix."""
    prefix_len = max(4, value.rfind("_") + 1, value.rfind("-") + 1)
    return value[:prefix_len] + _permute_alphanumerics(
        value[prefix_len:], cipher, "secret"
    )


def _rewrite_secret(value: str, cipher: FeistelCipher) -> str | None:
    """Rewrite an assigned secret, keeping its name. Values without a digit are skipped as prose."""
    prefix_len = re.match(r"[^=:]*.", value).end()
    if not re.search("[0-9]", value[prefix_len:]):
        return None
    return value[:prefix_len] + _permute_alphanumerics(
        value[prefix_len:], cipher, "secret", _hex_preserving_alphabet
    )


@functools.cache
def _alphabet(symbol: str) -> str:
    """Return the characters that share the symbol's Unicode category and 128-code-point block."""
    block = map(chr, range(ord(symbol) & ~0x7F, (ord(symbol) | 0x7F) + 1))
    category = unicodedata.category(symbol)
    return "".join(char for char in block if unicodedata.category(char) == category)


def _hex_preserving_alphabet(symbol: str) -> str:
    is_hex = symbol in string.hexdigits
    return "".join(
        char for char in _alphabet(symbol) if (char in string.hexdigits) == is_hex
    )


def _permute_alphanumerics(
    value: str,
    cipher: FeistelCipher,
    domain: str,
    get_alphabet: Callable[[str], str] = _alphabet,
) -> str:
    """Permute all letters and digits as one mixed-radix number, leaving other characters intact."""
    symbols = [symbol for symbol in value if symbol.isalnum()]
    return _replace_alphanumerics(
        value, cipher.move_symbols(symbols, [*map(get_alphabet, symbols)], domain)
    )


def _replace_alphanumerics(value: str, symbols: Iterable[str]) -> str:
    replacements = iter(symbols)
    return "".join(
        next(replacements) if symbol.isalnum() else symbol for symbol in value
    )


_REWRITERS = {
    "email": _rewrite_email,
    "access_key": _rewrite_access_key,
    "secret": _rewrite_secret,
    "iban": _rewrite_iban,
    "card": _rewrite_card,
    "ssn": _rewrite_ssn,
    "date": _rewrite_date,
    "ip": _rewrite_ip,
    "phone": _rewrite_phone,
}
