"""Format-preserving pseudonymisation of personally identifiable information (PII) in text.

Each PII type has a regex and a pseudonymiser. The pseudonymiser validates a match, encodes it as an index into
all valid values of the same format, and maps it to a replacement with a keyed Feistel permutation. It returns None
for an invalid match.
"""

import re
import string
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise
from math import ceil, prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    make_valid_utf8,
    size,
    when,
)

from slabhouse.llm.feistel import KeyedPermutation

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTH_NAMES = "January February March April May June July August September October November December".split()
_MIN_IBAN_LENGTH = 15
# Permutation cost is quadratic in the input length, so longer credentials are permuted in chunks.
_SECRET_CHUNK_SIZE = 256
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _get_alphabet(char: str) -> str:
    """Return the valid replacements for a character: those of the same class and Unicode range."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if char in alphabet:
            return alphabet
    if not char.isalnum():
        return char
    start = ord(char) // 128 * 128
    category = unicodedata.category(char)
    return "".join(
        other
        for other in map(chr, range(start, start + 128))
        if unicodedata.category(other) == category
    )


@dataclass(frozen=True)
class _Cipher:
    key: bytes
    direction: int

    def fields(
        self, kind: str, values: Sequence, domains: Sequence[Sequence]
    ) -> list | None:
        """Permute several fields as one mixed-radix number. Return None if a value is outside its field's domain."""
        number = 0
        for value, domain in zip(values, domains):
            if value not in domain:
                return None
            number = number * len(domain) + domain.index(value)
        number = KeyedPermutation(self.key, kind, prod(map(len, domains))).neighbour(
            number, self.direction
        )
        permuted = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def characters(self, kind: str, value: str) -> str:
        return "".join(
            self.fields(kind, value, [_get_alphabet(char) for char in value])
        )


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(value: str, stripped: str) -> str:
    chars = iter(stripped)
    return "".join(next(chars) if char.isalnum() else char for char in value)


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(product // 10 + product % 10 for product in weighted) % 10)


def _pseudonymise_card(value: str, cipher: _Cipher) -> str | None:
    digits = _strip_separators(value)
    if digits[0] not in "23456" or _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + cipher.characters("card", digits[1:-1])
    return _restore_separators(value, payload + _luhn_check_digit(payload))


def _build_iban(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02}{account}"


def _pseudonymise_iban(value: str, cipher: _Cipher) -> str | None:
    """Pseudonymise an IBAN. The regex may capture a short trailing word, such as BIC, as the last group."""
    iban = _strip_separators(value)
    country, account = iban[:2], iban[4:]
    if len(iban) < _MIN_IBAN_LENGTH:
        return None
    if iban == _build_iban(country, account):
        return _restore_separators(
            value, _build_iban(country, cipher.characters("iban", account))
        )
    number, _, suffix = value.rpartition(" ")
    pseudonym = _pseudonymise_iban(number, cipher) if suffix.isalpha() else None
    return pseudonym and f"{pseudonym} {suffix}"


def _pseudonymise_ssn(value: str, cipher: _Cipher) -> str | None:
    parts = cipher.fields("ssn", [int(part) for part in value.split("-")], _SSN_PARTS)
    return parts and "{:03}-{:02}-{:04}".format(*parts)


def _pseudonymise_phone(value: str, cipher: _Cipher) -> str:
    """Preserve the first digit after a plus, so a North American number maps consistently with or without +1."""
    digits = _strip_separators(value)
    zone, number = (digits[0], digits[1:]) if value.startswith("+") else ("", digits)
    domains = [string.digits] * len(number)
    # A valid area code or exchange must not map to one that starts with 0 or 1.
    for index in (0, 3):
        domains[index] = "01" if number[index] in "01" else "23456789"
    return _restore_separators(
        value, zone + "".join(cipher.fields("phone", number, domains))
    )


def _pseudonymise_ipv4(value: str, cipher: _Cipher) -> str | None:
    octets = value.split(".")
    permuted = cipher.fields(
        "ipv4", [*map(int, octets)], [_OCTETS_BY_LENGTH[len(octet)] for octet in octets]
    )
    return permuted and ".".join(map(str, permuted))


def _pseudonymise_date(value: str, cipher: _Cipher) -> str | None:
    """Pseudonymise a date consistently across formats. Dates with slashes are parsed month-first where possible."""
    parts = re.findall(r"\w+", value)
    month_first = parts[0].isalpha() or ("/" in value and int(parts[0]) <= 12)
    order = (
        "ymd"
        if len(parts[0]) == 4 and parts[0].isdigit()
        else "mdy" if month_first else "dmy"
    )
    year, month, day = (parts[order.index(field)] for field in "ymd")
    try:
        parsed_date = date(
            int(year),
            _MONTH_NAMES.index(month) + 1 if month.isalpha() else int(month),
            int(day),
        )
    except ValueError:
        return None
    if not (
        permuted := cipher.fields("date", [parsed_date.toordinal()], [_DATE_ORDINALS])
    ):
        return None
    new_date = date.fromordinal(*permuted)
    width = 1 if month.isalpha() else min(len(month), len(day))
    new_month = (
        _MONTH_NAMES[new_date.month - 1]
        if month.isalpha()
        else f"{new_date.month:0{width}}"
    )
    new_parts = map(
        {"y": str(new_date.year), "m": new_month, "d": f"{new_date.day:0{width}}"}.get,
        order,
    )
    return re.sub(r"\w+", lambda _: next(new_parts), value)


def _pseudonymise_email(value: str, cipher: _Cipher) -> str:
    """Preserve the top-level domain. Addresses that differ only in ASCII case get the same pseudonym, up to case."""
    address, _, tld = value.rpartition(".")
    upper_mask = [char in string.ascii_uppercase for char in address]
    lowercased = "".join(
        char.lower() if is_upper else char
        for char, is_upper in zip(address, upper_mask)
    )
    permuted = zip(cipher.characters("email", lowercased), upper_mask)
    return (
        "".join(char.upper() if is_upper else char for char, is_upper in permuted)
        + f".{tld}"
    )


def _permute_in_chunks(value: str, alphabets: Sequence[str], cipher: _Cipher) -> str:
    """Apply a separate permutation to each chunk. Chunks are evenly sized so that none is short enough to guess."""
    num_chunks = ceil(len(value) / _SECRET_CHUNK_SIZE)
    permuted = []
    for start, end in pairwise(
        len(value) * index // num_chunks for index in range(num_chunks + 1)
    ):
        permuted += cipher.fields(
            f"secret+{start}" if start else "secret",
            value[start:end],
            alphabets[start:end],
        )
    return "".join(permuted)


def _pseudonymise_secret(value: str, cipher: _Cipher) -> str:
    if re.fullmatch("[0-9a-f]+", value):
        return _permute_in_chunks(value, ["0123456789abcdef"] * len(value), cipher)
    alphabets = [_get_alphabet(char) for char in value]
    while re.fullmatch(
        "[0-9a-f]+", value := _permute_in_chunks(value, alphabets, cipher)
    ):
        continue
    return value


_MONTH_PATTERN = f"(?:{'|'.join(_MONTH_NAMES)})"
# Each alternative captures the text to replace in a group named after its PII type. The first to match takes priority.
_PII_PATTERN = re.compile(
    rf"""(?<![^\W_]) (?:
      (?<![.%+_-]) (?P<email> [\w.%+-]{{1,256}}+ @ (?:[\w-]{{1,63}}\.){{1,8}} [^\W\d_]{{2,24}} )
    | (?:AKIA|ASIA|gh[pousr]_) (?P<access_key> [A-Za-z0-9]{{16,}} )
    | (?i:password|passwd|secret|token|api[_-]?key) ["']?\ ?[:=]\ ?["']?
      (?P<secret> (?=[A-Za-z_+/-]*+[0-9]) [A-Za-z0-9_+/-]{{8,}} )
    | (?a:
        (?P<iban> [A-Z]{{2}}\d\d (?: [A-Z\d]{{11,30}} | (?:\ [A-Z\d]{{4}}){{2,7}} (?:\ [A-Z\d]{{1,3}})? ) )
      | (?P<card> \d{{13,19}} | \d{{4}}(?:[ -]\d{{4}}){{3}} | \d{{4}}[ -]\d{{6}}[ -]\d{{4,5}} )
      | (?P<ssn> \d{{3}}-\d\d-\d{{4}} )
      | (?<!\d\.) (?P<ipv4> \d{{1,3}}(?:\.\d{{1,3}}){{3}} ) (?!\.\d)
      | (?P<phone> (?:\+1[ .-]?)? (?:\(\d{{3}}\)\ ?|\d{{3}}[ .-]) \d{{3}}[ .-]\d{{4}}
                 | \+[1-9](?:[ ()/-]{{0,2}}\d){{7,14}} )
      | (?P<date> \d{{4}}[-/]\d\d[-/]\d\d | \d\d?\.\d\d?\.\d{{4}} | \d\d?/\d\d?/\d{{4}}
                | \d\d?\ {_MONTH_PATTERN}\ \d{{4}} | {_MONTH_PATTERN}\ \d\d?,\ \d{{4}} ) (?:T\d\d)?
    )) (?![^\W_])""",
    re.VERBOSE,
)
# Every PII match contains one of these, so texts without them can stay in the JVM.
_PII_PREFILTER_PATTERN = "[0-9@_]|A[KS]IA"
_PSEUDONYMISERS = {
    "email": _pseudonymise_email,
    "access_key": _pseudonymise_secret,
    "secret": _pseudonymise_secret,
    "iban": _pseudonymise_iban,
    "card": _pseudonymise_card,
    "ssn": _pseudonymise_ssn,
    "ipv4": _pseudonymise_ipv4,
    "phone": _pseudonymise_phone,
    "date": _pseudonymise_date,
}
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def _replace_pii(text: str, cipher: _Cipher) -> dict | None:
    """Return the new text and pseudonym spans, or None if there is no PII. A false positive may overlap real PII."""
    parts = []
    spans = []
    input_pos = 0
    output_pos = 0
    search_pos = 0
    while match := _PII_PATTERN.search(text, search_pos):
        kind = match.lastgroup
        pseudonym = _PSEUDONYMISERS[kind](match[kind], cipher)
        search_pos = match.end() if pseudonym else match.start() + 1
        if pseudonym:
            start = output_pos + match.start(kind) - input_pos
            parts += [text[input_pos : match.start(kind)], pseudonym]
            input_pos = match.end(kind)
            output_pos = start + len(pseudonym)
            spans.append((kind, start, output_pos))
    return (
        {"text": "".join([*parts, text[input_pos:]]), "spans": spans} if spans else None
    )


def _apply_pii_udf(text: Column, key: bytes, direction: int) -> Column:
    if not key:
        raise ValueError("Pseudonyms need a secret key.")
    cipher = _Cipher(key, direction)
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )

    @arrow_udf(f"struct<text:string,spans:{_SPANS_TYPE}>")
    def replace_pii_udf(texts: pa.Array) -> pa.Array:
        results = [
            _replace_pii(text.as_py(), cipher) if text.is_valid else None
            for text in texts
        ]
        return pa.array(
            results, pa.struct([("text", pa.string()), ("spans", pa.list_(span_type))])
        )

    return replace_pii_udf(
        when(text.rlike(_PII_PREFILTER_PATTERN), make_valid_utf8(text))
    )


def pseudonymise_text(text: Column, key: bytes) -> Column:
    """Replace the PII in a text column using the same rules as `pseudonymise`."""
    return coalesce(_apply_pii_udf(text, key, 1)["text"], text)


def restored(text: Column, key: bytes) -> Column:
    """Reverse `pseudonymise_text`. Date zero-padding may change, and dates like 25/03/2020 may not round-trip."""
    return coalesce(_apply_pii_udf(text, key, -1)["text"], text)


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in each row, returning `doc_id`, the new `text`, `n_replaced` and the `spans` in the new text.

    Covers payment cards, IBANs, social security numbers, phone numbers, IPv4 addresses, dates from 1900 to 2099,
    email addresses, and credentials of any length. Pseudonyms preserve the format and pass the same validation,
    so a card number keeps a valid check digit. Matches that fail validation are left unchanged. For a given `key`,
    the mapping is deterministic and one-to-one across documents and runs. It needs no lookup table
    or shuffle. Anyone with the key can restore the original values, so treat it as being as sensitive as the PII.

    Each span has a `kind` and zero-based character offsets `start` (inclusive) and `end` (exclusive). Null or empty
    text is unchanged and has no spans. Rows are processed independently, regardless of id. Other columns are ignored.
    """
    replaced = docs.select(
        "doc_id", "text", _apply_pii_udf(col("text"), key, 1).alias("new")
    )
    spans = coalesce("new.spans", array().cast(_SPANS_TYPE))
    text = coalesce("new.text", "text")
    return replaced.select(
        "doc_id",
        text.alias("text"),
        size(spans).alias("n_replaced"),
        spans.alias("spans"),
    )
