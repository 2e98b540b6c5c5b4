"""Detection, validation and format-preserving pseudonymisation of personal identifiers (PII).

Each format's function returns another valid value in the same format, or None if the match is
invalid. It permutes the normalised value rather than its text, so a number gets the same pseudonym
regardless of separators, and a date regardless of notation. The one exception is a date such as
25/12/1999, which is only recognisable as day-first because its day exceeds 12. Its pseudonym also
has a day above 12, so the mapping is consistent only within that notation.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from functools import partial
from ipaddress import AddressValueError, IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from tillsight.llm.feistel import KeyedPermutation

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
# Valid area, group and serial numbers for a US social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_NAME_ALPHABETS = (digits, ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
_HEX_DIGITS = "0123456789abcdef"


class IdentifierFormat(NamedTuple):
    """A PII format: ``pattern`` captures the group ``value`` and ``permute`` pseudonymises it."""

    kind: str
    pattern: re.Pattern
    permute: Callable[[re.Match, KeyedPermutation], str | None]


def _permute_email(match: re.Match, permutation: KeyedPermutation) -> str | None:
    """Permute the local part's letters and digits, preserving punctuation, case and domain."""
    local_part, domain = match["value"].split("@")
    alphabets = {
        index: alphabet
        for index, character in enumerate(local_part)
        for alphabet in _NAME_ALPHABETS
        if character in alphabet or character in alphabet.upper()
    }
    if not alphabets:
        return None
    symbols = [local_part[index].lower() for index in alphabets]
    permuted = permutation.symbols(
        symbols, list(alphabets.values()), f"email {domain.lower()}"
    )
    characters = list(local_part)
    for index, symbol in zip(alphabets, permuted):
        characters[index] = symbol.upper() if local_part[index].isupper() else symbol
    return f"{''.join(characters)}@{domain}"


def _permute_access_token(match: re.Match, permutation: KeyedPermutation) -> str:
    token = match["value"]
    permuted = "".join(
        permutation.symbols(token.lower(), [_HEX_DIGITS] * len(token), "token")
    )
    return permuted.upper() if token.isupper() else permuted


def _permute_iban(match: re.Match, permutation: KeyedPermutation) -> str | None:
    """Permute the account, preserving the country code and recomputing the check digits."""
    iban = match["value"].replace(" ", "")
    country, check_digits, account = iban[:2], iban[2:4], iban[4:]
    if len(iban) < 15 or check_digits != _iban_check_digits(country, account):
        return None
    alphabets = [
        digits if character in digits else ascii_uppercase for character in account
    ]
    account = "".join(permutation.symbols(account, alphabets, f"iban {country}"))
    return _fill_template(
        match["value"], country + _iban_check_digits(country, account) + account
    )


def _permute_card(match: re.Match, permutation: KeyedPermutation) -> str | None:
    """Permute a card number, preserving the first (network) digit and recomputing the Luhn digit."""
    network_digit, *account, check_digit = filter(str.isdigit, match["value"])
    if network_digit == "0" or check_digit != _luhn_digit([network_digit, *account]):
        return None
    payload = [
        network_digit,
        *permutation.symbols(account, [digits] * len(account), f"card {network_digit}"),
    ]
    return _fill_template(match["value"], [*payload, _luhn_digit(payload)])


def _permute_ssn(match: re.Match, permutation: KeyedPermutation) -> str | None:
    parts = [int(part) for part in match["value"].split("-")]
    if not all(part in valid for part, valid in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*permutation.symbols(parts, _SSN_PARTS, "ssn"))


def _permute_ipv4(match: re.Match, permutation: KeyedPermutation) -> str | None:
    parts = match["value"].split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTETS[len(part)] for part in parts]
    if not all(octet in valid for octet, valid in zip(octets, alphabets)):
        return None
    return ".".join(map(str, permutation.symbols(octets, alphabets, "ipv4")))


def _permute_ipv6(match: re.Match, permutation: KeyedPermutation) -> str | None:
    """Permute an address, preserving optional zeros and the first digit, which marks it public."""
    address = match["value"]
    try:
        IPv6Address(address)
    except AddressValueError:
        return None
    alphabets = {
        index: _HEX_DIGITS[1:] if index == group.start() else _HEX_DIGITS
        for group in re.finditer("[^0:][^:]*", address)
        for index in range(max(group.start(), 1), group.end())
    }
    symbols = [address[index].lower() for index in alphabets]
    replacements = dict(
        zip(alphabets, permutation.symbols(symbols, list(alphabets.values()), "ipv6"))
    )
    permuted = "".join(
        replacements.get(index, character) for index, character in enumerate(address)
    )
    return permuted.upper() if address.isupper() else permuted


def _permute_phone(match: re.Match, permutation: KeyedPermutation) -> str | None:
    """Permute a number, preserving any leading 1 (North America) or else the first two digits."""
    number = list(filter(str.isdigit, match["value"]))
    if not 8 <= len(number) <= 15:
        return None
    prefix_length = 2 if re.match(r"\+[2-9]", match["value"]) else len(number) - 10
    permuted = permutation.symbols(
        number[prefix_length:], [digits] * (len(number) - prefix_length), "phone"
    )
    return _fill_template(match["value"], number[:prefix_length] + permuted)


def _permute_date(
    match: re.Match,
    permutation: KeyedPermutation,
    names: Sequence[str] = (),
    min_day: int = 1,
) -> str | None:
    """Map a date to another valid date in 1900-2099, zero-padded to the original field widths.

    Months are numeric unless ``names`` is given. Input and output days must be ``min_day`` or later.
    """
    month = names.index(match["month"]) + 1 if names else int(match["month"])
    try:
        parsed_date = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    if parsed_date.day < min_day:
        return None
    permuted = _permute_calendar_day(parsed_date, permutation)
    while permuted.day < min_day:
        permuted = _permute_calendar_day(permuted, permutation)
    text = match["value"]
    offset = match.start("value")
    for part in sorted(("year", "month", "day"), key=match.start, reverse=True):
        number = getattr(permuted, part)
        replacement = (
            names[number - 1]
            if names and part == "month"
            else f"{number:0{len(match[part])}}"
        )
        text = (
            text[: match.start(part) - offset]
            + replacement
            + text[match.end(part) - offset :]
        )
    return text


def _permute_calendar_day(day: date, permutation: KeyedPermutation) -> date:
    day_offset = permutation.number(
        (day - _FIRST_DAY).days, (_LAST_DAY - _FIRST_DAY).days + 1, "date"
    )
    return _FIRST_DAY + timedelta(day_offset)


def _luhn_digit(payload: list[str]) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _fill_template(template: str, symbols: Iterable[str]) -> str:
    """Replace the template's letters and digits with ``symbols``, preserving separators."""
    remaining = iter(symbols)
    return "".join(
        next(remaining) if character.isalnum() else character for character in template
    )


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile a pattern so that it cannot match inside a word or a longer dotted number."""
    return re.compile(
        rf"(?<!\w)(?<!\d\.)(?P<value>{pattern})(?:(?=T\d\d:)|(?!\w|\.\d))", re.ASCII
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(_MONTHS)})"
_SHORT_MONTH_PATTERN = f"(?P<month>{'|'.join(_SHORT_MONTHS)})"
_named_date = partial(_permute_date, names=_MONTHS)
_short_date = partial(_permute_date, names=_SHORT_MONTHS)
_permute_day_first_date = partial(_permute_date, min_day=13)

# In priority order: when matches overlap, the first format with a valid match is used.
FORMATS = (
    IdentifierFormat(
        "email",
        re.compile(
            r"(?<![\w.%+-])(?P<value>[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"
        ),
        _permute_email,
    ),
    IdentifierFormat(
        "access_token",
        re.compile(
            r"(?i)(?:token|secret|key|password)\W{1,8}(?P<value>[0-9a-f]{32,128})\b",
            re.A,
        ),
        _permute_access_token,
    ),
    IdentifierFormat(
        "iban",
        _compile_with_boundaries(r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30})"),
        _permute_iban,
    ),
    IdentifierFormat(
        "iban",
        _compile_with_boundaries(r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?"),
        _permute_iban,
    ),
    IdentifierFormat(
        "phone",
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        ),
        _permute_phone,
    ),
    IdentifierFormat(
        "phone",
        _compile_with_boundaries(
            r"\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}|\+[2-9]\d{7,14}"
        ),
        _permute_phone,
    ),
    IdentifierFormat(
        "card",
        _compile_with_boundaries(
            r"\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
        ),
        _permute_card,
    ),
    IdentifierFormat(
        "card",
        _compile_with_boundaries(r"4\d{12}|3\d{3}[ -]?\d{6}[ -]?\d{4}"),
        _permute_card,
    ),
    IdentifierFormat(
        "ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _permute_ssn
    ),
    IdentifierFormat(
        "ipv4", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _permute_ipv4
    ),
    IdentifierFormat(
        "ipv6",
        _compile_with_boundaries("(?i:[23][0-9a-f]{3}(?:::?[0-9a-f]{1,4}){2,7})"),
        _permute_ipv6,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(f"{_YEAR}(?P<gap>[/-]){_MONTH}(?P=gap){_DAY}"),
        _permute_date,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(f"{_MONTH}(?P<gap>[/-]){_DAY}(?P=gap){_YEAR}"),
        _permute_date,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(f"{_DAY}(?P<gap>[/-]){_MONTH}(?P=gap){_YEAR}"),
        _permute_day_first_date,
    ),
    IdentifierFormat(
        "date", _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"), _permute_date
    ),
    IdentifierFormat(
        "date", _compile_with_boundaries(f"{_MONTH_NAME} {_DAY},? {_YEAR}"), _named_date
    ),
    IdentifierFormat(
        "date", _compile_with_boundaries(f"{_DAY} {_MONTH_NAME},? {_YEAR}"), _named_date
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(rf"{_SHORT_MONTH_PATTERN}\.? {_DAY},? {_YEAR}"),
        _short_date,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(
            rf"{_DAY}(?P<gap>[ /-]){_SHORT_MONTH_PATTERN}\.?(?P=gap){_YEAR}"
        ),
        _short_date,
    ),
    IdentifierFormat(
        "phone",
        _compile_with_boundaries(
            r"\+[2-9]\d{0,2}(?: \(\d{1,4}\))?(?:[ -]\d{1,8}){1,5}"
        ),
        _permute_phone,
    ),
)
