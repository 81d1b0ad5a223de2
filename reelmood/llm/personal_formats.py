"""Detection patterns, validation and format-preserving pseudonymization for each type of PII.

Each pseudonymizer takes the matched text (``written``) and returns its pseudonym, or None if it is invalid.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from reelmood.llm.feistel import FeistelCipher

DIGIT_PATTERN = re.compile(r"[0-9]")
NUMBER_PATTERN = re.compile(r"[0-9]+")
DATE_ORDINAL_RANGE = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTHS = "January February March April May June July August September October November December".split()
# Valid IPv4 octet values, keyed by digit count.
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US Social Security numbers.
SSN_PART_RANGES = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))


def luhn_remainder(number: Iterable[str]) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the trailing check digit is valid."""
    values = [int(digit) for digit in number][::-1]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _substitute_parts(
    pattern: re.Pattern, written: str, parts: Iterable[object]
) -> str:
    """Replace each match of ``pattern`` with the next part, zero-padded to the width of the match."""
    parts = iter(parts)
    return pattern.sub(lambda match: str(next(parts)).zfill(len(match[0])), written)


def _get_alphabet(character: str) -> str:
    """Return a character's substitution alphabet: the same Unicode category within its 128-code-point block."""
    for alphabet in (ascii_lowercase, digits, ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    return "".join(
        char
        for char in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(char) == category
    )


def _permute_characters(
    characters: Iterable[str], permute: FeistelCipher, tweak: str
) -> str:
    characters = list(characters)
    return "".join(
        permute.choices(
            characters, [_get_alphabet(character) for character in characters], tweak
        )
    )


def _pseudonymize_email(written: str, permute: FeistelCipher) -> str:
    """Pseudonymize an email address, preserving punctuation and the top-level domain."""
    address, _, tld = written.rpartition(".")
    return f"{_permute_characters(address, permute, f'email.{tld.lower()}')}.{tld}"


def _pseudonymize_iban(written: str, permute: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    iban = written.replace(" ", "")
    if iban_remainder(iban) != 1 or not "02" <= iban[2:4] <= "98":
        return None
    country = iban[:2]
    account = _permute_characters(iban[4:], permute, f"iban.{iban[:2]}")
    check_digits = 98 - iban_remainder(f"{country}00{account}")
    return _substitute_parts(
        re.compile(r"\S"), written, f"{country}{check_digits:02d}{account}"
    )


def _pseudonymize_card(written: str, permute: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving the first digit and recomputing the Luhn check digit."""
    number = DIGIT_PATTERN.findall(written)
    if luhn_remainder(number):
        return None
    payload = number[0] + _permute_characters(
        number[1:-1], permute, f"card.{number[0]}"
    )
    return _substitute_parts(
        DIGIT_PATTERN, written, f"{payload}{-luhn_remainder(payload + '0') % 10}"
    )


def _pseudonymize_ssn(written: str, permute: FeistelCipher) -> str | None:
    parts = [int(part) for part in written.split("-")]
    if any(
        part not in valid_range for part, valid_range in zip(parts, SSN_PART_RANGES)
    ):
        return None
    return _substitute_parts(
        NUMBER_PATTERN, written, permute.choices(parts, SSN_PART_RANGES, "ssn")
    )


def _pseudonymize_ip_address(written: str, permute: FeistelCipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = [int(octet) for octet in written.split(".")]
    if max(octets) > 255:
        return None
    return _substitute_parts(
        NUMBER_PATTERN,
        written,
        permute.choices(
            octets, [OCTET_RANGES[len(str(octet))] for octet in octets], "ip"
        ),
    )


def _pseudonymize_phone(written: str, permute: FeistelCipher) -> str | None:
    """Pseudonymize a phone number, preserving country code 1 or the first two digits of other international numbers.

    A North American number therefore maps to the same digits with or without its country code.
    """
    number = "".join(DIGIT_PATTERN.findall(written))
    if not 8 <= len(number) <= 15:
        return None
    has_country_code = written.startswith("+") or len(number) > 10
    prefix_length = 0 if not has_country_code else 1 if number.startswith("1") else 2
    return _substitute_parts(
        DIGIT_PATTERN,
        written,
        number[:prefix_length]
        + _permute_characters(number[prefix_length:], permute, "phone"),
    )


def _permute_date(
    year: int, month: int, day: int, permute: FeistelCipher
) -> date | None:
    """Map a date to another in 1900-2099, preserving digit counts and whether the day could be parsed as a month."""

    def get_format_key(value: date) -> tuple[bool, ...]:
        return value.month > 9, value.day > 9, value.day > 12

    try:
        original = date(year, month, day)
        index = DATE_ORDINAL_RANGE.index(original.toordinal())
    except ValueError:
        return None
    index = permute.number(
        index,
        len(DATE_ORDINAL_RANGE),
        "date",
        lambda i: get_format_key(date.fromordinal(DATE_ORDINAL_RANGE[i]))
        == get_format_key(original),
    )
    return date.fromordinal(DATE_ORDINAL_RANGE[index])


def _pseudonymize_numeric_date(written: str, permute: FeistelCipher) -> str | None:
    """Pseudonymize a numeric date with the year first or last.

    Ambiguous dates are parsed month-first if they use slashes and day-first otherwise.
    """
    parts = NUMBER_PATTERN.findall(written)
    if len(parts[0]) == 4:
        field_order = ("year", "month", "day")
    elif int(parts[1]) > 12 or ("/" in written and int(parts[0]) <= 12):
        field_order = ("month", "day", "year")
    else:
        field_order = ("day", "month", "year")
    new_date = _permute_date(**dict(zip(field_order, map(int, parts))), permute=permute)
    return new_date and _substitute_parts(
        NUMBER_PATTERN, written, (getattr(new_date, name) for name in field_order)
    )


def _pseudonymize_text_date(written: str, permute: FeistelCipher) -> str | None:
    month = next(name for name in MONTHS if name in written)
    day, year = map(int, NUMBER_PATTERN.findall(written))
    new_date = _permute_date(year, MONTHS.index(month) + 1, day, permute)
    return new_date and _substitute_parts(
        NUMBER_PATTERN, written, (new_date.day, new_date.year)
    ).replace(month, MONTHS[new_date.month - 1])


class PiiFormat(NamedTuple):
    kind: str
    pattern: str
    pseudonym: Callable[[str, FeistelCipher], str | None]


MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"
# Order matters: if several formats match at the same position, the first valid one is used.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"\w[\w.%+-]{0,127}+@(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    PiiFormat("ip", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _pseudonymize_ip_address),
    PiiFormat(
        "date",
        r"[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/|\.[0-9]{2}\.)[0-9]{2}",
        _pseudonymize_numeric_date,
    ),
    PiiFormat(
        "date",
        r"[0-9]{1,2}(?:-[0-9]{1,2}-|/[0-9]{1,2}/|\.[0-9]{1,2}\.)[0-9]{4}",
        _pseudonymize_numeric_date,
    ),
    PiiFormat(
        "date",
        rf"(?:{MONTH_PATTERN} [0-9]{{1,2}},?|[0-9]{{1,2}} {MONTH_PATTERN}) [0-9]{{4}}",
        _pseudonymize_text_date,
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ -]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[1-9](?:[ .-]?[0-9]| ?\([0-9]|\) ?[0-9]){7,14}",
        _pseudonymize_phone,
    ),
)
