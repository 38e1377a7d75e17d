"""Detection of personal data (PII) in text: email and IP addresses, numeric identifiers and names."""

import ipaddress
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

from touchline.llm.person_names import ABBREVIATED_TITLES, FULL_TITLES, GIVEN_NAMES

# Country codes by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

_EMAIL_PATTERN = re.compile(
    r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@[\w-]++(?:\.[\w-]++)+)"
)
# The country-specific length is needed to stop a match from consuming trailing text such as "BIC".
_IBAN_FORMS = [
    *(
        rf"(?:{codes.replace(' ', '|')})..(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    r"....(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
]
_IBAN_PATTERN = re.compile(rf"\b(?=[A-Z]{{2}}[0-9]{{2}})({'|'.join(_IBAN_FORMS)})\b")
_IPV4_PATTERN = re.compile(
    r"(?<!\w)(?<![0-9]\.)((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.[0-9])"
)
_IPV6_PATTERN = re.compile(
    r"(?<![\w:])([0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?!\w|:\w)"
)
# Avoid matching a preceding year as the first digit group of a card number.
_CARD_PATTERN = re.compile(
    r"(?<!\w)(?!(?:19|20)[0-9]{2}(?: [0-9]{4}){4}(?!\w))"
    r"([0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))(?!\w)",
)
_SSN_PATTERN = re.compile(r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?!\w|-[0-9])")
# The country calling code is not captured, so a number has the same value with or without it.
_TEN_DIGIT_PHONE_PATTERN = re.compile(
    r"(?<!\w)(?:\+1)?((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?!\w)"
)
_INTERNATIONAL_PHONE_PATTERN = re.compile(
    r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})(\(?[0-9](?:\)?[ .-]?[0-9]){6,11})(?!\w)"
)
_DIGIT_PATTERN = re.compile(r"[0-9]")

_UPPERCASE_RANGES = "A-ZÀ-ÖØ-ÞĆČĐŁŘŚŠŻŽΆ-ΫЀ-Я"
_NAME_WORD_PATTERN = re.compile(
    rf"[{_UPPERCASE_RANGES}](?<!\w.)[^\W\d_]*+(?:['’-][{_UPPERCASE_RANGES}][^\W\d_]++)*+(?!\w)"
)
_NAME_SEPARATOR_PATTERN = re.compile(
    r" (?:[A-Z]\. |(?:van der|van|von|de la|de|da|del|di) )?"
)
_ALL_GIVEN_NAMES = frozenset(chain.from_iterable(GIVEN_NAMES.values()))
_TITLES = frozenset(ABBREVIATED_TITLES + FULL_TITLES)
_NAME_TRIGGER_WORDS = _TITLES | {
    variant for name in _ALL_GIVEN_NAMES for variant in (name.title(), name.upper())
}


class Mention(NamedTuple):
    """An entity mention with code point offsets. `value` is its canonical form, independent of formatting."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return PII mentions sorted by offset. Stricter patterns run first and mask their matches to prevent overlaps."""
    mentions = []
    for kind, pattern, normalise in (_EMAIL_DETECTORS if "@" in text else ()) + (
        _NUMERIC_DETECTORS if _DIGIT_PATTERN.search(text) else ()
    ):
        matches = pattern.finditer(text)
        new_mentions = [
            Mention(*match.span(1), kind, value)
            for match in matches
            if (value := normalise(match[1]))
        ]
        mentions += new_mentions
        text = _mask_mentions(text, new_mentions)
    return sorted(chain(mentions, _find_person_names(text)))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _mask_mentions(text: str, mentions: list[Mention]) -> str:
    parts, offset = [], 0
    for start, end, *_ in mentions:
        parts += [text[offset:start], "#" * (end - start)]
        offset = end
    return "".join(parts) + text[offset:]


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _parse_iban(written: str) -> str | None:
    return (
        _strip_non_alphanumeric(written)
        if iban_remainder(_strip_non_alphanumeric(written)) == 1
        else None
    )


def _parse_card_number(written: str) -> str | None:
    """Return the card's digits, or None. 16-digit numbers skip the Luhn check, since a mistyped one is still PII."""
    digits = _strip_non_alphanumeric(written)
    return (
        digits
        if len(digits) == 16 or digits[0] in "3456" and luhn_remainder(digits) == 0
        else None
    )


def _parse_ipv4(written: str) -> str | None:
    octets = list(map(int, written.split(".")))
    return ".".join(map(str, octets)) if max(octets) < 256 else None


def _parse_ipv6(written: str) -> str | None:
    try:
        return ipaddress.IPv6Address(written).compressed
    except ValueError:
        return None


_EMAIL_DETECTORS = (("email", _EMAIL_PATTERN, str.lower),)
_NUMERIC_DETECTORS = (
    ("iban", _IBAN_PATTERN, _parse_iban),
    ("ipv4", _IPV4_PATTERN, _parse_ipv4),
    ("ipv6", _IPV6_PATTERN, _parse_ipv6),
    ("card", _CARD_PATTERN, _parse_card_number),
    ("ssn", _SSN_PATTERN, _strip_non_alphanumeric),
    ("phone", _TEN_DIGIT_PHONE_PATTERN, _strip_non_alphanumeric),
    ("phone", _INTERNATIONAL_PHONE_PATTERN, _strip_non_alphanumeric),
)


def _find_person_names(text: str) -> Iterator[Mention]:
    """Yield person names, detected as a known given name or title followed by a capitalised word.

    All other occurrences of a detected name also count, so "Anna Weber" makes a standalone "Weber" a mention.
    """
    if _NAME_TRIGGER_WORDS.isdisjoint(_NAME_WORD_PATTERN.findall(text)):
        return
    words = [word for word in _NAME_WORD_PATTERN.finditer(text) if len(word[0]) > 1]
    detected_names, after_title = set(), False
    for word, next_word in zip(words, words[1:], strict=False):
        separator = text[word.end() : next_word.start()]
        separator_match = _NAME_SEPARATOR_PATTERN.fullmatch(
            separator.removeprefix(".") if word[0] in ABBREVIATED_TITLES else separator
        )
        if (
            separator_match
            and (word[0] in _NAME_TRIGGER_WORDS or after_title)
            and word[0] != next_word[0]
        ):
            detected_names |= {
                name.lower() for name in (word[0], next_word[0]) if name not in _TITLES
            }
        after_title = bool(separator_match) and word[0] in _TITLES
    for word in words:
        if (value := word[0].lower()) in detected_names:
            yield Mention(
                *word.span(),
                "given_name" if value in _ALL_GIVEN_NAMES else "family_name",
                value,
            )
