"""Generation of type- and format-preserving surrogate values from a secret key."""

import hmac
import string
import unicodedata
from functools import cache
from random import Random

from touchline.llm.person_names import ALPHABETS, GENDERED_ENDINGS, GIVEN_NAMES
from touchline.llm.personal_data import iban_remainder, luhn_remainder

# A format may allow too few distinct values, so it is widened after this many collisions.
ATTEMPTS_PER_WIDTH = 3

_VOWELS = "aeiouyаеиоуыэюяіαεηιουω"
_OCTET_RANGES_BY_DIGITS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}


def generate_surrogate_candidate(
    key: bytes, kind: str, value: str, attempt: int
) -> str:
    """Generate a deterministic surrogate candidate for an entity."""
    if kind == "given_name":
        return _build_given_name_mapping(key)[value]
    extra_width = attempt // ATTEMPTS_PER_WIDTH
    if kind == "family_name":
        suffix = next(
            (
                ending
                for ending in GENDERED_ENDINGS
                if value.endswith(ending) and len(value) > len(ending) + 2
            ),
            "",
        )
        stem = value.removesuffix(suffix)
        return (
            _generate_pronounceable_name(
                stem + stem[0] * extra_width,
                _create_keyed_rng(key, kind, stem, attempt),
            )
            + suffix
        )
    rng = _create_keyed_rng(key, kind, value, attempt)
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        local_part = _randomise_characters(local_part + "0" * extra_width, rng)
        return f"{local_part}@{_randomise_characters(host, _create_keyed_rng(key, 'host', host, 0))}.{tld}"
    if kind == "card":
        payload = value[0] + _randomise_characters(value[1:-1], rng)
        return payload + str(
            (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
        )
    if kind == "iban":
        account = _randomise_characters(value[4:], rng)
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    if kind == "ipv4":
        octet_ranges = (
            range(256) if extra_width else _OCTET_RANGES_BY_DIGITS[len(octet)]
            for octet in value.split(".")
        )
        return ".".join(str(rng.choice(octet_range)) for octet_range in octet_ranges)
    if kind == "ipv6":
        return value[:4] + "".join(
            c if c == ":" else rng.choice("123456789abcdef") for c in value[4:]
        )
    return rng.choice("2345678") + _randomise_characters(
        value[1:] + "0" * extra_width, rng
    )


def match_original_format(kind: str, original: str, surrogate: str) -> str:
    """Apply the original mention's case and separators to a surrogate."""
    if kind in ("card", "iban", "phone", "ssn"):
        characters = iter(surrogate)
        return "".join(
            [next(characters) if c.isalnum() else c for c in original]
        ) + "".join(characters)
    if original.isupper():
        return surrogate.upper()
    return "".join(
        c.upper() if original[index : index + 1].isupper() else c
        for index, c in enumerate(surrogate)
    )


def _create_keyed_rng(key: bytes, *seed_parts: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, seed_parts)).encode(), "sha256"))


@cache
def _build_given_name_mapping(key: bytes) -> dict[str, str]:
    """Map given names by a keyed cyclic permutation of each list, so none maps to itself or shares a surrogate."""
    surrogates = {}
    for script_and_gender, names in GIVEN_NAMES.items():
        shuffled_names = _create_keyed_rng(key, *script_and_gender).sample(
            names, len(names)
        )
        surrogates |= zip(
            shuffled_names, shuffled_names[1:] + shuffled_names[:1], strict=True
        )
    return surrogates


def _generate_pronounceable_name(name: str, rng: Random) -> str:
    """Generate a random name with the same script and vowel/consonant pattern as `name`."""

    def get_candidate_letters(letter: str) -> str:
        if _get_unicode_script(letter) not in ALPHABETS:
            return _get_replacement_characters(letter)
        vowels, consonants = ALPHABETS[_get_unicode_script(letter)]
        return (
            vowels if unicodedata.normalize("NFD", letter)[0] in _VOWELS else consonants
        )

    return "".join(rng.choice(get_candidate_letters(letter)) for letter in name)


def _randomise_characters(text: str, rng: Random) -> str:
    return "".join(
        rng.choice(_get_replacement_characters(character)) for character in text
    )


@cache
def _get_replacement_characters(character: str) -> str:
    """Return digits or letters of the same script and case, or the character itself if it is not alphanumeric."""
    for charset in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in charset:
            return charset
    if not character.isalnum():
        return character
    if _get_unicode_script(character) in ALPHABETS:
        return "".join(ALPHABETS[_get_unicode_script(character)])
    block_characters = map(
        chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1)
    )
    category_and_script = unicodedata.category(character), _get_unicode_script(
        character
    )
    return "".join(
        c
        for c in block_characters
        if (unicodedata.category(c), _get_unicode_script(c)) == category_and_script
    )


def _get_unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]
