"""Keyed surrogate generation: deterministic replacements that preserve an entity's kind, gender, script and format.

Attempt 0 is used unless it collides. Later attempts progressively relax the format, so an unused surrogate is
always available even when the format has few possible values.
"""

import hmac
import ipaddress
import re
import string
from functools import cache
from random import Random

from starmill.llm.entities import iban_checksum, luhn_checksum
from starmill.llm.names import (
    GENDER_BY_NAME,
    GIVEN_NAME_SUFFIXES,
    GIVEN_NAMES,
    CONSONANTS_AND_VOWELS,
    STREET_PARTICLES,
    STREET_WORDS,
    SURNAME_SUFFIXES,
    get_unicode_script,
)

# Number of attempts before a surrogate may grow by another character.
_ATTEMPTS_PER_LENGTH = 3
_COMPACT_KINDS = ("card", "iban", "phone", "ssn")
_PRESERVED_ADDRESS_WORDS = {
    word.lower()
    for words in (*STREET_WORDS.values(), STREET_PARTICLES)
    for word in words
}


def draw(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a surrogate in the same format as ``value``. The original cannot be inferred without the key."""
    if is_known_given_name(kind, value):
        return _build_name_permutation(key)[value]
    random = _make_keyed_rng(key, kind, value, attempt)
    extra = attempt // _ATTEMPTS_PER_LENGTH
    if kind.endswith("name"):
        return _name(random, kind, value, extra)
    return _GENERATORS[kind](random, value, extra)


def is_known_given_name(kind: str, value: str) -> bool:
    """Return whether the entity is a known given name. These are permuted one-to-one, so they cannot collide."""
    return kind.endswith("_name") and value in GENDER_BY_NAME


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Apply the separators and letter case of the original mention to its surrogate."""
    if kind in _COMPACT_KINDS:
        remaining = iter(surrogate)
        return "".join(
            [next(remaining) if char.isalnum() else char for char in mention]
            + list(remaining)
        )
    if kind in ("address", "secret"):
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    return surrogate.title() if kind.endswith("name") else surrogate


def _make_keyed_rng(key: bytes, *message: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, message)).encode(), "sha256"))


@cache
def _build_name_permutation(key: bytes) -> dict[str, str]:
    """Map each known name to the next one in a shuffled cycle of names with the same script and gender."""
    permutation = {}
    for group, names in GIVEN_NAMES.items():
        shuffled = _make_keyed_rng(key, *group).sample(
            [name.lower() for name in names], len(names)
        )
        permutation |= zip(shuffled, shuffled[1:] + shuffled[:1])
    return permutation


def _name(random: Random, kind: str, value: str, extra: int) -> str:
    script = (
        script
        if (script := get_unicode_script(value[0])) in CONSONANTS_AND_VOWELS
        else "LATIN"
    )
    consonants, vowels = CONSONANTS_AND_VOWELS[script]

    def generate_part(part: str) -> str:
        if kind == "surname":
            suffix = next(filter(part.endswith, SURNAME_SUFFIXES), "")
        else:
            suffix = GIVEN_NAME_SUFFIXES.get((script, kind.removesuffix("_name")), "")
        name = suffix
        while (
            len(name) < max(len(part), len(suffix) + 3) + extra
            or name in GENDER_BY_NAME
        ):
            name = (
                random.choice(vowels if name and name[0] in consonants else consonants)
                + name
            )
        return name

    return "-".join(map(generate_part, value.split("-")))


@cache
def _get_replacement_alphabet(character: str) -> str:
    """Return a character's possible replacements: digits, letters of the same script and case, or just itself."""
    if character.isdigit():
        return string.digits
    if not character.isalpha():
        return character
    script = get_unicode_script(character)
    if script in CONSONANTS_AND_VOWELS:
        letters = (
            string.ascii_lowercase
            if script == "LATIN"
            else "".join(CONSONANTS_AND_VOWELS[script])
        )
        return letters.upper() if character.isupper() else letters
    block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    same_case = (
        letter
        for letter in block
        if letter.isalpha() and letter.isupper() == character.isupper()
    )
    return "".join(
        letter for letter in same_case if get_unicode_script(letter) == script
    )


def _randomize_characters(random: Random, template: str) -> str:
    return "".join(random.choice(_get_replacement_alphabet(char)) for char in template)


def _generate_email(random: Random, value: str, extra: int) -> str:
    prefix, _, tld = value.rpartition(".")
    return f"{_randomize_characters(random, 'a' * extra + prefix)}.{tld}"


def _generate_secret(random: Random, value: str, extra: int) -> str:
    for alphabet in (string.digits, "0123456789abcdef", "0123456789ABCDEF"):
        if set(value) <= set(alphabet):
            return "".join(random.choices(alphabet, k=len(value) + extra))
    return _randomize_characters(random, value + "a" * extra)


def _generate_card(random: Random, value: str, extra: int) -> str:
    """Generate a card number with a valid Luhn checksum, preserving the first digit (the card network)."""
    body = value[0] + _randomize_characters(random, value[2:] + "0" * extra)
    return body + str(-luhn_checksum(body + "0") % 10)


def _generate_iban(random: Random, value: str, extra: int) -> str:
    country = value[:2]
    account = _randomize_characters(random, value[4:] + "0" * extra)
    return f"{country}{98 - iban_checksum(f'{country}00{account}'):02}{account}"


def _number(random: Random, value: str, extra: int) -> str:
    return random.choice("2345678") + _randomize_characters(
        random, value[1:] + "0" * extra
    )


def _generate_address(random: Random, value: str, extra: int) -> str:
    """Generate a random house number and street name, preserving the street type."""

    def replace_word(match: re.Match) -> str:
        word = match[0]
        if word[0].isdigit():
            return _number(random, word, extra)
        if word.lower() in _PRESERVED_ADDRESS_WORDS:
            return word
        suffix = next(filter(word.endswith, STREET_WORDS["de"]), "")
        return (
            _name(random, "surname", word.removesuffix(suffix).lower(), extra).title()
            + suffix
        )

    return re.sub(r"\w+", replace_word, value)


def _generate_ipv4(random: Random, value: str, extra: int) -> str:
    """Generate an address with the same octet lengths. Later attempts fall back to any lengths, then to IPv6."""
    if extra > 2:
        return _generate_ipv6(random, "::", extra)
    ranges = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
    return ".".join(
        str(random.randint(*((1, 254) if extra else ranges[len(octet)])))
        for octet in value.split(".")
    )


def _generate_ipv6(random: Random, value: str, extra: int) -> str:
    groups = ["ffff"] * 8 if extra else value.split(":")
    hextets = (
        (
            f"{random.randrange(16 ** (len(group) - 1), 16 ** len(group)):x}"
            if group
            else ""
        )
        for group in groups
    )
    return str(ipaddress.IPv6Address(":".join(hextets)))


_GENERATORS = {
    "address": _generate_address,
    "card": _generate_card,
    "email": _generate_email,
    "iban": _generate_iban,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_ipv6,
    "phone": _number,
    "secret": _generate_secret,
    "ssn": _number,
}
