"""Finding personal data in a text.

Kinds are ``email``, ``secret``, ``iban``, ``card``, ``ssn``, ``ipv4``, ``ipv6``, ``phone``, ``address`` (a street
with a house number), ``surname``, and ``female_name``, ``male_name`` and ``given_name`` (gender unknown). A person is
found by a form of address, an introduction or a listed given name before a surname; each part of the name is then
also found alone, anywhere in the same text.
"""

import ipaddress
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from starmill.llm.names import (
    GENDER_BY_NAME,
    GENDER_BY_TITLE,
    INTRODUCTION_PHRASES,
    STREET_PARTICLES,
    STREET_WORDS,
    SURNAME_PARTICLES,
)


class Mention(NamedTuple):
    """An entity's character span, ``start`` to ``end``. Mentions of the same entity share ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_checksum(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _parse_valid_card(written: str) -> str | None:
    digits = _strip_non_alphanumeric(written)
    return (
        digits
        if digits[0] in ("23456" if len(digits) == 16 else "3456")
        and luhn_checksum(digits) == 0
        else None
    )


def _parse_card(written: str) -> str | None:
    # Accept 16 digits even if the checksum fails: a mistyped card number still leaks the real one.
    digits = _strip_non_alphanumeric(written)
    return digits if len(digits) == 16 else _parse_valid_card(digits)


def _parse_iban(written: str) -> str | None:
    iban = _strip_non_alphanumeric(written)
    return iban if len(iban) >= 15 and iban_checksum(iban) == 1 else None


def _parse_ipv6(written: str) -> str | None:
    try:
        address = str(ipaddress.IPv6Address(written))
    except ValueError:
        return None
    return address if sum(map(bool, written.split(":"))) > 2 else None


def _parse_secret(written: str) -> str | None:
    return written if any(map(str.isdigit, written)) or len(written) >= 24 else None


def _parse_password(written: str) -> str | None:
    return written if _strip_non_alphanumeric(written) else None


class _PatternRecognizer(NamedTuple):
    """Regex-based entity recognizer. If ``pattern`` has a ``value`` group, only that part is replaced.

    ``trigger`` is a cheaper prefilter that matches every text containing the entity. ``identify`` returns the
    canonical value, or None for a false positive. Set ``may_overrun`` if the pattern can consume the following words:
    a rejected match is then retried with trailing words removed.
    """

    kind: str
    trigger: str
    pattern: str
    identify: Callable[[str], str | None]
    may_overrun: bool = False

    def find(self, text: str) -> Iterator[Mention]:
        for match in regex.finditer(self.pattern, text):
            start, end = match.span("value" if "value" in match.re.groupindex else 0)
            while end > start:
                if value := self.identify(text[start:end]):
                    yield Mention(start, end, self.kind, value)
                    break
                end = text.rfind(" ", start, end) if self.may_overrun else start


_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_SECRET_NAME = r"""(?i:(?:key|secret|token|passwd|password)["']? ?[:=]|bearer )"""
_KEY_PREFIX = "(?:AKIA|AIza|gh[opsu]_|github_pat_|glpat-|sk-|[ps]k_live_|xox[abp]-)"
_GROUPED_CARD = r"[0-9]{4}([ -])(?:(?:[0-9]{4}\1){2}[0-9]{4}|[0-9]{6}\1[0-9]{5})"
_IBAN = r"(?a)\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
_COUNTRY_CODE = r"(?<![\w+])\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})(?:\(0\) ?)?"
_standalone_number_pattern = r"(?<![0-9]|[0-9][.,-])(?:{})(?![0-9]|[.,-][0-9])".format
# Like _standalone_number_pattern, but also matches next to comma-separated digits, as in a CSV record.
_numeric_field_pattern = r"(?<![0-9]|[0-9][.-])(?:{})(?![0-9]|[.-][0-9])".format
_email_pattern = r"(?<![{0}\d_.+-])[.+-]*+(?P<value>[{0}\d_][{0}\d_.+-]*+@(?:[{0}\d_-]++\.){{1,127}}[{0}]{{2,}})".format
_NAME = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)*+"
_HOUSE_NUMBER = "[1-9][0-9]{0,4}[a-z]?"
_STREET_TYPE_BY_LANGUAGE = {
    language: f"(?:{'|'.join(words)})" for language, words in STREET_WORDS.items()
}
_STREET_NAME = (
    rf"(?:(?:{'|'.join(STREET_PARTICLES)}) ){{0,2}}{_NAME}(?: {_NAME}){{0,2}}"
)
# Listed in priority order: when matches overlap, the earlier recognizer takes precedence.
_RECOGNIZERS = (
    _PatternRecognizer(
        "secret",
        "PRIVATE KEY-",
        r"PRIVATE KEY-----\s++(?P<value>[A-Za-z0-9+/=\s]{32,}+)-----END",
        str,
    ),
    _PatternRecognizer(
        "secret",
        "eyJ",
        r"(?<![\w-])eyJ(?P<value>[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)",
        str,
    ),
    _PatternRecognizer(
        "secret",
        r"://[^\s/@]*@",
        r"""://[\w.%+-]*+:(?P<value>[^\s/?#@,"'<>]++)@""",
        _parse_password,
    ),
    # Try cased letters first: caseless scripts often omit spaces, so surrounding text can run into the address.
    _PatternRecognizer(
        "email", "@", _email_pattern(r"\p{Lu}\p{Ll}\u0300-\u036f"), str.lower
    ),
    _PatternRecognizer("email", "@", _email_pattern(r"\p{L}\p{M}"), str.lower),
    _PatternRecognizer(
        "secret",
        _KEY_PREFIX,
        rf"(?a)\b{_KEY_PREFIX}(?P<value>[A-Za-z0-9_-]{{16,}})",
        str,
    ),
    _PatternRecognizer(
        "secret",
        _SECRET_NAME,
        rf"""{_SECRET_NAME} ?(["'])(?P<value>[^\s"']{{6,}})\1""",
        str,
    ),
    _PatternRecognizer(
        "secret",
        _SECRET_NAME,
        rf"{_SECRET_NAME} ?(?P<value>[\w+/.~-]{{7,}}\w)",
        _parse_secret,
    ),
    _PatternRecognizer(
        "secret",
        "[0-9a-fA-F]{32}",
        r"(?a)\b(?=[0-9]*+[a-fA-F])(?=[a-fA-F]*+[0-9])[0-9a-fA-F]{32,}+\b",
        str,
    ),
    _PatternRecognizer(
        "iban", "[A-Z]{2}[0-9]{2}", _IBAN, _parse_iban, may_overrun=True
    ),
    _PatternRecognizer(
        "card",
        "[0-9]{4}",
        _standalone_number_pattern(f"[0-9]{{13,19}}|{_GROUPED_CARD}"),
        _parse_card,
    ),
    _PatternRecognizer(
        "card",
        "[0-9],[0-9]",
        _numeric_field_pattern(f"[0-9]{{15,16}}|{_GROUPED_CARD}"),
        _parse_valid_card,
    ),
    _PatternRecognizer(
        "ssn",
        "[0-9]-[0-9]",
        _numeric_field_pattern("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _strip_non_alphanumeric,
    ),
    _PatternRecognizer(
        "ipv4",
        r"[0-9]\.[0-9]+\.",
        rf"(?<![0-9]\.?)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])",
        str,
    ),
    _PatternRecognizer(
        "ipv6",
        ":[0-9a-fA-F]*:",
        r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}\b",
        _parse_ipv6,
    ),
    # Country codes and trunk prefixes are left in place, so national and international forms map to the same entity.
    _PatternRecognizer(
        "phone",
        "[0-9]{4}",
        _numeric_field_pattern(
            r"(?:\+?1[ .-]?)?(?P<value>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})"
        ),
        _strip_non_alphanumeric,
    ),
    _PatternRecognizer(
        "phone",
        r"\+[0-9]",
        _COUNTRY_CODE + r"(?P<value>\(?(?:[0-9]\)?[ .-]?){6,12}[0-9])(?![0-9])",
        _strip_non_alphanumeric,
    ),
    _PatternRecognizer(
        "phone",
        "0[1-9]",
        _standalone_number_pattern(
            r"\b0(?P<value>(?=[0-9]{1,4}[ /-])[1-9](?:[ /-]?[0-9]){8,10})"
        ),
        _strip_non_alphanumeric,
    ),
    _PatternRecognizer(
        "address",
        f" {_STREET_TYPE_BY_LANGUAGE['en']}",
        rf"\b{_HOUSE_NUMBER} (?:{_NAME} ){{1,3}}{_STREET_TYPE_BY_LANGUAGE['en']}\b",
        str,
    ),
    _PatternRecognizer(
        "address",
        f" (?i:{_STREET_TYPE_BY_LANGUAGE['fr']}) ",
        rf"\b{_HOUSE_NUMBER},? (?i:{_STREET_TYPE_BY_LANGUAGE['fr']}) {_STREET_NAME}",
        str,
    ),
    _PatternRecognizer(
        "address",
        f"{_STREET_TYPE_BY_LANGUAGE['es']} ",
        rf"\b{_STREET_TYPE_BY_LANGUAGE['es']} {_STREET_NAME},? {_HOUSE_NUMBER}\b",
        str,
    ),
    _PatternRecognizer(
        "address",
        f"{_STREET_TYPE_BY_LANGUAGE['de']} [1-9]",
        rf"\b\p{{Lu}}\p{{Ll}}{{2,30}}{_STREET_TYPE_BY_LANGUAGE['de']} {_HOUSE_NUMBER}\b",
        str,
    ),
)

_TITLE = "|".join(GENDER_BY_TITLE)
_KNOWN_GIVEN_NAME = "|".join(name.capitalize() for name in GENDER_BY_NAME)
_INTRODUCTION = f"(?i:{'|'.join(INTRODUCTION_PHRASES)})"
_PARTICLE = f"(?:(?:{'|'.join(SURNAME_PARTICLES)}) )?"
_PERSON_TRIGGER = (
    rf"(?:{_TITLE}|{_KNOWN_GIVEN_NAME}|{_INTRODUCTION})\.? {_PARTICLE}[^a-z]"
)
_PERSON = (
    rf"\b(?:(?:(?P<title>{_TITLE})\.? ){{1,3}}+(?:(?P<given>{_NAME}) )?{_PARTICLE}|(?:(?P<given>{_KNOWN_GIVEN_NAME}) ){{1,3}}"
    rf"|{_INTRODUCTION} (?!(?:{_TITLE})\b)(?:(?P<given>{_NAME}) ){{1,3}}{_PARTICLE})"
    rf"(?:\p{{Lu}}\. )?(?P<surname>{_NAME})\b"
)


def _find_names(text: str) -> Iterator[Mention]:
    kind_by_name = {}
    for person in regex.finditer(_PERSON, text):
        default_gender = (
            GENDER_BY_TITLE[person.captures("title")[0]] if person["title"] else "given"
        )
        for name in map(str.lower, person.captures("given")):
            kind_by_name.setdefault(
                name, f"{GENDER_BY_NAME.get(name, default_gender)}_name"
            )
        kind_by_name.setdefault(person["surname"].lower(), "surname")
    for word in (
        regex.finditer(rf"\b(?:{_NAME}|\p{{Lu}}{{2,}}+)\b", text)
        if kind_by_name
        else ()
    ):
        if kind := kind_by_name.get(word[0].lower()):
            yield Mention(*word.span(), kind, word[0].lower())


_FINDERS = [
    *((recognizer.trigger, recognizer.find) for recognizer in _RECOGNIZERS),
    (_PERSON_TRIGGER, _find_names),
]
_ANY_TRIGGER = "|".join(trigger for trigger, _ in _FINDERS)


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return each text's sorted, non-overlapping mentions. Only texts that match a trigger are scanned in Python."""
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, _ANY_TRIGGER)
    )
    candidates = texts.take(candidate_indices)
    trigger_flags = zip(
        *(
            pc.match_substring_regex(candidates, trigger).to_pylist()
            for trigger, _ in _FINDERS
        )
    )
    mentions = [[] for _ in range(len(texts))]
    for row, text, flags in zip(
        candidate_indices.to_pylist(), candidates.to_pylist(), trigger_flags
    ):
        raw_mentions = (
            mention
            for (_, find), matched in zip(_FINDERS, flags)
            if matched
            for mention in find(text)
        )
        mentions[row] = sorted(_drop_overlapping_mentions(raw_mentions, len(text)))
    return mentions


def _drop_overlapping_mentions(
    mentions: Iterable[Mention], text_length: int
) -> Iterator[Mention]:
    is_covered = bytearray(text_length)
    for mention in mentions:
        if not any(is_covered[mention.start : mention.end]):
            is_covered[mention.start : mention.end] = b"\x01" * (
                mention.end - mention.start
            )
            yield mention
