"""Candidate span detection and weak-supervision labeling functions for personally identifiable information (PII).

Four strict patterns produce spans marked as certain. Looser patterns produce candidates, on which labeling functions
vote 1 (PII), -1 (not PII) or 0 (abstain). Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "iban", "secret", "name", "address")

_CONTEXT_CHARS = 40

# Gazetteers: common English, German, French and Spanish names, plus prefixes and suffixes that indicate a PII kind.
_GIVEN_NAMES = """Alice Ana Andreas Anna Anne Antonio Barbara Bob Carlos Carmen Catherine Charles Daniel David Elizabeth
    Emily Emma Francisco Hans Isabel James Jane Javier Jean Jennifer Jessica John Jose José Joseph Juan Julia Klaus
    Laura Linda Lucia Manuel Maria Marie Mary María Michael Michel Monika Nathalie Patricia Paul Peter Philippe Pierre
    Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
_FAMILY_NAMES = """Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernandez Fischer Garcia García Gonzalez
    Johnson Jones Lopez López Martin Martinez Meyer Miller Moreau Müller Perez Petit Rodriguez Sanchez Schmidt Schneider
    Smith Taylor Wagner Weber Williams Wilson""".split()
_INSTITUTIONS = "airport avenue bank college company foundation gmbh hospital inc ltd museum park street university"
_STREET_TYPES = "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd".split()
_TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Sr Sra Dear".split()
_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
_EMAIL_TLDS = ("com", "de", "edu", "es", "fr", "gov", "io", "net", "org", "uk")

# Keywords preceding a span that are evidence for its PII kind, or against it being PII at all.
_CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email mail reach write",
    "ip": "address client host ip server",
    "card": "amex card carte credit debit karte mastercard tarjeta visa",
    "phone": "appelez call cell fax mobile phone tel telefon telephone teléfono tél téléphone",
    "ssn": "security social ssn",
    "iban": "account bank compte cuenta iban konto",
    "secret": "apikey bearer key passwd password pwd secret token",
    "name": " ".join([*_TITLES, "name regards signed sincerely"]).lower(),
    "address": "address deliver home live lives ship",
}
_NEGATIVE_CONTEXT_KEYWORDS = "build checksum commit hash invoice isbn item md5 order part ref serial sha sha1 sku tracking version"


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool
    value: str
    before: list[str]
    after: list[str]


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_any_ip(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value)) if ":" in value else _is_ip(value)
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_ssn(value: str) -> bool:
    return not re.match(r"000|666|9|...-00|...-..-0000", value)


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans. Matching the domain first and scanning backwards takes linear time on long runs of letters."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield start, domain.end()


def _make_regex_matcher(
    pattern: str, validator: Callable[[str], bool] = bool
) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Build a matcher that yields the span of each validated match, or of its capture group if it has one."""
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(compiled.groups)
        for match in compiled.finditer(text)
        if validator(match[0])
    )


class _Finder(NamedTuple):
    """A span matcher with a prefilter. ``find`` is slow, so it only runs on texts where Arrow matches ``trigger``."""

    kind: str
    certain: bool
    trigger: str
    find: Callable[[str], Iterator[tuple[int, int]]]


_AT = r" ?[(\[](?:at|AT)[)\]] ?"
_DOT = r"(?: ?[(\[](?:dot|DOT)[)\]] ?|\.)"
_NATIONAL_PHONE = r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}"
_SSN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
_IPV6 = r"(?:[0-9A-Fa-f]{1,4}:){2}[0-9A-Fa-f:]{1,30}[0-9A-Fa-f]"
_IBAN = r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9]{1,3})?"
_ASSIGNMENT = r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']? ?[:=] ?["']?"""
_CAPITALIZED = r"[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_FULL_NAME = rf"(?:{'|'.join(_GIVEN_NAMES)}) (?:[A-Z]\. )?{_CAPITALIZED}"
_NAME_PREFIX = rf"(?:{'|'.join(_TITLES)}|name is)\.? "
_ADDRESS = rf"[0-9]{{1,5}} (?:{_CAPITALIZED} ){{1,3}}(?:{'|'.join(_STREET_TYPES)})"

_FINDERS = (
    _Finder("email", True, "@", _find_emails),
    _Finder(
        "ip",
        True,
        r"[0-9]\.[0-9]+\.[0-9]",
        _make_regex_matcher(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip),
    ),
    _Finder(
        "card",
        True,
        r"(?:[0-9][ -]?){14}",
        _make_regex_matcher(r"[0-9](?:[ -]?[0-9])+", _is_card),
    ),
    _Finder(
        "phone",
        True,
        r"\+[0-9]",
        _make_regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    ),
    _Finder(
        "email",
        False,
        _AT,
        _make_regex_matcher(
            rf"\b[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,4}}"
        ),
    ),
    _Finder(
        "card",
        False,
        r"(?:[0-9][ -]?){16}",
        _make_regex_matcher(r"\b[0-9]{4}(?:[ -]?[0-9]{4}){3}\b"),
    ),
    _Finder(
        "phone",
        False,
        _NATIONAL_PHONE,
        _make_regex_matcher(rf"(?<![\w.-])(?:{_NATIONAL_PHONE})(?![ .-]?[0-9]|\w)"),
    ),
    _Finder(
        "phone",
        False,
        r"\+[0-9]",
        _make_regex_matcher(rf"\+[0-9]{{1,3}}[ .-]?(?:{_NATIONAL_PHONE})\b"),
    ),
    _Finder("ip", False, _IPV6, _make_regex_matcher(rf"(?<![\w:]){_IPV6}(?![\w:])")),
    _Finder("iban", False, _IBAN, _make_regex_matcher(rf"\b{_IBAN}\b")),
    _Finder("ssn", False, _SSN, _make_regex_matcher(rf"(?<![\w-]){_SSN}(?![\w-])")),
    _Finder(
        "secret",
        False,
        _ASSIGNMENT,
        _make_regex_matcher(rf"""{_ASSIGNMENT}([^\s"']{{5,}}[^\s"'.,;])"""),
    ),
    _Finder(
        "secret",
        False,
        "|".join(_KEY_PREFIXES),
        _make_regex_matcher(rf"\b(?:{'|'.join(_KEY_PREFIXES)})[\w-]{{16,}}"),
    ),
    _Finder("name", False, _FULL_NAME, _make_regex_matcher(rf"\b{_FULL_NAME}\b")),
    _Finder(
        "name",
        False,
        _NAME_PREFIX,
        _make_regex_matcher(rf"\b{_NAME_PREFIX}({_CAPITALIZED}(?: {_CAPITALIZED})?)\b"),
    ),
    _Finder("address", False, _ADDRESS, _make_regex_matcher(rf"\b{_ADDRESS}\b")),
)
_ANY_TRIGGER = "|".join(f"(?:{finder.trigger})" for finder in _FINDERS)


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, list[Candidate]]]:
    """Yield the row index and candidate spans of each text that passes the prefilter.

    Uncertain candidates that overlap a certain span are dropped.
    """
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, _ANY_TRIGGER))
    prefiltered = texts.take(row_indices)
    triggered = np.array(
        [
            pc.match_substring_regex(prefiltered, finder.trigger).to_pylist()
            for finder in _FINDERS
        ]
    )
    for row_index, text, flags in zip(
        row_indices.to_pylist(), prefiltered.to_pylist(), triggered.T
    ):
        spans, certain_mask = {}, bytearray(len(text))
        for finder in (finder for finder, flag in zip(_FINDERS, flags) if flag):
            for start, end in finder.find(text):
                if finder.certain:
                    certain_mask[start:end] = b"\1" * (end - start)
                if finder.certain or not any(certain_mask[start:end]):
                    spans[finder.kind, start, end] = finder.certain
        yield row_index, [
            _build_candidate(text, *span, certain) for span, certain in spans.items()
        ]


def _build_candidate(
    text: str, kind: str, start: int, end: int, certain: bool
) -> Candidate:
    words_before = re.findall(
        r"[^\W_]+", text[max(start - _CONTEXT_CHARS, 0) : start].lower()
    )
    words_after = re.findall(r"[^\W_]+", text[end : end + _CONTEXT_CHARS].lower())
    return Candidate(
        kind, start, end, certain, text[start:end], words_before[-3:], words_after[:1]
    )


_FORMAT_PATTERNS = {
    "email": r".+(?:@|[(\[](?i:at)[)\]]).+[A-Za-z]{2}",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "card": r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
    "phone": r"\+.+|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}",
    "ssn": _SSN,
    "address": _ADDRESS,
}
_VALIDATORS = {"ip": _is_any_ip, "card": _is_card, "ssn": _is_ssn, "iban": _is_iban}


def usual_layout(span: Candidate) -> int:
    return int(
        span.kind in _FORMAT_PATTERNS
        and bool(re.fullmatch(_FORMAT_PATTERNS[span.kind], span.value))
    )


def valid_number(span: Candidate) -> int:
    return (
        0
        if span.kind not in _VALIDATORS
        else 1 if _VALIDATORS[span.kind](span.value) else -1
    )


def random_looking(span: Candidate) -> int:
    if span.kind != "secret":
        return 0
    if re.fullmatch(r"[A-Z]?[a-z_]+|[<{$].*|(.)\1+", span.value):
        return -1
    return int(len(set(span.value)) >= 6 and bool(re.search(r"[0-9]", span.value)))


def known_affix(span: Candidate) -> int:
    if span.kind == "card":
        return 1 if span.value.startswith(_CARD_PREFIXES) else -1
    return int(
        span.value.startswith(_KEY_PREFIXES)
        or (span.kind == "email" and span.value.endswith(_EMAIL_TLDS))
    )


def given_name(span: Candidate) -> int:
    return int(span.kind == "name" and span.value.split()[0] in _GIVEN_NAMES)


def family_name(span: Candidate) -> int:
    if span.kind != "name":
        return 0
    last_word = span.value.split()[-1]
    return (
        -1
        if {last_word.lower(), *span.after} & set(_INSTITUTIONS.split())
        else int(last_word in _FAMILY_NAMES)
    )


def cue(span: Candidate) -> int:
    return int(not set(span.before).isdisjoint(_CONTEXT_KEYWORDS[span.kind].split()))


def counter_cue(span: Candidate) -> int:
    return -int(
        not set(span.before[-2:]).isdisjoint(_NEGATIVE_CONTEXT_KEYWORDS.split())
    )


# Labeling functions: three pattern-based, three gazetteer-based and two context-based.
LABELERS = (
    usual_layout,
    valid_number,
    random_looking,
    known_affix,
    given_name,
    family_name,
    cue,
    counter_cue,
)
