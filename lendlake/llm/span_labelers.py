"""Extract candidate personal data spans from text and vote on them with weak labelers.

A labeler returns 1 for personal, -1 for not personal, or 0 to abstain.
"""

from __future__ import annotations

import re
import string
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

# Base kinds are identified by format alone; voted kinds depend on the labelers' votes.
BASE_KINDS = ("email", "ip", "card", "phone")
VOTED_KINDS = (
    "mailbox",
    "secret",
    "address",
    "birthdate",
    "ssn",
    "telephone",
    "account",
    "name",
)
KINDS = (*BASE_KINDS, *VOTED_KINDS)

FEATURE_CELLS = 2**12
CONTEXT_CHARS = 48

# Common given and family names of English, French, German and Spanish speakers.
GIVEN_NAMES = frozenset(
    "alice ana andreas anna anne antonio barbara camille carlos carmen catherine charles claire"
    " daniel david elena elizabeth emily emma francisco george hans isabel jacques james jane"
    " javier jean jennifer john josé joseph juan julia klaus laura linda lucas luis manuel maria"
    " maría marie mary michael miguel monika nicolas patricia paul peter pierre richard robert"
    " sabine sarah sophie stefan susan thomas ursula william wolfgang".split()
)
FAMILY_NAMES = frozenset(
    "becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález johnson"
    " jones lópez martin martínez meyer miller moreau müller pérez petit rodríguez sánchez schmidt"
    " schneider smith taylor wagner weber williams wilson".split()
)
# Words that are capitalised in institution names, place names, dates or at the start of a sentence.
NON_PERSONAL_WORDS = frozenset(
    "all and bank city college commons company copyright corporation das department der die el"
    " foundation friday general group inc institute la le les license los ltd monday national new"
    " north public rights saturday school software south states sunday the this thursday tuesday"
    " united university version wednesday".split()
)
TOP_LEVEL_DOMAINS = frozenset("com de edu es eu fr gov info io net org uk".split())
CARD_ISSUERS = ("34", "35", "36", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")
PLACEHOLDERS = frozenset(
    "0.0.0.0 123-45-6789 127.0.0.1 255.255.255.0 255.255.255.255".split()
)

# Context words that signal each kind. Negative cues signal a non-personal number or title.
_MAIL_CUES = "contact correo courriel email mail write"
_CARD_CUES = "account amex card carte iban karte konto mastercard tarjeta visa"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"
CUES = {
    kind: frozenset(words.split())
    for kind, words in {
        "email": _MAIL_CUES,
        "ip": "client host ip login",
        "card": _CARD_CUES,
        "phone": _PHONE_CUES,
        "mailbox": _MAIL_CUES,
        "secret": "bearer key passwd password secret token",
        "address": "address deliver live lives resides ship",
        "birthdate": "birth birthday born dob geboren nacido né née",
        "ssn": "security social ssn taxpayer",
        "telephone": _PHONE_CUES,
        "account": _CARD_CUES,
        "name": "dear dr frau herr madame monsieur mr mrs ms name patient regards señor señora",
    }.items()
}
NEGATIVE_CUES = frozenset(
    "build chapter checksum commit hash invoice isbn order part published release released serial"
    " sha total tracking under version".split()
)

# Every pattern runs in linear time: none is retried inside a run of the characters it matches.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9]+(?:[ -][0-9]+)*"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"
_STREET_SUFFIXES = "Ave|Avenue|Boulevard|Drive|Lane|Rd|Road|St|Street"
_LOOSE_DIGIT_PATTERNS = {
    "secret": re.compile(
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*\d)[\d_-]*[A-Za-z][\w-]*", re.A
    ),
    "address": re.compile(
        rf"\b\d{{1,5}}(?: {_CAPITAL}{_SMALL}{{1,20}}){{1,3}} (?:{_STREET_SUFFIXES})\b"
    ),
    "birthdate": re.compile(r"\b(?:\d\d?[./]\d\d?[./]\d{4}|\d{4}-\d\d-\d\d)\b", re.A),
    "ssn": re.compile(r"(?<![\d-])\d{3}[ -]\d\d[ -]\d{4}(?![\d-])", re.A),
    "account": re.compile(r"(?<!\d)(?<!\d[ .-])\d(?:[ -]?\d){11,18}(?![ -]?\d)", re.A),
    "telephone": re.compile(
        r"(?<![\w.-])\(?\d{3,4}\)?[ ./-]?\d{3}[ .-]?\d{4}(?![\w-])", re.A
    ),
}
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    rf"(?<![\w.])[\w.]{{1,64}} ?[\[(]at[\])] ?\w{{1,63}}(?:{_DOT_PATTERN}\w+)+"
)
_NAME_PATTERN = re.compile(
    rf"{_CAPITAL}(?<!\w.)(?<!D(?=ear ))(?<!F(?=rau ))(?<!H(?=err ))"
    rf"{_SMALL}{{1,20}}(?: {_CAPITAL}\.)?(?:[ -]{_CAPITAL}{_SMALL}{{1,20}}){{1,3}}\b"
)
_COMMON_FORMAT_PATTERNS = {
    "secret": re.compile(r"[0-9a-fA-F]{32,}|[A-Z0-9]{20}|(?=.*[a-z])(?=.*[A-Z])[\w-]+"),
    "ssn": re.compile(r"\d{3}-\d\d-\d{4}"),
    "telephone": re.compile(r"(?:\(\d{3,4}\) ?|\d{3,4}[ ./-])\d{3}[ .-]\d{4}"),
    "account": re.compile(r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}"),
}
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_FIELD_NAME_PATTERN = re.compile(r"\w[\"']? ?[:=] ?[\"']?\Z")


class Span(NamedTuple):
    """The code point range ``[start, end)``; ``kind`` is an index into ``KINDS``."""

    start: int
    kind: int
    end: int


class Mention(NamedTuple):
    """A span with context for the labelers. Words are lowercased; ``leading`` words precede it."""

    kind: str
    value: str
    digits: str
    words: list[str]
    before: str
    leading: list[str]
    after: str


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base kind, dropping invalid ones."""
    spans, cursor = [], 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            spans.append(Span(start, KINDS.index("email"), domain.end()))
        cursor = domain.end() if start < domain.start() else domain.start() + 1
    for kind, pattern in _NUMERIC_PATTERNS.items() if _DIGIT.search(text) else ():
        matches = (m for m in pattern.finditer(text) if _passes_check(kind, m[0]))
        spans += [Span(m.start(), KINDS.index(kind), m.end()) for m in matches]
    return sorted(spans)


def find_candidate_spans(text: str) -> list[Span]:
    """Return the base spans, plus loose matches that overlap neither them nor each other."""
    base = find_base_spans(text)
    starts = [x.start for x in base]
    max_ends = [0, *accumulate((x.end for x in base), max)]
    spans, cursor = list(base), 0
    for span in sorted(_find_loose_spans(text)):
        if span.start >= max(cursor, max_ends[bisect_left(starts, span.end)]):
            spans.append(span)
            cursor = span.end
    return sorted(spans)


def build_mention(text: str, span: Span) -> Mention:
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    return Mention(
        KINDS[span.kind],
        value,
        "".join(_DIGIT.findall(value)),
        _WORD.findall(value.lower()),
        left_context,
        _WORD.findall(left_context.rpartition("\n")[2].lower())[-3:],
        text[span.end : span.end + CONTEXT_CHARS],
    )


def extract_features(mention: Mention, votes: list[int]) -> list[int]:
    """Return feature indices: the votes, then hashed shape and words to generalise beyond them."""
    shape = re.sub(r"[^\W\d_]+", "a", _DIGIT.sub("9", mention.value[:CONTEXT_CHARS]))
    names = [
        "",
        f"shape {shape}",
        *[f"word {word}" for word in mention.words[:4]],
        *[f"before {word}" for word in mention.leading[-2:]],
        *[f"after {word}" for word in _WORD.findall(mention.after.lower())[:1]],
    ]
    vote_features = [2 * i + (vote > 0) for i, vote in enumerate(votes) if vote]
    hashes = [zlib.crc32(f"{mention.kind} {x}".encode()) for x in names]
    n_reserved = 2 * len(votes)
    return vote_features + [
        n_reserved + h % (FEATURE_CELLS - n_reserved) for h in hashes
    ]


def regex_format(mention: Mention) -> int:
    """Vote on whether the value has its kind's usual format. Abstain on two capitalised words."""
    if mention.kind == "name":
        return 1 if "." in mention.value else -int(len(mention.words) > 2)
    if mention.kind in _COMMON_FORMAT_PATTERNS:
        return (
            1 if _COMMON_FORMAT_PATTERNS[mention.kind].fullmatch(mention.value) else -1
        )
    return int(mention.kind != "birthdate")


def regex_check(mention: Mention) -> int:
    """Vote on whether the value passes its checksum, range or character diversity check."""
    passed = _passes_check(mention.kind, mention.value)
    return 0 if passed is None else 1 if passed else -1


def gazetteer_known(mention: Mention) -> int:
    """Vote on whether the value has a known given name, issuer, key prefix or top-level domain."""
    if mention.kind == "name":
        return int(mention.words[0] in GIVEN_NAMES)
    if mention.kind in ("card", "account"):
        return 1 if mention.digits.startswith(CARD_ISSUERS) else -1
    if mention.kind in ("email", "mailbox"):
        return 1 if TOP_LEVEL_DOMAINS.intersection(mention.words[-1:]) else -1
    return int(mention.value.startswith(KEY_PREFIXES))


def gazetteer_public(mention: Mention) -> int:
    """Vote -1 for institutions and placeholder values, and 1 for known family names."""
    if mention.kind == "name" and not NON_PERSONAL_WORDS.isdisjoint(mention.words):
        return -1
    if mention.value in PLACEHOLDERS or (
        len(mention.digits) > 8 and len(set(mention.digits)) < 2
    ):
        return -1
    return int(mention.kind == "name" and mention.words[-1] in FAMILY_NAMES)


def context_cue(mention: Mention) -> int:
    """Vote based on the nearest preceding cue word.

    Birthdates and names usually have a cue, so they get -1 without one.
    """
    for word in reversed(mention.leading):
        if word in CUES[mention.kind] or word in NEGATIVE_CUES:
            return -1 if word in NEGATIVE_CUES else 1
    return -int(mention.kind in ("birthdate", "name"))


def context_setting(mention: Mention) -> int:
    """Vote 1 for a field value, and -1 for part of a path, an amount or a numbered item."""
    if mention.before.endswith(tuple("/#$€£")) or mention.after.startswith("/"):
        return -1
    return int(bool(_FIELD_NAME_PATTERN.search(mention.before)))


LABELERS = (
    regex_format,
    regex_check,
    gazetteer_known,
    gazetteer_public,
    context_cue,
    context_setting,
)


def _find_loose_spans(text: str) -> Iterator[Span]:
    patterns = {"name": _NAME_PATTERN}
    if _DIGIT.search(text):
        patterns |= _LOOSE_DIGIT_PATTERNS
    if "[at]" in text or "(at)" in text:
        patterns["mailbox"] = _OBFUSCATED_EMAIL_PATTERN
    for kind, pattern in patterns.items():
        yield from (
            Span(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text)
        )


def _passes_check(kind: str, value: str) -> bool | None:
    """Return whether ``value`` is valid for ``kind``, or ``None`` if the kind has no check."""
    digits = "".join(_DIGIT.findall(value))
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind in ("card", "account"):
        return (kind == "account" or 14 <= len(digits) <= 19) and _passes_luhn_check(
            digits
        )
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "ssn":
        area = digits[:3]
        group = digits[3:5]
        serial = digits[5:]
        return (
            "000" < area < "900"
            and area != "666"
            and group != "00"
            and serial != "0000"
        )
    if kind == "secret":
        return len(set(value)) >= 10 and len(re.findall(r"\d+", value)) >= 3
    return None


def _passes_luhn_check(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0
