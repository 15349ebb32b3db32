"""Candidate PII span detection and the labeling functions that vote on the candidates.

Four strict formats produce *base* spans, which are always treated as PII. Looser, high-recall patterns produce
additional candidates, which are classified using the votes of regex, gazetteer and context labelers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "person", "address")
N_BUCKETS = 1 << 14
CONTEXT_CHARS, CONTEXT_WORDS = 40, 3

# (*SKIP) does not affect the matches. It prevents a long failed run from being retried at every character.
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]++(*SKIP)(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Gazetteers of common given names, surnames, titles and street types in English, Spanish, French and German.
GIVEN_NAMES = """alice ana andreas anna antonio barbara carlos carmen claire daniel david elizabeth emily emma
    françois hans isabel james javier jean jennifer john josé juan julia jürgen klaus laura linda lucía luis
    maria marie mary michael monika nathalie patricia paul peter pierre robert sabine sarah sophie stefan
    susan thomas ursula william""".split()
SURNAMES = """becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález johnson jones
    leroy lópez martin martínez meyer miller moreau müller petit rodríguez sánchez schmidt schneider smith
    taylor wagner weber williams wilson""".split()
TITLES = "dr frau herr mme mr mrs ms prof sr sra".split()
STREET_TYPES = "ave avenue blvd boulevard calle drive lane platz rd road rue straße street weg".split()

# Access key prefixes of widely used services, and common top-level domains.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
TOP_LEVEL_DOMAINS = "com de edu es fr gov io net org uk".split()

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers or codes.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email mail write".split(),
    "ip": "address client host ip ipv server".split(),
    "card": "amex card carte credit karte mastercard tarjeta visa".split(),
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone".split(),
    "national_id": "security social ssn taxpayer".split(),
    "iban": "account bank compte cuenta iban konto".split(),
    "secret": "apikey auth bearer key passwd password secret token".split(),
    "person": [*TITLES, *"author dear name patient regards signed".split()],
    "address": "address adresse deliver dirección lives ship".split(),
}
NON_PII_KEYWORDS = "build checksum commit invoice isbn order part release serial sha sku version".split()

_NAME = r"\p{Lu}\p{Ll}{1,30}"
_AT = r"(?: ?[\[(]at[\])] ?| @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_TITLE, _GIVEN, _SURNAME = (
    f"(?:{'|'.join(words).title()})" for words in (TITLES, GIVEN_NAMES, SURNAMES)
)

# Two or more capitalised words with a person keyword in their context window are a candidate, even if in no gazetteer.
_PERSON_KEYWORD = f"(?i:{'|'.join(CONTEXT_KEYWORDS['person'])})"
_NON_KEYWORD_NAME = rf"(?!{_PERSON_KEYWORD}\b){_NAME}(?:-{_NAME})*\b"
_FULL_NAME = rf"{_NON_KEYWORD_NAME}(?: {_NON_KEYWORD_NAME})+"
_WORD, _GAP = (rf"{kind}{{1,{CONTEXT_CHARS}}}" for kind in (r"\p{L}", r"\P{L}"))
_AFTER_PERSON_KEYWORD = rf"(?<=(?<!\p{{L}}){_PERSON_KEYWORD}(?:{_GAP}{_WORD}){{0,{CONTEXT_WORDS - 1}}}{_GAP})"
_PERSON_PATTERNS = (
    rf"{_TITLE}\.? \K{_NAME}(?: {_NAME})?",
    rf"(?={_NAME}[ -]\p{{Lu}}){_AFTER_PERSON_KEYWORD}{_FULL_NAME}",
    rf"{_GIVEN} {_NAME}",
    rf"(?!{_PERSON_KEYWORD} {_FULL_NAME}){_NAME} {_SURNAME}",
)

LOOSE_PATTERNS = {
    "email": rf"[\w.%+-]++(*SKIP){_AT}[\w-]+(?:{_DOT}[\w-]+)+",
    "ip": r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    "card": r"\b(?:[0-9]{4}[ .-]?){3}[0-9]{3,4}\b",
    "phone": r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])(?:[0-9]{2,4}[ .-]){1,3}[0-9]{2,6}\b",
    "national_id": r"\b[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "secret": r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}",
    "person": rf"\b(?=\p{{Lu}})(?:{'|'.join(_PERSON_PATTERNS)})\b",
    "address": rf"\b[0-9]{{1,5}}(?: {_NAME}){{2,3}}\b",
}

# Cheap prefilters: any text with a base or loose span matches the pattern for that kind. Most texts match none.
_PREFILTER_PATTERNS = {
    "email": r"@|[\[(]at[\])]",
    "ip": r"[0-9]\.[0-9]|:[0-9A-Fa-f]*:",
    "card": r"[0-9][ .-]?[0-9]",
    "phone": r"[+0-9][0-9]",
    "national_id": r"[0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}",
    "secret": r"[0-9][\w-]|[\w-][0-9]",
    "person": f"{_TITLE}|{_GIVEN}|{_SURNAME}|(?:^|[^A-Za-z]){_PERSON_KEYWORD}[^A-Za-z]",
    "address": r"[0-9] \p{Lu}",
}

# Exact formats for the kinds that have no checksum.
_EXACT_FORMAT_PATTERNS = {
    "email": r".*[\[(]at[\])].*",
    "ip": r"(?:\w+:){7}\w+|(?=.*[0-9])[\w:]*::[\w:]+",
    "phone": r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[1-9](?:[ ./-]?[0-9]){8,10}",
    "national_id": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "secret": r"(?=.{20})(?:[^0-9]*+[0-9]++){3}.*",
}
_BASE_REGEXES = {
    kind: regex.compile(pattern) for kind, pattern in BASE_PATTERNS.items()
}
_LOOSE_REGEXES = {
    kind: regex.compile(pattern) for kind, pattern in LOOSE_PATTERNS.items()
}
_LETTERS = regex.compile(r"\p{L}+")
_NON_DIGITS = regex.compile("[^0-9]")


@dataclass
class Candidate:
    """A candidate PII span in ``text``. Offsets are in code points and ``end`` is exclusive."""

    text: str
    kind: str
    start: int
    end: int
    is_base: bool

    @property
    def value(self) -> str:
        """The matched substring."""
        return self.text[self.start : self.end]

    @cached_property
    def words(self) -> list[str]:
        """The lowercased words (runs of letters) in the span."""
        return _LETTERS.findall(self.value.lower())

    @cached_property
    def before(self) -> list[str]:
        """The lowercased words in the context window before the span."""
        return _LETTERS.findall(
            self.text[max(self.start - CONTEXT_CHARS, 0) : self.start].lower()
        )[-CONTEXT_WORDS:]

    @cached_property
    def votes(self) -> list[int]:
        """One vote per labeler in :data:`LABELERS`: 1 for PII, -1 for non-PII, 0 to abstain."""
        return [int(labeler(self)) for labeler in LABELERS]

    def buckets(self) -> list[int]:
        """Return hashed feature indices for the final classifier, covering shape and context as well as the votes."""
        shape = regex.sub(
            r"\p{Lu}+",
            "A",
            regex.sub(r"\p{Ll}+", "a", regex.sub("[0-9]", "9", self.value)),
        )
        features = [
            self.kind,
            f"{self.kind} shape {shape}",
            f"{self.kind} length {len(self.value)}",
            f"{self.kind} after {self.before[-1:]}",
            *(
                f"{labeler.__name__} {vote}"
                for labeler, vote in zip(LABELERS, self.votes)
                if vote
            ),
        ]
        return sorted(
            {zlib.crc32(feature.encode()) % N_BUCKETS for feature in features}
        )


def candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return each text's base spans, plus the loose spans that do not overlap a base span."""
    prefilter_masks = [
        pc.match_substring_regex(texts, _PREFILTER_PATTERNS[kind]).to_pylist()
        for kind in KINDS
    ]
    kinds_by_text = (
        [kind for kind, may_occur in zip(KINDS, flags) if may_occur]
        for flags in zip(*prefilter_masks)
    )
    return [
        list(_find(text.as_py(), kinds)) if kinds else []
        for text, kinds in zip(texts, kinds_by_text)
    ]


def _find(text: str, kinds: list[str]) -> Iterator[Candidate]:
    in_base_span = bytearray(len(text))
    for kind in (kind for kind in kinds if kind in _BASE_REGEXES):
        for match in _BASE_REGEXES[kind].finditer(text):
            if _is_valid(kind, match[0]):
                in_base_span[match.start() : match.end()] = b"\1" * len(match[0])
                yield Candidate(text, kind, *match.span(), is_base=True)
    for kind in kinds:
        for match in _LOOSE_REGEXES[kind].finditer(text):
            if in_base_span.find(1, *match.span()) < 0:
                yield Candidate(text, kind, *match.span(), is_base=False)


def _is_valid(kind: str, value: str) -> bool:
    digits = _NON_DIGITS.sub("", value)
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if kind == "card":
        luhn_terms = (
            int(digit) * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        )
        return (
            13 <= len(digits) <= 19
            and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
        )
    if kind == "iban":
        rotated = (value[4:] + value[:4]).replace(" ", "")
        return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1
    return kind != "phone" or 9 <= len(digits) <= 15


def _exact_format(span: Candidate) -> int:
    if span.is_base:
        return 1
    if span.kind in ("card", "iban"):
        return 1 if _is_valid(span.kind, span.value) else -1
    return span.kind in _EXACT_FORMAT_PATTERNS and bool(
        regex.fullmatch(_EXACT_FORMAT_PATTERNS[span.kind], span.value)
    )


def _harmless_format(span: Candidate) -> int:
    """Vote non-PII for dates, times, amounts with thousands separators and UUIDs."""
    date_pattern = (
        r"(?:19|20)\d\d([./-])\d\d\1\d\d(?: \d\d)?|\d\d([./-])\d\d\2(?:19|20)?\d\d"
    )
    other_pattern = r"\d\d?:\d\d:\d\d|\d{1,3}(?: \d{3})* 000|\w{8}(?:-\w{4}){3}-\w{12}"
    return -bool(regex.fullmatch(f"{date_pattern}|{other_pattern}", span.value))


def _known_beginning(span: Candidate) -> int:
    if span.kind == "person":
        return span.words[0] in GIVEN_NAMES
    return span.value.startswith(
        {"secret": KEY_PREFIXES, "phone": "+"}.get(span.kind, ())
    )


def _known_ending(span: Candidate) -> int:
    suffixes = {
        "email": TOP_LEVEL_DOMAINS,
        "person": SURNAMES,
        "address": STREET_TYPES,
    }.get(span.kind)
    if not suffixes or not span.words:
        return 0
    return (
        1
        if span.words[-1] in suffixes or span.words[0] in STREET_TYPES
        else -(span.kind == "address")
    )


def _cue_before(span: Candidate) -> int:
    return any(word in CONTEXT_KEYWORDS[span.kind] for word in span.before)


def _harmless_cue_before(span: Candidate) -> int:
    return -any(word in NON_PII_KEYWORDS for word in span.before)


def _assigned(span: Candidate) -> int:
    """Vote PII for a value assigned to a field named with a PII keyword, as in ``name: value`` or ``name = "value"``."""
    return _cue_before(span) and span.text[max(span.start - 4, 0) : span.start].rstrip(
        " \"'"
    ).endswith((":", "="))


REGEX_LABELERS = (_exact_format, _harmless_format)
GAZETTEER_LABELERS = (_known_beginning, _known_ending)
CONTEXT_LABELERS = (_cue_before, _harmless_cue_before, _assigned)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
