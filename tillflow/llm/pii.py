"""Detects and redacts email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

A chain of transducers normalizes the text. Each records its edits, so that PII found in the normalized text can be
mapped back to its exact character offsets in the source.
"""

import html
import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.runtime import make_text_udf

PII_KINDS = ("email", "ip", "card", "phone")

# Cyrillic and Greek letters and punctuation that look like ASCII but are not folded to it by Unicode normalization.
_HOMOGLYPHS = {
    **dict(
        zip("аеорсухіјѕһԁАВЕКМНОРСТХІЈЅ", "aeopcyxijshdABEKMHOPCTXIJS", strict=True)
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‑‒–−。｡·", "-----...", strict=True)),
}
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_SYMBOL_NAMES = {"at": "@", "dot": ".", "plus": "+", "dash": "-"}
# German, Spanish and French words for the digits zero to nine, the at sign and the dot.
_FOREIGN_DIGIT_NAMES = (
    ("null", "eins", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"),
    ("cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve"),
    ("zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf"),
)
_FOREIGN_AT_NAMES = ("klammeraffe", "arroba", "arobase")
_FOREIGN_DOT_NAMES = ("punkt", "punto", "point")

# HTML character references, and the URL escapes of the at sign, the plus and the dot.
_ESCAPE_PATTERN = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|plus|period);|%(?:40|2[BbEe])"
)
_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.utf8(), "start": pa.int32(), "end": pa.int32(), "disguised": pa.bool_()}
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"


class Span(NamedTuple):
    """The location of a PII match as code point offsets, with `end` exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `disguised` flag of every PII match in `text`.

    Spans are sorted by start, then by kind in `PII_KINDS` order. Null or empty text has no spans. Rows are processed
    independently, in time linear in the text length, so ids may be null or duplicated. An existing `spans` column is
    overwritten.
    """

    def detect_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [find_pii_spans(text.decode(errors="replace")) for text in texts],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return docs.withColumn(
        "spans", make_text_udf(docs.sparkSession, detect_batch, _SPANS_SCHEMA)("text")
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII match in `text` with a placeholder such as `[EMAIL]`.

    Overlapping matches are merged and use the first match's placeholder. Null text, text without PII and all other
    columns are unchanged.
    """

    def redact_or_none(text: str) -> str | None:
        spans = find_pii_spans(text)
        return redact(text, spans) if spans else None

    def redact_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [redact_or_none(text.decode(errors="replace")) for text in texts], pa.utf8()
        )

    return docs.withColumn(
        "text",
        F.coalesce(
            make_text_udf(docs.sparkSession, redact_batch, "string")("text"), "text"
        ),
    )


def find_pii_spans(text: str) -> list[Span]:
    """Return all plain PII spans, plus obfuscated spans that are not nested in another span of the same kind."""
    spans = _find_plain_spans(text)
    normalized, alignments = text, []
    for transducer in _build_transducers():
        normalized, alignment = transducer.apply(normalized)
        if alignment.edits:
            # Search after every step, since a later step could merge a match with adjacent text and hide it.
            alignments.append(alignment)
            new_spans = _find_plain_spans(normalized)
            for step_alignment in reversed(alignments):
                new_spans = [step_alignment.to_source(span) for span in new_spans]
            spans += new_spans
    return _drop_nested_obfuscated_spans(spans)


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with placeholders. `spans` must be sorted by start offset."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Alignment:
    """A transducer's edits, in order. Between edits, output characters map one-to-one to source characters."""

    edits: list[_Edit]

    def to_source(self, span: Span) -> Span:
        return Span(
            span.kind,
            self._origin(span.start)[0],
            self._origin(span.end - 1)[1],
            disguised=True,
        )

    def _origin(self, offset: int) -> tuple[int, int]:
        """Return the source range that produced the output character at `offset`."""
        num_prior_edits = bisect_right(self.edits, offset, key=lambda edit: edit.start)
        edit = self.edits[num_prior_edits - 1] if num_prior_edits else _Edit(0, 0, 0, 0)
        if offset < edit.end:
            return edit.source_start, edit.source_end
        start = edit.source_end + offset - edit.end
        return start, start + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites text from left to right, replacing each match of `pattern` with `output(match)`.

    If `cue` is set, only texts that contain a match for it are rewritten.
    """

    pattern: re.Pattern
    output: Callable[[re.Match], str]
    cue: re.Pattern | None = None

    def apply(self, source: str) -> tuple[str, Alignment]:
        if self.cue and not self.cue.search(source):
            return source, Alignment([])
        edits = []

        def replace_match(match: re.Match) -> str:
            replacement = self.output(match)
            if replacement != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, source), Alignment(edits)


@cache
def _build_transducers() -> tuple[Transducer, ...]:
    """Build the normalization chain. Escapes and homoglyphs go first, as digit and symbol names may contain them."""
    ascii_mapping = _build_ascii_mapping()
    # A regex character class tests non-BMP characters one by one, so match those as a range and look them up.
    bmp_chars = "".join(
        character for character in ascii_mapping if character <= "\uffff"
    )
    homoglyph_pattern = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")

    digit_pattern = re.compile(
        _build_spelled_digit_pattern("|".join(_DIGIT_NAMES)), _IGNORE_CASE_FLAGS
    )

    bracket_template = r"[\[({<] ?(%s) ?[\])}>]"
    obfuscated_dot = rf"(?: ?{bracket_template % '?:dot|[.]'} ?| dot )"
    symbol_alternatives = (
        rf" ?{bracket_template % 'at|dot|[@.]'} ?",
        r"_(at|dot)_",
        r" (dot|dash|@) (?=\w)",
        # A bare "at" is common in prose, so match it only when an obfuscated domain follows.
        rf" (at) (?=[\w.-]++{obfuscated_dot}\w)",
        r"\b(plus) ?(?=[0-9])",
    )
    symbol_pattern = re.compile("|".join(symbol_alternatives), _IGNORE_CASE_FLAGS)

    def normalize_symbol(match: re.Match) -> str:
        token = match[match.lastindex].lower()
        return _SYMBOL_NAMES.get(token, token)

    return (
        Transducer(_ESCAPE_PATTERN, lambda match: html.unescape(unquote(match[0]))),
        Transducer(
            homoglyph_pattern, lambda match: ascii_mapping.get(match[0], match[0])
        ),
        _build_foreign_name_transducer(),
        Transducer(
            digit_pattern, lambda match: str(_DIGIT_NAMES.index(match[1].lower()))
        ),
        Transducer(symbol_pattern, normalize_symbol),
    )


def _build_foreign_name_transducer() -> Transducer:
    """Build the transducer for German, Spanish and French digit and symbol names.

    Words such as "un" and "point" are common, so it only applies to text that spells out an at sign or a number.
    """
    digit_mapping = {
        name: str(value)
        for names in _FOREIGN_DIGIT_NAMES
        for value, name in enumerate(names)
    }
    replacements = (
        digit_mapping
        | dict.fromkeys(_FOREIGN_AT_NAMES, "@")
        | dict.fromkeys(_FOREIGN_DOT_NAMES, ".")
        | {"más": "+"}
    )
    digit, at, dot = map(
        "|".join, (digit_mapping, _FOREIGN_AT_NAMES, _FOREIGN_DOT_NAMES)
    )
    alternatives = (
        _build_spelled_digit_pattern(digit),
        rf" ({at}|{dot}) (?=\w)",
        rf"\b(más) (?=(?:{digit})\b)",
    )
    trigger_pattern = re.compile(
        rf"[ -](?:(?:{at}) |(?:{digit})(?:[ -](?:(?:{dot}) )?(?:{digit})\b){{2}})",
        _IGNORE_CASE_FLAGS,
    )
    return Transducer(
        re.compile("|".join(alternatives), _IGNORE_CASE_FLAGS),
        lambda match: replacements[match[match.lastindex].lower()],
        trigger_pattern,
    )


def _build_spelled_digit_pattern(names: str) -> str:
    """Build a digit-name regex that also consumes separators between digits, so "one nine two" becomes one number."""
    return rf"(?u:\b)({names})(?u:\b)(?:[ -](?=(?:{names})(?u:\b)))?"


def _build_ascii_mapping() -> dict[str, str]:
    """Map homoglyphs, full-width, styled and circled characters, and the digits of all scripts to ASCII.

    Invisible format characters map to the empty string.
    """
    mapping = dict(_HOMOGLYPHS)
    for character in map(chr, range(128, sys.maxunicode + 1)):
        category = unicodedata.category(character)
        if category == "Cf":
            mapping[character] = ""
        elif category == "Nd":
            mapping[character] = str(unicodedata.digit(character))
        elif (
            category[0] != "C"
            and (normalized := unicodedata.normalize("NFKC", character)).isascii()
        ):
            mapping[character] = normalized
    return mapping


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Each kind maps to (prefilter characters, pattern, validator). The first two patterns also consume incomplete
# candidates, since retrying from each of their characters would take quadratic time.
_ASCII_DIGITS = "0123456789"
_DETECTORS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    "ip": (
        _ASCII_DIGITS,
        re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?"),
        _is_ip_address,
    ),
    "card": (_ASCII_DIGITS, re.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def _find_plain_spans(text: str) -> list[Span]:
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _DETECTORS.items()
        if any(character in text for character in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match)
    ]


def _drop_nested_obfuscated_spans(spans: list[Span]) -> list[Span]:
    """Drop obfuscated spans nested in another span of the same kind, and return the rest sorted."""
    filtered_spans = []
    max_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.disguised)):
        if not span.disguised or span.end > max_end_by_kind[span.kind]:
            filtered_spans.append(span)
        max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return sorted(
        filtered_spans,
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )
