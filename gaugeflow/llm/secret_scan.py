"""Detect credentials in text using known patterns and Shannon entropy."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeflow.llm.batches import Rows, document_id, map_rows, sanitized_text

# Patterns reported regardless of entropy, as (regex, minimum secret length). The last capture group
# is the secret. The span covers the whole match, including the variable name in an assignment.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# High-entropy strings that are not secrets: UUIDs, checksums, data URIs, alphabets, placeholders.
ALLOWLIST_PATTERNS = (
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i)\b(?:commit|checksum|digest|md5|sha-?(?:1|256|384|512))[\x20:=-]{1,3}[\w+/]+",
    r";base64,[\w+/]+",
    r"(?i)(?:abcdefghijklmnopqrstuvwxyz|0123456789(?:abcdef(?!g))?)+",
    r"(?i)(?<![\w+/-])[\w+/-]*(?:example|placeholder|changeme)[\w+/-]*",
)

REDACTION_PLACEHOLDER = "[SECRET]"
SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, entropy: double>>"
)

Span = tuple[str, int, int, float | None]


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule: flag a run of ``characters`` if a ``window`` reaches ``bits`` per character."""

    kind: str
    characters: str
    window: int
    bits: float


# Each threshold is two to four standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=32, bits=3.1),
    CharacterClass("entropy_upper", "0-9A-Z", window=20, bits=3.4),
    CharacterClass("entropy_mixed", "0-9A-Za-z+/_-", window=24, bits=4.0),
)


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield each sliding window's Shannon entropy in bits per character, in O(1) per step."""
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts = dict.fromkeys(candidate, 0)
    total = 0.0
    for position, char_in in enumerate(candidate):
        if position >= window:
            char_out = candidate[position - window]
            counts[char_out] -= 1
            total -= terms[counts[char_out] + 1] - terms[counts[char_out]]
        counts[char_in] += 1
        total += terms[counts[char_in]] - terms[counts[char_in] - 1]
        if position >= window - 1:
            yield math.log2(window) - total / window


class SecretScanner:
    """Scan text for secrets using precompiled patterns."""

    def __init__(
        self, classes: Sequence[CharacterClass], allowlist: Sequence[str]
    ) -> None:
        self.forms = [
            (kind, re.compile(pattern, re.ASCII), min_length)
            for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items()
        ]
        self.classes = [
            (c, re.compile(f"[{c.characters}]{{{c.window},}}")) for c in classes
        ]
        self.allowed = [re.compile(pattern, re.ASCII) for pattern in allowlist]
        min_window = min((c.window for c in classes), default=1)
        self.candidate = re.compile(rf"(?<!\S)\S{{{min_window},}}")

    def spans(self, text: str) -> list[Span]:
        """Return spans sorted by start. On ties, known patterns come first, in definition order."""
        return sorted(
            [*self._known(text), *self._random(text)], key=lambda span: span[1]
        )

    def secrets(self, text: str, spans: list[Span]) -> list[tuple[int, int]]:
        """Return the sorted (start, end) ranges to redact; for assignments, only the value."""
        patterns = {kind: pattern for kind, pattern, _ in self.forms}
        return sorted(
            (
                regex.match(text, start).span(regex.groups)
                if (regex := patterns.get(kind))
                else (start, end)
            )
            for kind, start, end, _ in spans
        )

    def _known(self, text: str) -> Iterator[Span]:
        for kind, pattern, min_length in self.forms:
            for match in pattern.finditer(text):
                if len(match[pattern.groups]) >= min_length:
                    yield kind, *match.span(), None

    def _random(self, text: str) -> list[Span]:
        """Find high-entropy spans. If there are any, rescan with allowlisted strings masked."""
        if not any(self._high_entropy(text)):
            return []
        masked = list(text)
        for pattern in self.allowed:
            for match in pattern.finditer(text):
                masked[match.start() : match.end()] = " " * len(match[0])
        return list(self._high_entropy("".join(masked)))

    def _high_entropy(self, text: str) -> Iterator[Span]:
        for candidate in self.candidate.finditer(text):
            for char_class, pattern in self.classes:
                for run in pattern.finditer(text, *candidate.span()):
                    if any(map(str.isdigit, run[0])) and any(map(str.isalpha, run[0])):
                        entropy = max(window_entropies(run[0], char_class.window))
                        if entropy >= char_class.bits:
                            yield char_class.kind, *run.span(), entropy


def scan_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
    redact: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, secret ``spans`` and, optionally, redacted ``text``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Entropy-based
    spans also report their maximum window ``entropy``. They cover a whole run of a character class
    and must contain both letters and digits, which excludes long words and numbers. The regexes in
    ``allowlist`` suppress entropy-based findings only, never known-pattern matches. The span of an
    assignment starts at the variable name, but only the value is redacted.

    Returns one row per input row, including duplicates and null ids. Null text is treated as empty.
    Empty input produces no rows, and other columns are ignored. No shuffle is required.
    """

    def scan_rows(rows: Rows) -> Rows:
        scanner = SecretScanner(classes, allowlist)
        for doc_id, text in rows:
            spans = scanner.spans(text)
            if redact:
                yield doc_id, spans, _redact_secrets(text, scanner.secrets(text, spans))
            else:
                yield doc_id, spans

    schema = f"doc_id bigint, {SPANS_SCHEMA}" + (", text string" if redact else "")
    return map_rows(
        documents.select(document_id(), sanitized_text()), scan_rows, schema
    )


def _redact_secrets(text: str, secret_ranges: list[tuple[int, int]]) -> str:
    parts, cursor = [], 0
    for start, end in secret_ranges:
        if start >= cursor:
            parts += [text[cursor:start], REDACTION_PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
