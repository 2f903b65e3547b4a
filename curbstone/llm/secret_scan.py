"""Credential detection and redaction.

All rules are compiled into one `Automaton`, which scans each byte once regardless of the number of
rules. It acts as a prefilter, yielding short candidate ranges in which a rule matched. The rule's
regex then searches only those ranges to find the exact match boundaries and check the length.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import ColumnOrName
from curbstone.llm.automaton import IDLE_STATE, SEPARATOR, Automaton
from curbstone.llm.batches import bounds, byte_lengths, apply_text_udf


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one `kind` of secret. The regex `pattern` runs on UTF-8 bytes.

    The secret is the named group ``secret`` if there is one, otherwise the whole match. Matches
    whose secret is shorter than `min_length` bytes are dropped.
    """

    kind: str
    pattern: str
    min_length: int = 0


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal tokens.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Well-known formats: PEM keys, JSON Web Tokens, HTTP bearer tokens, URLs with a password, and
# prefixed API tokens (GitHub, Slack and Stripe).
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*(?P<secret>[A-Za-z0-9+/=\r\n]+)",
        min_length=40,
    ),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=40),
    SecretRule("bearer", r"Bearer (?P<secret>[\w.~+/=-]+)", min_length=24),
    SecretRule("url_password", r"://[\w.%+-]+:(?P<secret>[^\s/@]+)@", min_length=4),
    SecretRule("prefixed", r"(gh[pousr]_|xox[abprs]-|sk_live_)[\w-]+", min_length=24),
)


class Span(NamedTuple):
    """Code point offsets of a match and the secret within it. End offsets are exclusive."""

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int


_SPANS_SCHEMA = """
    array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint,
    secret_end: bigint>>
"""


class SecretScanner:
    """Applies `rules` to the full text of each row, without a shuffle.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. Null
    and empty texts have no spans. Rows are processed independently, so null ids, duplicate rows
    and empty tables need no special handling. Only the text column is read or modified.
    """

    def __init__(self, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES):
        self.rules = tuple(rules)
        patterns = [rule.pattern.encode() for rule in rules]
        self.automaton = Automaton.compile(patterns)
        self._expressions = [re.compile(pattern) for pattern in patterns]

    def spans(self, text: ColumnOrName) -> Column:
        """Return an array of every `Span` in `text`, sorted by start offset, then rule order."""
        return apply_text_udf(text, self.scan, _SPANS_SCHEMA)

    def redact(self, docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
        """Replace each secret in ``text`` with `placeholder`, merging overlapping secrets."""

        def redact_batch(texts: pa.Array) -> list[str | None]:
            return [
                _redact_spans(text.as_py(), spans, placeholder) if spans else None
                for text, spans in zip(texts, self.scan(texts), strict=True)
            ]

        redacted_text = apply_text_udf("text", redact_batch, "string")
        return docs.withColumn("text", F.coalesce(redacted_text, "text"))

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans found in each text. `texts` must not contain nulls."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        row_offsets = bounds(byte_lengths(texts) + len(SEPARATOR))
        ranges_by_row = defaultdict(lambda: defaultdict(list))
        for start, end, rule_idx in self._matching_stretches(SEPARATOR.join(encoded)):
            row_idx = np.searchsorted(row_offsets, start, "right") - 1
            ranges_by_row[row_idx][rule_idx].append(
                (start - row_offsets[row_idx], end - row_offsets[row_idx])
            )
        return [
            (
                self._spans(data, ranges_by_row[row_idx])
                if row_idx in ranges_by_row
                else []
            )
            for row_idx, data in enumerate(encoded)
        ]

    def _matching_stretches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Return (start, end, rule index) for each matching byte range between idle states."""
        states = self.automaton.run(data)
        accepts = self.automaton.accepts
        hit_offsets = np.flatnonzero(accepts.any(axis=1)[states])
        boundaries = np.flatnonzero(
            np.diff(states != IDLE_STATE, prepend=False, append=False)
        )
        hit_idx, rule_idx = np.nonzero(accepts[states[hit_offsets]])
        end_idx = np.searchsorted(boundaries, hit_offsets[hit_idx], "right")
        end_idx, rule_idx = np.divmod(
            np.unique(end_idx * len(self.rules) + rule_idx), len(self.rules)
        )
        return zip(boundaries[end_idx - 1], boundaries[end_idx], rule_idx, strict=True)

    def _spans(
        self, data: bytes, ranges_by_rule: dict[int, list[tuple[int, int]]]
    ) -> list[Span]:
        matches = sorted(
            (offsets[0], rule_idx, offsets)
            for rule_idx, ranges in ranges_by_rule.items()
            for offsets in self._matches(data, rule_idx, ranges)
        )
        continuation_offsets = np.flatnonzero(
            np.frombuffer(data, np.uint8) & 0xC0 == 0x80
        )
        return [
            Span(
                self.rules[rule_idx].kind,
                *(offsets - continuation_offsets.searchsorted(offsets)).tolist(),
            )
            for _, rule_idx, offsets in matches
        ]

    def _matches(
        self, data: bytes, rule_idx: int, ranges: list[tuple[int, int]]
    ) -> Iterator[tuple[int, ...]]:
        """Yield the match and secret byte offsets for each rule match that starts in `ranges`."""
        regex, last_end = self._expressions[rule_idx], 0
        secret_group = regex.groupindex.get("secret", 0)
        for start, end in ranges:
            while candidate := regex.search(data, max(start, last_end), end):
                match = regex.match(data, candidate.start())
                last_end = match.end()
                if len(match[secret_group]) >= self.rules[rule_idx].min_length:
                    yield *match.span(), *match.span(secret_group)


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    segments, last_end = [], 0
    for start, end in sorted((span.secret_start, span.secret_end) for span in spans):
        if start >= last_end:
            segments.append(text[last_end:start])
        last_end = max(last_end, end)
    return placeholder.join([*segments, text[last_end:]])
