"""Detect and redact credentials, including those inside nested encodings."""

import re
from collections import deque
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from shoptrail.llm.layers import DECODERS, Layer
from shoptrail.llm.tasks import ArrayIterator, map_column

# Maps each secret kind to its regex and the minimum length of the last capture group.
DETECTORS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
OPAQUE = "opaque"
SECRET_KINDS = (*DETECTORS, OPAQUE)

DEFAULT_EXPANSION_LIMIT = 16 * 1024 * 1024
_EXPANSION_PER_CHARACTER = 16

_COMPILED_DETECTORS = [
    (kind, re.compile(regex, re.ASCII), min_length)
    for kind, (regex, min_length) in DETECTORS.items()
]
_PREFILTER_PATTERN = "|".join(
    [
        *(regex for regex, _ in DETECTORS.values()),
        *(decoder.clue.pattern for decoder in DECODERS),
    ]
)
_FINDING_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "route": pa.string()}
)


class Finding(NamedTuple):
    """A secret's span in the original text, in code points, and the decoder chain that found it."""

    kind: str
    start: int
    end: int
    route: str


def scan_text(
    text: str, expansion_limit: int = DEFAULT_EXPANSION_LIMIT
) -> list[Finding]:
    """Return the secrets found in ``text``, sorted by start offset and then kind.

    Encoded layers are decoded and scanned at any depth until no new layer appears. To guard
    against decompression bombs, the total decoded size is capped at ``expansion_limit`` characters
    plus 16 times the input length. Layers over that budget are reported as ``opaque`` rather than
    silently skipped.
    """
    routes: dict[tuple[str, int, int], str] = {}
    pending = deque([Layer(text)])
    seen = {(text, 0, len(text))}
    budget = expansion_limit + _EXPANSION_PER_CHARACTER * len(text)
    while pending:
        layer = pending.popleft()
        for kind, pattern, min_length in _COMPILED_DETECTORS:
            for match in pattern.finditer(layer.text):
                if len(match[pattern.groups]) >= min_length:
                    routes.setdefault(
                        (kind, *layer.locate(*match.span())), layer.route()
                    )
        for decoder in DECODERS:
            for decoded in decoder.unwrap(layer, lambda: budget):
                source_span = decoded.locate(0, len(decoded.text))
                if (decoded.text, *source_span) in seen:
                    continue
                if len(decoded.text) > budget:
                    routes.setdefault((OPAQUE, *source_span), decoded.route())
                else:
                    seen.add((decoded.text, *source_span))
                    pending.append(decoded)
                budget = max(budget - len(decoded.text), 0)
    findings = [Finding(*key, route) for key, route in routes.items()]
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            SECRET_KINDS.index(finding.kind),
            finding.end,
        ),
    )


def find_secrets(
    docs: DataFrame, expansion_limit: int = DEFAULT_EXPANSION_LIMIT
) -> DataFrame:
    """Add a ``secrets`` column with the ``scan_text`` findings for each row's full ``text``.

    Each finding has ``kind``, ``start``, ``end`` (exclusive) and ``route``, which is empty for
    plain text and otherwise a decoder chain such as ``url>base64>gzip``. All rows, including
    duplicates, and all other columns are preserved; an existing ``secrets`` column is overwritten.
    Null or empty text has no findings.
    """

    def scan_batches(arrays: ArrayIterator) -> ArrayIterator:
        for texts in arrays:
            findings = [[] for _ in range(len(texts))]
            for row in pc.indices_nonzero(_matches_prefilter(texts)).to_pylist():
                findings[row] = scan_text(texts[row].as_py(), expansion_limit)
            yield pa.array(findings, pa.list_(_FINDING_TYPE))

    return_type = "array<struct<kind string, start long, end long, route string>>"
    secrets = map_column(
        docs.sparkSession, make_valid_utf8("text"), scan_batches, return_type
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    expansion_limit: int = DEFAULT_EXPANSION_LIMIT,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping findings.

    All rows and columns are preserved. Text without findings, including null or empty text, is
    unchanged.
    """

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for finding in scan_text(text, expansion_limit):
            if finding.start >= cursor:
                parts += text[cursor : finding.start], placeholder
            cursor = max(cursor, finding.end)
        return "".join(parts) + text[cursor:]

    def redact_batches(arrays: ArrayIterator) -> ArrayIterator:
        for texts in arrays:
            texts, is_candidate = texts.cast(pa.string()), _matches_prefilter(texts)
            replacements = pa.array(
                (redact_text(text.as_py()) for text in texts.filter(is_candidate)),
                pa.string(),
            )
            yield pc.replace_with_mask(texts, is_candidate, replacements)

    redacted = map_column(
        docs.sparkSession, make_valid_utf8("text"), redact_batches, "string"
    )
    return docs.withColumn("text", redacted)


def _matches_prefilter(texts: pa.Array) -> pa.Array:
    """Flag texts that match any detector or decoder in one fast pass, so the rest can be skipped."""
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
