"""Decoded layers of a text, with span mappings back to the original.

Binary data is stored as text with one character per byte, so decoders can be chained in any order.
"""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import zstandard

Span = tuple[int, int]
ExpansionBudget = Callable[[], int]

_PERCENT_ENCODING_PATTERN = re.compile(r"%[0-9A-Fa-f]{2}")
_FORM_ENCODING_PATTERN = re.compile(r"%[0-9A-Fa-f]{2}|\+")
_HOMOGLYPH_CHARS = "\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"
_INVISIBLE_CHARS = (
    "\0\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{ZERO WIDTH JOINER}\N{WORD JOINER}\N{BOM}"
)
_MOJIBAKE_PATTERN = "\xc2[\xa0\xad]|[\xe2\xe3\xef][\x80-\xbf]{2}"
_UNICODE_PATTERN = re.compile(
    r"[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}|\\x[0-9A-Fa-f]{2}"
    r"""|\\["'/\\nr]|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&[a-z]{2,8};"""
    f"|[{_HOMOGLYPH_CHARS}]|[{_INVISIBLE_CHARS}]+|{_MOJIBAKE_PATTERN}"
)
_LINE_BREAKS = {r"\n": "\n", r"\r": "\r"}
# The shortest secret has 16 characters, which take 22 in base64.
_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{22,}")
_WRAPPED_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/]{60}\r?\n[A-Za-z0-9+/]")
_LINE_WRAP_PATTERN = re.compile(r"(?<=[A-Za-z0-9+/]{60})\r?\n")
# Magic bytes and decompressor factory for each compression format.
_COMPRESSION_FORMATS = {
    "gzip": ("\x1f\x8b\x08", partial(zlib.decompressobj, 16 + zlib.MAX_WBITS)),
    "zlib": ("x[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": ("BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": ("\xfd7zXZ\x00", partial(lzma.LZMADecompressor, memlimit=128 * 1024 * 1024)),
    "zstd": ("[(]\xb5/\xfd", lambda: zstandard.ZstdDecompressor().decompressobj()),
}
_MAGIC_BYTES_PATTERN = re.compile(
    "|".join(
        f"(?P<{name}>{magic})" for name, (magic, _) in _COMPRESSION_FORMATS.items()
    )
)
# The zstd decompressor accepts no output limit, but a chunk this size expands to at most 2 MB.
_DECOMPRESS_CHUNK_BYTES = 64


@dataclass(frozen=True, eq=False)
class Layer:
    """A text, the outer layer it was decoded from, and the span mapping back to that layer."""

    text: str
    codec: str = ""
    outer: Self | None = None
    to_outer: Callable[[int, int], Span] | None = None

    def locate(self, start: int, end: int) -> Span:
        """Map a span in this layer back to its span in the original text."""
        for layer in self._decodings():
            start, end = layer.to_outer(start, end)
        return start, end

    def route(self) -> str:
        """Return the chain of codecs that produced this layer, outermost first."""
        return ">".join(reversed([layer.codec for layer in self._decodings()]))

    def _decodings(self) -> Iterator[Self]:
        layer = self
        while layer.outer:
            yield layer
            layer = layer.outer


class Decoder(NamedTuple):
    """A ``decode`` function that yields inner layers, run only if the ``clue`` regex matches."""

    clue: re.Pattern
    decode: Callable[[Layer, ExpansionBudget], Iterator[Layer]]

    def unwrap(self, layer: Layer, allowance: ExpansionBudget) -> Iterator[Layer]:
        """Yield non-empty inner layers. Decompression stops once output exceeds ``allowance``."""
        if self.clue.search(layer.text):
            yield from (inner for inner in self.decode(layer, allowance) if inner.text)


def _decode_url(layer: Layer, allowance: ExpansionBudget) -> Iterator[Layer]:
    def unescape(escape: str) -> str:
        return " " if escape == "+" else chr(int(escape[1:], 16))

    for line_span in _find_matching_lines(_PERCENT_ENCODING_PATTERN, layer.text):
        yield _replace_matches(
            layer, line_span, "url", _PERCENT_ENCODING_PATTERN, unescape
        )
        if "+" in layer.text[slice(*line_span)]:
            yield _replace_matches(
                layer, line_span, "url", _FORM_ENCODING_PATTERN, unescape
            )


def _decode_unicode(layer: Layer, allowance: ExpansionBudget) -> Iterator[Layer]:
    def normalise(escape: str) -> str:
        if escape in _LINE_BREAKS:
            return _LINE_BREAKS[escape]
        if escape[0] in "\\%":
            return (
                chr(int(escape[2:].strip("{}"), 16)) if len(escape) > 2 else escape[1]
            )
        if escape[0] == "&":
            return html.unescape(escape)
        if escape[0] in "\xc2\xe2\xe3\xef":
            return escape.encode("latin-1").decode()
        is_invisible = unicodedata.category(escape[0]).startswith("C")
        return "" if is_invisible else unicodedata.normalize("NFKC", escape)

    for line_span in _find_matching_lines(_UNICODE_PATTERN, layer.text):
        yield _replace_matches(layer, line_span, "unicode", _UNICODE_PATTERN, normalise)


def _unwrap_lines(layer: Layer, allowance: ExpansionBudget) -> Iterator[Layer]:
    yield _replace_matches(
        layer, (0, len(layer.text)), "lines", _LINE_WRAP_PATTERN, lambda line_break: ""
    )


def _decode_base64(layer: Layer, allowance: ExpansionBudget) -> Iterator[Layer]:
    def to_outer(offset: int, start: int, end: int) -> Span:
        return offset + start * 4 // 3, offset + (end * 4 + 2) // 3

    for match in _BASE64_PATTERN.finditer(layer.text):
        encoded = match[0].replace("-", "+").replace("_", "/")
        # Try every alignment: the match may begin with characters outside the encoded value.
        for shift in range(4):
            size = (len(encoded) - shift) * 3 // 4
            data = binascii.a2b_base64(
                encoded[shift:] + "A" * ((shift - len(encoded)) % 4)
            )[:size]
            offset = match.start() + shift
            yield Layer(
                data.decode("latin-1"), "base64", layer, partial(to_outer, offset)
            )


def _decompress_streams(layer: Layer, allowance: ExpansionBudget) -> Iterator[Layer]:
    """Decompress each stream up to its first error. Every span maps to all the input consumed."""
    for match in _MAGIC_BYTES_PATTERN.finditer(layer.text):
        codec, start = match.lastgroup, match.start()
        decompressor, content, end = (
            _COMPRESSION_FORMATS[codec][1](),
            bytearray(),
            start,
        )
        while (
            end < len(layer.text)
            and not decompressor.eof
            and len(content) <= allowance()
        ):
            chunk = layer.text[end : end + _DECOMPRESS_CHUNK_BYTES].encode(
                "latin-1", "replace"
            )
            end += len(chunk)
            limit_args = () if codec == "zstd" else (allowance() + 1 - len(content),)
            try:
                content += decompressor.decompress(chunk, *limit_args)
            except (OSError, lzma.LZMAError, zlib.error, zstandard.ZstdError):
                break
        if decompressor.eof:
            end -= len(decompressor.unused_data)
        elif len(content) > allowance():
            end = len(layer.text)
        yield Layer(
            content.decode("latin-1"), codec, layer, lambda *_, span=(start, end): span
        )


def _find_matching_lines(pattern: re.Pattern, text: str) -> Iterator[Span]:
    end = 0
    while match := pattern.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) + 1 or len(text)
        yield start, end


def _replace_matches(
    layer: Layer,
    span: Span,
    codec: str,
    pattern: re.Pattern,
    replace: Callable[[str], str],
) -> Layer:
    """Return a layer for ``span`` with all matches replaced, each mapped to its whole match."""
    parts, size, cursor = [], 0, span[0]
    starts, sources = [0], [(0, cursor, cursor)]
    for match in pattern.finditer(layer.text, *span):
        parts += layer.text[cursor : match.start()], replace(match[0])
        starts.append(size + len(parts[-2]))
        size = starts[-1] + len(parts[-1])
        cursor = match.end()
        sources.append((size, *match.span()))

    def to_source_span(position: int) -> Span:
        replacement_end, start, end = sources[bisect_right(starts, position) - 1]
        offset = position - replacement_end
        return (start, end) if offset < 0 else (end + offset, end + offset + 1)

    text = "".join(parts) + layer.text[cursor : span[1]]
    return Layer(
        text,
        codec,
        layer,
        lambda start, end: (to_source_span(start)[0], to_source_span(end - 1)[1]),
    )


DECODERS = (
    Decoder(_PERCENT_ENCODING_PATTERN, _decode_url),
    Decoder(_UNICODE_PATTERN, _decode_unicode),
    Decoder(_WRAPPED_BASE64_PATTERN, _unwrap_lines),
    Decoder(_BASE64_PATTERN, _decode_base64),
    Decoder(_MAGIC_BYTES_PATTERN, _decompress_streams),
)
