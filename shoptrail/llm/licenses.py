"""Licence detection from a file's own notice or the licence file in its nearest ancestor directory."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from shoptrail.llm.license_templates import TEMPLATES
from shoptrail.llm.tables import materialise, text_or_empty
from shoptrail.llm.tasks import ArrayIterator, map_column
from shoptrail.operators.skew import salted_lookup_join

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser|lib))?$"
)
_SOURCE_FILE_PATTERN = r"(?i)\.(c|cpp|go|h|java|js|json|py|rb|rs|sh|ts)$"
# Only passages around these keywords are searched, so every template must contain one.
_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|released under|rights reserved|permission|redistribut|public domain"
)
_KEYWORD_RE = re.compile(_KEYWORD_PATTERN)
_TERM_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_SENTENCE_BREAK_PATTERN = re.compile(r"\n|(?<=[.!?])\s")
_SENTENCES_BEFORE_KEYWORD = 2


class Match(NamedTuple):
    """A passage's similarity to a template. ``evidence`` is also weighted by the template's norm."""

    evidence: float
    cosine: float
    license: str


class TemplateIndex:
    """Sparse TF-IDF vectors of licence templates, as an inverted index from terms to templates.

    A term's weight decreases with the number of licences that use it, so "Affero" is discriminative
    and "under" is not. Out-of-vocabulary terms get the maximum weight, which keeps the similarity
    of ordinary prose to every template low.
    """

    def __init__(
        self, templates: Mapping[str, Sequence[str]], threshold: float
    ) -> None:
        entries = [(name, text) for name, texts in templates.items() for text in texts]
        if not all(_KEYWORD_RE.search(text) for _, text in entries):
            raise ValueError(f"Every template must match {_KEYWORD_PATTERN}")
        doc_freq = Counter(
            term
            for texts in templates.values()
            for term in {*_tokenize(" ".join(texts))}
        )
        self._threshold = threshold
        self._rarest = math.log(1 + len(templates))
        self._idf = {
            term: math.log(1 + len(templates) / count)
            for term, count in doc_freq.items()
        }
        self._longest = max(len(_tokenize(text)) for _, text in entries)
        self._templates: list[tuple[str, float]] = []
        self._postings: dict[str, list[tuple[int, float]]] = {
            term: [] for term in doc_freq
        }
        for template_id, (name, text) in enumerate(entries):
            vector = {
                term: n * self._idf[term]
                for term, n in Counter(_tokenize(text)).items()
            }
            norm = math.hypot(*vector.values())
            self._templates.append((name, norm))
            for term, weight in vector.items():
                self._postings[term].append(
                    (template_id, self._idf[term] * weight / norm)
                )

    def best_match(self, text: str) -> Match | None:
        """Return the best match among passages of consecutive lines or sentences near a keyword.

        A close match on a long header outranks an exact match on a short phrase inside it.
        """
        sentences = [
            part
            for part in _SENTENCE_BREAK_PATTERN.split(text)
            if _TERM_PATTERN.search(part)
        ]
        keyword_indices = [
            i for i, sentence in enumerate(sentences) if _KEYWORD_RE.search(sentence)
        ]
        starts = {
            max(i - offset, 0)
            for i in keyword_indices
            for offset in range(_SENTENCES_BEFORE_KEYWORD + 1)
        }
        windows = (sentences[start : start + self._longest] for start in starts)
        return max(
            (match for window in windows for match in self._grow(window)), default=None
        )

    def _grow(self, sentences: Iterable[str]) -> Iterator[Match]:
        """Yield matches as each sentence is added, updating the passage's norm and dot products."""
        term_counts = Counter()
        dot_products = defaultdict(float)
        squared_norm, n_terms = 0.0, 0
        for sentence in sentences:
            for term in _tokenize(sentence):
                squared_norm += (2 * term_counts[term] + 1) * self._idf.get(
                    term, self._rarest
                ) ** 2
                term_counts[term] += 1
                n_terms += 1
                for template_id, weight in self._postings.get(term, ()):
                    dot_products[template_id] += weight
            if dot_products:
                best_id = max(dot_products, key=dot_products.get)
                cosine = round(dot_products[best_id] / math.sqrt(squared_norm), 12)
                if cosine >= self._threshold:
                    name, norm = self._templates[best_id]
                    yield Match(round(cosine**4 * norm, 9), cosine, name)
            if n_terms > self._longest:
                return


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.75,
) -> DataFrame:
    """Detect the licence of each file from its ``path`` and full ``text``.

    Returns all rows and all columns except ``text``, and adds or replaces ``license``, ``cosine``,
    ``license_path`` (the file that declares it) and ``inherited``. A file's own notice takes
    precedence. Other files inherit from the licence file, such as LICENSE or COPYING, in the
    nearest enclosing directory that has one. If it has several, the best match is used, with ties
    broken by name. A licence file that matches no template gives ``NOASSERTION`` and overrides
    those in ancestor directories. Otherwise the licence is null.

    Null or empty text contains no notice. Rows with a null path are excluded from inheritance.
    Empty and ``.`` path segments are ignored, and different projects must have different path
    prefixes. Duplicate rows each get the same result. Empty input produces empty output.
    """
    index = TemplateIndex(templates, threshold)
    arrow_type = pa.struct({"cosine": pa.float64(), "license": pa.string()})

    def detect_licenses(arrays: ArrayIterator) -> ArrayIterator:
        for texts in arrays:
            matches = [None] * len(texts)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, _KEYWORD_PATTERN)
            ).to_pylist():
                if match := index.best_match(texts[row].as_py()):
                    matches[row] = match.cosine, match.license
            yield pa.array(matches, arrow_type)

    match_schema = "struct<cosine double, license string>"
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    filename = try_element_at(segments, lit(-1))
    scanned = files.select(
        struct("*").dropFields("text").alias("row"),
        F.slice(segments, 1, greatest(size(segments) - 1, lit(0))).alias("directory"),
        (
            filename.rlike(_LICENSE_FILE_PATTERN)
            & ~filename.rlike(_SOURCE_FILE_PATTERN)
        ).alias("passes_on"),
        map_column(
            files.sparkSession, text_or_empty(), detect_licenses, match_schema
        ).alias("stated"),
    )
    license_id = coalesce("stated.license", when(col("passes_on"), UNRECOGNISED))
    declared_license = struct(license_id.alias("license"), "stated.cosine", "row.path")
    scanned = scanned.withColumn("own", when(license_id.isNotNull(), declared_license))
    scanned = materialise(scanned.drop("stated"), "license-notices")

    resolved_license = coalesce("own", "above")
    row = (
        col("row")
        .withField("license", resolved_license["license"])
        .withField("cosine", resolved_license["cosine"])
        .withField("license_path", resolved_license["path"])
        .withField("inherited", col("own").isNull() & col("above").isNotNull())
    )
    joined = salted_lookup_join(
        scanned,
        _find_nearest_license_files(scanned).hint("shuffle_hash"),
        ["directory"],
    )
    return joined.select(row.alias("row")).select("row.*")


def _find_nearest_license_files(scanned: DataFrame) -> DataFrame:
    """Return, as ``above``, the nearest licence file in each ``directory`` or its ancestors."""
    sort_key = struct(-zeroifnull("own.cosine"), "own.path", "own.license")
    directory_licenses = (
        scanned.filter("passes_on")
        .groupBy(col("directory").alias("ancestor"))
        .agg(min_by("own", sort_key).alias("above"))
        .hint("shuffle_hash")
    )
    directories = scanned.select("directory").dropna().distinct()
    ancestors = directories.withColumn(
        "ancestor", explode(_path_prefixes(col("directory")))
    )
    nearest = max_by("above", size("ancestor")).alias("above")
    return (
        salted_lookup_join(ancestors, directory_licenses, ["ancestor"], "inner")
        .groupBy("directory")
        .agg(nearest)
    )


def _path_prefixes(segments: Column) -> Column:
    return transform(
        sequence(lit(0), size(segments)), lambda depth: F.slice(segments, 1, depth)
    )


def _tokenize(text: str) -> list[str]:
    return _TERM_PATTERN.findall(text.lower().replace("licenc", "licens"))
