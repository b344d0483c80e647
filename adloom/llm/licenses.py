"""Detect each file's license from its header, falling back to the nearest license file in or above its directory.

Passages and templates are represented as sparse TF-IDF vectors, and cosine similarity is computed by
joining on shared terms. Document frequencies come from the templates alone, so the license detected
in a file does not depend on the other files in the scan.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm.documents import document_key
from adloom.llm.expressions import index_range, let, text_or_empty
from adloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from adloom.operators.lookups import join_lookup
from adloom.runtime import materialize
from adloom.sources.literals import create_literal_df

UNRECOGNISED = "NOASSERTION"
_TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)?"
_SENTENCE_END = r"[.!?;]\s"
# In a comment block, the line separating two paragraphs still contains the comment marker.
_LINE_WITHOUT_TERMS = r"\n[^a-z0-9\n]*+\n"
_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser|lib))?$"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect the license of each ``(doc_id, path, text)`` row.

    Candidate headers are all sentences, lines and paragraphs, plus paragraph sequences that start with template
    vocabulary and have up to twice as many terms as the longest template. License files are also compared in full.
    Matches are ranked by similarity, then by license name, but any license grant takes precedence over
    "All rights reserved". A license file that matches no template yields ``NOASSERTION`` and shadows licenses
    in parent directories; a recognised license file in the same directory takes precedence over it.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` (``header``, ``license_file`` or
    ``inherited``) and ``evidence`` (the path of the file in which the license was found). The last four columns
    are null for files with no license. A file with a null path inherits nothing, and null text matches nothing.
    Duplicate rows get the same result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    path = F.col("path")
    file_key = F.struct(document_key(), path).alias("file")
    is_license_file = F.coalesce(path.rlike(_LICENSE_FILE), F.lit(False)).alias(
        "is_license_file"
    )
    texts = files.select(
        file_key, is_license_file, F.lower(text_or_empty()).alias("text")
    )
    matches = _find_best_matches(texts, TemplateIndex(templates), min_similarity)
    file_matches = (
        files.select(file_key, "doc_id", "path", is_license_file)
        .join(matches, "file", "left")
        .drop("file")
    )
    path_parts = F.array_remove(F.split(path, "/"), "")
    direct_licenses = materialize(
        file_matches.withColumns(
            {
                "license": F.coalesce(
                    "license", F.when(F.col("is_license_file"), UNRECOGNISED)
                ),
                "directory": F.slice(
                    path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))
                ),
            }
        )
    )
    origin = F.when(F.col("is_license_file"), "license_file").otherwise("header")
    finding = F.when(F.col("license").isNotNull(), _build_finding(origin)).otherwise(
        F.col("inherited")
    )
    resolved = join_lookup(
        direct_licenses,
        _resolve_inherited_licenses(direct_licenses),
        ["directory"],
        "left",
    )
    return resolved.select("doc_id", "path", finding.alias("found")).select(
        "doc_id", "path", "found.*"
    )


class TemplateIndex:
    """L2-normalized TF-IDF vectors for the templates, using sublinear term frequency and smoothed IDF."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        term_counts = [
            Counter(re.findall(_TERM, text.lower())) for _, text in templates
        ]
        if not term_counts or not all(term_counts):
            raise ValueError("There must be templates, and each must hold a word")
        doc_freqs = Counter(term for counts in term_counts for term in counts)
        self.licenses = [name for name, _ in templates]
        self.most_terms = max(counts.total() for counts in term_counts)
        self.unseen_idf = 1 + math.log(1 + len(term_counts))
        self.idf = {
            term: self.unseen_idf - math.log(1 + doc_freq)
            for term, doc_freq in doc_freqs.items()
        }
        weights = [
            {term: (1 + math.log(n)) * self.idf[term] for term, n in counts.items()}
            for counts in term_counts
        ]
        norms = [math.hypot(*vector.values()) for vector in weights]
        self.vectors = [
            {term: x / norm for term, x in vector.items()}
            for vector, norm in zip(weights, norms)
        ]

    def may_reach(self, terms: Column, min_similarity: float) -> Column:
        """Check whether a passage with these terms could reach ``min_similarity`` with any template.

        Cosine similarity is bounded by the fraction of the passage's norm in the template vocabulary. The bound
        assumes in-vocabulary terms are equally frequent with maximum IDF, and out-of-vocabulary terms occur once.
        """

        def check_upper_bound(all_terms: Column, known_terms: Column) -> Column:
            n_distinct_known = F.size(F.array_distinct(known_terms))
            known_sq_norm = n_distinct_known * F.pow(
                (1 + F.log(F.size(known_terms) / n_distinct_known))
                * max(self.idf.values()),
                2,
            )
            oov_sq_norm = (
                F.size(F.array_distinct(all_terms)) - n_distinct_known
            ) * self.unseen_idf**2
            return F.when(
                F.size(known_terms) > 0,
                known_sq_norm / (known_sq_norm + oov_sq_norm)
                >= min_similarity**2 - 1e-5,
            ).otherwise(False)

        def is_known(term: Column) -> Column:
            return term.isin(list(self.idf))

        return let(
            terms,
            lambda all_terms: let(
                F.filter(all_terms, is_known),
                lambda known_terms: check_upper_bound(all_terms, known_terms),
            ),
        )

    def may_cover(self, terms: Column, min_similarity: float) -> Column:
        """Check whether ``terms`` includes at least one of the high-weight terms needed to reach ``min_similarity``.

        Cosine similarity is also bounded by the fraction of the template's norm covered by the passage, so a
        template's lowest-weight terms cannot produce a match alone. This prunes short sentences of common words.
        """
        key_terms = set()
        for vector in self.vectors:
            sorted_terms = sorted(vector, key=vector.get)
            cumulative_sq_norms = accumulate(vector[term] ** 2 for term in sorted_terms)
            key_terms.update(
                term
                for term, sq_norm in zip(sorted_terms, cumulative_sq_norms)
                if sq_norm >= min_similarity**2 - 1e-5
            )
        return F.exists(terms, lambda term: term.isin(sorted(key_terms)))


def _extract_terms(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM), 0)


def _paragraph_windows(
    text: Column, index: TemplateIndex, min_similarity: float
) -> Column:
    """Build a window of consecutive paragraphs, up to the term limit, from each one that could start a header."""
    max_terms = 2 * index.most_terms

    def build_windows(paragraphs: Column, sizes: Column) -> Column:
        def add_paragraph(acc: Column, size: Column) -> Column:
            n_terms = acc.terms + size
            return F.struct(
                n_terms.alias("terms"),
                (acc.fitting + (n_terms <= max_terms).cast("int")).alias("fitting"),
            )

        def build_window(start: Column) -> Column:
            initial = F.struct(F.lit(0).alias("terms"), F.lit(0).alias("fitting"))
            n_paragraphs = F.aggregate(
                F.slice(sizes, start + 1, max_terms), initial, add_paragraph
            ).fitting
            return F.slice(paragraphs, start + 1, F.greatest(n_paragraphs, F.lit(1)))

        def is_candidate_start(start: Column) -> Column:
            return index.may_reach(_extract_terms(paragraphs[start]), min_similarity)

        return F.transform(
            F.filter(index_range(F.size(paragraphs)), is_candidate_start), build_window
        )

    def to_windows(paragraphs: Column) -> Column:
        return let(
            F.transform(
                paragraphs, lambda paragraph: F.size(_extract_terms(paragraph))
            ),
            lambda sizes: build_windows(paragraphs, sizes),
        )

    nonempty_paragraphs = F.filter(
        F.split(text, _LINE_WITHOUT_TERMS), lambda paragraph: paragraph.rlike(_TERM)
    )
    return F.when(
        text.rlike(_LINE_WITHOUT_TERMS), let(nonempty_paragraphs, to_windows)
    ).otherwise(F.array())


def _extract_candidate_passages(
    texts: DataFrame, index: TemplateIndex, min_similarity: float
) -> DataFrame:
    """Return one ``(file, content)`` row per passage that could be a license header."""
    text, window = F.col("text"), F.col("run")
    # A sentence may wrap over several lines, or end at a line break without punctuation.
    delimiters = (
        r"\n",
        r"\n\s*\n",
        rf"{_SENTENCE_END}|{_LINE_WITHOUT_TERMS}",
        rf"{_SENTENCE_END}|\n",
    )
    full_text = F.array(F.when(F.col("is_license_file"), text))
    segments = F.array_distinct(
        F.concat(*(F.split(text, pattern) for pattern in delimiters), full_text)
    )
    windows = F.concat(
        F.transform(segments, lambda segment: F.array(segment)),
        _paragraph_windows(text, index, min_similarity),
    )
    prefixes = F.transform(
        window, lambda _, i: F.array_join(F.slice(window, 1, i + 1), "\n")
    )
    return texts.select("file", F.explode(windows).alias("run")).select(
        "file", F.explode(prefixes).alias("content")
    )


def _find_best_matches(
    texts: DataFrame, index: TemplateIndex, min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and ``similarity`` for each ``file`` with a passage that matches a template.

    Expects lowercase text. Many files may share a header, so passages are deduplicated before scoring.
    """
    terms = _extract_terms("content")
    may_match = F.when(
        index.may_reach(terms, min_similarity), index.may_cover(terms, min_similarity)
    )
    candidates = _extract_candidate_passages(texts, index, min_similarity).filter(
        may_match
    )
    passages = materialize(candidates.withColumn("passage", F.unhex(F.sha1("content"))))
    similarities = _compute_cosine_similarities(
        passages.select("passage", "content").distinct(), index
    )
    passage_matches = _select_best_match_per_key(
        "passage", similarities.filter(F.col("similarity") >= min_similarity)
    )
    return _select_best_match_per_key(
        "file",
        join_lookup(passages.select("file", "passage"), passage_matches, ["passage"]),
    )


def _compute_cosine_similarities(
    passages: DataFrame, index: TemplateIndex
) -> DataFrame:
    """Compute the cosine ``similarity`` of each ``passage`` to every template sharing a term with its ``content``."""
    spark = passages.sparkSession
    occurrences = passages.withColumn("term", F.explode(_extract_terms("content")))
    vocabulary = create_literal_df(spark, term=index.idf.keys(), idf=index.idf.values())
    term_counts = (
        occurrences.groupBy("passage", "term")
        .count()
        .join(F.broadcast(vocabulary), "term", "left")
    )
    weight = (1 + F.log("count")) * F.coalesce("idf", F.lit(index.unseen_idf))
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("passage")))
    vectors = term_counts.select("passage", "term", (weight / norm).alias("weight"))

    posting_rows = [
        (template_id, index.licenses[template_id], term, template_weight)
        for template_id, vector in enumerate(index.vectors)
        for term, template_weight in vector.items()
    ]
    postings = create_literal_df(
        spark,
        **dict(
            zip(("template", "license", "term", "template_weight"), zip(*posting_rows))
        ),
    )
    return (
        vectors.join(F.broadcast(postings), "term")
        .groupBy("passage", "template", "license")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("template_weight")), 6).alias(
                "similarity"
            )
        )
    )


def _select_best_match_per_key(key: str, matches: DataFrame) -> DataFrame:
    best_match = F.min_by(
        F.struct("license", "similarity"), F.struct(*_match_sort_keys())
    )
    return matches.groupBy(key).agg(best_match.alias("best")).select(key, "best.*")


def _match_sort_keys() -> list[Column]:
    license_id = F.col("license")
    return [
        license_id == UNRECOGNISED,
        license_id == ALL_RIGHTS_RESERVED,
        -F.col("similarity"),
        license_id,
    ]


def _build_finding(origin: Column) -> Column:
    return F.struct(
        "license", "similarity", origin.alias("origin"), F.col("path").alias("evidence")
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return each ``directory`` with the finding ``inherited`` from the nearest license file in or above it.

    Directories are deduplicated first, so the ancestor lookup runs once per directory rather than once per file.
    """
    declared_licenses = (
        files.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.min_by(
                _build_finding(F.lit("inherited")),
                F.struct(*_match_sort_keys(), "path"),
            ).alias("inherited")
        )
    )
    ancestors = F.transform(
        index_range(F.size("directory") + 1),
        lambda depth: F.slice("directory", 1, depth),
    )
    directories = files.select("directory").dropna().distinct()
    ancestor_licenses = join_lookup(
        directories.withColumn("ancestor", F.explode(ancestors)),
        declared_licenses,
        ["ancestor"],
    )
    return ancestor_licenses.groupBy("directory").agg(
        F.max_by("inherited", F.size("ancestor")).alias("inherited")
    )
