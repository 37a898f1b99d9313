"""Licence detection for source trees.

Passages containing licensing keywords are matched to templates by the cosine similarity of sparse
TF-IDF vectors. A file without its own notice inherits from the licence file in its nearest ancestor
directory. Each file is assigned one licence even if it quotes several, and a licence without a
template can be misclassified as a similar one, so check ``similarity`` where that matters.

The input has ``doc_id``, ``repository``, ``path`` (``/``-separated) and ``text``; other columns are
ignored. Null text is treated as having no notice. A row with a null repository or path neither
inherits nor propagates a licence. Every input row produces one output row, including duplicates.
Empty input produces empty output.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from hirelake.functions.sqltext import literal, sql
from hirelake.llm.blocks import map_blocks
from hirelake.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from hirelake.operators.skew import broadcast_or_salted_join, salted_join
from hirelake.session import materialize

MIN_SIMILARITY = 0.6

_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser))?$"
# Only passages containing one of these keywords are scored. Every template contains one.
_LICENSE_KEYWORDS = (
    r"(?i)licen[cs]|rights reserved|permission|redistribut|public domain|cc0"
)
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]\w*")
_LINE_WITHOUT_WORDS = re.compile(r"\n[^\w\n]*(?=\n)")
# Spellings and verbs that notices use interchangeably.
_SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
}


class TemplateIndex:
    """Inverted index of the templates' L2-normalised TF-IDF vectors over unigrams and bigrams."""

    def __init__(self, templates: Mapping[str, Sequence[str]], min_similarity: float):
        template_terms = [
            (name, _count_terms(text))
            for name in sorted(templates)
            for text in (f"SPDX-License-Identifier: {name}", *templates[name])
        ]
        doc_freqs = Counter(term for _, terms in template_terms for term in terms)
        self._min_similarity = min_similarity
        self._idf = {
            term: math.log(1 + len(template_terms) / n) for term, n in doc_freqs.items()
        }
        # Out-of-vocabulary terms, such as the copyright holder's name, get the lowest known IDF.
        self._unknown_idf = min(self._idf.values(), default=1.0)
        self._templates = [(name, terms.total()) for name, terms in template_terms]
        self._postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for template_id, (_, terms) in enumerate(template_terms):
            for term, weight in self.vector(terms).items():
                self._postings[term].append((template_id, weight))

    def vector(self, terms: Counter[str]) -> dict[str, float]:
        """Convert term counts to an L2-normalised TF-IDF vector with log-scaled term frequency."""
        weights = {
            term: (1 + math.log(n)) * self._idf.get(term, self._unknown_idf)
            for term, n in terms.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def cosines(self, passage: str) -> Counter[int]:
        """Return the cosine similarity to each template with a shared term, by template id."""
        scores: Counter[int] = Counter()
        for term, weight in self.vector(_count_terms(passage)).items():
            for template_id, template_weight in self._postings.get(term, ()):
                scores[template_id] += weight * template_weight
        return scores

    def identify(self, text: str) -> tuple[str | None, float | None]:
        """Return the licence declared in a text and the matching passage's cosine similarity.

        Each passage is matched to its most similar template. Matches are ranked by template length
        times similarity, with "all rights reserved" ranked last.
        """
        matches = []
        for passage in set(_iter_candidate_passages(text)):
            scores = self.cosines(passage)
            best_id = min(scores, key=lambda i: (-scores[i], i), default=None)
            if scores and scores[best_id] >= self._min_similarity:
                name, n_terms = self._templates[best_id]
                matches.append(
                    (
                        name == ALL_RIGHTS_RESERVED,
                        -n_terms * scores[best_id],
                        name,
                        scores[best_id],
                    )
                )
        if not matches:
            return None, None
        *_, name, similarity = min(matches)
        return name, min(similarity, 1.0)


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each file's ``doc_id``, ``repository``, ``path``, ``license`` and ``similarity``.

    Two more columns record provenance: ``origin`` is "license_file", "header", "inherited" or
    "none", and ``stated_in`` is the path of the file that declares the licence. A licence file that
    matches no template propagates a null licence, so its directory does not wrongly inherit from a
    higher ancestor. If a directory has several licence files, the one with the highest similarity
    is used, with ties broken by the smallest path.
    """
    matched = materialize(match_notices(files, templates, min_similarity))
    dir_parts = "filter(split(regexp_replace(path, '[^/]*$', ''), '/'), x -> x NOT IN ('', '.'))"
    # Null struct fields compare as equal, so rows with no location are salted like any hot key.
    with_folder = matched.selectExpr(
        "*", f"(repository, {dir_parts} AS parts) AS folder"
    )
    joined = salted_join(
        with_folder,
        _find_nearest_license_files(with_folder),
        ["folder"],
        "doc_id, path",
    )
    return joined.selectExpr(
        "doc_id",
        "repository",
        "path",
        """CASE WHEN is_license_file THEN 'license_file' WHEN license IS NOT NULL THEN 'header'
                WHEN nearest IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
        "IF(origin IN ('inherited', 'none'), nearest, (license, similarity, path)) AS found",
    ).selectExpr(
        "* EXCEPT (origin, found)",
        "found.license",
        "found.similarity",
        "origin",
        "found.path AS stated_in",
    )


def match_notices(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the ``license`` declared anywhere in each file's own text, with its ``similarity``."""
    index = TemplateIndex(templates, min_similarity)

    def match_batch(batch: pa.RecordBatch) -> dict:
        keyword_mask = pc.match_substring_regex(
            batch["text"], _LICENSE_KEYWORDS
        ).to_pylist()
        matches = [
            index.identify(text.as_py()) if has_keyword else (None, None)
            for text, has_keyword in zip(batch["text"], keyword_mask)
        ]
        input_columns = dict(zip(batch.column_names, batch.columns))
        return input_columns | dict(zip(("license", "similarity"), zip(*matches)))

    prepared_files = files.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(repository) AS repository",
        "path",
        f"coalesce(path RLIKE {literal(_LICENSE_FILE)}, false) AS is_license_file",
        "coalesce(text, '') AS text",
    )
    return map_blocks(
        prepared_files,
        match_batch,
        """doc_id long, repository string, path string, is_license_file boolean, license string,
           similarity double""",
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the match and path of the ``nearest`` licence file in or above each ``folder``."""
    valid_files = files.filter("repository IS NOT NULL AND path IS NOT NULL")
    folder_licenses = sql(
        """
        SELECT folder AS ancestor,
               min_by((license, similarity, path), (-coalesce(similarity, 0), path, license))
                   AS declared
        FROM $placed WHERE is_license_file GROUP BY folder
        """,
        placed=valid_files,
    )
    ancestors = sql(
        """
        SELECT folder, depth,
               (folder.repository, slice(folder.parts, 1, depth) AS parts) AS ancestor
        FROM (SELECT DISTINCT folder FROM $placed)
        LATERAL VIEW explode(sequence(0, size(folder.parts))) AS depth
        """,
        placed=valid_files,
    )
    candidates = broadcast_or_salted_join(
        ancestors, materialize(folder_licenses), ["ancestor"], "folder", "inner"
    )
    return candidates.groupBy("folder").agg(
        max_by("declared", "depth").alias("nearest")
    )


def _count_terms(text: str) -> Counter[str]:
    words = [_SYNONYMS.get(word, word) for word in _WORD.findall(text.lower())]
    return Counter([*words, *map(" ".join, pairwise(words))])


def _iter_candidate_passages(text: str) -> Iterator[str]:
    """Yield sentences, lines, paragraphs and runs of paragraphs that contain a licence keyword."""
    paragraph_run: list[str] = []
    for paragraph in [*_LINE_WITHOUT_WORDS.split(text), ""]:
        lines = [
            line
            for line in paragraph.splitlines()
            if re.search(_LICENSE_KEYWORDS, line)
        ]
        if lines:
            paragraph_run.append(paragraph)
            yield from (paragraph, *lines)
            sentences = (sentence for line in lines for sentence in line.split(". "))
            yield from (
                sentence
                for sentence in sentences
                if re.search(_LICENSE_KEYWORDS, sentence)
            )
        elif paragraph_run:
            yield "\n".join(paragraph_run)
            paragraph_run = []
