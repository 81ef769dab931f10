"""Detect license notices in a single text by cosine similarity of sparse TF-IDF vectors.

Related licenses share nearly all their wording, so the nearest template alone is unreliable. A
match is accepted only if the passage clearly favors it on the terms that distinguish the licenses,
mentions its version, and has no restriction that the template lacks. Otherwise the result is
NOASSERTION, as it is for a passage that scores just below the threshold.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, product
from statistics import fmean
from typing import NamedTuple

import numpy as np

from ratelake.llm.license_templates import UNKNOWN, LicenseTemplate
from ratelake.llm.text import normalize_text

# Terms that restrict what a license allows, or identify a related license with other obligations.
RESTRICTION_TERMS = frozenset(
    b"advertising affero agpl commonsclause confidential evil lesser lgpl noderivatives "
    b"noncommercial sharealike".split()
)
# Maps spelling variants (lowercased, without punctuation) to their canonical form.
_CANONICAL_SPELLINGS = {
    "by nc": "by noncommercial",
    "by nc nd": "by noncommercial noderivatives",
    "by nc sa": "by noncommercial sharealike",
    "cc by nd": "cc by noderivatives",
    "cc by sa": "cc by sharealike",
    "commons clause": "commonsclause",
    "licence": "license",
    "licenced": "licensed",
    "licenses by nd": "licenses by noderivatives",
    "licenses by sa": "licenses by sharealike",
    "no commercial": "noncommercial",
    "no derivative": "noderivatives",
    "no derivatives": "noderivatives",
    "noderivs": "noderivatives",
    "non commercial": "noncommercial",
    "not be used commercially": "noncommercial",
    "not be used for commercial": "noncommercial",
    "not for commercial": "noncommercial",
    "share alike": "sharealike",
}
_SPDX_TAG = re.compile(
    rb"SPDX-License-Identifier:[ \t]*(\(*\w[\w.+-]*\)*(?: (?:AND|OR|WITH) \(*\w[\w.+-]*\)*)*)"
)
# Required margin over a competing license, from 0 (equidistant) to 1 (exact template match).
MARGIN = 0.25
# A low-confidence match needs this fraction of the threshold and this many of the template's terms.
_DOUBT_SHARE, _DOUBT_TERMS = 0.8, 5
# Maximum distance between consecutive lines of the same notice.
_LINE_GAP = 2
# A license file with more words than this is not treated as a plain "All rights reserved".
_RESERVATION_WORDS = 50


class Notice(NamedTuple):
    """A detection result. `evidence` is the weight of the matched terms, or 0 for a plain
    rights-reserved statement."""

    evidence: float | None
    similarity: float | None
    license: str | None


def _build_phrase_map() -> dict[tuple[bytes, ...], list[bytes]]:
    """Combine `_CANONICAL_SPELLINGS` with rules that map versions such as "2.1" to one term."""
    phrases = dict(_CANONICAL_SPELLINGS)
    for major, minor in product(range(1, 5), ("", " 0", " 1", " 2", " 3", " 5")):
        version = f"{major}.{minor.strip() or 0}"
        for prefix in ("version ", "v ", "v", *[""] * bool(minor)):
            phrases[f"{prefix}{major}{minor}"] = version
        for name, separator in product(("gpl", "lgpl", "agpl"), ("v", " ")):
            phrases[f"{name}{separator}{major}{minor}"] = f"{name} {version}"
    return {
        tuple(old.encode().split()): new.encode().split()
        for old, new in phrases.items()
    }


_PHRASE_MAP = _build_phrase_map()
_PHRASE_STARTS, _PHRASE_ENDS = (
    frozenset(phrase[end] for phrase in _PHRASE_MAP) for end in (0, -1)
)
_PHRASE_SIZES = sorted(set(map(len, _PHRASE_MAP)), reverse=True)


def normalize_terms(words: Iterable[bytes]) -> list[bytes]:
    """Canonicalize the spelling of restrictions and versions in already normalized words."""
    words = list(words)
    if _PHRASE_ENDS.isdisjoint(words):
        return words
    terms, cursor = [], 0
    for pos in (i for i, word in enumerate(words) if word in _PHRASE_STARTS):
        phrases = (tuple(words[pos : pos + size]) for size in _PHRASE_SIZES)
        if pos >= cursor and (
            phrase := next(filter(_PHRASE_MAP.__contains__, phrases), None)
        ):
            terms += words[cursor:pos] + _PHRASE_MAP[phrase]
            cursor = pos + len(phrase)
    return terms + words[cursor:]


def extract_terms(data: bytes | None) -> list[bytes]:
    return normalize_terms(normalize_text(data).split())


class _Match(NamedTuple):
    evidence: float
    similarity: float
    template: int
    is_clear: bool
    start: int
    end: int


class LicenseMatcher:
    """Identifies the license of a text's best-matching notice using an inverted template index."""

    # Longer templates are full license texts, compared with the whole text once a cue term is found.
    _NOTICE_TERMS = 400

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: Mapping[bytes, float],
        threshold: float,
    ):
        self._idf = idf
        self._threshold = threshold
        self._doubt = _DOUBT_SHARE * threshold
        self._licenses = np.array([template.license for template in templates], str)
        self._reservations = {
            i for i, template in enumerate(templates) if template.reservation
        }
        self._counts = [
            Counter(extract_terms(template.text.encode())) for template in templates
        ]
        self._unknown_idf = fmean([idf[term] for term in chain(*self._counts)] or [1])
        postings = {}
        # Cue terms act as a prefilter. Even a low-confidence match must contain one, because a
        # template's remaining terms have too little weight to reach the cutoff.
        self._cues: set[bytes] = set()
        for template_idx, counts in enumerate(self._counts):
            vector, norm = self._vector(counts)
            sum_squares = 0.0
            for term in sorted(vector, key=lambda term: (vector[term], term)):
                postings.setdefault(term, []).append(
                    (template_idx, vector[term] / norm)
                )
                sum_squares += (vector[term] / norm) ** 2
                if (
                    sum_squares >= self._doubt**2
                    and counts.total() <= self._NOTICE_TERMS
                ):
                    self._cues.add(term)
        self._postings = {
            term: np.array(entries).T for term, entries in postings.items()
        }
        self._kinship = np.array([self._cosines(counts) for counts in self._counts])

    def __call__(self, data: bytes | None, is_license_file: bool) -> Notice:
        tags = set(_SPDX_TAG.findall(data or b""))
        if tags:
            return Notice(
                math.inf, 1.0, tags.pop().decode() if len(tags) == 1 else UNKNOWN
            )
        no_match = Notice(None, None, UNKNOWN if is_license_file else None)
        normalized = normalize_text(data)
        if not is_license_file and self._cues.isdisjoint(
            normalize_terms(normalized.split())
        ):
            return no_match

        lines = [line.split() for line in normalized.splitlines()]
        candidates = (
            match
            for span in self._passages(lines)
            for match in self._match(lines, *span)
        )
        matches = sorted(candidates, reverse=True)
        if grants := [
            match for match in matches if match.template not in self._reservations
        ]:
            context_slice = slice(
                max(0, grants[0].start - _LINE_GAP), grants[0].end + _LINE_GAP
            )
            context = chain(*(lines if is_license_file else lines[context_slice]))
            return self._decide(grants, Counter(normalize_terms(context)))
        if matches and not (
            is_license_file and sum(map(len, lines)) > _RESERVATION_WORDS
        ):
            return Notice(
                0.0, matches[0].similarity, str(self._licenses[matches[0].template])
            )
        return no_match

    def _decide(self, matches: Sequence[_Match], context: Counter[bytes]) -> Notice:
        """Resolve ranked matches to a license. Another license can replace the top match only if
        the top match does not account for the restriction terms in the context."""
        top_template_idx = matches[0].template
        allow_fallback = not self._explains(top_template_idx, context)
        for match in matches:
            license = str(self._licenses[match.template])
            is_eligible = allow_fallback or license == self._licenses[top_template_idx]
            if (
                is_eligible
                and match.is_clear
                and self._explains(match.template, context)
            ):
                return Notice(match.evidence, match.similarity, license)
        return Notice(matches[0].evidence, matches[0].similarity, UNKNOWN)

    def _passages(self, lines: list[list[bytes]]) -> set[tuple[int, int]]:
        """Return candidate line spans: the whole text, each line with a cue term, its enclosing
        paragraph, and each run of nearby cue lines."""
        cue_lines = [
            i
            for i, words in enumerate(lines)
            if not self._cues.isdisjoint(normalize_terms(words))
        ]
        spans = {(0, len(lines))}
        run_start = paragraph_end = 0
        for i, line_idx in enumerate(cue_lines):
            if i == 0 or line_idx - cue_lines[i - 1] > _LINE_GAP:
                run_start = line_idx
            if i + 1 == len(cue_lines) or cue_lines[i + 1] - line_idx > _LINE_GAP:
                spans.add((run_start, line_idx + 1))
            if line_idx >= paragraph_end:
                start = paragraph_end = line_idx
                while start > 0 and lines[start - 1]:
                    start -= 1
                while paragraph_end < len(lines) and lines[paragraph_end]:
                    paragraph_end += 1
                spans.add((start, paragraph_end))
            spans.add((line_idx, line_idx + 1))
        return spans

    def _match(
        self, lines: list[list[bytes]], start: int, end: int
    ) -> Iterator[_Match]:
        """Yield the best template match for `lines[start:end]`, if it is similar enough."""
        counts = Counter(normalize_terms(chain(*lines[start:end])))
        similarities = self._cosines(counts)
        if similarities.max(initial=0) < self._doubt:
            return
        best_idx = int(similarities.argmax())
        similarity = float(similarities.max())
        meets_threshold = similarity >= self._threshold
        if (
            not meets_threshold
            and len(counts.keys() & self._counts[best_idx].keys()) < _DOUBT_TERMS
        ):
            return
        # The margin over a template is the passage vector projected onto the difference between
        # the best template's vector and that template's.
        exceeds_margin = (
            similarities[best_idx] - similarities
            > MARGIN * (1 - self._kinship[best_idx]) + 1e-12
        )
        version = self._licenses[best_idx].rpartition("-")[2].encode()
        has_version = version in counts or version not in self._counts[best_idx]
        is_other_license = self._licenses != self._licenses[best_idx]
        is_confident = (
            meets_threshold and has_version and exceeds_margin[is_other_license].all()
        )
        evidence = self._vector(self._counts[best_idx] & counts)[1]
        yield _Match(evidence, round(similarity, 9), best_idx, is_confident, start, end)

    def _explains(self, template_idx: int, context: Counter[bytes]) -> bool:
        """Check that no restriction is over twice as frequent in the context as in the template."""
        template_counts = self._counts[template_idx]
        max_ratio = max(1, 2 * context.total() / template_counts.total())
        return all(
            context[term] <= max_ratio * template_counts[term]
            for term in RESTRICTION_TERMS
        )

    def _cosines(self, counts: Counter[bytes]) -> np.ndarray:
        vector, norm = self._vector(counts)
        indexed_terms = [term for term in vector if term in self._postings]
        if not indexed_terms:
            return np.zeros(len(self._counts))
        postings = [self._postings[term] for term in indexed_terms]
        query_weights = np.repeat(
            [vector[term] for term in indexed_terms],
            [entries.shape[1] for entries in postings],
        )
        template_indices, weights = np.concatenate(postings, axis=1)
        return np.bincount(
            template_indices.astype(int),
            weights * query_weights / norm,
            len(self._counts),
        )

    def _vector(self, counts: Counter[bytes]) -> tuple[dict[bytes, float], float]:
        """Return the sublinear TF-IDF vector and its norm. Out-of-vocabulary terms use the mean IDF
        of the template terms."""
        vector = {
            term: (1 + math.log(count)) * self._idf.get(term, self._unknown_idf)
            for term, count in counts.items()
        }
        return vector, math.hypot(*vector.values())
