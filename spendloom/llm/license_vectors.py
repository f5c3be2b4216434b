"""Sparse TF-IDF vectors for licence templates, and the cue terms used to find candidate passages.

A term is a unigram or a bigram. A passage can only match a template if it contains all of the template's
required terms. One of those is the template's *cue*, so a text or passage without a cue cannot match anything.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

from spendloom.llm.license_templates import NAME, TITLE, Template
from spendloom.llm.license_wording import NORMALIZATION_ADDED_WORDS, tokenize_template

_REQUIRED_PHRASE = re.compile(r"\[(.*?)]", re.DOTALL)

# Maximum licence file length: a multiple of the template length, plus extra words for a title and copyright holders.
_WINDOW_SCALE = 1.2
_EXTRA_WORDS = 50


def extract_terms(words: Sequence[str]) -> list[str]:
    """Return the unigrams followed by the bigrams."""
    return [*words, *map(" ".join, pairwise(words))]


class TemplateVectors:
    """A TF-IDF index of templates for the licence scan. A template with no marked phrase requires its rarest term."""

    def __init__(self, templates: Iterable[Sequence[str]]):
        self.templates = [Template(*template) for template in templates]
        self.words = [
            tokenize_template(re.sub(r"[][]", "", template.wording))
            for template in self.templates
        ]
        if not (self.words and all(self.words)):
            raise ValueError("There must be templates, and each must have a word.")
        licenses_by_term = defaultdict(set)
        for template, words in zip(self.templates, self.words):
            for term in extract_terms(words):
                licenses_by_term[term].add(template.license)
        num_licenses = len({template.license for template in self.templates})
        self.idf = {
            term: 1 + math.log(num_licenses / len(licenses))
            for term, licenses in licenses_by_term.items()
        }
        self.required = list(map(self._distinguishing, self.templates, self.words))
        # Bigrams are rarer in prose than unigrams, and a cue shared by many templates yields fewer distinct passages.
        self.cues = _select_covering_terms(self.required, lambda term: " " in term)

    def term_rows(self) -> list[dict]:
        """Return an inverted index: each ``term``, its ``idf``, and its L2-normalized ``weight`` per template."""
        index = defaultdict(list)
        for template_id, (words, required) in enumerate(zip(self.words, self.required)):
            weights = {
                term: (1 + math.log(n)) * self.idf[term]
                for term, n in Counter(extract_terms(words)).items()
            }
            norm = math.hypot(*weights.values())
            for term, weight in weights.items():
                index[term].append(
                    {
                        "template": template_id,
                        "weight": weight / norm,
                        "required": term in required,
                    }
                )
        return [
            {"term": term, "idf": self.idf[term], "templates": postings}
            for term, postings in index.items()
        ]

    def template_rows(self) -> list[dict]:
        """Return one row per ``template``. ``explains`` is the word limit for a licence file; titles have none."""
        return [
            {
                "template": template_id,
                "license": template.license,
                "is_name": template.kind == NAME,
                "n_required": len(required),
                "explains": (
                    None
                    if template.kind == TITLE
                    else len(words) * _WINDOW_SCALE + _EXTRA_WORDS
                ),
            }
            for template_id, (template, words, required) in enumerate(
                zip(self.templates, self.words, self.required)
            )
        ]

    def extents(self, exhaustive: bool) -> dict[str, list[list[int]]]:
        """Map each cue to its windows, as [words before the cue, length]. ``NAME`` templates are excluded."""
        windows_by_cue = defaultdict(set)
        for template, words, cue in zip(self.templates, self.words, self.cues):
            if template.kind != NAME:
                offsets = (
                    range(len(words))
                    if exhaustive
                    else [extract_terms(words).index(cue) % len(words)]
                )
                windows_by_cue[cue].update((offset, len(words)) for offset in offsets)
        return {
            cue: sorted(map(list, windows)) for cue, windows in windows_by_cue.items()
        }

    def pattern(self, kind: str | None = None) -> str:
        """Return a Java regex that prefilters for texts that could match a template of ``kind`` (default: any)."""
        required = (
            terms
            for template, terms in zip(self.templates, self.required)
            if kind in (None, template.kind)
        )
        words = [
            {word for term in terms for word in term.split()}
            - NORMALIZATION_ADDED_WORDS
            for terms in required
        ]
        if not all(words):
            return ""
        keywords = sorted(
            {
                re.escape(word).replace("licens", "licen[sc]")
                for word in _select_covering_terms(words, _is_distinctive)
            }
        )
        # Group the alternatives by first letter so that few are tried at each position.
        groups = (
            f"{first}(?:{'|'.join(word[1:] for word in group)})"
            for first, group in groupby(keywords, itemgetter(0))
        )
        return f"(?iu)(?:{'|'.join(groups) or '(?!)'})"

    def _distinguishing(self, template: Template, words: list[str]) -> set[str]:
        marked = {
            term
            for phrase in _REQUIRED_PHRASE.findall(template.wording)
            for term in extract_terms(tokenize_template(phrase))
        }
        terms = extract_terms(words)
        return marked.intersection(terms) or {
            max(terms, key=lambda term: (self.idf[term], len(term)))
        }


def _is_distinctive(word: str) -> bool:
    """Check for a long word or a vowelless abbreviation; other short words and numbers occur in any prose."""
    return len(word) > 3 or word.isalpha() and not set(word) & set("aeiouy")


def _select_covering_terms(
    term_sets: list[set[str]], is_preferred: Callable[[str], bool]
) -> list[str]:
    """Select one term per set, ranking by ``is_preferred`` and then by the number of sets that contain it."""
    counts = Counter(term for terms in term_sets for term in terms)
    return [
        max(terms, key=lambda term: (is_preferred(term), counts[term], len(term), term))
        for terms in term_sets
    ]
