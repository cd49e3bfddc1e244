"""Hierarchical language identification: predict the family, then the language within it.

One-vs-rest linear SVMs select the family. Within the family, one-vs-one classifiers vote on each pair of languages,
and the language with the most votes is predicted. All classifiers use hashed byte n-grams of the lowercased text
as features.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vitrine.llm.corpus import map_text_bytes
from vitrine.llm.hashing import top_bits, window_hashes
from vitrine.llm.svm import (
    SampleLimits,
    SparseVector,
    margin_to_confidence,
    fit_linear_svm,
    sample_labelled_texts,
)

UNDETERMINED = "und"
MAX_CLASSIFIERS = 1_000

# ISO 639-1 codes of languages that are close enough to be confused.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 16
_NGRAM_LENGTHS = (2, 3, 4)
_SVM_COST = 4.0
_MAX_SNIPPET_WORDS = 8

_NON_LETTER_BYTES = (string.punctuation + string.digits + string.whitespace).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)


@dataclass(frozen=True)
class Family:
    """One-vs-one classifiers for a group of related ``languages``.

    ``duels`` holds one weight column per language pair; a positive margin favours the pair's first language.
    """

    name: str
    languages: tuple[str, ...]
    duels: np.ndarray

    @classmethod
    def fit(cls, name: str, examples: Mapping[str, Sequence[SparseVector]]) -> "Family":
        pairs = [
            (examples[first], examples[second])
            for first, second in combinations(examples, 2)
        ]
        return cls(name, tuple(examples), _fit_classifiers(pairs))

    def winner(self, features: SparseVector) -> tuple[str, float]:
        """Return the language with the most votes and its minimum pairwise confidence, which also breaks ties."""
        n_languages = len(self.languages)
        votes = [0] * n_languages
        min_conf = [1.0] * n_languages
        confidences = margin_to_confidence(features.margin(self.duels)).tolist()
        for (i, j), confidence in zip(combinations(range(n_languages), 2), confidences):
            votes[i if confidence >= 0.5 else j] += 1
            min_conf[i], min_conf[j] = min(min_conf[i], confidence), min(
                min_conf[j], 1 - confidence
            )
        best = max(range(n_languages), key=lambda n: (votes[n], min_conf[n]))
        return self.languages[best], min_conf[best]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one column of one-vs-rest ``weights`` for each of its ``families``.

    Each binary classifier takes 256 KB, regardless of corpus size.
    """

    families: tuple[Family, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        limits: SampleLimits = SampleLimits(),
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    ) -> "LanguageIdentifier":
        """Train on a sample, bounded by ``limits``, of the documents that have a ``lang`` and contain a letter.

        A language not listed in ``families`` forms its own family. The training data is augmented with a short
        snippet of each text, so that the classifiers also handle short inputs. Raises ``ValueError`` if more than
        ``MAX_CLASSIFIERS`` classifiers are needed.
        """
        lang_to_family = {
            language: name
            for name, languages in families.items()
            for language in languages
        }
        texts, languages = sample_labelled_texts(
            docs, docs.select("doc_id", col("lang").alias("label")), limits
        )
        by_family: dict[str, dict[str, list[SparseVector]]] = {}
        for language, text in sorted(zip(languages, texts)):
            if _has_letter(text):
                examples = by_family.setdefault(
                    lang_to_family.get(language, language), {}
                ).setdefault(language, [])
                examples += [ngram_profile(text), ngram_profile(_extract_snippet(text))]

        n_classifiers = sum(
            1 + len(by_lang) * (len(by_lang) - 1) // 2 for by_lang in by_family.values()
        )
        if n_classifiers > MAX_CLASSIFIERS:
            raise ValueError(
                f"These languages and families need {n_classifiers} machines; the most is {MAX_CLASSIFIERS}"
            )
        pooled = [
            [example for examples in by_lang.values() for example in examples]
            for by_lang in by_family.values()
        ]
        one_vs_rest = [
            (positive, [x for other in pooled if other is not positive for x in other])
            for positive in pooled
        ]
        return cls(
            tuple(Family.fit(name, by_lang) for name, by_lang in by_family.items()),
            _fit_classifiers(one_vs_rest),
        )

    def identify_text(self, text: bytes) -> tuple[str, float, str | None]:
        if not (self.families and _has_letter(text)):
            return UNDETERMINED, 0.0, None
        features = ngram_profile(text)
        margins = features.margin(self.weights)
        family = self.families[margins.argmax()]
        language, confidence = family.winner(features)
        return (
            language,
            float(margin_to_confidence(margins.max())) * confidence,
            family.name,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and ``family`` for each row.

        Predictions use the full text and no other column, and require no shuffle. Null texts and texts without
        letters get ``und`` with score 0, as do all texts if the training set was empty. Ties go to the language
        that sorts first. Empty input returns no rows.
        """
        prediction = map_text_bytes(
            self.identify_text,
            "struct<lang_pred: string, score: double, family: string>",
        )
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )


def ngram_profile(text: bytes) -> SparseVector:
    """Return the square roots of a text's relative byte n-gram frequencies, as a vector with unit L2 norm."""
    lowercased = text.decode(errors="replace").lower().encode()
    letters = np.frombuffer(
        b" %b " % b" ".join(lowercased.translate(_NON_LETTERS_TO_SPACES).split()),
        np.uint8,
    )
    ngrams = np.concatenate(
        [top_bits(window_hashes(letters, n), _FEATURE_BITS) for n in _NGRAM_LENGTHS]
    )
    indexes, counts = np.unique(ngrams, return_counts=True)
    return SparseVector(indexes, np.sqrt(counts / len(ngrams), dtype=np.float32))


def _fit_classifiers(
    training_sets: Sequence[tuple[Sequence[SparseVector], Sequence[SparseVector]]],
) -> np.ndarray:
    """Fit a binary SVM on each (positive, negative) training set and return the weights, one column per SVM."""
    weights = np.zeros(((1 << _FEATURE_BITS) + 1, len(training_sets)), np.float32)
    for column, (positive, negative) in enumerate(training_sets):
        labels = [True] * len(positive) + [False] * len(negative)
        weights[:, column] = fit_linear_svm(
            [*positive, *negative], labels, 1 << _FEATURE_BITS, _SVM_COST
        )
    return weights


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _extract_snippet(text: bytes) -> bytes:
    words = text.split()
    return b" ".join(words[len(words) // 2 :][: 1 + len(text) % _MAX_SNIPPET_WORDS])
