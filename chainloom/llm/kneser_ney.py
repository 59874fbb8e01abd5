"""Two interpolated Kneser-Ney bigram models, one per text class, smoothed with pooled counts.

    P(word | previous) = (discounted count + backoff mass * P(word)) / count of previous

P(word) is the continuation probability, based on the number of distinct preceding words. It is
also discounted, and backs off to a distribution shared by both classes. Independent models would
differ randomly on every rare n-gram, and that noise would mask the few informative ones, so counts
are pooled and then allocated to the classes. The priors are hierarchical: a bigram's class shares
come from its words, a word's from its stem, and a stem's from the whole corpus. Each estimate
deviates from its prior only as far as its own counts support.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from chainloom.llm.arrays import Ragged
from chainloom.llm.words import CASE_FOLD_TABLE, Words, mix64

DISCOUNT = 0.75
# A word id is `stem * FORMS + form` (both hashes). A bigram id is `previous * WORD_IDS + word`.
STEMS, FORMS = 2**15, 2**16
WORD_IDS = STEMS * FORMS
# Prefix length used to approximate a word's stem. Works for any language that inflects by suffix.
STEM_BYTES = 5
# Boundary token that marks the start and end of every text.
BOUNDARY_ID = 0
# Candidate odds ratios in favour of the second class, and their prior weights.
ODDS_FACTORS = np.array([[1 / 10], [1 / 3], [1], [3], [50], [1000]])
FACTOR_PRIOR = np.array([[0.01], [0.1], [1], [0.1], [0.001], [0.001]])
# Smaller odds ratios are ignored: they reflect a class's incidental mix of languages and topics.
INFORMATIVE_FACTOR = 10
KEY_BATCH_SIZE = 2**14


class ClassCounts(NamedTuple):
    """Per-key counts for the first and second class."""

    keys: np.ndarray
    first: np.ndarray
    second: np.ndarray

    @property
    def pooled(self) -> np.ndarray:
        return self.first + self.second


def extract_bigrams(texts: list[bytes]) -> Ragged:
    """Return one bigram id per word and end of text, ignoring ASCII case and punctuation."""
    words = Words(texts, CASE_FOLD_TABLE)
    word_ids = (mix64(words.heads(STEM_BYTES)) & (STEMS - 1)) * FORMS
    word_ids = (word_ids + (words.hashes() & (FORMS - 1))).view(np.int64)
    word_ids, offsets = Ragged(word_ids, words.offsets).ended_by(BOUNDARY_ID)
    return Ragged(np.roll(word_ids, 1) * WORD_IDS + word_ids, offsets)


def _class_shares(counts: ClassCounts, prior_shares: np.ndarray) -> np.ndarray:
    """Compute the posterior mean of each class's share of each key, given `prior_shares`."""
    prior_shares = np.broadcast_to(prior_shares, (2, len(counts.keys)))
    shares = np.empty(prior_shares.shape)
    pooled = counts.pooled
    for batch in (
        slice(i, i + KEY_BATCH_SIZE) for i in range(0, len(pooled), KEY_BATCH_SIZE)
    ):
        prior_odds = prior_shares[1, batch] / prior_shares[0, batch]
        odds = ODDS_FACTORS * prior_odds
        log_likelihood = counts.second[batch] * np.log(odds) - pooled[batch] * np.log1p(
            odds
        )
        posterior = FACTOR_PRIOR * np.exp(log_likelihood - log_likelihood.max(axis=0))
        odds = np.where(ODDS_FACTORS > INFORMATIVE_FACTOR, odds, prior_odds)
        weights = posterior / posterior.sum(axis=0) / (1 + odds)
        shares[:, batch] = weights.sum(axis=0), (weights * odds).sum(axis=0)
    return shares


def _word_shares(counts: ClassCounts, prior_shares: np.ndarray) -> np.ndarray:
    """Estimate each class's share of each word, smoothed with the counts of the word's stem."""
    stems, stem_idx = np.unique(counts.keys // FORMS, return_inverse=True)
    stem_counts = ClassCounts(
        stems, np.bincount(stem_idx, counts.first), np.bincount(stem_idx, counts.second)
    )
    return _class_shares(counts, _class_shares(stem_counts, prior_shares)[:, stem_idx])


def _unigram_models(continuations: ClassCounts, totals: np.ndarray) -> np.ndarray:
    """Compute P(word) per class. The last column holds the total out-of-vocabulary probability."""
    prior_shares = totals[:, None] / totals.sum()
    pooled = continuations.pooled
    base_counts = np.append(pooled, totals.sum() - pooled.sum()) + DISCOUNT
    discounted = np.maximum(pooled - DISCOUNT, 0)
    mass = (
        prior_shares
        * (totals.sum() - discounted.sum())
        * base_counts
        / base_counts.sum()
    )
    mass[:, :-1] += discounted * _word_shares(continuations, prior_shares)
    return mass / mass.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ClassModels:
    """Log-probability tables with one row per class and a last column for out-of-vocabulary keys."""

    words: pd.Index
    bigrams: pd.Index
    word_logs: np.ndarray
    backoff_logs: np.ndarray
    bigram_logs: np.ndarray

    @classmethod
    def fit(
        cls,
        bigrams: ClassCounts,
        continuations: ClassCounts,
        contexts: ClassCounts,
        totals: np.ndarray,
    ) -> "ClassModels":
        """Fit both class models.

        `continuations` counts the distinct bigrams ending in each vocabulary word, and `totals`
        counts all distinct bigrams. Each bigram is split between the classes in proportion to its
        occurrences. `contexts` counts how often the same words precede another word. The mass of
        bigrams missing from `bigrams` goes to the backoff distribution.
        """
        vocab = pd.Index(continuations.keys)
        unigrams = _unigram_models(continuations, totals)
        prev_idx, word_idx = map(vocab.get_indexer, np.divmod(bigrams.keys, WORD_IDS))
        in_vocab = (prev_idx >= 0) & (word_idx >= 0)
        bigrams, prev_idx, word_idx = (
            ClassCounts(*(x[in_vocab] for x in bigrams)),
            prev_idx[in_vocab],
            word_idx[in_vocab],
        )

        def sum_by_context(mass: np.ndarray) -> np.ndarray:
            return np.bincount(prev_idx, mass, len(vocab))

        context_totals = (
            np.array([contexts.first.sum(), contexts.second.sum()])[:, None] + 1
        )
        context_shares = _word_shares(contexts, context_totals / context_totals.sum())
        bigram_mass = _class_shares(
            bigrams, context_shares[:, prev_idx] * unigrams[:, word_idx]
        )
        bigram_mass *= bigrams.pooled - DISCOUNT
        pooled_backoff = np.maximum(
            contexts.pooled - sum_by_context(bigram_mass.sum(0)), DISCOUNT
        )
        sizes = len(vocab), len(vocab), len(bigrams.keys)
        log_tables = [np.zeros((2, size + 1), np.float32) for size in sizes]
        # Process one class at a time to limit the number of float64 arrays in memory.
        for class_idx, (word_logs, backoff_logs, bigram_logs) in enumerate(
            zip(*log_tables)
        ):
            backoff_mass = context_shares[class_idx] * pooled_backoff
            total_mass = backoff_mass + sum_by_context(bigram_mass[class_idx])
            bigram_mass[class_idx] += (
                backoff_mass[prev_idx] * unigrams[class_idx, word_idx]
            )
            word_logs[:] = np.log(unigrams[class_idx])
            backoff_logs[:-1] = np.log(backoff_mass / total_mass)
            bigram_logs[:-1] = np.log(bigram_mass[class_idx] / total_mass[prev_idx])
        return cls(vocab, pd.Index(bigrams.keys), *log_tables)

    def log_probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return log P(word | previous) for each class."""
        bigram_idx = self.bigrams.get_indexer(bigrams)
        log_probs = self.bigram_logs.take(bigram_idx, axis=1)
        oov_idx = np.flatnonzero(bigram_idx < 0)
        prev_idx, word_idx = map(
            self.words.get_indexer, np.divmod(bigrams[oov_idx], WORD_IDS)
        )
        for class_log_probs, backoff_logs, word_logs in zip(
            log_probs, self.backoff_logs, self.word_logs
        ):
            class_log_probs[oov_idx] = backoff_logs[prev_idx] + word_logs[word_idx]
        return log_probs

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Return the per-word log-likelihood ratio of the second class to the first; NaN if no words."""
        bigrams = extract_bigrams(texts)
        first, second = self.log_probabilities(bigrams.values).astype(float)
        log_ratios = np.add.reduceat(second - first, bigrams.offsets[:-1])
        return np.where(bigrams.counts > 1, log_ratios / bigrams.counts, np.nan)
