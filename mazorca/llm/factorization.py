"""A factorization machine for binary text classification on hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the
dot product of their vectors to the log-odds. An interaction can therefore matter even when neither
term does alone. Weights are non-negative, so padding a text with benign words does not cancel out
its other terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from mazorca.llm.ragged import (
    sizes_to_offsets,
    concat_ranges,
    find_run_boundaries,
    segment_sums,
)

# Smoothing pseudo-count added to each term's document counts, split by the class base rate.
_PRIOR_TEXTS = 10


@dataclass(frozen=True)
class TermSets:
    """A ragged array of distinct terms per text, where text ``t`` has ``counts[t]`` terms."""

    terms: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> TermSets:
        """Return the term sets of the texts at ``indices``."""
        counts = self.counts[indices]
        return TermSets(
            self.terms[concat_ranges(sizes_to_offsets(self.counts)[indices], counts)],
            counts,
        )

    def within(self, vocabulary: pd.Index) -> TermSets:
        """Map terms to their vocabulary indices, dropping out-of-vocabulary terms."""
        positions = vocabulary.get_indexer(self.terms)
        return TermSets(
            positions[positions >= 0],
            segment_sums(positions >= 0, sizes_to_offsets(self.counts)),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text. It must have one entry or row for each element of ``terms``."""
        totals = np.zeros((len(self.counts), *values.shape[1:]))
        non_empty = self.counts > 0
        totals[non_empty] = np.add.reduceat(
            values, sizes_to_offsets(self.counts)[:-1][non_empty]
        )
        return totals


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for training on ``steps`` class-balanced mini-batches.

    A term gets a latent vector of size ``rank`` if it occurs in at least ``min_texts`` examples. It
    is eligible for a linear weight if it alone raises the log-odds by more than ``min_evidence``.
    Stronger evidence speeds up learning and weakens the effect of ``l1`` regularization, so
    incidental words in a long text keep a zero weight.
    """

    rank: int = 8
    steps: int = 300
    batch: int = 32
    min_texts: int = 10
    min_evidence: float = 1.0
    weight_rate: float = 3.0
    factor_rate: float = 0.2
    l1: float = 1.0
    l2: float = 0.01
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Term ``vocabulary[i]`` has ``weights[i]`` and ``factors[i]``; unknown terms are ignored."""

    bias: float
    vocabulary: pd.Index
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: TermSets) -> np.ndarray:
        """Return the predicted probability of class 1 for each text."""
        return self._predict(texts.within(self.vocabulary))[0]

    @classmethod
    def fit(
        cls,
        examples: TermSets,
        labels: np.ndarray,
        settings: FitSettings = FitSettings(),
    ) -> FactorizationMachine:
        """Fit weights with FTRL-Proximal (McMahan et al., 2013), and bias and factors with AdaGrad.

        If either class is missing, the model predicts a constant score. That score is low when the
        training set is empty.
        """
        rng = np.random.default_rng(settings.seed)
        class_rows = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_rows)):
            odds = (len(class_rows[1]) + 1) / (len(class_rows[0]) + 2)
            return cls(
                np.log(odds), pd.Index([], np.int32), np.zeros(0), np.zeros((0, 1))
            )

        terms = _select_terms(examples, labels, settings)
        evidence = terms["evidence"].to_numpy()
        has_factors = terms["paired"].to_numpy()
        factors = (
            rng.normal(0, 0.03, (len(terms), settings.rank)) * has_factors[:, None]
        )
        model = cls(0.0, terms.index, np.zeros(len(terms)), factors.astype(np.float32))

        ftrl_accum, weight_norm, factor_norm = np.zeros((3, len(terms)))
        bias_norm = 0.0
        for _ in range(settings.steps):
            sampled = np.concatenate(
                [rng.choice(rows, settings.batch // 2) for rows in class_rows]
            )
            batch = examples.take(sampled).within(model.vocabulary)
            active, bias_grad, weight_grad, factor_grad = model._gradients(
                batch, labels[sampled]
            )

            bias_norm = np.hypot(bias_norm, bias_grad)
            model.bias -= settings.weight_rate * bias_grad / (1 + bias_norm)

            norm = np.hypot(weight_norm[active], weight_grad)
            lr = settings.weight_rate
            proximal_term = (norm - weight_norm[active]) * model.weights[active] / lr
            ftrl_accum[active] += proximal_term - evidence[active] * weight_grad
            weight_norm[active] = norm
            model.weights[active] = (
                lr * np.maximum(ftrl_accum[active] - settings.l1, 0) / (1 + norm)
            )

            factor_grad += settings.l2 * model.factors[active]
            factor_norm[active] = np.sqrt(
                factor_norm[active] ** 2 + (factor_grad**2).mean(axis=1)
            )
            step_size = (
                settings.factor_rate * has_factors[active] / (0.1 + factor_norm[active])
            )
            model.factors[active] -= step_size[:, None] * factor_grad
        return model

    def _predict(self, texts: TermSets) -> tuple[np.ndarray, np.ndarray]:
        # The pairwise interactions total (square of sum - sum of squares) / 2. Normalize by the
        # number of terms so that they grow no faster with text length than the linear part.
        vectors = self.factors[texts.terms]
        factor_sums = texts.totals(vectors)
        sum_of_squares = texts.totals(np.einsum("ij,ij->i", vectors, vectors))
        interactions = ((factor_sums**2).sum(axis=1) - sum_of_squares) / 2
        linear = self.bias + texts.totals(self.weights[texts.terms])
        log_odds = linear + interactions / np.maximum(texts.counts, 1)
        return np.exp(-np.logaddexp(0, -log_odds)), factor_sums

    def _gradients(
        self, batch: TermSets, labels: np.ndarray
    ) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
        predicted, factor_sums = self._predict(batch)
        text_idx = np.repeat(np.arange(len(labels)), batch.counts)
        errors = predicted - labels
        other_factor_sums = factor_sums[text_idx] - self.factors[batch.terms]
        grads = errors[text_idx] / batch.counts[text_idx] * other_factor_sums.T
        term_idx, active = pd.factorize(batch.terms)
        factor_grad = np.stack(
            [np.bincount(term_idx, row) for row in grads], axis=1
        ).astype(float)
        return (
            active,
            errors.sum(),
            np.bincount(term_idx, errors[text_idx]),
            factor_grad,
        )


def _select_terms(
    examples: TermSets, labels: np.ndarray, settings: FitSettings
) -> pd.DataFrame:
    def count_texts_per_term(label: int) -> pd.Series:
        terms = np.sort(examples.terms[np.repeat(labels == label, examples.counts)])
        bounds = find_run_boundaries(terms)
        return pd.Series(np.diff(bounds), terms[bounds[:-1]])

    neg_counts, pos_counts = count_texts_per_term(0).align(
        count_texts_per_term(1), fill_value=0
    )
    base_rate = (pos_counts.sum() + 1) / (len(examples.terms) + 2)
    lift = (pos_counts / base_rate + _PRIOR_TEXTS) / (
        neg_counts / (1 - base_rate) + _PRIOR_TEXTS
    )
    terms = pd.DataFrame(
        {
            "evidence": np.maximum(np.log(lift) - settings.min_evidence, 0),
            "paired": neg_counts + pos_counts >= settings.min_texts,
        }
    )
    return terms[terms["paired"] | (terms["evidence"] > 0)]
