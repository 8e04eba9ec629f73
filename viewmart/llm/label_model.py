"""Estimate the accuracy of voters (labelling functions) without labelled data.

Each voter votes yes (1), votes no (-1) or abstains (0) on an item whose true class is latent.
Expectation-maximisation estimates the voters' accuracies from their agreement, as in Dawid and
Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm" (1979).
Fitting needs only the count of each vote pattern, and ``n`` voters produce at most ``3 ** n``.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

YES, ABSTAIN, NO = 1, 0, -1

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100_000


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of yes, and each voter's accuracy on yes items and on no items."""

    prior: float
    accuracy_on_yes: tuple[float, ...]
    accuracy_on_no: tuple[float, ...]

    @classmethod
    def uniform(
        cls, n_voters: int, prior: float, on_yes: float, on_no: float
    ) -> "LabelModel":
        """Create a model in which all voters have the same accuracies."""
        return cls(prior, (on_yes,) * n_voters, (on_no,) * n_voters)

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of yes for each row of votes."""
        yes_weights, no_weights = self._weights()
        log_odds = (
            self._prior_log_odds()
            + (votes == YES) @ yes_weights
            + (votes == NO) @ no_weights
        )
        return 1 / (1 + np.exp(-log_odds))

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability of yes as a column expression."""
        log_odds = lit(self._prior_log_odds())
        for vote, yes_weight, no_weight in zip(votes, *self._weights(), strict=True):
            log_odds += (
                when(vote == YES, float(yes_weight))
                .when(vote == NO, float(no_weight))
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def fitted(
        self,
        pattern_counts: Mapping[tuple[int, ...], int],
        prior_strength: float = 20.0,
    ) -> "LabelModel":
        """Fit a new model to the vote pattern counts with EM, initialised from this model.

        This model also acts as a prior worth ``prior_strength`` pseudo-observations, which prevents
        extreme estimates on small inputs. Voters are constrained to be no worse than chance, so a
        no vote never increases a posterior.
        """
        if not pattern_counts:
            return self
        votes, counts = (
            np.array(part) for part in zip(*sorted(pattern_counts.items()), strict=True)
        )
        voted_yes = votes == YES
        voted_no = votes == NO
        voted = votes != ABSTAIN

        def smoothed_rate(successes, trials, prior_mean):
            return (successes + prior_strength * np.asarray(prior_mean)) / (
                trials + prior_strength
            )

        posterior = self.probabilities(votes)
        for _ in range(_MAX_ITERATIONS):
            yes_counts = counts * posterior
            no_counts = counts * (1 - posterior)
            on_yes = smoothed_rate(
                yes_counts @ voted_yes, yes_counts @ voted, self.accuracy_on_yes
            )
            on_no = np.maximum(
                smoothed_rate(
                    no_counts @ voted_no, no_counts @ voted, self.accuracy_on_no
                ),
                1 - on_yes,
            )
            prior = float(smoothed_rate(yes_counts.sum(), counts.sum(), self.prior))
            model = LabelModel(prior, tuple(on_yes.tolist()), tuple(on_no.tolist()))
            previous_posterior = posterior
            posterior = model.probabilities(votes)
            if np.abs(posterior - previous_posterior).max() < _TOLERANCE:
                return model
        raise ArithmeticError("the voters' accuracies did not converge")

    def _prior_log_odds(self) -> float:
        return math.log(self.prior / (1 - self.prior))

    def _weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each voter's log-likelihood ratios for a yes vote and for a no vote."""
        on_yes = np.array(self.accuracy_on_yes)
        on_no = np.array(self.accuracy_on_no)
        return np.log(on_yes / (1 - on_no)), np.log((1 - on_yes) / on_no)
