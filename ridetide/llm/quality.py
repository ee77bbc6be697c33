"""Quality filtering by weak supervision: rules vote, and their accuracies are learned from the corpus itself.

Each rule votes good, votes bad, or abstains. No labels are needed: expectation-maximisation (Dawid and Skene,
1979) estimates each rule's per-class accuracy from the agreement between rules. Documents are then filtered on
their posterior probability, so one unreliable rule cannot reject a document that the others accept.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.llm.tables import save_result
from ridetide.llm.text_counts import compute_text_metrics

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# The corpus is aggregated to counts of distinct vote patterns, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 13


@dataclass(frozen=True)
class LabellingRule:
    """A rule that votes on the ratio of two text metrics: positive within ``sound``, negative outside ``tolerable``."""

    name: str
    count: str
    per: str
    sound: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return 1 (good), -1 (bad), or 0 (abstain) if the ratio is between the two ranges or the text is too short."""
        ratio = F.when(
            F.col("n_words") >= MIN_WORDS, F.try_divide(self.count, self.per)
        )
        return (
            F.when(ratio.between(*self.sound), 1)
            .when(~ratio.between(*self.tolerable), -1)
            .otherwise(0)
        )


DEFAULT_RULES = (
    LabellingRule(
        "word_length", "word_chars", "n_words", sound=(3, 8), tolerable=(2.5, 12)
    ),
    LabellingRule(
        "symbols", "n_symbols", "n_words", sound=(0, 0.03), tolerable=(0, 0.1)
    ),
    LabellingRule(
        "letters", "n_letters", "word_chars", sound=(0.9, 1), tolerable=(0.8, 1)
    ),
    LabellingRule(
        "capitals", "n_capitals", "n_letters", sound=(0, 0.15), tolerable=(0, 0.4)
    ),
    LabellingRule(
        "punctuation_runs",
        "n_doubled_marks",
        "n_words",
        sound=(0, 0.05),
        tolerable=(0, 0.2),
    ),
    LabellingRule(
        "lettered_words",
        "n_lettered_words",
        "n_words",
        sound=(0.9, 1),
        tolerable=(0.8, 1),
    ),
    LabellingRule(
        "plain_words", "n_plain_words", "n_words", sound=(0.8, 1), tolerable=(0.65, 1)
    ),
    LabellingRule(
        "short_words",
        "n_short_words",
        "n_words",
        sound=(0.12, 0.7),
        tolerable=(0.06, 0.85),
    ),
    LabellingRule(
        "top_word", "n_top_word", "n_words", sound=(0, 0.15), tolerable=(0, 0.25)
    ),
    LabellingRule(
        "vocabulary", "n_distinct_words", "n_words", sound=(0.25, 1), tolerable=(0.1, 1)
    ),
    LabellingRule(
        "repeated_passages",
        "n_repeat_words",
        "n_words",
        sound=(0, 0.1),
        tolerable=(0, 0.2),
    ),
    LabellingRule(
        "repeated_lines", "n_dup_lines", "n_lines", sound=(0, 0.1), tolerable=(0, 0.3)
    ),
    LabellingRule(
        "line_length", "n_words", "n_lines", sound=(8, inf), tolerable=(3, inf)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy when it votes on good and on bad documents."""

    prior: float
    on_sound: tuple[float, ...]
    on_junk: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(log(self.prior / (1 - self.prior)))
        for rule_idx, (sensitivity, specificity) in enumerate(
            zip(self.on_sound, self.on_junk)
        ):
            weights = [
                log((1 - sensitivity) / specificity),
                0.0,
                log(sensitivity / (1 - specificity)),
            ]
            log_odds += F.get(F.lit(weights), votes[rule_idx] + 1)
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    votes_df: DataFrame, n_rules: int, max_iter: int = 500
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` of all documents.

    Spark counts the vote patterns in one pass; these counts are sufficient statistics for expectation-maximisation.
    Every estimate has a weak prior, so the rules are trusted by default on a small corpus or one with no bad documents.
    """
    if n_rules > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules are supported, not {n_rules}.")
    patterns = votes_df.groupBy("votes").count().toArrow()
    votes = patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_rules)
    counts = patterns["count"].to_numpy() * votes.any(axis=1)
    positive, negative = votes > 0, votes < 0

    posterior = 0.5 ** np.square(negative.sum(axis=1))
    for _ in range(max_iter):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        prior = (good_counts.sum() + 16) / (counts.sum() + 20)
        sensitivity = (good_counts @ positive + 19.6) / (
            good_counts @ (positive | negative) + 20
        )
        specificity = (bad_counts @ negative + 6) / (
            bad_counts @ (positive | negative) + 20
        )
        # A rule may be uninformative, but its negative vote must never increase a document's score.
        specificity = np.maximum(specificity, 1 - sensitivity)

        log_ratio = positive @ np.log(
            sensitivity / (1 - specificity)
        ) + negative @ np.log((1 - sensitivity) / specificity)
        posterior, prev_posterior = (
            1 / (1 + np.exp(-log_ratio) * (1 - prior) / prior),
            posterior,
        )
        if np.allclose(posterior, prev_posterior, rtol=0, atol=1e-10):
            break
    return LabelModel(
        float(prior), tuple(sensitivity.tolist()), tuple(specificity.tolist())
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = DEFAULT_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's text metrics, ``votes``, posterior ``quality``, ``base_failed`` and ``kept``.

    A text fails the base checks if it has fewer than 20 words or over 30% of its words are in repeated passages.
    Otherwise it is kept if its quality is at least ``threshold``. Null text has no words, so every rule abstains
    and its quality equals the prior. Duplicate rows get the same score, and each one contributes to the fit.
    """
    votes_df = save_result(compute_text_metrics(docs)).withColumn(
        "votes", F.array(*[rule.vote() for rule in rules])
    )
    model = fit_label_model(votes_df, len(rules))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    scored_df = votes_df.withColumns(
        {"quality": model.probability(F.col("votes")), "base_failed": base_failed}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )
