"""Train a span classifier with weak supervision from noisy labeler votes (Ratner et al., 2016).

A candidate has a numeric ``kind``, ``votes`` (1 positive, -1 negative or 0 abstain, per labeler)
and ``traits`` (boolean features). Candidates that match on all three are grouped into one pattern
with a ``count``. Regardless of corpus size there are at most kinds x 3^labelers x 2^traits
patterns, and they are sufficient to fit both the label model and the classifier.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.spans import let
from lodgemart.sources.scratch import materialize

# Weight of a labeler's prior reliability, as a pseudo-count of votes.
PRIOR_VOTES = 10
# Assume labelers are better than chance, which prevents label switching.
RELIABILITY_RANGE = (0.55, 0.99)
# Soft label for a candidate on which every labeler abstains.
ALL_ABSTAIN_LABEL = 0.05
# Sample weight for copies with one vote masked, which teach the model to fall back on traits.
MASKED_VOTE_WEIGHT = 0.1
L2_PENALTY = 0.01
EM_STEPS = 500
MAX_NEWTON_STEPS = 30
NEWTON_TOLERANCE = 0.01


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _array_literal(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.ravel().tolist())), "array<double>")


def _count_votes(votes: Column | str) -> Column:
    return F.size(F.array_remove(votes, 0))


def posterior(votes: Column | str, reliabilities: Column) -> Column:
    """Return P(positive | votes), assuming independent labeler errors and a uniform class prior."""
    weighted_votes = F.zip_with(
        votes, reliabilities, lambda vote, r: vote * F.log(r / (1 - r))
    )
    return _sigmoid(_array_sum(weighted_votes))


def estimate_reliabilities(
    patterns_df: DataFrame, prior_reliabilities: Sequence[float]
) -> DataFrame:
    """Estimate each labeler's accuracy per ``kind``, returned as ``reliabilities``.

    Expectation-maximisation runs as a single expression over each kind's few vote combinations.
    Only candidates with multiple votes are used, because the likelihood of a single vote does not
    depend on reliability.
    """
    lower, upper = map(F.lit, RELIABILITY_RANGE)

    def m_step(probs: Column, prior: Column, labeler_idx: Column) -> Column:
        def expected_correct(tally: Column, prob: Column) -> Column:
            vote = tally["votes"][labeler_idx]
            return tally["count"] * F.when(vote > 0, prob).when(
                vote < 0, 1 - prob
            ).otherwise(0)

        vote_counts = F.transform(
            "tallies", lambda tally: tally["count"] * F.abs(tally["votes"][labeler_idx])
        )
        num_correct = prior * PRIOR_VOTES + _array_sum(
            F.zip_with("tallies", probs, expected_correct)
        )
        return F.least(
            F.greatest(num_correct / (PRIOR_VOTES + _array_sum(vote_counts)), lower),
            upper,
        )

    def em_step(current: Column, _: Column) -> Column:
        posteriors = F.transform(
            "tallies", lambda tally: posterior(tally["votes"], current)
        )
        return let(
            posteriors,
            lambda probs: F.transform(priors, lambda p, i: m_step(probs, p, i)),
        )

    priors = F.lit(list(prior_reliabilities))
    iterations = F.sequence(F.lit(1), F.lit(EM_STEPS))
    multi_vote_tally = F.when(_count_votes("votes") > 1, F.struct("votes", "count"))
    return (
        patterns_df.groupBy("kind", "votes")
        .agg(F.sum("count").alias("count"))
        .groupBy("kind")
        .agg(F.sort_array(F.collect_list(multi_vote_tally)).alias("tallies"))
        .select("kind", F.aggregate(iterations, priors, em_step).alias("reliabilities"))
    )


def _feature_indices(kind: Column, votes: Column, traits: Column) -> Column:
    """Return the active feature indices. Each kind has its own bias, vote and trait features."""
    flags = F.concat(
        F.array(F.lit(True)),
        F.transform(votes, lambda vote: vote > 0),
        F.transform(votes, lambda vote: vote < 0),
        traits,
    )
    offset = kind * (1 + 2 * F.size(votes) + F.size(traits))
    indices = F.transform(flags, lambda is_active, i: F.when(is_active, offset + i))
    return F.filter(indices, lambda idx: idx.isNotNull())


def _predict(features: Column, weights: np.ndarray) -> Column:
    weights_array = _array_literal(weights)
    return _sigmoid(
        _array_sum(F.transform(features, lambda feature: weights_array[feature]))
    )


def probability(candidate: Column, weights: np.ndarray) -> Column:
    """Return the trained classifier's predicted probability for a candidate."""
    return _predict(
        _feature_indices(candidate["kind"], candidate["votes"], candidate["traits"]),
        weights,
    )


def _build_training_examples(
    patterns_df: DataFrame, reliabilities_df: DataFrame
) -> DataFrame:
    num_votes = _count_votes("votes")
    masked_idx = F.col("hidden")
    augmented_df = (
        patterns_df.join(reliabilities_df, "kind")
        .withColumn("hidden", F.explode(F.sequence(F.lit(-1), F.size("votes") - 1)))
        .filter(
            (masked_idx < 0) | ((num_votes > 1) & (F.get("votes", masked_idx) != 0))
        )
    )
    label = F.when(num_votes > 0, posterior("votes", F.col("reliabilities"))).otherwise(
        ALL_ABSTAIN_LABEL
    )
    masked_votes = F.transform(
        "votes", lambda vote, i: F.when(i == masked_idx, 0).otherwise(vote)
    )
    return augmented_df.select(
        _feature_indices(F.col("kind"), masked_votes, F.col("traits")).alias(
            "features"
        ),
        label.alias("label"),
        (
            F.col("count") * F.when(masked_idx < 0, 1.0).otherwise(MASKED_VOTE_WEIGHT)
        ).alias("weight"),
    )


def train_classifier(patterns_df: DataFrame, reliabilities_df: DataFrame) -> np.ndarray:
    """Fit a logistic regression to the posterior labels by Newton's method and return its weights.

    Each iteration computes the gradient and the Hessian in one Spark aggregation.
    """
    examples_df = materialize(
        _build_training_examples(patterns_df, reliabilities_df)
    ).coalesce(1)
    weights = np.zeros(
        1 + (examples_df.agg(F.max(F.array_max("features"))).first()[0] or 0)
    )
    pred = F.col("fit")
    sample_weight = F.col("weight")
    for _ in range(MAX_NEWTON_STEPS):
        derivatives_df = (
            examples_df.withColumn("fit", _predict(F.col("features"), weights))
            .withColumn("i", F.explode("features"))
            .withColumn("j", F.explode("features"))
            .groupBy("i", "j")
            .agg(
                F.sum(sample_weight * (pred - F.col("label"))),
                F.sum(sample_weight * pred * (1 - pred)),
            )
        )
        gradient = L2_PENALTY * weights
        hessian = L2_PENALTY * np.eye(len(weights))
        for i, j, gradient_term, hessian_term in derivatives_df.collect():
            gradient[i] += gradient_term if i == j else 0
            hessian[i, j] += hessian_term
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if np.abs(step).max() < NEWTON_TOLERANCE:
            break
    return weights
