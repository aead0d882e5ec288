"""Unsupervised probabilistic record linkage based on Fellegi and Sunter (1969).

Blocking selects candidate pairs that share a personal contact, or a city and a similar name. Each
field of a pair agrees, disagrees or is missing. The model weighs the probability that a field
agrees for a true match (m) against the probability that it agrees by chance (u). For name, city and
nationality, u is the term frequency of the value, so a common name is weak evidence. The remaining
probabilities are estimated by expectation maximisation. Spark aggregates the pairs into a bounded
number of comparison patterns, and the model is fitted on their counts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.text import is_valid_email
from lodgemart.identity.contacts import (
    group_personal_contacts,
    extract_profile_contacts,
)
from lodgemart.identity.names import normalize_profiles, find_similar_name_pairs
from lodgemart.operators.components import connected_components
from lodgemart.operators.frames import union_all
from lodgemart.operators.lookups import join_lookup
from lodgemart.operators.skew import skew_join
from lodgemart.parallel import run_concurrently
from lodgemart.sources.scratch import materialize
from lodgemart.staging.layer import Staging

PROFILE_FIELDS = ("name", "city", "nationality")
CONTACT_FIELDS = ("email", "phone")
FIELDS = (*PROFILE_FIELDS, *CONTACT_FIELDS)
# Maximum edit distance between names, allowing one typo in each of the two registrations.
NAME_EDITS = 2
# Absolute discounting: raw counts overestimate rare values (Ney, Essen and Kneser, 1994).
COUNT_DISCOUNT = 0.75
MERGE_PROBABILITY = 0.9
EM_STEPS = 50


@dataclass(frozen=True)
class MatchModel:
    """Prior log odds that a random pair matches, and per-field agreement/disagreement weights."""

    prior: float
    if_same: Mapping[str, float]
    if_different: Mapping[str, float]

    def probability(self) -> Column:
        """Compute a pair's match probability from its ``same_<field>`` and ``rarity`` columns."""
        log_odds = self.prior + F.col("rarity")
        for field in FIELDS:
            agrees = F.col(f"same_{field}")
            weight = F.when(agrees, self.if_same[field]).when(
                ~agrees, self.if_different[field]
            )
            log_odds += weight.otherwise(0)
        return 1 / (1 + F.exp(-log_odds))


def fit_match_model(
    patterns: Sequence[Row], agreement_counts: Mapping[str, float], num_ids: int
) -> MatchModel:
    """Fit the model by EM from candidate pattern counts and per-field agreements over all pairs."""
    counts, rarity = (
        np.array([row[n] for row in patterns], float) for n in ("count", "rarity")
    )
    comparisons = np.array(
        [[row[f"same_{f}"] for f in FIELDS] for row in patterns], float
    )
    agrees, disagrees = (
        comparisons.reshape(-1, len(FIELDS)) == value for value in (1, 0)
    )
    total_pairs = max(num_ids * (num_ids - 1) / 2, 1)
    # The all-pairs totals count only exact name matches, so exclude fuzzy ones when comparing.
    agrees_exactly = agrees.copy()
    agrees_exactly[:, FIELDS.index("name")] = [
        bool(row.same_spelling) for row in patterns
    ]
    total_agreements = np.maximum(
        [agreement_counts.get(field, 0) for field in FIELDS], counts @ agrees_exactly
    )
    is_frequency_adjusted = np.isin(FIELDS, PROFILE_FIELDS)

    matches = counts * (agrees.sum(axis=1) > disagrees.sum(axis=1))
    for _ in range(EM_STEPS):
        non_matches = total_pairs - matches.sum()
        m_probs = (matches @ agrees + 1) / (matches @ (agrees | disagrees) + 2)
        chance_agreements = total_agreements - matches @ agrees_exactly + 1
        u_probs = np.minimum(chance_agreements / (non_matches + 2), m_probs)
        prior = math.log((matches.sum() + 1) / (non_matches + 1))
        # Rarity assumes every agreement is due to chance, so correct by the fraction that is.
        chance_fraction = chance_agreements / (total_agreements + 1)
        agree_weights = np.log(
            m_probs / np.where(is_frequency_adjusted, chance_fraction, u_probs)
        )
        disagree_weights = np.log((1 - m_probs) / (1 - u_probs))
        log_odds = (
            prior + rarity + agrees @ agree_weights + disagrees @ disagree_weights
        )
        matches = counts / (1 + np.exp(-log_odds))
    return MatchModel(
        prior,
        dict(zip(FIELDS, agree_weights.tolist())),
        dict(zip(FIELDS, disagree_weights.tolist())),
    )


def _get_ids_by_contact(staging: Staging, profiles: DataFrame) -> DataFrame:
    """Group known customer ids by personal contact, using all profiles and booking emails."""
    customers = staging.customers("customer_id", "email", "is_email_valid", "phone")
    booking_emails = (
        staging.bookings("customer_id", "customer_email")
        .filter(is_valid_email(F.col("customer_email")))
        .select("customer_id", F.lit("email"), "customer_email")
    )
    contacts = materialize(
        extract_profile_contacts(customers).union(booking_emails).distinct()
    )
    known_ids = profiles.select("customer_id")
    known_contacts = skew_join(contacts, known_ids, ["customer_id"], "left_semi")
    return materialize(group_personal_contacts(known_contacts))


def _value_counts(profiles: DataFrame) -> DataFrame:
    unpivoted = profiles.unpivot([], list(PROFILE_FIELDS), "field", "value")
    return materialize(unpivoted.dropna().groupBy("field", "value").count())


def _build_comparison_records(
    profiles: DataFrame, contact_groups: DataFrame, value_counts: DataFrame
) -> DataFrame:
    """Build each id's comparison record, representing contacts as hashes of their customer ids."""
    contacts = contact_groups.select(
        F.explode("ids").alias("customer_id"), "kind", "ids"
    )
    contact_hash = F.xxhash64("ids")
    contacts_by_customer = contacts.groupBy("customer_id").agg(
        *[
            F.sort_array(
                F.collect_set(F.when(F.col("kind") == kind, contact_hash))
            ).alias(kind)
            for kind in CONTACT_FIELDS
        ]
    )
    records = profiles
    for field in PROFILE_FIELDS:
        field_counts = value_counts.filter(F.col("field") == field).select(
            "value", "count"
        )
        records = join_lookup(
            records, field, field_counts, f"{field}_count", keys_like=profiles.select
        )
    return materialize(records.join(contacts_by_customer, "customer_id", "left"))


def _generate_candidate_pairs(
    records: DataFrame, contact_groups: DataFrame
) -> DataFrame:
    """Generate candidate pairs ``a`` < ``b`` that share a contact, or a city and a similar name.

    Ids with identical fields score the same against any other id. Each is therefore paired with
    the smallest id in its group, which represents the group in name matching. Every distinct
    comparison is still scored.
    """
    eligible = records.dropna(subset=["name", "city"]).withColumn(
        "alike", F.struct(*FIELDS)
    )
    representatives = materialize(
        eligible.groupBy("alike").agg(F.min("customer_id").alias("a"))
    )
    exact_pairs = skew_join(eligible, representatives, ["alike"], "inner").select(
        "a", "customer_id"
    )
    name_pairs = find_similar_name_pairs(
        representatives.select(F.col("a").alias("customer_id"), "alike.*")
    )
    contact_pairs = contact_groups.withColumn("a", F.explode("ids")).select(
        "a", F.explode("ids")
    )
    pairs = union_all(
        df.toDF("a", "b")
        for df in (exact_pairs, name_pairs.drop("distance"), contact_pairs)
    )
    return materialize(pairs.filter(F.col("a") < F.col("b")).distinct())


def _compare_pairs(
    candidates: DataFrame, records: DataFrame, non_null_counts: Mapping[str, int]
) -> DataFrame:
    """Compute per-field agreement flags and the ``rarity`` of shared profile values in log odds."""
    pairs = candidates
    records_by_id = records.select("customer_id", F.struct("*"))
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, side, records_by_id, f"of_{side}", keys_like=candidates.select
        )
    a, b = F.col("of_a"), F.col("of_b")

    def shares_contact(kind: str) -> Column:
        both_present = (F.size(a[kind]) > 0) & (F.size(b[kind]) > 0)
        return F.when(both_present, F.arrays_overlap(a[kind], b[kind]))

    agreements = {
        "name": F.levenshtein(a["name"], b["name"], NAME_EDITS) >= 0,
        "spelling": a["name"] == b["name"],
        "city": a["city"] == b["city"],
        "nationality": a["nationality"] == b["nationality"],
        **{kind: shares_contact(kind) for kind in CONTACT_FIELDS},
    }

    def compute_rarity(field: str) -> Column:
        count_col = f"{field}_count"
        other_count = (
            a[count_col] - 1 + F.when(a[field] != b[field], b[count_col]).otherwise(0)
        )
        u_prob = (other_count - COUNT_DISCOUNT) / non_null_counts.get(field, 1)
        return F.when(agreements[field], -F.log(u_prob)).otherwise(0)

    return pairs.select(
        F.col("a").alias("customer_a"),
        F.col("b").alias("customer_b"),
        *[agrees.alias(f"same_{field}") for field, agrees in agreements.items()],
        F.round(sum(map(compute_rarity, PROFILE_FIELDS)), 1).alias("rarity"),
    )


def _field_totals(value_counts: DataFrame, contact_groups: DataFrame) -> list[Row]:
    """Count non-null values (``filled``) and all agreeing pairs (``agreeing``) per ``field``."""
    sizes = value_counts.select("field", "count").union(
        contact_groups.select("kind", F.size("ids"))
    )
    size = F.col("count").cast("double")
    totals = F.sum("count").alias("filled"), F.sum(size * (size - 1) / 2).alias(
        "agreeing"
    )
    return sizes.groupBy("field").agg(*totals).collect()


def customer_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the match probability of customer id pairs and propose an id to merge them into.

    Returns one row per candidate pair with its comparison columns. ``merge_into`` is the smallest
    id in the connected component of matches, or null if the pair is below ``MERGE_PROBABILITY``.
    """
    staging = Staging.of(spark, data_dir)
    profiles = normalize_profiles(staging)
    contact_groups, value_counts = run_concurrently(
        spark,
        lambda: _get_ids_by_contact(staging, profiles),
        lambda: _value_counts(profiles),
    )
    records = _build_comparison_records(profiles, contact_groups, value_counts)
    totals = _field_totals(value_counts, contact_groups)
    non_null_counts, agreement_counts = (
        {row.field: row[name] for row in totals} for name in ("filled", "agreeing")
    )
    pairs = materialize(
        _compare_pairs(
            _generate_candidate_pairs(records, contact_groups), records, non_null_counts
        )
    )
    patterns = (
        pairs.groupBy(pairs.drop("customer_a", "customer_b").columns).count().collect()
    )
    model = fit_match_model(patterns, agreement_counts, profiles.count())

    scored = pairs.withColumn("match_probability", model.probability())
    is_match = F.col("match_probability") >= MERGE_PROBABILITY
    clusters = connected_components(
        scored.filter(is_match).select("customer_a", "customer_b")
    )
    clustered = join_lookup(
        scored, "customer_a", clusters.select("node", "component"), "merge_into"
    )
    return clustered.withColumn("merge_into", F.when(is_match, F.col("merge_into")))
