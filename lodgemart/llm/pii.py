"""PII detection by weak supervision, using only built-in Spark functions.

Permissive patterns generate candidate spans, and regex, gazetteer and context labelers vote on
each. Labeler reliability is estimated from vote agreement across the corpus, and the resulting
labels train the final classifier. Texts are read once and never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm import weak_supervision
from lodgemart.llm.pii_rules import BASE_KINDS, KINDS, NON_PII_CUES, PiiKind, any_of
from lodgemart.llm.spans import find_matches
from lodgemart.sources.scratch import materialize

# Prior reliability of each labeler, in the same order as the votes array.
ASSUMED_RELIABILITY = {"regex": 0.8, "gazetteer": 0.75, "context": 0.9}
# Classifier features in addition to the votes, as (match field, regex) pairs.
FEATURE_PATTERNS = (
    ("before", r"[\p{L}\p{N}_/=]\z"),
    ("before", r"(?:\A|\n|[.!?] )\z"),
    ("before", r": ?\z"),
    ("after", r"\A[\p{L}\p{N}_/=]"),
    ("value", r"[ .-]"),
    ("value", r"(.)\1{3}"),
)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _labeler_votes(match: Column, kind: PiiKind) -> Column:
    value, before = match["value"], match["before"]
    has_pii_cue = before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{kind.cues})(?!\p{{L}})[^\n\d]{{0,16}}\z"
    )
    has_non_pii_cue = before.rlike(
        rf"(?i)\b{any_of(NON_PII_CUES)}(?: no| number)?[ .:#]*\z"
    )
    return F.array(
        F.coalesce(kind.well_formed(value).cast("int") * 2 - 1, F.lit(0)),
        _vote(value.rlike(kind.known), value.rlike(kind.excluded)),
        _vote(has_pii_cue, has_non_pii_cue),
    )


def _find_candidates(text: Column, kind: PiiKind) -> Column:
    return F.transform(
        find_matches(text, kind.pattern),
        lambda match: F.struct(
            match["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            match["end"].alias("end"),
            _labeler_votes(match, kind).alias("votes"),
            F.array(
                *(match[field].rlike(pattern) for field, pattern in FEATURE_PATTERNS)
            ).alias("traits"),
        ),
    )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``candidates``, with their labeler votes and features."""
    text = F.col("text")
    hints = {kind.hint: f"may_hold_{kind.name}" for kind in KINDS}
    flagged = docs.select(
        "doc_id", text, *(text.rlike(h).alias(name) for h, name in hints.items())
    )
    candidates = [
        _find_candidates(F.when(F.col(hints[kind.hint]), text), kind) for kind in KINDS
    ]
    return flagged.select(
        "doc_id", F.sort_array(F.concat(*candidates)).alias("candidates")
    )


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the ``doc_id`` and detected PII ``spans`` for each row of ``docs``.

    A span has a ``kind`` and the classifier's ``probability``. Matches of a base kind (e-mail, IP
    address, card, international phone) are reported if and only if they are well formed. Other
    candidates are reported if they have at least one positive vote and their probability exceeds
    ``threshold``. Spans are sorted by start, then by kind, and may overlap.

    Null and empty texts have no spans. Duplicate rows are preserved, and each contributes to
    training. Other columns are ignored, and empty input produces empty output.
    """
    labelled = materialize(label_candidates(docs))
    counts = (
        labelled.select(F.inline("candidates"))
        .groupBy("kind", "votes", "traits")
        .count()
    )
    # The number of distinct patterns has a fixed bound in the thousands, regardless of corpus size.
    pattern_counts = materialize(counts.repartition(1)).coalesce(1)
    priors = list(ASSUMED_RELIABILITY.values())
    reliabilities = weak_supervision.estimate_reliabilities(pattern_counts, priors)
    weights = weak_supervision.train_classifier(pattern_counts, reliabilities)

    def should_report(candidate: Column) -> Column:
        votes = candidate["votes"]
        is_likely = weak_supervision.probability(candidate, weights) > threshold
        is_base_kind = candidate["kind"] < len(BASE_KINDS)
        return F.when(is_base_kind, votes[0] > 0).otherwise(
            F.array_contains(votes, 1) & is_likely
        )

    def to_span(candidate: Column) -> Column:
        return F.struct(
            F.lit([kind.name for kind in KINDS])[candidate["kind"]].alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            weak_supervision.probability(candidate, weights).alias("probability"),
        )

    spans = F.transform(F.filter("candidates", should_report), to_span)
    return labelled.select("doc_id", spans.alias("spans"))
