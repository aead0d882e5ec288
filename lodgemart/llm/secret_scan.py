"""Secret scanning by ownership frequency, using only built-in Spark functions.

A real credential is confined to one owner, however often that owner copies it, whereas a value
shared by many owners was copied from documentation. Each candidate is therefore hashed and
classified by how many repositories and owners share its hash. Only hashes are stored or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.spans import find_matches, let, redact
from lodgemart.operators.merge import join_with_bloom_filter
from lodgemart.operators.skew import get_shuffle_partitions, skew_join
from lodgemart.sources.scratch import materialize

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
LIVE = "live"


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret.

    The secret is a match of ``pattern`` with the ``label`` prefix stripped, and must match
    ``needs``. Texts that do not contain the literal ``hint`` are skipped.
    """

    kind: str
    pattern: str
    hint: str = ""
    label: str = ""
    needs: str = ""


_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
BASE_RULES = (
    Rule(
        "assign", _ASSIGNMENT + r"[A-Za-z0-9+/_.=-]+", label=_ASSIGNMENT, needs="^.{12}"
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}+", hint="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}+"),
)
# Published token formats, passwords in URLs, and unlabelled mixed-case alphanumeric strings.
FURTHER_RULES = (
    Rule("vendor", r"(?:gh[pousr]|[sr]k_live|npm|hf)_[A-Za-z0-9]{24,}+", hint="_"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}+", hint="xox"),
    Rule("cloud", r"AIza[\w-]{35}", hint="AIza"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{16,}+", hint="eyJ"),
    Rule(
        "bearer",
        r"Bearer [\w.~+/=-]{20,}+",
        hint="Bearer ",
        label="Bearer ",
        needs="[0-9]",
    ),
    Rule("url", r"://[^\s/:@]++:[^\s/@]{6,}+(?=@)", hint="://", label="://[^:]++:"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]{64,}+-----END [A-Z ]*KEY-----",
        hint="PRIVATE KEY",
    ),
    Rule(
        "opaque",
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9]{32,64}+(?![A-Za-z0-9+/])",
        needs=r"^(?=.*[a-z])(?=.*[A-Z])(?:\D*+\d++){3}",
    ),
)
RULES = BASE_RULES + FURTHER_RULES
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

# Common placeholder values used instead of a real secret.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{5}|0{8}|12345678"
_MIN_DISTINCT_CHARS = 5


def _looks_live(secret: Column) -> Column:
    num_distinct_chars = F.size(F.array_distinct(F.split(secret, "")))
    return (num_distinct_chars >= _MIN_DISTINCT_CHARS) & ~secret.rlike(
        _PLACEHOLDER_PATTERN
    )


def _find_candidates(text: Column, rule: Rule) -> Column:
    def build_candidate(match: Column, secret: Column) -> Column:
        candidate = F.struct(
            match["start"].alias("start"),
            F.lit(RULES.index(rule)).alias("rule"),
            match["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.unhex(F.sha2(secret, 256)).alias("secret_hash"),
            _looks_live(secret).alias("looks_live"),
        )
        return F.when(secret.rlike(rule.needs), candidate)

    def parse_match(match: Column) -> Column:
        stripped_value = F.regexp_replace(match["value"], f"^{rule.label}", "")
        return let(stripped_value, lambda secret: build_candidate(match, secret))

    matches = find_matches(F.when(text.contains(rule.hint), text), rule.pattern)
    return F.filter(
        F.transform(matches, parse_match), lambda candidate: candidate.isNotNull()
    )


def compute_ownership_counts(candidates_df: DataFrame) -> DataFrame:
    """Count the distinct ``repositories`` and ``owners`` for each ``secret_hash``.

    Each level is partially aggregated before the shuffle, so a skewed hash or owner cannot
    overload a task.
    """
    distinct_df = candidates_df.select("secret_hash", "owner", "repository").distinct()
    repo_counts_df = distinct_df.groupBy("secret_hash", "owner").count()
    return repo_counts_df.groupBy("secret_hash").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )


def _with_ownership_counts(candidates_df: DataFrame) -> DataFrame:
    """Add ownership counts via a salted join, replicating them only to the salts each hash uses."""
    salted_df = candidates_df.withColumn(
        "salt",
        F.pmod(
            F.xxhash64("row", "start"),
            get_shuffle_partitions(candidates_df.sparkSession),
        ),
    )
    counts_df = (
        salted_df.select("secret_hash", "salt")
        .distinct()
        .join(compute_ownership_counts(salted_df), "secret_hash")
    )
    return salted_df.join(counts_df, ["secret_hash", "salt"])


def scan_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Scan ``docs`` for secrets and return ``doc_id``, ``text_hash`` and ``findings`` per row.

    A finding is a span with its ``kind``, ``secret_hash``, ``repositories`` and ``owners`` counts,
    and ``verdict``. The verdict is ``example`` if the secret has at least ``min_example_owners``
    owners, or multiple owners across at least ``min_example_repositories`` repositories. Otherwise
    it is ``live``, unless the value looks like a ``placeholder``. Findings are sorted by start
    offset, then by position in :data:`RULES`, and may overlap.

    By default, each source is an owner and each document is a repository. Null owners count as one
    owner, and null repositories as one repository per owner. Null and empty texts have no findings.
    Duplicate rows each get a result but are counted once. Other columns are ignored, and empty
    input produces empty output.
    """
    input_df = docs.select("doc_id", "text", owner, repository)
    text = F.col("text")
    scanned_df = materialize(
        input_df.toDF("doc_id", "text", "owner", "repository").select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.xxhash64(text).alias("text_hash"),
            "owner",
            "repository",
            F.concat(*(_find_candidates(text, rule) for rule in RULES)).alias(
                "candidates"
            ),
        )
    )
    candidates_df = _with_ownership_counts(
        scanned_df.select("row", "owner", "repository", F.inline("candidates"))
    )
    owners = F.col("owners")
    repositories = F.col("repositories")
    is_example = (owners >= min_example_owners) | (
        (owners > 1) & (repositories >= min_example_repositories)
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("looks_live"), LIVE)
        .otherwise(PLACEHOLDER)
    )
    span_cols = ["start", "rule", "end", "kind"]
    finding = F.struct(
        *span_cols, "secret_hash", repositories, owners, verdict.alias("verdict")
    )
    findings_df = candidates_df.groupBy("row").agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )
    return scanned_df.join(findings_df, "row", "left").select(
        "doc_id", "text_hash", F.coalesce("findings", F.array()).alias("findings")
    )


def filter_by_verdict(findings: Column | str, verdict: str) -> Column:
    """Return the findings with the given verdict."""
    return F.filter(findings, lambda finding: finding["verdict"] == verdict)


def redact_secrets(
    docs: DataFrame, scan_df: DataFrame, marker: str = "[SECRET]"
) -> DataFrame:
    """Return ``docs`` with each live secret found in ``scan_df`` replaced by ``marker``.

    All rows and columns are preserved, and examples and placeholders are not redacted. ``n_chars``,
    if present, is recomputed for redacted texts. Texts with no live secret usually avoid a shuffle.
    """
    live_df = scan_df.select(
        "doc_id", "text_hash", filter_by_verdict("findings", LIVE).alias("spans")
    )
    live_df = materialize(live_df.filter(F.size("spans") > 0).distinct())
    text, spans = F.col("row.text"), F.col("spans")

    def with_spans(df: DataFrame) -> DataFrame:
        # Struct fields compare null-safely, so rows with a null doc_id still join to their spans.
        join_key = F.struct("doc_id", F.xxhash64(text).alias("text_hash"))
        spans_df = live_df.select(F.struct("doc_id", "text_hash").alias("key"), spans)
        return skew_join(
            df.drop("spans").withColumn("key", join_key), spans_df, ["key"]
        ).drop("key")

    null_spans = F.lit(None).cast(live_df.schema["spans"].dataType)
    rows_df = docs.select(
        "doc_id", F.struct("*").alias("row"), null_spans.alias("spans")
    )
    redacted = redact(text, spans, marker)
    updated_cols = {
        "text": redacted,
        "n_chars": F.when(spans.isNull(), F.col("row.n_chars")).otherwise(
            F.length(redacted)
        ),
    }
    output_cols = [
        updated_cols.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    ]
    return join_with_bloom_filter(rows_df, live_df, ["doc_id"], with_spans).select(
        output_cols
    )
