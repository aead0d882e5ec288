"""Link customer ids by shared email addresses and phone numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.text import digits_of, has_text
from lodgemart.operators.components import connected_components
from lodgemart.operators.dedupe import top_n_per_group
from lodgemart.operators.frames import explode_records
from lodgemart.staging.layer import Staging

MIN_PHONE_DIGITS = 7
# Contacts shared by more ids than this are treated as front-desk placeholders, not personal ones.
MAX_IDS_PER_CONTACT = 5


def extract_profile_contacts(profiles: DataFrame) -> DataFrame:
    """Extract valid emails and phone numbers from staged profiles as ``kind`` and ``contact``."""
    digits = F.col("digits")
    contacts = {
        "email": F.when(F.col("is_email_valid"), F.col("email")),
        "phone": F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits),
    }
    exploded = explode_records(
        *[{"kind": F.lit(kind), "contact": value} for kind, value in contacts.items()]
    )
    return (
        profiles.withColumn("digits", digits_of("phone"))
        .select("customer_id", exploded)
        .filter(F.isnotnull("contact"))
    )


def group_personal_contacts(contacts: DataFrame) -> DataFrame:
    """Return the ``kind`` and sorted customer ``ids`` of each non-placeholder contact.

    Collects at most ``MAX_IDS_PER_CONTACT + 1`` ids per contact, enough to detect a placeholder.
    """
    contact_keys = ["kind", "contact"]
    return (
        top_n_per_group(
            contacts.distinct(),
            contact_keys,
            ["customer_id"],
            MAX_IDS_PER_CONTACT + 1,
            "place",
        )
        .groupBy(contact_keys)
        .agg(F.sort_array(F.collect_list("customer_id")).alias("ids"))
        .filter(F.size("ids") <= MAX_IDS_PER_CONTACT)
        .drop("contact")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids transitively linked by shared contacts, using the smallest as the cluster id."""
    return build_identity_clusters(Staging.of(spark, data_dir))


def build_identity_clusters(staging: Staging) -> DataFrame:
    """Return each ``customer_id`` with its ``cluster_id`` and ``cluster_size``."""
    profiles = staging.customers("customer_id", "email", "is_email_valid", "phone")
    contact_groups = group_personal_contacts(
        extract_profile_contacts(profiles.filter(has_text("customer_id")))
    )
    edges = contact_groups.select(
        F.col("ids")[0], F.explode(F.slice("ids", 2, MAX_IDS_PER_CONTACT))
    )
    clusters = connected_components(edges).withColumnRenamed("node", "customer_id")
    ids = staging.customers("customer_id").filter(has_text("customer_id")).distinct()
    return ids.join(clusters, "customer_id", "left").select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
