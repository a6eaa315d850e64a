"""Masked extracts of driver PII."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import masks
from fleetlake.sources.tables import load_table, load_tables, register_views

MASKED_PHONE_DIGITS = 5


def find_hash_collisions(drivers: DataFrame) -> DataFrame:
    """Return hashes shared by multiple addresses, with counts but without the raw addresses."""
    driver_addresses = (
        drivers.where(F.isnotnull("location"))
        .select("driver_id", masks.strip_blanks("location").alias("address"))
        .distinct()
    )
    return (
        driver_addresses.withColumn("location_hash", masks.hash_mask("address"))
        .groupBy("location_hash")
        .agg(
            F.count_distinct("address").alias("address_count"),
            F.count_distinct("driver_id").alias("driver_count"),
        )
        .where(F.col("address_count") > 1)
    )


def mask_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the mail provider in each driver's email address."""
    contacts = load_table(spark, data_dir, "driver_contacts")
    return contacts.select("driver_id", masks.email_mask("email").alias("email_masked"))


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize drivers' free-form phone numbers to digits only."""
    contacts = load_table(spark, data_dir, "driver_contacts")
    return contacts.select(
        "driver_id", masks.digits_only("phone").alias("phone_digits")
    )


def digest_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize driver ages with a deterministic digest for use in shared extracts."""
    contacts = load_table(spark, data_dir, "driver_contacts")
    return contacts.select("driver_id", masks.digest("age").alias("age_digest"))


def mask_phone_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize drivers' phone numbers and mask the last five digits."""
    masked = masks.suffix_mask("phone_digits", MASKED_PHONE_DIGITS)
    return normalize_phones(spark, data_dir).select(
        "driver_id", masked.alias("phone_masked")
    )


def sql_masked_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask contacts using the analyst-facing SQL functions `hashmask` and `rangemask`."""
    masks.register_masks(spark)
    register_views(driver_contacts=load_table(spark, data_dir, "driver_contacts"))
    return spark.sql("""
        SELECT driver_id,
               hashmask(email) AS email_hash,
               rangemask(phone, 4, 9, '*') AS phone_masked
        FROM driver_contacts
        """)


def address_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report address hash collisions, which analysts must not treat as a single household."""
    drivers, updates = load_tables(spark, data_dir, "drivers", "driver_updates")
    return find_hash_collisions(drivers.unionByName(updates.drop("run_date")))
