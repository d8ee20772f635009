"""Entry points that run the account jobs on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from martkit.functions.json import allow_duplicate_keys
from martkit.operators.relational import repartition_if_small
from martkit.plans.accounts import documents
from martkit.sources.tables import read_source
from martkit.sources.warehouse import Warehouse


def access_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's user name, display name, bot flag and authentication type."""
    return documents.build_access_review(_read_accounts(spark, folder))


def accounts_marked_for_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Set each password to a per-account reset marker and read it back as `password_text`."""
    updated = documents.set_passwords(
        _read_accounts(spark, folder), concat(lit("reset:"), "email")
    )
    return documents.extract_fields(updated, {"password_text": documents.PASSWORD_PATH})


def reset_administrators(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the stored passwords of all administrators and return the matched accounts."""
    allow_duplicate_keys(spark)
    warehouse = Warehouse.scratch(spark)
    warehouse.attach_source(documents.ACCOUNTS, folder, "catalog_users")
    is_admin = col("email").startswith(documents.ADMIN_PREFIX)
    return documents.reset_passwords(warehouse, is_admin, lit(documents.RESET_MARKER))


def _read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    allow_duplicate_keys(spark)
    return repartition_if_small(read_source(spark, folder, "catalog_users"))
