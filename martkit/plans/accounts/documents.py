"""Transformations for accounts stored as rows of `email` and a JSON `doc`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from martkit.functions.json import json_set, json_text, json_value, parse_exact, render
from martkit.operators.relational import update_where
from martkit.sources.warehouse import Warehouse

ACCOUNTS = "data_catalog.accounts"

# The email prefix that identifies administrators, and the marker that locks an account until
# its owner sets a new password.
ADMIN_PREFIX = "admin@"
RESET_MARKER = "reset-required"

# JSON paths of the password and of the fields included in an access review.
PASSWORD_PATH = ("authenticationMechanism", "config", "password")
REVIEW_PATHS = {
    "user_name": ("name",),
    "display_name": ("displayName",),
    "is_bot": ("isBot",),
    "auth_type": ("authenticationMechanism", "authType"),
}


def extract_fields(
    accounts: DataFrame, paths: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract each JSON path in `paths` into a string column, parsing the document only once."""
    fields = {name: json_text(col("_parsed"), path) for name, path in paths.items()}
    parsed = accounts.withColumn("_parsed", _parse_doc())
    return parsed.withColumns(fields).drop("_parsed")


def build_access_review(accounts: DataFrame) -> DataFrame:
    """Return each account's identity fields and authentication type as string columns."""
    return extract_fields(accounts, REVIEW_PATHS).drop("doc")


def set_passwords(accounts: DataFrame, password: Column) -> DataFrame:
    """Set `password` in each document where its parent path exists, flagging those as `applied`."""
    return accounts.withColumn("changed", _doc_with_password(password)).selectExpr(
        "email", "coalesce(changed, doc) AS doc", "changed IS NOT NULL AS applied"
    )


def reset_passwords(
    warehouse: Warehouse, condition: Column, password: Column
) -> DataFrame:
    """Set `password` on stored accounts matching `condition` and return the matched accounts.

    The value is stored as is, so pass a hash or a marker. The whole table is overwritten, and a
    failure leaves the existing table intact.
    """
    updated, matched = update_where(
        warehouse.read(ACCOUNTS),
        condition,
        {"doc": coalesce(_doc_with_password(password), "doc")},
        returning=["email", "doc"],
    )
    warehouse.replace(ACCOUNTS, updated)
    report_paths = {
        "user_name": REVIEW_PATHS["user_name"],
        "password_text": PASSWORD_PATH,
    }
    return extract_fields(matched, report_paths).drop("doc")


def _parse_doc() -> Column:
    return parse_exact(col("doc"), name=col("email"))


def _doc_with_password(password: Column) -> Column:
    return render(json_set(_parse_doc(), PASSWORD_PATH, json_value(password)))
