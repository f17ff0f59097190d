"""Login and access-denied events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.json import Flag, TextBefore, Time
from logloom.messages import UNSET_DATE, Kind, Service
from logloom.plans.entries import entries, all_not_null
from logloom.session import get_service

# Fields of a login's Attestation elements that describe access to identified data.
APPROVAL_FIELDS = {
    "is_identified": Flag("IsIdentified"),
    "expires": Time("Documentation.ExpirationDate"),
}

# Sentinel timestamp for an unset date in an attestation.
NO_EXPIRY = f"TIMESTAMP_NTZ '{UNSET_DATE}'"


def refused_user_field(service: Service) -> TextBefore:
    """Return the field that extracts the user name from an access-denied error."""
    return TextBefore("Error", service.refusal_phrase)


def refusals(log: DataFrame) -> DataFrame:
    """Return lowercase refused_user and logged_at for timestamped denials that name a user."""
    user_field = refused_user_field(get_service(log.sparkSession))
    return (
        entries(
            log.filter(all_not_null("logged_at")), Kind.UNAUTHORIZED, name=user_field
        )
        .select(F.lower("name").alias("refused_user"), "logged_at")
        .filter(F.col("refused_user") != "")
    )
