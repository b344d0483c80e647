"""Canonical values and normalization for statuses, currencies and devices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.text import (
    normalize_code,
    as_column,
    lookup_value,
    replace_aliases,
    trim,
)

USD = "USD"
UNKNOWN_ID = "UNKNOWN"
UNKNOWN_DEVICE = "unknown"

# Abbreviations used in the feeds, mapped to the canonical processing status.
STATUS_CODES = {
    "VAL": "VALIDATED",
    "VALID": "VALIDATED",
    "PUB": "PUBLISHED",
    "RCV": "RECEIVED",
    "RECV": "RECEIVED",
    "ENR": "ENRICHED",
    "QRN": "QUARANTINED",
    "QUAR": "QUARANTINED",
}
# Processing statuses that mark a record as healthy or quarantined.
HEALTHY_STATUSES = ("RECEIVED", "VALIDATED", "ENRICHED", "PUBLISHED", "PROCESSED")
QUARANTINE_CODES = ("QUARANTINED", "QUAR", "QRN", "ERROR")

# Device aliases and typos seen in the feeds, mapped to the canonical device.
DEVICE_ALIASES = {
    "mobile": "mobile",
    "moblie": "mobile",
    "mobil": "mobile",
    "phone": "mobile",
    "ph0ne": "mobile",
    "desktop": "desktop",
    "deskotp": "desktop",
    "tablet": "tablet",
    "tv": "tv",
}
DEVICES = ("mobile", "desktop", "tablet", "tv")
ALLOWED_DEVICES = (*DEVICES, UNKNOWN_DEVICE)


def is_one_of(value: Column | str, allowed: tuple[str, ...]) -> Column:
    """Return whether the value exactly matches an allowed value. Null input returns false."""
    return F.coalesce(as_column(value).isin(*allowed), F.lit(False))


def normalize_status(status: Column | str) -> Column:
    """Trim and uppercase a processing status, and expand known abbreviations."""
    return _normalize_if_needed(
        status, HEALTHY_STATUSES, replace_aliases(normalize_code(status), STATUS_CODES)
    )


def is_quarantine_code(status: Column | str) -> Column:
    """Return whether the status is a quarantine code, without normalizing it first."""
    return is_one_of(status, QUARANTINE_CODES)


def normalize_currency(currency: Column | str) -> Column:
    """Trim and uppercase a currency code."""
    return _normalize_if_needed(currency, (USD,), normalize_code(currency))


def normalize_device_text(device: Column | str) -> Column:
    """Trim and lowercase a device name to match the keys of ``DEVICE_ALIASES``."""
    return F.lower(trim(device))


def normalize_device(device: Column | str) -> Column:
    """Map a device name to its canonical value, or ``unknown`` if it is not recognized."""
    canonical = _normalize_if_needed(
        device, DEVICES, lookup_value(normalize_device_text(device), DEVICE_ALIASES)
    )
    return F.coalesce(canonical, F.lit(UNKNOWN_DEVICE))


def _normalize_if_needed(
    label: Column | str, canonical_labels: tuple[str, ...], normalized: Column
) -> Column:
    """Pass canonical labels through, evaluating ``normalized`` only for the few that need it."""
    label = as_column(label)
    return F.when(label.isin(*canonical_labels), label).otherwise(normalized)
