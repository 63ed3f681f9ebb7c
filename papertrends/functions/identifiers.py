"""Column expressions for DOIs, ISSNs and source-specific ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from papertrends.functions.missing import legacy_nan_to_null

_VERSION_SUFFIX = r"v[0-9]+\z"


def last_element(items: Column | str) -> Column:
    """Return the last element of an array, or null if the array is null or empty."""
    return F.try_element_at(items, F.lit(-1))


def resolve_work_doi(doi: Column | str, identifiers: Column | str) -> Column:
    """Return `doi` if non-null (even if empty), otherwise the last identifier of type 'DOI'."""
    last_doi = last_element(F.filter(identifiers, lambda item: item["type"] == "DOI"))
    return F.coalesce(doi, last_doi["identifier"])


def journal_issn(identifiers: Column | str) -> Column:
    """Extract the second ':'-separated field of the last identifier containing lowercase 'issn'."""
    last_issn = last_element(F.filter(identifiers, lambda item: item.contains("issn")))
    return F.get(F.split(last_issn, ":"), 1)


def normalize_issn(issn: str) -> Column:
    """Strip hyphens and leading zeros from an ISSN; null if missing or empty after stripping."""
    stripped = F.regexp_replace(legacy_nan_to_null(issn), r"^[0-]+|-", "")
    return F.nullif(stripped, F.lit(""))


def entry_id(url: Column | str) -> Column:
    """Return the versioned id after an entry URL's last '/abs/', falling back to the full URL."""
    return F.substring_index(url, "/abs/", -1)


def is_versioned(api_id: Column | str) -> Column:
    """Check whether an id has a version suffix such as 'v2'. Only preprint ids do."""
    return F.regexp_like(api_id, F.lit(_VERSION_SUFFIX))


def strip_version(api_id: Column | str) -> Column:
    """Strip the version suffix from an id. Return null for unversioned ids."""
    return F.when(is_versioned(api_id), F.regexp_replace(api_id, _VERSION_SUFFIX, ""))
