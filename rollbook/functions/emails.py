"""Email address repair and classification. Unless noted, values are not trimmed and matching is case-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import folded

# Major providers keyed by domain substring, then institutional domain suffixes,
# each in order of precedence, and the fallback label for all other domains.
MAJOR_PROVIDERS = {"gmail": "Gmail", "yahoo": "Yahoo", "hotmail": "Hotmail"}
INSTITUTION_SUFFIXES = (".edu", ".gov")
OTHER_PROVIDER = "Others"


def _has_more_at_signs_than(email: Column, threshold: int) -> Column:
    return F.substring_index(email, "@", threshold + 1) != email


def corrected_email(email: Column) -> Column:
    """Return the corrected address, or null if it cannot be repaired.

    With multiple ``@`` signs, the text between the last two is treated as a typo and removed
    (``ann@gma@gmail.com`` becomes ``ann@gmail.com``); a non-empty domain must remain.
    With a single ``@``, the address is returned unchanged if its domain contains a dot.
    """
    repaired = F.regexp_replace(email, r"@[^@]*+(?=@[^@]*+\z)", "")
    has_dotted_domain = email.contains("@") & F.substring_index(
        email, "@", -1
    ).contains(".")
    return F.when(
        _has_more_at_signs_than(email, 1), F.when(repaired.rlike("@[^@]"), repaired)
    ).when(has_dotted_domain, email)


def email_domain(corrected: Column) -> Column:
    """Extract the domain of a corrected address: the text after the first ``@``, up to the next ``@`` or the end."""
    return F.substring_index(F.substring_index(corrected, "@", 2), "@", -1)


def domain_provider(domain: Column) -> Column:
    """Classify a domain as a major provider, an institutional suffix such as ``.edu`` or ``.gov.uk``, or ``Others``."""
    provider = F.when(domain.isNull(), None)
    for substring, name in MAJOR_PROVIDERS.items():
        provider = provider.when(domain.contains(substring), name)
    for suffix in INSTITUTION_SUFFIXES:
        infix = f"{suffix}."
        provider = provider.when(domain.endswith(suffix), suffix).when(
            domain.contains(infix), F.substr(domain, F.instr(domain, infix))
        )
    return provider.otherwise(OTHER_PROVIDER)


def normalize_mailbox(corrected: Column) -> Column:
    """Trim and ASCII-lowercase a corrected address so that its variants compare equal."""
    return folded(corrected)


def repair_outcome(email: Column) -> Column:
    """Return a status code describing how :func:`corrected_email` handles an address."""
    is_invalid = corrected_email(email).isNull()
    return (
        F.when(email.isNull() | (email == ""), "missing")
        .when(~email.contains("@"), "no_at")
        .when(
            ~_has_more_at_signs_than(email, 1),
            F.when(is_invalid, "no_dot").otherwise("kept"),
        )
        .when(is_invalid, "no_domain")
        .when(_has_more_at_signs_than(email, 2), "still_broken")
        .otherwise("repaired")
    )
