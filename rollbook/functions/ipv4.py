"""Column expressions for IPv4 address strings. None of them raises on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Class C addresses have a first octet of 192 to 223.
_CLASS_C_OCTET_PATTERN = "(?:19[2-9]|2[01][0-9]|22[0-3])"


def is_ipv4(address: Column) -> Column:
    """Check that the string is exactly four octets from 0 to 255, without leading zeros or whitespace."""
    return address.rlike(rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z")


def is_class_c(address: Column) -> Column:
    """Check that the first octet is 192 to 223, allowing surrounding whitespace, a plus sign and leading zeros."""
    return address.rlike(rf"\A\s*+\+?0*+{_CLASS_C_OCTET_PATTERN}\s*+(?:\.|\z)")


def leading_octets(address: Column, octets: int) -> Column:
    """Return the first ``octets`` dot-separated parts, or the whole string if it has fewer."""
    return F.substring_index(address, ".", octets)


def network_label(address: Column, octets: int = 3) -> Column:
    """Format the network prefix as ``10.1.2.x`` or ``10.x.x.x``. Return null for a null or empty address."""
    return F.when(
        address != "",
        F.concat(leading_octets(address, octets), F.lit(".x" * (4 - octets))),
    )
