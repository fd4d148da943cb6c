"""Expressions for client IP addresses, which arrive as free text and are often invalid."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    try_add,
    when,
)

from clickloom.functions.columns import ColumnOrName, as_column

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"
_IPV6 = r"^(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{0,4}\z"
_WITH_PORT = r"^(?:([\d.]+):\d+|\[([0-9a-f:]+)\](?::\d+)?)\z"


def is_ipv4(ip: ColumnOrName) -> Column:
    """Check whether ``ip`` is exactly four dot-separated octets (0-255) without leading zeros."""
    return as_column(ip).rlike(_IPV4)


def normalize_client_address(ip: ColumnOrName) -> Column:
    """Return the first IP address in a proxy chain, trimmed, lowercased and without its port.

    Return null if it is invalid. IPv6 addresses need brackets to distinguish the port from the
    last group.
    """
    first_hop = translate(trim(substring_index(ip, ",", 1)), "ABCDEF", "abcdef")
    host = regexp_replace(first_hop, _WITH_PORT, "$1$2")
    return when(is_ipv4(ip), as_column(ip)).when(host.rlike(f"{_IPV4}|{_IPV6}"), host)


def get_subnet(ipv4: ColumnOrName) -> Column:
    """Return the /24 subnet of an IPv4 address."""
    return concat(substring_index(ipv4, ".", 3), lit(".0/24"))


def legacy_alert_id(ip: ColumnOrName, ts: ColumnOrName) -> Column:
    """Compute the legacy alert ID: strip the dots from ``ip``, cast to bigint and add ``ts``.

    Return null unless the stripped address is 1 to 18 digits. The ID is not a unique key:
    ``1.23.0.1`` and ``12.3.0.1`` collide.
    """
    digits = replace(as_column(ip), lit("."))
    return when(digits.rlike(r"^\d{1,18}\z"), try_add(digits.try_cast("bigint"), ts))
