"""IP address validation, IPv4 arithmetic and subnet membership."""

import ipaddress
import math
import operator
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The address grammar of RFC 3986, section 3.2.2: no leading zeros, zones, ports or brackets.
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
_GROUP = "[0-9A-Fa-f]{1,4}"
_LAST_32_BITS = f"(?:{_GROUP}:{_GROUP}|{IPV4})"
_AFTER_GAP = [
    f"(?:{_GROUP}:){{{groups}}}{_LAST_32_BITS}" for groups in range(5, -1, -1)
] + [_GROUP, ""]
_BEFORE_GAP = [""] + [
    f"(?:(?:{_GROUP}:){{0,{groups}}}{_GROUP})?" for groups in range(7)
]
IPV6 = "|".join(
    [f"(?:{_GROUP}:){{6}}{_LAST_32_BITS}"]
    + [f"{head}::{tail}" for head, tail in zip(_BEFORE_GAP, _AFTER_GAP)]
)


def is_ipv4(address: Column) -> Column:
    """Check whether `address` is a dotted-decimal IPv4 address without leading zeros."""
    return address.rlike(rf"^{IPV4}\z")


def is_ip_address(address: Column) -> Column:
    """Check whether `address` is an IPv4 address or an IPv6 address in any standard notation."""
    return address.rlike(rf"^(?:{IPV4}|{IPV6})\z")


def is_cidr(text: Column) -> Column:
    """Check whether `text` is in IPv4 CIDR notation with a prefix length from 0 to 32."""
    return text.rlike(rf"^{IPV4}/(?:3[0-2]|[12]?\d)\z")


def ipv4_to_long(address: Column) -> Column:
    """Convert an IPv4 string to its 32-bit value as a long, or null if it is invalid."""
    octets = F.split(address, r"\.")
    ip_long = sum(F.get(octets, i).try_cast("long") * 256 ** (3 - i) for i in range(4))
    return F.when(is_ipv4(address), ip_long)


def long_to_ipv4(ip_long: Column) -> Column:
    """Convert a 32-bit value to a dotted-decimal IPv4 string."""
    octets = [
        F.shiftright(ip_long, shift).bitwiseAND(255).cast("string")
        for shift in (24, 16, 8, 0)
    ]
    return F.concat_ws(".", *octets)


def network_address(ip_long: Column, prefix_length: Column | int) -> Column:
    """Return the network address of `ip_long` for the given prefix length."""
    mask = F.call_function(
        "shiftleft", F.lit(-1).cast("long"), 32 - F.lit(prefix_length)
    )
    return ip_long.bitwiseAND(mask)


def format_cidr(network: Column, prefix_length: Column | int) -> Column:
    """Format a network in CIDR notation, e.g. '10.16.0.0/12'."""
    return F.concat(
        long_to_ipv4(network), F.lit("/"), F.lit(prefix_length).cast("string")
    )


def subnet_24(address: Column) -> Column:
    """Return the /24 subnet of an IPv4 string, e.g. '10.1.2.0/24'. The input is not validated."""
    return F.concat(F.substring_index(address, ".", 3), F.lit(".0/24"))


def in_subnets(address: Column, subnets: Iterable[str]) -> Column:
    """Check whether `address` matches any of the given IPv4 CIDR blocks or individual addresses.

    IPv6 addresses are compared as exact strings. Raises ValueError for IPv6 CIDR blocks, blocks with
    host bits set and any other malformed entry.

    Each block expands to at most 128 octet-aligned string prefixes, so matching is a set lookup and only
    matching addresses need their syntax validated.
    """
    exact_addresses, prefixes = [], defaultdict(set)
    for subnet in subnets:
        if "/" not in subnet:
            ipaddress.ip_address(subnet)
            exact_addresses.append(subnet)
            continue
        network = ipaddress.IPv4Network(subnet)
        n_octets = math.ceil(network.prefixlen / 8)
        for block in network.subnets(new_prefix=8 * n_octets):
            prefixes[n_octets].add(
                ".".join(str(block.network_address).split(".")[:n_octets])
            )
    matches = [
        F.substring_index(address, ".", n_octets).isin(sorted(values))
        for n_octets, values in prefixes.items()
    ]
    return address.isin(exact_addresses) | (
        reduce(operator.or_, matches, F.lit(False)) & is_ipv4(address)
    )
