"""Origin address helpers: IPv4 parsing, /16 prefixes and length classes."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated decimal groups of one to three digits.
DOTTED_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
# Four dot-separated groups of decimal digits of any length.
FOUR_DIGIT_GROUPS = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def ipv4_to_number(addr: Column) -> Column:
    """32-bit number of a dotted IPv4 address, NULL unless every group is 0-255."""
    octets = [F.regexp_extract(addr, DOTTED_QUAD, i).cast("bigint") for i in range(1, 5)]
    valid = addr.rlike(DOTTED_QUAD)
    for o in octets:
        valid = valid & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, number)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _ipv6_digits(addr: Column) -> Column:
    """The 32 hexadecimal digits of an IPv6 address, NULL for malformed text."""
    def as_groups(tail: Column) -> Column:  # the last 32 bits may be written as IPv4
        pair = F.concat(F.hex(F.shiftright(tail, 16)), F.lit(":"), F.hex(tail.bitwiseAND(65535)))
        return F.when(tail.isNotNull(), F.concat(F.regexp_replace(addr, r"[0-9.]+\z", ""), pair)).otherwise(addr)

    def groups(side: Column) -> Column:
        return F.when(side == "", F.array().cast("array<string>")).otherwise(F.split(side, ":"))

    def filled(sides: Column) -> Column:  # one side without "::", else two with zeros between them
        missing = 8 - F.size(F.flatten(sides))
        zeros = F.array_repeat(F.lit("0"), missing)
        return (F.when((F.size(sides) == 1) & (missing == 0), sides[0])
                .when((F.size(sides) == 2) & (missing > 0), F.concat(F.get(sides, 0), zeros, F.get(sides, 1))))

    def digits(whole: Column) -> Column:
        return F.when(F.forall(whole, lambda g: g.rlike(r"^[0-9A-Fa-f]{1,4}\z")),
                      F.array_join(F.transform(whole, lambda g: F.lpad(g, 4, "0")), ""))

    text = _with(ipv4_to_number(F.regexp_extract(addr, r":([0-9.]+)\z", 1)), as_groups)
    return _with(_with(F.transform(F.split(text, "::"), groups), filled), digits)


def address_bits(addr: Column) -> Column:
    """``4`` or ``6`` followed by the address's 32 or 128 bits; NULL for malformed text.

    Spellings of one address (case, leading zeros, ``::``) give the same text.
    """
    def bits(digits: Column) -> Column:
        halves = [F.lpad(F.conv(F.substring(digits, start, 16), 16, 2), 64, "0") for start in (1, 17)]
        return F.concat(F.lit("6"), *halves)

    return F.coalesce(F.concat(F.lit("4"), F.lpad(F.bin(ipv4_to_number(addr)), 32, "0")), _with(_ipv6_digits(addr), bits))


def prefix16(addr: Column) -> Column:
    """First two groups of a dotted address, as written (``10.7``)."""
    return F.substring_index(addr, ".", 2)


def origin_length_class(addr: Column) -> Column:
    """Class of an origin by character length, the census rule.

    0 ignored, 1-6 shorter, 7-15 IPv4, 16-39 IPv6, over 39 longer.
    """
    n = F.length(addr)
    return (F.when(n == 0, "ignored")
            .when(n <= 6, "shorter")
            .when(n <= 15, "ipv4")
            .when(n <= 39, "ipv6")
            .otherwise("longer"))


def stack_class(ipv4_count: Column, ipv6_count: Column) -> Column:
    """IP stack of a probe from how many IPv4 and IPv6 origins it reported."""
    return (F.when((ipv4_count > 0) & (ipv6_count > 0), "both")
            .when(ipv4_count > 0, "ipv4_only")
            .when(ipv6_count > 0, "ipv6_only")
            .otherwise("neither"))


# IPv6 text: hexadecimal groups and colons, optionally ending in a dotted IPv4 part.
IPV6_TEXT = r"^(?=.*:)[0-9A-Fa-f:]+(:[0-9]{1,3}(\.[0-9]{1,3}){3})?\z"


def ip_class(addr: Column, method: str = "length") -> Column:
    """Class of an origin: ``ignored``, ``shorter``, ``ipv4``, ``ipv6`` or ``longer``.

    ``length`` is the census rule by character count; ``syntax`` looks at the
    text itself, so a short IPv6 address such as ``2001:db8::1`` counts as IPv6.
    """
    if method == "length":
        return origin_length_class(addr)
    if method == "syntax":
        n = F.length(addr)
        return (F.when(n == 0, "ignored")
                .when(ipv4_to_number(addr).isNotNull(), "ipv4")
                .when(addr.rlike(IPV6_TEXT) & (n <= 45), "ipv6")
                .when(n < 7, "shorter")
                .otherwise("longer"))
    raise ValueError(f"unknown method {method!r}")
