"""Mnemonics of DNS type and class codes, as Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# DNS resource-record type codes and their mnemonics (RFC 1035, 3596, 2782, 6891).
TYPE_NAMES = {1: "A", 2: "NS", 5: "CNAME", 6: "SOA", 12: "PTR", 15: "MX", 16: "TXT", 28: "AAAA",
              33: "SRV", 41: "OPT", 255: "ANY"}
# DNS class codes and their mnemonics (RFC 1035).
CLASS_NAMES = {1: "IN", 3: "CH", 4: "HS"}


def _lookup(code: Column, names: dict[int, str], prefix: str) -> Column:
    table = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.when(code.isNotNull(),
                  F.coalesce(F.try_element_at(table, code), F.concat(F.lit(prefix), code.cast("string"))))


def type_name(code: Column) -> Column:
    """Mnemonic of a type code; unknown codes as ``TYPE<n>`` (RFC 3597)."""
    return _lookup(code, TYPE_NAMES, "TYPE")


def class_name(code: Column) -> Column:
    """Mnemonic of a class code; unknown codes as ``CLASS<n>``."""
    return _lookup(code, CLASS_NAMES, "CLASS")
