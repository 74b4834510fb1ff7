"""Declared schemas of the result records and side tables.

Every reader passes one of these to Spark, so nothing is inferred and a
missing or mistyped field in a file becomes NULL instead of a new column type.
"""

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Fields every result type shares.
COMMON_FIELDS = (
    ("msm_id", L), ("prb_id", L), ("timestamp", L), ("type", S), ("msm_name", S),
    ("from", S), ("src_addr", S), ("dst_addr", S), ("dst_name", S), ("af", I),
    ("proto", S), ("fw", I), ("lts", I),
)

PING_PACKET = _struct(("rtt", D), ("dup", I), ("x", S), ("error", S), ("ttl", I), ("src_addr", S))

PING_RESULT = _struct(
    *COMMON_FIELDS,
    ("size", I), ("step", I), ("dup", I), ("ttl", I), ("sent", L), ("rcvd", L),
    ("avg", D), ("min", D), ("max", D), ("result", T.ArrayType(PING_PACKET)),
    ("file_name", S),
)

DNS_ERROR = _struct(("socket", S), ("timeout", I))
DNS_ANSWER_SUMMARY = _struct(("NAME", S), ("TYPE", S), ("RDATA", S))
DNS_RESPONSE = _struct(
    ("ID", I), ("QDCOUNT", I), ("ANCOUNT", I), ("NSCOUNT", I), ("ARCOUNT", I),
    ("abuf", S), ("qbuf", S), ("rt", D), ("size", I),
    ("answers", T.ArrayType(DNS_ANSWER_SUMMARY)),
)
DNS_RESULTSET_ITEM = _struct(
    ("af", I), ("dst_addr", S), ("src_addr", S), ("lts", I), ("time", L),
    ("result", DNS_RESPONSE), ("error", DNS_ERROR),
)
DNS_RESULT = _struct(
    *COMMON_FIELDS,
    ("error", DNS_ERROR), ("result", DNS_RESPONSE),
    ("resultset", T.ArrayType(DNS_RESULTSET_ITEM)), ("file_name", S),
)

TRACEROUTE_REPLY = _struct(("from", S), ("rtt", D), ("ttl", I), ("size", I), ("x", S), ("err", S))
TRACEROUTE_HOP = _struct(("hop", I), ("error", S), ("result", T.ArrayType(TRACEROUTE_REPLY)))
TRACEROUTE_RESULT = _struct(
    ("msm_id", L), ("prb_id", L), ("timestamp", L), ("endtime", L), ("type", S),
    ("msm_name", S), ("from", S), ("src_addr", S), ("dst_addr", S), ("dst_name", S),
    ("af", I), ("proto", S), ("fw", I), ("lts", I), ("paris_id", I), ("size", I),
    ("result", T.ArrayType(TRACEROUTE_HOP)), ("file_name", S),
)

# Top-level fields read from one raw JSON line, whatever its result type.
LINE_FIELDS = _struct(
    ("msm_id", L), ("prb_id", L), ("timestamp", L), ("type", S), ("from", S),
    ("af", I), ("sent", L), ("rcvd", L),
)

# Fields of a raw line that the ping table and the DNS query types are made of; nested ones stay JSON text.
EXPORT_FIELDS = _struct(
    ("msm_id", L), ("prb_id", L), ("timestamp", L), ("type", S), ("sent", L), ("rcvd", L), ("avg", D),
    ("result", S), ("resultset", S),
)

RESULT_LINES = _struct(("file_name", S), ("line_no", L), ("line", S), ("landed_at", T.TimestampNTZType()))

SUMMARY_FIELDS = (
    ("msm_id", L), ("type", _struct(("name", S))), ("af", I), ("dst_name", S), ("dst_addr", S),
    ("description", S), ("interval", I), ("packets", I), ("query_argument", S),
    ("query_type", S), ("query_class", S), ("start_time", L), ("stop_time", L),
    ("status", _struct(("id", I), ("name", S))),
)
MEASUREMENTS = _struct(*SUMMARY_FIELDS)
SUMMARY_UPDATES = _struct(*SUMMARY_FIELDS, ("fetched_at", T.TimestampNTZType()))

GEO_RANGES = _struct(
    ("snapshot_date", T.DateType()), ("ip_start", L), ("ip_end", L), ("cc", S), ("country", S),
    ("st", S), ("state", S), ("city", S), ("postcode", S), ("tz", S), ("lat", D), ("lng", D),
    ("areacode", I), ("metrocode", I),
)

NETWORK_PREFIXES = _struct(("prefix", S), ("asn", L))

UDP_LATENCY = _struct(
    ("unit_id", L), ("dtime", T.TimestampNTZType()), ("target", S), ("rtt_avg", L),
    ("rtt_min", L), ("rtt_max", L), ("rtt_std", L), ("successes", L), ("failures", L),
)
UNIT_INFO = _struct(
    ("unit_id", L), ("isp", S), ("technology", S), ("region", S),
    ("advertised_down_kbps", L), ("advertised_up_kbps", L),
)
BACKFILL_REQUESTS = _struct(
    ("request_id", L), ("measurements", T.ArrayType(L)), ("start_time", L), ("stop_time", L),
    ("mode", S), ("requested_at", T.TimestampNTZType()),
)

TABLE_SCHEMAS = {
    "ping_results": PING_RESULT,
    "dns_results": DNS_RESULT,
    "traceroute_results": TRACEROUTE_RESULT,
    "result_lines": RESULT_LINES,
    "measurements": MEASUREMENTS,
    "summary_updates": SUMMARY_UPDATES,
    "geo_ranges": GEO_RANGES,
    "network_prefixes": NETWORK_PREFIXES,
    "udp_latency": UDP_LATENCY,
    "unit_info": UNIT_INFO,
    "backfill_requests": BACKFILL_REQUESTS,
}

RESULT_TABLES = ("ping_results", "dns_results", "traceroute_results")
