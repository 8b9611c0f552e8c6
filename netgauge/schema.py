"""Schemas and fixed values of the capture data model."""

from pyspark.sql import types as T

# Raw capture export: every field is text, exactly as the capture index ships it.
RAW_CAPTURE_FIELDS = (
    "doc_id",
    "time_epoch",
    "protocols",
    "eth_src",
    "eth_dst",
    "ip_src",
    "ip_dst",
    "ip_id",
    "tcp_seq",
    "length",
    "ospf_type",
    "ingest_time",
    "src_ip",
    "protocol_type",
)
RAW_CAPTURE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_CAPTURE_FIELDS])

# Canonical, typed capture table: one row per document of the index.
CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("ts_ns", T.LongType(), True),
        T.StructField("protocols", T.StringType(), True),
        T.StructField("eth_src", T.StringType(), True),
        T.StructField("eth_dst", T.StringType(), True),
        T.StructField("ip_src", T.StringType(), True),
        T.StructField("ip_dst", T.StringType(), True),
        T.StructField("ip_id", T.StringType(), True),
        T.StructField("tcp_seq", T.LongType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("ospf_type", T.IntegerType(), True),
        T.StructField("ingest_ts", T.TimestampType(), True),
        T.StructField("protocol_type", T.StringType(), True),
    ]
)
CAPTURE_COLUMNS = tuple(f.name for f in CAPTURE_SCHEMA.fields)

FLOW_SCHEMA = T.StructType(
    [
        T.StructField("flow_id", T.LongType(), True),
        T.StructField("ip_src", T.StringType(), True),
        T.StructField("ip_dst", T.StringType(), True),
        T.StructField("src_mac", T.StringType(), True),
        T.StructField("dst_mac", T.StringType(), True),
    ]
)

# Protocol stacks with a role in the metrics, compared exactly.
PROBE_STACK = "eth:ethertype:ip:tcp"  # TCP without payload: delay and hop count
DATA_STACK = "eth:ethertype:ip:tcp:data"  # TCP with payload: packet loss
OSPF_STACK = "eth:ethertype:ip:ospf"  # routing protocol: convergence

# OSPF message types (RFC 2328): 1 hello, 2 database description,
# 3 link-state request, 4 link-state update, 5 link-state acknowledgment.
OSPF_DATABASE_DESCRIPTION = 2
OSPF_LINK_STATE_ACK = 5

# Destination MACs that are not a point-to-point link.
BROADCAST_MAC = "ff:ff:ff:ff:ff:ff"
IPV4_MULTICAST_MAC_PREFIX = "01:00:5e:"

# A packet is the captures sharing this key, split where they are far apart in time.
PACKET_KEY = ("ip_src", "ip_dst", "protocols", "ip_id", "tcp_seq")

NS_PER_SECOND = 1_000_000_000
DEFAULT_PACKET_GAP_NS = NS_PER_SECOND  # captures more than 1 s apart are separate packets
LOSS_WINDOW_NS = NS_PER_SECOND
THROUGHPUT_WINDOW_NS = 500_000_000
