"""Per-flow and per-port reports built on the delay, jitter and loss series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.functions.timebins import floor_div, window_start
from netgauge.operators.joins import attach_flows, broadcast_if_small, flow_endpoints
from netgauge.operators.ordering import running_number
from netgauge.operators.quantiles import approx_percentiles, log_bucket, nearest_rank_percentiles
from netgauge.schema import DATA_STACK, NS_PER_SECOND, PACKET_KEY, PROBE_STACK

FLOW = ["ip_src", "ip_dst"]
HOUR_NS = 3600 * NS_PER_SECOND
DELAY_PERCENTILES = {"p50_ns": "0.5", "p90_ns": "0.9", "p99_ns": "0.99"}


def flow_delay_summary(delays: DataFrame) -> DataFrame:
    """Probe packets sent and answered per flow, with min, max and mean delay of the answered ones."""
    return delays.groupBy(*FLOW).agg(
        F.count(F.lit(1)).alias("packets"),
        F.count("delay_ns").alias("received"),
        (F.count(F.lit(1)) - F.count("delay_ns")).alias("unanswered"),
        F.min("delay_ns").alias("min_delay_ns"),
        F.max("delay_ns").alias("max_delay_ns"),
        F.avg("delay_ns").cast("double").alias("mean_delay_ns"),
    )


def flow_delay_percentiles(delays: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of delay per flow."""
    return nearest_rank_percentiles(delays, FLOW, "delay_ns", DELAY_PERCENTILES)


def flow_delay_quantiles_approx(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay per flow, in bounded memory per flow."""
    return approx_percentiles(
        delays, FLOW, "delay_ns", {k: float(v) for k, v in DELAY_PERCENTILES.items()}, accuracy
    ).select(*FLOW, F.col("n").cast("bigint").alias("n"), *DELAY_PERCENTILES)


def flow_hourly_scorecard(delays: DataFrame, data: DataFrame) -> DataFrame:
    """Per flow and UTC hour: probes, mean delay, data sent and received, and the unshifted loss rate."""
    probes = (
        delays.withColumn("hour_start_ns", window_start("sent_ns", HOUR_NS))
        .groupBy(*FLOW, "hour_start_ns")
        .agg(F.count(F.lit(1)).alias("probes"), F.avg("delay_ns").cast("double").alias("mean_delay_ns"))
    )
    traffic = (
        data.withColumn("hour_start_ns", window_start("ts_ns", HOUR_NS))
        .groupBy(*FLOW, "hour_start_ns")
        .agg(F.count_if(F.col("is_sent")).alias("data_sent"), F.count_if(F.col("is_received")).alias("data_received"))
    )
    both = probes.join(traffic, [*FLOW, "hour_start_ns"], "full")
    sent = F.coalesce(F.col("data_sent"), F.lit(0))
    received = F.coalesce(F.col("data_received"), F.lit(0))
    out = both.select(
        *FLOW,
        "hour_start_ns",
        F.coalesce(F.col("probes"), F.lit(0)).cast("bigint").alias("probes"),
        "mean_delay_ns",
        sent.cast("bigint").alias("data_sent"),
        received.cast("bigint").alias("data_received"),
        F.when(sent > 0, (sent - received) / sent).cast("double").alias("loss_rate"),
    )
    return out.where((F.col("probes") > 0) | (F.col("data_sent") > 0))


def loss_hotspots(loss: DataFrame, min_sent: int, min_rate: float, width_ns: int = NS_PER_SECOND) -> DataFrame:
    """Loss windows with ``sent >= min_sent`` and ``loss_rate >= min_rate``, with their run length.

    A run is a maximal sequence of kept windows of one flow, each starting one
    window after the previous; numbering kept windows and subtracting that
    from the window index gives one constant per run.
    """
    kept = loss.where((F.col("sent") >= min_sent) & (F.col("loss_rate") >= min_rate))
    numbered = running_number(kept, FLOW, ["start_ns"], floor_div("start_ns", 3600 * width_ns))
    islands = numbered.withColumn("_island", floor_div("start_ns", width_ns) - F.col("seq"))
    runs = islands.groupBy(*FLOW, "_island").agg(F.count(F.lit(1)).alias("run_windows"))
    return islands.join(runs, [*FLOW, "_island"]).select(
        "ip_src", "ip_dst", "start_ns", "end_ns", "shift_ns", "sent", "received", "loss_rate", "run_windows"
    )


def delay_outlier_probes(delays: DataFrame, spread: int = 5) -> DataFrame:
    """Packets whose delay exceeds the flow's median by more than ``spread`` median absolute deviations.

    When the deviation is 0, any delay above the median counts.
    """
    measured = delays.where(F.col("delay_ns").isNotNull())
    med = nearest_rank_percentiles(measured, FLOW, "delay_ns", {"median_ns": "0.5"}).drop("n")
    dev = measured.join(med, FLOW).withColumn("_dev", F.abs(F.col("delay_ns") - F.col("median_ns")))
    mad = nearest_rank_percentiles(dev, FLOW, "_dev", {"mad_ns": "0.5"}).drop("n")
    scored = dev.join(mad, FLOW)
    limit = F.col("median_ns") + F.lit(spread) * F.col("mad_ns")
    return scored.where(F.col("delay_ns") > limit).select(
        "ip_src", "ip_dst", "ip_id", "tcp_seq", "sent_ns", "delay_ns", "median_ns", "mad_ns"
    )


def distinct_packets_per_port_approx(captures: DataFrame, exact_below: int = 1000, rsd: float = 0.01) -> DataFrame:
    """Captures and approximate distinct packet keys per sending MAC.

    HyperLogLog++ sketches give every MAC's estimate in one pass of bounded
    memory. MACs estimated under ``exact_below`` are counted exactly in a second
    pass over their captures only, so small counts come out exact.
    """
    keyed = captures.where(F.col("ts_ns").isNotNull()).select(
        "eth_src", F.struct(*PACKET_KEY).alias("_pk")
    )
    est = keyed.groupBy("eth_src").agg(
        F.count(F.lit(1)).alias("captures"), F.approx_count_distinct("_pk", rsd).alias("_est")
    )
    small = est.where(F.col("_est") < exact_below).select("eth_src")
    exact = (
        keyed.join(small, "eth_src", "left_semi")
        .distinct()
        .groupBy("eth_src")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return est.join(exact, "eth_src", "left").select(
        "eth_src", "captures", F.coalesce("_exact", "_est").cast("bigint").alias("approx_packets")
    )


def unmonitored_flows(captures: DataFrame, flows: DataFrame) -> DataFrame:
    """IP pairs carrying TCP traffic that the flow catalog does not list."""
    tcp = captures.where(
        F.col("ts_ns").isNotNull()
        & F.col("protocols").isin(PROBE_STACK, DATA_STACK)
        & F.col("ip_src").isNotNull()
        & F.col("ip_dst").isNotNull()
    )
    per_pair = tcp.groupBy(*FLOW).agg(
        F.count(F.lit(1)).alias("captures"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min("ts_ns").alias("first_ns"),
        F.max("ts_ns").alias("last_ns"),
    )
    return per_pair.join(broadcast_if_small(flows.select(*FLOW)), FLOW, "left_anti")


def idle_catalog_flows(captures: DataFrame, flows: DataFrame) -> DataFrame:
    """Catalogued flows for which no capture was sent (IP pair and source MAC), catalog columns unchanged."""
    senders = (
        captures.where(F.col("ts_ns").isNotNull())
        .select(*FLOW, F.col("eth_src").alias("src_mac_l"))
        .distinct()
    )
    cat = flows.withColumn("src_mac_l", F.lower("src_mac"))
    return cat.join(senders, [*FLOW, "src_mac_l"], "left_anti").select(
        "flow_id", "ip_src", "ip_dst", "src_mac", "dst_mac"
    )


def flow_health_summary(
    flows: DataFrame, delays: DataFrame, jitter: DataFrame, data: DataFrame, captures: DataFrame
) -> DataFrame:
    """One line per catalogued flow: probes, answers, median delay, mean |jitter|, loss and bytes sent."""
    summary = delays.groupBy(*FLOW).agg(
        F.count(F.lit(1)).alias("probes"), F.count("delay_ns").alias("received")
    )
    p50 = nearest_rank_percentiles(delays, FLOW, "delay_ns", {"p50_delay_ns": "0.5"}).drop("n")
    jit = jitter.groupBy(*FLOW).agg(F.avg(F.abs("jitter_ns")).cast("double").alias("mean_abs_jitter_ns"))
    traffic = data.groupBy(*FLOW).agg(
        F.count_if(F.col("is_sent")).alias("data_sent"), F.count_if(F.col("is_received")).alias("data_received")
    )
    ends = flow_endpoints(flows)
    sent_bytes = (
        captures.where(F.col("ts_ns").isNotNull())
        .join(broadcast_if_small(ends), FLOW)
        .where(F.col("eth_src") == F.col("src_mac"))
        .groupBy(*FLOW)
        .agg(F.sum("length").alias("sent_bytes"))
    )
    return health_lines(flows, summary, p50, jit, traffic, sent_bytes)


def health_lines(flows: DataFrame, *figures: DataFrame) -> DataFrame:
    """Every flow with its health figures, which may come from several tables; counts default to 0."""
    out = flows.select(*FLOW)
    for part in figures:
        out = out.join(part, FLOW, "left")
    zero = F.lit(0)
    sent = F.coalesce(F.col("data_sent"), zero)
    received = F.coalesce(F.col("data_received"), zero)
    return out.select(
        *FLOW,
        F.coalesce(F.col("probes"), zero).cast("bigint").alias("probes"),
        F.coalesce(F.col("received"), zero).cast("bigint").alias("received"),
        "p50_delay_ns",
        "mean_abs_jitter_ns",
        sent.cast("bigint").alias("data_sent"),
        received.cast("bigint").alias("data_received"),
        F.when(sent > 0, (sent - received) / sent).cast("double").alias("loss_rate"),
        F.coalesce(F.col("sent_bytes"), zero).cast("bigint").alias("sent_bytes"),
    )


def stored_delay_summary(stored: DataFrame) -> DataFrame:
    """Health of the stored delay series per flow: usable, zero, negative and repeated rows.

    A row is repeated when an earlier row of the flow has the same
    ``(ip_id, tcp_seq, delay)``; each group of k equal rows has k - 1 repeats,
    so no ordering is needed.
    """
    d = stored.select(F.col("star_port").alias("ip_src"), F.col("end_port").alias("ip_dst"), "ip_id", "tcp_seq", "delay")
    groups = d.groupBy(*FLOW, "ip_id", "tcp_seq", "delay").agg(F.count(F.lit(1)).alias("_k"))
    per_flow = groups.groupBy(*FLOW).agg(
        F.sum("_k").alias("rows"),
        F.sum(F.when(F.col("delay") > 0, F.col("_k")).otherwise(0)).alias("usable"),
        F.sum(F.when(F.col("delay") == 0, F.col("_k")).otherwise(0)).alias("zero"),
        F.sum(F.when(F.col("delay") < 0, F.col("_k")).otherwise(0)).alias("negative"),
        F.sum(F.col("_k") - 1).alias("repeated"),
        F.sum(F.when(F.col("delay") > 0, F.col("delay").cast("decimal(38,0)") * F.col("_k"))).alias("_usable_sum"),
    )
    return per_flow.select(
        *FLOW,
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "usable", "zero", "negative", "repeated")],
        F.when(F.col("usable") > 0, F.col("_usable_sum") / F.col("usable")).cast("double").alias("mean_usable_ns"),
    )


def flow_capture_counts(captures: DataFrame, flows: DataFrame) -> DataFrame:
    """Sent and received captures per catalogued flow and exact protocol stack."""
    matched = attach_flows(
        captures.where(F.col("ts_ns").isNotNull()).select("ip_src", "ip_dst", "protocols", "eth_src", "eth_dst"), flows
    )
    counts = matched.groupBy(*FLOW, "protocols").agg(
        F.count_if(F.col("is_sent")).alias("sent"), F.count_if(F.col("is_received")).alias("received")
    )
    return counts.where((F.col("sent") > 0) | (F.col("received") > 0))


def flow_delay_histogram(delays: DataFrame, per_octave: int = 8) -> DataFrame:
    """Per flow, measured delays counted in log-scale buckets (``per_octave`` buckets per doubling).

    A fixed, data-independent bucketing, so histograms of different flows,
    hours or runs add up bucket by bucket; negative delays get negative buckets.
    Each row carries the bucket's smallest and largest delay and its share of
    the flow's measured delays.
    """
    measured = delays.where(F.col("delay_ns").isNotNull()).withColumn("bucket", log_bucket(F.col("delay_ns"), per_octave))
    counts = measured.groupBy(*FLOW, "bucket").agg(
        F.count(F.lit(1)).alias("delays"), F.min("delay_ns").alias("min_ns"), F.max("delay_ns").alias("max_ns")
    )
    totals = counts.groupBy(*FLOW).agg(F.sum("delays").alias("_n"))
    return counts.join(totals, FLOW).select(
        *FLOW, "bucket", "delays", "min_ns", "max_ns", (F.col("delays") / F.col("_n")).cast("double").alias("share")
    )


def flow_reordering(delays: DataFrame) -> DataFrame:
    """Per flow and UTC hour of sending: answered probe packets and those that arrived out of order.

    Answered packets are taken in send order (``sent_ns``, ``ip_id``,
    ``tcp_seq``) across the whole capture; a packet is reordered when it was
    received before the packet sent just ahead of it.
    """
    answered = delays.where(F.col("received_ns").isNotNull()).select(*FLOW, "sent_ns", "ip_id", "tcp_seq", "received_ns")
    numbered = running_number(
        answered, FLOW, ["sent_ns", "ip_id", "tcp_seq"], floor_div("sent_ns", 60 * NS_PER_SECOND), ["received_ns"]
    )
    hourly = numbered.withColumn("hour_start_ns", window_start("sent_ns", HOUR_NS)).groupBy(*FLOW, "hour_start_ns").agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if(F.col("received_ns") < F.col("prev_received_ns")).alias("reordered"),
    )
    return hourly.withColumn("reordered_share", (F.col("reordered") / F.col("packets")).cast("double"))
