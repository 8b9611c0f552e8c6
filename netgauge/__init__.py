"""netgauge: network performance metrics from decoded packet captures, on Spark.

Every metric is a DataFrame transformation over the whole capture: end-to-end
delay, jitter, packet loss, port and link throughput, hop count and OSPF route
convergence, plus the inventories and reports built from them. The same column
logic serves batch jobs (``netgauge.plans``) and Structured Streaming queries
(``netgauge.streaming``).
"""

__all__ = ["schema", "session"]
