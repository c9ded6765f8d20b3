"""tracelens: Spark jobs over recorded discrete-event simulation output.

Traces, component logs, grid states and model files are stored as line
tables; the jobs decode them into typed tables and compute latency and
throughput reports, flow audits, grid replays and model integrity checks,
for many runs at once, in batch and as Structured Streaming queries.
"""

__version__ = "0.1.0"
