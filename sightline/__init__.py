"""sightline: fake-viewer detection for livestreams, built on Spark DataFrames.

CDN request logs, player telemetry, chat and challenge results are turned into
windowed per-session features, scored with explainable rule sets and anomaly
models, mapped to an action (count, suppress, challenge, block) and rolled up
into adjusted viewer counts, network and geographic breakdowns, farm clusters
and detection-quality reports.  Every operator is a plain function from
DataFrames to a DataFrame, so the same code runs in batch and, where noted, on
Structured Streaming.
"""

__version__ = "0.1.0"
