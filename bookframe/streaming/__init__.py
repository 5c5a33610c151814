"""Structured Streaming variants: feed decoding, per-pair book state,
snapshot sinks, running counts, windowed rates, quote metrics, sequence
alerts and running profit and loss."""
