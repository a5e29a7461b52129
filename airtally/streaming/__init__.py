"""The streaming layer: Structured Streaming jobs over device messages and antenna readings."""
