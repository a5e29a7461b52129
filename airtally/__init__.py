"""Streaming and hourly batch data-usage metering for a mobile network, built on Apache Spark."""
