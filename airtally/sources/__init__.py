"""Message and event sources: the Kafka topic, the event lake and exported tables."""
