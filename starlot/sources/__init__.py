"""Data sources and sinks: feed deliveries, databases, directories and tables."""
