"""Data quality checks for the feed, its deliveries and the stored star schema."""
