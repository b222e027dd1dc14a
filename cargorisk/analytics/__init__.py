"""Analytics for historical risk and forecast revisions."""
