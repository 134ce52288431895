"""Data quality audits of the inventory, the feed and the impact of cleaning."""
