"""Data quality audits for uploads, raw feeds, exchange rates and the warehouse."""
