"""Data quality audits for each layer of the lake."""
