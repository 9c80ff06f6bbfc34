"""Data sources and sinks: CRM exports, the warehouse, JSON Lines and databases."""
