"""Data quality checks on the raw tables: invalid, late and duplicate rows, and their impact on the marts."""
