"""Spark jobs for an online school's acquisition and revenue analytics."""
