"""Load plans: the jobs that keep the warehouse's raw tables, marts and serving tables current."""
