"""Data marts for registrations, payments, the conversion funnel and cohort retention."""
