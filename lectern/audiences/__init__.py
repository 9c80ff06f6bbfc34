"""Audience segmentation by funnel stage, customer value, offer eligibility or random sampling."""
