"""Models trained on historical CRM data: payment propensity, course recommendations and forecasts."""
