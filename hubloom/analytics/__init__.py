"""Campaign and audience analytics: response, attribution, reach, fraud and budgets."""
