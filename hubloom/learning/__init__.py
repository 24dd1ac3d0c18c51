"""Click, install and churn prediction, audience clustering and banner recommendations."""
