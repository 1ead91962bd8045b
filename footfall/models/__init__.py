"""Models trained on events and reports, fitted with aggregations and joins or with MLlib."""
