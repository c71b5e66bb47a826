"""Models trained on ledger data, with features from Spark aggregations and training in Spark ML."""
