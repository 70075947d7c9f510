"""Statistical models, with features built from DataFrame aggregations and fitted with Spark MLlib."""
