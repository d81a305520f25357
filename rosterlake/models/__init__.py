"""Small models fitted with Spark aggregations."""
