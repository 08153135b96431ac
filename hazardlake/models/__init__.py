"""Models trained with aggregations or Spark ML and applied as column expressions."""
