"""Models trained on sales data. All training is distributed, using MLlib or aggregations."""
