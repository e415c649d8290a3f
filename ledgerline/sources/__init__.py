"""Readers that bring the model's tables into Spark from files and databases."""
