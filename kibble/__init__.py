"""Spark-native building blocks for preparing a pet-supply shop's tables and deriving
reproducible order data from them at any scale."""
