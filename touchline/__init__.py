"""Touchline: a football match data warehouse and analytics library for Apache Spark."""
