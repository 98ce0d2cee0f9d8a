"""Exploratory data analysis for any table: distributions, anomalies and correlations."""
