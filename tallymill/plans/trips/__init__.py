"""Taxi trips: validation, daily and yearly metrics, outliers and a fare model."""
