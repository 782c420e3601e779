"""Warehouse models: staging views, the zone dimension, trip facts and the revenue mart."""
