"""Reports on trips, revenue, demand, routes and bases.

Unless documented otherwise, ``trips`` is the output of ``normalize_trips`` or ``read_trips``.
"""
