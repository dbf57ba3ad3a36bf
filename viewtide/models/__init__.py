"""Models trained on page view data.

A model with per-page weights grows with the catalogue, so it is stored as a table, fitted and applied
with joins and aggregations, and never collected to the driver.
"""
