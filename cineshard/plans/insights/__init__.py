"""Analytical queries on searches and purchases by user location, and on the movie catalogue.

Null user locations form their own group, as does each spelling of a name. Besides a folder or
tables, these queries accept :class:`cineshard.views.rollups.MaterializedRollups` to share scans.
"""
