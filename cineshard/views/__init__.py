"""Joins and aggregations of the source tables that are shared by many queries.

No table has a primary key. A request or purchase is counted once per matching ``users`` row, and a
*base row* is one row of the inner join of ``movies`` and ``credits`` on the movie id.
"""
