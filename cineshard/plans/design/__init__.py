"""Queries that choose what each site should store and measure how well a design serves its users.

Requests and purchases are attributed to a site if the user is in its home location.
"""
