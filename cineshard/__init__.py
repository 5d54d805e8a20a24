"""Spark data cleaning, audience insights and per-site catalogue fragments for a cinema chain."""

from cineshard.domain import Site
from cineshard.sources.tables import Tables

__all__ = ["Site", "Tables"]
