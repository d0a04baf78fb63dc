"""Spark jobs for usage accounting on a computing grid.

The library reports monthly compute, cloud and storage usage by user, virtual organisation (VO)
and site.
"""

__version__ = "0.1.0"
