"""Broadcast-exposure analytics on Apache Spark.

Detections of clients' video assets airing on TV channels are labelled, cut into
clock minutes, joined to per-minute audience, resolved so that one detection keeps
each channel-minute, and reported as hours and audience over a sport hierarchy.
Every stage is a DataFrame -> DataFrame function; only ``sources.store`` and the
plans in ``plans.full_load`` touch storage.
"""

__version__ = "0.1.0"
