"""starflow: a Spark-native play-log warehouse.

It turns raw JSON activity logs and song-catalogue records into an
analytics-ready star schema (one fact, four dimensions), and answers the
usual product questions over it: plays, listeners, sessions, churn,
upgrades, catalogue quality. Everything is expressed with DataFrames and
Spark SQL so that Catalyst plans it and the work scales with the cluster.

Importing the package has no side effects; nothing starts a session.
"""

__all__ = ["schemas", "session"]
