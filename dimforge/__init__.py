"""dimforge: a Spark-native dimensional warehouse for wide retail sales exports.

Turns wide, messy sales records (CSV files, database tables or JSON message
streams) into a snowflake schema of one fact and seven dimensions, under three
rules for what counts as one dimension member, and computes report marts,
integrity checks and audits from it, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
