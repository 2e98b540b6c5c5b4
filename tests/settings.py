"""Spark session configs shared across test modules."""

from tillsight.operators.skew import HOT_KEY_ROWS_SETTING

# Forces the large-table code paths on small inputs: hot-key salting and shuffle joins.
CLUSTER_CONFIG = {HOT_KEY_ROWS_SETTING: 8, "spark.sql.autoBroadcastJoinThreshold": -1}
# A time zone that observes DST. Results must not depend on the session time zone.
NON_UTC_CONFIG = {"spark.sql.session.timeZone": "America/Los_Angeles"}
# Defaults from older Spark versions, which some clusters still set.
LEGACY_DEFAULTS = {"spark.sql.ansi.enabled": False, "spark.sql.adaptive.enabled": False}
