"""Spark session settings that must not affect results."""

# Disables automatic broadcast joins.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# A time zone with a large UTC offset and DST, and ANSI mode disabled so that invalid casts return null.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
}


def create_session(spark, settings):
    """Create a session on the same SparkContext, with its own temp views and the given settings."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
