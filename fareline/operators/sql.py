"""SQL over clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

TRIPS_VIEW = "taxi_trips"


def sql_over_trips(clean: DataFrame, query: str, view: str = TRIPS_VIEW) -> DataFrame:
    """Expose ``clean`` as the temporary view ``view`` and run ``query`` on it.

    The statement is planned by Catalyst together with the clean-trip plan, so
    its filters and column choices reach the Parquet scan.
    """
    clean.createOrReplaceTempView(view)
    return clean.sparkSession.sql(query)


# How often and how well passengers tip on each weekday (Sunday = 1), card trips only.
TIPS_BY_WEEKDAY_SQL = """
SELECT pickup_day_of_week,
       COUNT(*) AS card_trips,
       COUNT(CASE WHEN tip_amount > 0 THEN 1 END) AS tipped_trips,
       MAX(tip_amount) AS largest_tip
FROM taxi_trips
WHERE payment_type = 1
GROUP BY pickup_day_of_week
ORDER BY pickup_day_of_week
"""
