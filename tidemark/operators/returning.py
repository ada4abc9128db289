"""How likely is each entity to come back within a week?  Learned from its own earlier weeks.

The days on which someone was active say how often and how lately they came.  A
logistic model learns from past weeks, whose outcome is known, what these habits
mean for the week after.  Habits are small whole numbers, so equal ones are counted
together before the fit, which then takes a table that does not grow with the entities.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import in_days

WEEK = dt.timedelta(days=7)
HABITS = ("since_last", "since_first", "days_in_week", "days_in_month", "days_active")


def habits(active: DataFrame, key: str, weeks: Sequence[dt.date]) -> DataFrame:
    """What was known of each entity before each of ``weeks``, and whether it was active in the seven days from there.

    ``active`` has an array ``days`` per entity; those first seen later are left out.
    """
    week = F.explode(F.array(*[F.lit(w) for w in weeks])).alias("week")
    past = active.select(key, "days", week).withColumn("past", F.filter("days", lambda d: d < F.col("week"))).where(F.size("past") > 0)
    within = lambda n: F.size(F.filter("past", lambda d: d >= F.date_sub("week", n)))
    returned = F.exists("days", lambda d: (d >= F.col("week")) & (d < F.date_add("week", 7)))
    return past.select(
        key, "week", F.datediff("week", F.array_max("past")).alias("since_last"), F.datediff("week", F.array_min("past")).alias("since_first"),
        within(7).alias("days_in_week"), within(28).alias("days_in_month"), F.size("past").alias("days_active"), returned.alias("returned"),
    )


def _terms(rows: DataFrame) -> DataFrame:
    """The habits as the vector that the model takes."""
    terms = {
        "_last": F.log("since_last"), "_first": F.log("since_first"), "_week": F.col("days_in_week") / 7.0,
        "_month": F.log1p("days_in_month"), "_all": F.log("days_active"), "_share": F.col("days_active") / F.col("since_first"),
        "_pause": F.log(F.col("since_last") * F.col("days_active") / F.col("since_first")),
    }
    return VectorAssembler(inputCols=list(terms), outputCol="terms").transform(rows.withColumns(terms))


def return_probability(hits: DataFrame, key: str, time: str, week: dt.date, learn_from: int = 3) -> DataFrame:
    """For everyone active before ``week``, the probability of a hit in the seven days from there.

    Only hits before ``week`` are read.  The ``learn_from`` weeks before it serve as
    examples.  With no example at all everyone gets 0.5.
    """
    earlier = hits.where(F.col(key).isNotNull() & in_days(time, None, week - dt.timedelta(days=1)))
    active = earlier.groupBy(key).agg(F.collect_set(F.to_date(time)).alias("days"))
    examples = habits(active, key, [week - n * WEEK for n in range(1, learn_from + 1)])
    counted = examples.groupBy(*HABITS, F.col("returned").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("people"))
    now = habits(active, key, [week])
    if counted.isEmpty():
        return now.select(key, F.lit(0.5).alias("return_probability"))
    model = LogisticRegression(featuresCol="terms", weightCol="people", regParam=1e-4).fit(_terms(counted))
    rated = model.transform(_terms(now))
    return rated.select(key, F.element_at(vector_to_array("probability"), 2).alias("return_probability"))
