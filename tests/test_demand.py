"""Forecasts: the error bound, independence from later tickets, and tags without recent tickets."""

import datetime as dt

from pyspark.sql import functions as F

from trendweave.operators.demand import forecast_tickets
from trendweave.operators.tickets import current_tickets
from trendweave.plans.demand import forecast_error
from trendweave.sources.tables import Tables


def test_forecast_beats_repeating_last_year(spark, sf001):
    tickets = current_tickets(Tables(spark, sf001).tickets)
    forecast = forecast_tickets(tickets, 2022)
    error = forecast_error(forecast).first()
    assert error.forecast_error <= 0.95 * error.last_year_error
    assert forecast.where("forecast is null or forecast < 0").count() == 0
    earlier = forecast_tickets(tickets.where(F.year("status_new_at") < 2022), 2022)
    key = lambda df: sorted((r.tag_id, r.month, round(r.forecast, 6)) for r in df.collect())
    assert key(earlier) == key(forecast)


def test_every_tag_gets_twelve_months(spark):
    rows = [(1, dt.datetime(2017, 5, 1)), (2, dt.datetime(2021, 5, 1)), (2, dt.datetime(2022, 6, 1)), (3, dt.datetime(2022, 6, 1))]
    found = forecast_tickets(spark.createDataFrame(rows, "tag_id long, status_new_at timestamp"), 2022).collect()
    assert {t: sum(r.tag_id == t for r in found) for t in (1, 2, 3)} == {1: 12, 2: 12, 3: 0}
    assert sum(r.n_tickets for r in found) == 1 and all(r.forecast >= 0 for r in found)
