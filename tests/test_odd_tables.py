"""Jobs on the odd tables (nulls, repeated rows, repeated keys) keep their keys unique."""

import pytest
from pyspark.sql import functions as F

from trendweave.plans import indices, reports, tickets


def test_chart_regional_parts_add_up_on_odd_tables(spark, odd):
    # Where no region has tickets in a month (regional sum 0) the parts are null by definition.
    off = reports.check_regional_sums(spark, odd)
    assert off.where(F.col("regional_sum") != 0).count() == 0


def test_upper_casing_answers_keeps_matched_labels(spark, odd):
    from trendweave.operators.tickets import classify_tickets, current_tickets
    from trendweave.plans.settings import ANSWER_OPTIONS
    from trendweave.sources.tables import Tables
    cur = current_tickets(Tables(spark, odd).tickets)
    a = classify_tickets(cur, ANSWER_OPTIONS)
    b = classify_tickets(cur.withColumn("fields", F.upper("fields")), ANSWER_OPTIONS)
    labels = [x for x, _ in ANSWER_OPTIONS]
    j = a.join(b.withColumnRenamed("label", "label_up"), "ticket_id").where(F.col("label").isin(labels))
    assert j.where(F.col("label") != F.col("label_up")).count() == 0
