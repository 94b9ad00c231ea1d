"""Representative keyword per tag, chosen greedily in tag order without reusing keywords.

The sequential rule (each tag, in order, takes its best keyword whose
lower-case form no earlier tag took) is evaluated in rounds of set operations:
every unresolved tag proposes its best remaining keyword, and a proposal is
accepted when no earlier unresolved tag still has that keyword among its
remaining candidates. Such a choice can no longer be disturbed, the earliest
unresolved tag is always accepted, so the rounds end with the sequential
result. Each round is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.operators.interest import kwd_number
from trendweave.session import checkpoint_root


def dominant_keyword(scores: DataFrame) -> DataFrame:
    """One keyword per tag name from keyword scores (kwd_id, tag_id, tag, keyword, score).

    Tags are visited by their smallest tag_id, then name; a tag's candidates
    are its keywords with a score above 0, best score first, ties by keyword
    number. Returns (tag, tag_id, keyword, score) for tags that take a keyword.
    """
    spark = scores.sparkSession
    checkpoint_root(spark)
    s = scores.where(F.col("tag").isNotNull())
    order = s.groupBy("tag").agg(F.min("tag_id").alias("tag_id"))
    cand = (s.where(F.col("score") > 0)
            .select("tag", "keyword", "score", kwd_number().alias("num"), "kwd_id", F.lower("keyword").alias("lk"))
            .join(order, "tag"))
    w = Window.partitionBy("tag").orderBy(F.col("score").desc(), F.col("num").asc(), F.col("kwd_id").asc())
    cand = cand.withColumn("pref", F.row_number().over(w)).checkpoint(eager=True)
    schema = "tag string, tag_id bigint, keyword string, score double, lk string"
    assigned = spark.createDataFrame([], schema)
    while True:
        remaining = (cand.join(assigned.select("tag"), "tag", "left_anti")
                     .join(assigned.select("lk"), "lk", "left_anti"))
        best = F.min("pref").over(Window.partitionBy("tag"))
        proposals = remaining.withColumn("_best", best).where(F.col("pref") == F.col("_best"))
        first_claim = remaining.groupBy("lk").agg(F.min(F.struct("tag_id", "tag")).alias("_first"))
        accepted = (proposals.join(first_claim, "lk")
                    .where((F.col("_first.tag_id") == F.col("tag_id")) & (F.col("_first.tag") == F.col("tag")))
                    .select("tag", "tag_id", "keyword", "score", "lk"))
        nxt = assigned.unionByName(accepted).checkpoint(eager=True)
        if nxt.count() == assigned.count():
            return assigned.select("tag", "tag_id", "keyword", "score")
        assigned = nxt
