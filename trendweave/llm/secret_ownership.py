"""Find secrets in texts and tell live-looking ones from examples by who uses them.

Patterns find candidates with their places. Every candidate's hash is then counted over the whole
corpus by distinct owners and repositories: a value that several owners hold, or that one owner has
copied to many repositories, is an example; one that stays with its owner looks live. Unlabelled random-looking strings count as secrets only if
they look live. Everything runs as DataFrame operations; texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendweave.llm.batches import stored


class Pattern(NamedTuple):
    """A kind of secret: what it looks like, the group with its value, that value's least length.

    ``hint`` is a cheaper pattern found in every text with such a secret.
    """

    kind: str
    regex: str
    group: int
    least: int
    hint: str


PATTERNS = (
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, "[:=]"),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 16, "AKIA"),
    Pattern("hex", r"[0-9a-f]+", 0, 32, "[0-9a-f]{32}"),
)
OPAQUE = Pattern("opaque", r"[A-Za-z0-9_-]{20,}", 0, 20, "[A-Za-z0-9_-]{20}")

SPAN = "struct<start:int,kind_no:int,kind:string,end:int,value:string>"
BLOCK = 256


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def spans_of(text: Column, pattern: Pattern, kind_no: int) -> Column:
    """The places of a pattern's matches, leftmost first, without those whose value is too short.

    Offsets count code points. They follow from the lengths of the matches and of the text between.
    """
    regex = F.lit(pattern.regex)
    matches = F.regexp_extract_all(text, regex, F.lit(0))
    values = F.regexp_extract_all(text, regex, F.lit(pattern.group))
    between = F.split(text, pattern.regex, -1)
    steps = F.zip_with(F.zip_with(matches, values, lambda m, v: F.struct(F.length(m).alias("size"), v.alias("value"))),
                       F.slice(F.transform(between, F.length), 1, F.size(matches)),
                       lambda m, gap: F.struct(gap.alias("gap"), m["size"].alias("size"), m["value"].alias("value")))
    none = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + step["size"]
        span = F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), F.lit(pattern.kind).alias("kind"),
                        end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(step["value"]) >= pattern.least, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    def in_blocks(every: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(BLOCK)), lambda k: F.slice(every, k, BLOCK))

    def found_in(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda at, step: at + step["gap"] + step["size"]))
        return with_value(lengths, lambda known: F.flatten(F.transform(blocks, lambda block, k: F.aggregate(
            block, F.struct(F.aggregate(F.slice(known, 1, k), F.lit(0), lambda at, n: at + n).alias("at"), none.alias("found")),
            add, lambda s: s["found"]))))

    # Every addition copies its list, so long lists are made in blocks.
    found = with_value(steps, lambda every: with_value(in_blocks(every), found_in))
    # Most texts hold no secret, and only those that may hold one are taken apart.
    return (F.when(F.regexp_like(text, F.lit(pattern.hint)), found).otherwise(none))


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories, and all uses, of every hash in (hash, owner, repository)."""
    return (candidates.groupBy("hash", "owner", "repository").agg(F.count(F.lit(1)).alias("uses"))
            .groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"), F.sum("uses").alias("uses"))
            .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"), F.sum("uses").alias("uses")))


def joined_spans(spans: Column) -> Column:
    """kind:start:end of sorted spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, owner: Column, repository: Column, id_col: str = "doc_id", text_col: str = "text",
                 max_live_owners: int = 1, max_live_repositories: int = 3) -> DataFrame:
    """One row per document with its secrets.

    Columns: the id, base (array of spans of the three labelled kinds), found (base and the opaque
    strings that look live; both by start, then kind), n_live and n_examples (candidates whose value at
    most ``max_live_owners`` owners hold in at most ``max_live_repositories`` repositories, and the others). A null text is an empty one; documents
    that repeat id and text give equal rows; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    every = F.concat(*[spans_of(text, p, k) for k, p in enumerate(PATTERNS)])
    opaque = F.filter(spans_of(text, OPAQUE, len(PATTERNS)), lambda s: (
        F.regexp_like(s["value"], F.lit("[0-9].*[0-9]")) & F.regexp_like(s["value"], F.lit("[A-Z]"))
        & F.regexp_like(s["value"], F.lit("[a-z]")) & (F.size(F.array_distinct(F.split(s["value"], ""))) >= 12)))
    scanned = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), owner.alias("owner"),
                                 repository.alias("repository"), F.array_sort(every).alias("base"), opaque.alias("opaque")), "secret-candidates")
    clear = F.filter("opaque", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    candidates = scanned.select("id", "text_key", "owner", "repository", F.explode(F.concat("base", clear)).alias("span"))
    candidates = candidates.withColumn("hash", F.sha2("span.value", 256))
    live = (F.col("owners") <= max_live_owners) & (F.col("repositories") <= max_live_repositories)
    judged = candidates.drop("owner", "repository").distinct().join(ownership(candidates), "hash")
    verdicts = judged.groupBy("id", "text_key").agg(
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_examples"),
        F.collect_list(F.when(live & (F.col("span.kind") == OPAQUE.kind), F.col("span"))).alias("added"))
    verdicts = verdicts.withColumnRenamed("id", "i").withColumnRenamed("text_key", "k")
    return (scanned.join(verdicts, F.col("id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("k")), "left")
            .select(F.col("id").alias(id_col), "base",
                    F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>")))).alias("found"),
                    *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_live", "n_examples")]))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document; a source counts as owner and its languages as repositories."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(p.kind) for p in PATTERNS], F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
                        joined_spans(F.col("found")).alias("spans"), "n_live", "n_examples")
