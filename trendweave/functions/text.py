"""Text expressions: containment tests, ordered label rules, safe names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendweave.functions.numeric import col_of

# Collation used for "ignoring case and accents" matches.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def contains_any(c, terms: Iterable[str]) -> Column:
    """True when the text contains any term exactly; null text never matches."""
    c = col_of(c)
    cond = F.lit(False)
    for t in terms:
        cond = cond | F.coalesce(c.contains(F.lit(t)), F.lit(False))
    return cond


def contains_any_ci(c, terms: Iterable[str]) -> Column:
    """Case-insensitive containment of any term; null text never matches."""
    c = F.lower(col_of(c))
    cond = F.lit(False)
    for t in terms:
        cond = cond | F.coalesce(c.contains(F.lit(t.lower())), F.lit(False))
    return cond


def contains_any_ci_ai(c, terms: Iterable[str], collation: str = CASE_ACCENT_INSENSITIVE) -> Column:
    """Containment ignoring case and accents, through a Unicode collation."""
    c = F.collate(col_of(c), collation)
    cond = F.lit(False)
    for t in terms:
        cond = cond | F.coalesce(F.contains(c, F.lit(t)), F.lit(False))
    return cond


def classify_text(c, options: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Label text with the first option (in order) having a phrase it contains.

    Matching ignores case. Unmatched text is its own label; null stays null.
    """
    c = col_of(c)
    low = F.lower(c)
    expr = None
    for label, phrases in options:
        cond = F.lit(False)
        for p in phrases:
            cond = cond | low.contains(F.lit(p.lower()))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return c
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(c))


def merge_labels(c, rules: Sequence[tuple[str, Sequence]] | Mapping[str, Sequence]) -> Column:
    """Map values listed in ordered rules to the rule's new label; first rule wins.

    Values matched by no rule pass through unchanged. Rules compare exactly.
    """
    c = col_of(c)
    items = list(rules.items()) if isinstance(rules, Mapping) else list(rules)
    expr = None
    for new, members in items:
        members = list(members)
        if not members:
            continue
        cond = c.isin(members)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return c if expr is None else expr.otherwise(c)


def replace_slashes(c, by: str) -> Column:
    """Replace every '/' so a name is safe as a file name."""
    return F.replace(col_of(c), F.lit("/"), F.lit(by))
