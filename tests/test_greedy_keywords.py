"""The round-based keyword choice compared with the greedy rule run tag by tag in plain Python."""

import os
import re

import pytest

from tests.compare import assert_same_rows, duck
from trendweave.plans import keywords, sql


def sequential_choice(root):
    q = f"SELECT s.kwd_id, s.keyword, s.score, k.tag, k.tag_id FROM ({sql.load('keyword_scores')}) s " \
        "JOIN tag_keywords k USING (kwd_id) WHERE k.tag IS NOT NULL"
    cols, rows = duck(root, q)
    rows = [dict(zip(cols, r)) for r in rows]
    first_id = {}
    for r in rows:
        first_id[r["tag"]] = min(first_id.get(r["tag"], r["tag_id"]), r["tag_id"])

    def number(kwd_id):
        m = re.search(r"-(\d+)$", kwd_id or "")
        return (m is not None, int(m.group(1)) if m else 0)

    taken, out = set(), []
    for tag in sorted(first_id, key=lambda t: (first_id[t], t)):
        cands = sorted((r for r in rows if r["tag"] == tag and r["score"] > 0),
                       key=lambda r: (-r["score"], number(r["kwd_id"]), r["kwd_id"]))
        for r in cands:
            if r["keyword"].lower() not in taken:
                taken.add(r["keyword"].lower())
                out.append((tag, first_id[tag], r["keyword"], r["score"]))
                break
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dominant_keyword_equals_sequential_greedy(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = [tuple(r) for r in keywords.dominant_keyword(spark, root).collect()]
    assert_same_rows(got, sequential_choice(root), scale)
