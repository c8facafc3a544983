"""Operators against plain-Python versions of the same rule, on seeded random rows with ties and NULLs."""

import datetime as dt
import random
from collections import defaultdict

from chillgrid.operators import cdc
from chillgrid.sources import schemas
from tests.conftest import rows


def test_history_versions_match_python(spark):
    rnd = random.Random(5)
    recs = []
    for seq in range(1, 300):
        key = rnd.choice(["K1", "K2", "K3", "K4"])
        day = rnd.randrange(1, 20)
        recs.append(dict(sku_code=key, product_name=f"p{seq}", category="C", case_pack=6, __op=rnd.choice("IUUD"),
                         __op_ts=f"2025-01-{day:02d}T00:00:00Z", __seq=seq, extract_date=dt.date(2025, 2, 1)))
    log = rows(spark, schemas.PRODUCT_CHANGES, recs)
    got = sorted((r["sku_code"], r["__seq"], r["valid_from"], r["valid_to"], r["is_current"])
                 for r in cdc.history_versions(log, "sku_code", cdc.PRODUCT_VERSION_ATTRS).collect())

    def instant(text):
        return dt.datetime.fromisoformat(text.replace("Z", ""))

    want = []
    by_key = defaultdict(dict)
    for r in recs:
        ts = instant(r["__op_ts"])
        best = by_key[r["sku_code"]].get(ts)
        if best is None or r["__seq"] > best["__seq"]:
            by_key[r["sku_code"]][ts] = r
    for key, per_ts in by_key.items():
        ordered = sorted(per_ts.items())
        for i, (ts, r) in enumerate(ordered):
            nxt = ordered[i + 1][0] if i + 1 < len(ordered) else None
            if r["__op"] != "D":
                want.append((key, r["__seq"], ts, nxt, nxt is None))
    assert got == sorted(want)
