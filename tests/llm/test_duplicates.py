"""Exact and near duplicates against plain-Python versions."""

import itertools
import random
from collections import defaultdict

from chillgrid.llm import jaccard_join


def plain_sets(texts, size):
    out = []
    for t in texts:
        words = (t or "").encode().lower().split()
        out.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    return out


def plain_components(rows, size, num, den):
    sets, root = plain_sets([t for _, t in rows], size), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and den * both >= num * (len(sets[i]) + len(sets[j]) - both):
            root[find(i)] = find(j)
    ids = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        ids[find(i)].append(doc_id)
    least = {k: min((x for x in v if x is not None), default=None) for k, v in ids.items()}
    return [(doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)]


def by_key(rows):
    return sorted(rows, key=lambda r: [(v is None, str(v)) for v in r])


def check(df, size, num, den):
    rows = [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]
    got = [tuple(r) for r in jaccard_join.jaccard_groups(df, size, num, den).collect()]
    assert by_key(got) == by_key(plain_components(rows, size, num, den))


def test_near_groups_of_edited_texts(spark):
    """Chains of small edits, and texts near the threshold on either side, of many sizes."""
    rng, rows = random.Random(5), []
    for n in (1, 3, 5, 8, 12, 20, 35, 60, 100, 180, 400):
        for _ in range(3):
            words = [f"w{rng.randrange(10_000)}" for _ in range(n)]
            for _ in range(9):
                rows.append((len(rows), " ".join(words)))
                for _ in range(max(1, round(n * rng.choice([0.005, 0.01, 0.02, 0.03])))):
                    words[rng.randrange(len(words))] = f"w{rng.randrange(10_000)}"
                words += [f"w{rng.randrange(10_000)}"] * rng.randrange(2)
    passage = " ".join(f"p{i}" for i in range(60))
    rows += [(10_000 + i, f"{passage} {' '.join(f'q{i}x{k}' for k in range(i % 40))}") for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    check(df, 4, 85, 100)
    check(df, 5, 80, 100)
