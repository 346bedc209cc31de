import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kedai.llm import vantage
from kedai.llm.components import connected_components
from kedai.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, reach):
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= reach:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(prints))]


def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeÉß", k=4)) for _ in range(80)]
    made = [None, "", " \t", "One", "one", "Two words", "x" * 50_000]
    for _ in range(25):
        base = draw.choices(words, k=draw.choice((5, 60, 900)))
        for _ in range(4):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(words)
            made.append(" ".join(copy))
    return made + made[10:20]


def test_components_match_all_pairs(documents):
    made = texts()
    prints = [plain_fingerprint(t) for t in made]
    rows = near_duplicates(documents(made)).orderBy("doc_id").collect()
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in rows] == plain_components(prints, 2)


def test_empty_table_and_clashing_columns(documents):
    assert near_duplicates(documents([])).count() == 0
    docs = documents(["a b", "a b"]).withColumn("print", F.lit(1)).withColumn("id", F.lit(1))
    assert [r.component_id for r in near_duplicates(docs).collect()] == [0, 0]
    assert drop_near_duplicates(docs).columns == docs.columns and drop_near_duplicates(docs).count() == 1


def test_long_texts_are_counted_in_parts():
    text = " ".join(str(i % 997) for i in range(70_000))
    assert fingerprint(text, 3) == plain_fingerprint(text)


def test_tree_finds_every_close_pair():
    """Clusters of points a few bits apart among random ones, in one shard and over many."""
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 1 << 63, 600, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (3, 3000), dtype=np.uint64)
    prints = np.unique(np.concatenate([centres, np.resize(centres[:40], 3000) ^ flips[0] ^ flips[1] ^ flips[2]]))
    wanted = plain_components([int(p) for p in prints], 2)
    tree = vantage.build(draw.choice(prints, 300), 16)
    shards = list(vantage.route(tree, prints, 2))
    assert len(shards) > 8
    for parts in ([prints], [prints[rows] for _, rows in shards]):
        links = [pair for part in parts for pair in zip(*vantage.close_links(part, 2))]
        parent = {int(p): int(p) for p in prints}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in links:
            high, low = sorted((root(int(a)), root(int(b))), reverse=True)
            parent[high] = low
        assert [root(int(p)) for p in prints] == [int(prints[i]) for i in wanted]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 180)] + [(200, 200), (179, 500), (3, 0)]
    random.Random(1).shuffle(links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    found = {r.node: r.root for r in rows}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in (*range(101, 180), 500)}
