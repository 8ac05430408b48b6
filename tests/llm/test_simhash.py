import random

import numpy as np
import xxhash

from rigwatch.llm.components import connected_components
from rigwatch.llm.simhash import fingerprint_links, keep_one_of_each, near_duplicates, plan_parts


def reach(nodes, linked):
    """Brute force: the smallest node that each can reach."""
    least = {}
    for node in sorted(nodes):
        queue = [] if node in least else [node]
        while queue:
            least[x := queue.pop()] = node
            queue += [y for y in nodes if y not in least and y not in queue and linked(x, y)]
    return least


def fingerprint(text, size=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(x, seed=42).intdigest() for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_equal_brute_force(spark):
    random.seed(3)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 470)]
    nodes = {x for link in links if link[0] != link[1] for x in link}
    both = set(links) | {(b, a) for a, b in links}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == reach(nodes, lambda x, y: (x, y) in both)
    assert len(found) == len(nodes)


def test_links_connect_what_brute_force_connects(spark):
    random.seed(4)
    flip = lambda x, n: x ^ sum(1 << b for b in random.sample(range(64), n))
    seeds = [random.getrandbits(64) for _ in range(60)]
    prints = {0, 1, 2**64 - 1, *seeds}
    for x in seeds:
        prints |= {flip(x, random.randrange(3, 7)) for _ in range(6)}
    prints |= {flip(seeds[0], random.randrange(1, 4)) for _ in range(300)}  # a large group of near copies
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = spark.createDataFrame([(signed(x),) for x in prints], "print long").repartition(3)
    links = {(r.a % 2**64, r.b % 2**64) for r in fingerprint_links(rows).collect()}
    linked = links | {(b, a) for a, b in links}
    assert reach(prints, lambda x, y: (x, y) in linked) == reach(prints, lambda x, y: (x ^ y).bit_count() <= 4)


def test_thresholds_satisfy_the_pigeonhole_principle():
    even = np.full((64, 64), 0.25)
    np.fill_diagonal(even, 0.5)
    for total in (10, 10**5, 10**8, 10**11):
        parts = plan_parts(even * total, total, 4)
        used = [bits for bits, _ in parts]
        assert len({b for bits in used for b in bits}) == sum(map(len, used))
        # Spending one bit more than its threshold on each part takes over four bits.
        assert sum(threshold + 1 for _, threshold in parts) == 5


def test_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = {5: base, 2: base.upper(), 9: base + " more", 3: "other", 4: "Other ", 7: None, 8: "", 1: "one two three four five"}
    rows = spark.createDataFrame([(k, v, "x") for k, v in texts.items()] + [(None, "other", "x")], "doc_id long, text string, copy string")
    found = near_duplicates(rows).collect()
    assert all(r.fingerprint % 2**64 == fingerprint(texts[r.doc_id]) for r in found if r.doc_id)
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 5: 2, 9: 2, 3: 3, 4: 3, 7: 7, 8: 7, None: 3}
    kept = keep_one_of_each(rows)
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 7, None}
    assert near_duplicates(rows.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_one_of_each_text(spark):
    one, two = "one text with several words in it", "quite different sentence about some other matter entirely"
    rows = [(1, one), (2, one), (2, two), (3, two), (4, "repeated row"), (4, "repeated row"), (None, one)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each(documents, shingle=2, distance=0).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (4, "repeated row"), (None, one)], key=str)
