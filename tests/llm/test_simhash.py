"""SimHash near-duplicates against a brute-force version."""

import random
import re

import xxhash

from lessonlens.llm import components, simhash


def fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance):
    least = {i: i for i in prints}
    while True:
        new = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= distance) for i in prints}
        if new == least:
            return least
        least = new


def test_report_equals_brute_force(made_texts, made_documents):
    got = {r[0]: (r[1], r[2]) for r in simhash.near_duplicate_report(made_documents).collect()}
    prints = {i: fingerprint(t) for i, t in made_texts}
    groups = brute_groups(prints, 4)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert len(set(groups.values())) < len(prints)


def test_links_of_random_fingerprints(spark):
    rng = random.Random(1)
    prints = {}
    for k in range(0, 300, 3):
        prints[k] = rng.getrandbits(64)
        for j in (1, 2):
            prints[k + j] = prints[k + j - 1]
            for b in rng.sample(range(64), rng.randint(1, 6)):
                prints[k + j] ^= 1 << b
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    for distance in (0, 1, 2, 3, 4, 7):
        found = simhash.close_fingerprints(spark.createDataFrame(rows, "id long, fingerprint long"), distance).collect()
        want = {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= distance}
        assert {tuple(sorted(x)) for x in found} == want


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 90), (95, 100), (7, 7), (None, 3), (200, 200)]
    got = dict(tuple(r) for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{k: 0 for k in range(1, 41)}, 95: 90, 100: 90}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
