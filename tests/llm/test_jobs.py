"""The columns that jobs derive from their operators, recomputed plainly from whole tables."""

import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pumpjack.llm import jobs
from tests.conftest import data_dir
from tests.llm.test_centroids import plain
from tests.llm.test_corpus_operators import fingerprint, lowered, smallest_reachable


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


def rows(base, table):
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def listed(found):
    return sorted(map(tuple, found), key=str)


def test_embedding_clusters(spark, base):
    assigned, centres = plain([(row["vec_id"], row["embedding"]) for row in rows(base, "embeddings")], 16, 3, 64, 64)
    sums = defaultdict(int)
    for _, cluster, distance in assigned:
        sums[cluster] += distance
    digests = [sha(",".join(map(str, centre.tolist()))) for centre in centres]
    assert listed(jobs.embedding_clusters(spark, base).collect()) == listed(
        (i, k, d, sums[k], sum(sums.values()), digests[k]) for i, k, d in assigned)


def test_near_duplicate_groups(spark, base):
    docs = [(row["doc_id"], fingerprint(row["text"])) for row in rows(base, "documents")]
    prints = sorted({value for _, value in docs})
    near = [(a, b) for k, a in enumerate(prints) for b in prints[k + 1:] if (a ^ b).bit_count() <= 2]
    group = smallest_reachable(prints, near)
    smallest = {}
    for doc_id, value in docs:
        smallest[group[value]] = min(doc_id, smallest.get(group[value], doc_id))
    found = jobs.near_duplicate_groups(spark, base).select("doc_id", "fingerprint", "component_id").collect()
    assert listed(found) == listed((i, f"{value:016x}", smallest[group[value]]) for i, value in docs)


def test_benchmark_contamination(spark, base):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows = defaultdict(set)
    for item in rows(base, "benchmark"):
        own = words(item["text"])
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k:k + 13])].add(str(item["item_id"]))
    lengths, want = sorted({len(window) for window in windows}), []
    for doc in rows(base, "documents"):
        own, hit, items = words(doc["text"]), set(), set()
        for n in lengths:
            for k in range(len(own) - n + 1):
                found = windows.get(tuple(own[k:k + n]))
                if found:
                    hit.update(range(k, k + n))
                    items |= found
        want.append((doc["doc_id"], len(own), len(hit), len(items), sha(",".join(sorted(items))),
                     bool(hit) and 20 * len(hit) >= len(own)))
    assert listed(jobs.benchmark_contamination(spark, base).collect()) == listed(want)


def test_page_texts(spark, base):
    found = jobs.page_texts(spark, base).collect()
    assert sorted((row.page_id, row.url) for row in found) == sorted((row["page_id"], row["url"]) for row in rows(base, "pages"))
    assert all(row.n_chars == len(row.text) for row in found) and any(row.text for row in found)
