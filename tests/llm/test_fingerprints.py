"""Fingerprints and their groups against plain versions of the same definitions."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import fingerprints
from marketlens.llm.storage import RunFolder

TEXTS = [None, "", " \t\n", "one", "Two words", "a b c", "A B\u000bC", "d e f g", "x " * 5000,
         "The quick brown fox jumps over the lazy dog and runs away",
         "the quick  brown fox jumps over the lazy dog and runs away",
         "Été été \U0001f600 word " * 40, "w" * 3000, "a b c a b c a b c"]


def _plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("piece", [1 << 20, 7])
def test_fingerprints_equal_plain_ones(monkeypatch, piece):
    monkeypatch.setattr(fingerprints, "PIECE_BYTES", piece)
    for text in TEXTS:
        assert fingerprints.fingerprint(text) % (1 << 64) == _plain_fingerprint(text)


def _plain_groups(values: list[int]) -> dict[int, int]:
    group = {v: v for v in values}
    for value in values:
        near = {group[v] for v in values if (v ^ value).bit_count() <= 3}
        lowest = min(near)
        group = {v: lowest if g in near else g for v, g in group.items()}
    return group


@pytest.mark.parametrize("large", [256, 4])
def test_groups_equal_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(fingerprints, "LARGE_GROUP", large)
    random = np.random.default_rng(9)
    values = set()
    for center in random.integers(0, 1 << 62, 6):
        # Chains and clouds around each center.
        for _ in range(40):
            flips = random.choice(64, random.integers(0, 9), replace=False)
            values.add(int(center) ^ sum(1 << int(bit) for bit in flips))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in sorted(values)]
    found = fingerprints.fingerprint_groups(spark.createDataFrame(signed, "fingerprint long"),
                                            RunFolder(spark, "t"))
    got = {r.node % (1 << 64): r.component for r in found.collect()}
    want = _plain_groups(sorted(values))
    same = lambda groups, a, b: groups.get(a, a) == groups.get(b, b)
    assert all(same(got, a, b) == same(want, a, b) for a in values for b in values)


def test_documents_of_one_group_share_its_smallest_id(spark):
    rows = [(10 - i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(None, TEXTS[9], "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, mask int")
    got = fingerprints.fingerprint_duplicates(documents.repartition(3), RunFolder(spark, "t"))
    prints = [_plain_fingerprint(text) for _, text, _, _ in rows]
    groups = _plain_groups(sorted(set(prints)))
    smallest = {g: min(r[0] for r, p in zip(rows, prints) if groups[p] == g and r[0] is not None)
                for g in groups.values()}
    want = [(r[0], f"{p:016x}", smallest[groups[p]]) for r, p in zip(rows, prints)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert fingerprints.fingerprint_duplicates(
        documents.where(F.lit(False)), RunFolder(spark, "t")).collect() == []


def test_references_lie_apart():
    bits = [r % (1 << 64) for r in fingerprints.REFERENCES]
    assert len(bits) == 16
    assert all((a ^ b).bit_count() == 32 for a in bits for b in bits if a != b)
