"""The tree over a dataset and its proofs against a plain recursive version."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm.manifest import build_manifest, check_copy

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(digests: list[str]) -> tuple[str, list[list[tuple]]]:
    """(top, for each leaf the siblings before and after it, level by level)."""
    ways, spans = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        for k, span in enumerate(spans):
            first = k - k % 3
            for leaf in span:
                ways[leaf].append((digests[first:k], digests[k + 1 : first + 3]))
        spans = [sum(spans[k : k + 3], []) for k in range(0, len(spans), 3)]
        digests = [sha(*digests[k : k + 3]) for k in range(0, len(digests), 3)]
    return digests[0], ways


def expected(rows: list[tuple], copy: dict) -> dict:
    # A row of the table is (doc_id, source, lang, n_chars, text, ...).
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources]
    below = [tree([leaf_of(r) for r in group]) for group in groups]
    root, above = tree([top for top, _ in below])
    out = {}
    for group, (top, ways), joint in zip(groups, below, above):
        for row, way in zip(group, ways):
            way = way + joint
            folded = leaf_of(copy[row[0]])
            for before, after in way:
                folded = sha(*before, folded, *after)
            out[row[0]] = (leaf_of(row), top, root, sha(*(d for a, b in way for d in a + b)), folded, folded == root)
    return out


def result(checked) -> dict:
    return {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in checked.collect()}


@pytest.mark.parametrize("n", [1, 2, 3, 4, 40, 2000])
def test_proofs_equal_those_of_a_plain_tree(spark, n):
    sources = [None, "", "b", "a", "é", "a", "a"]
    rows = [(7 * k - 3, sources[k % 7], None if k % 5 else "en", k, [None, "", "line\nend", "ß" * 3000][k % 4], 1) for k in range(n)]
    changed = {r[0]: r if r[0] % 2 else (*r[:4], (r[4] or "") + "!", 1) for r in rows}
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    copy = spark.createDataFrame(list(changed.values()), SCHEMA)
    assert result(check_copy(build_manifest(documents), copy)) == expected(rows, changed)


def test_repeated_missing_and_unnamed_rows(spark):
    rows = [(1, "a", "en", 1, "x", 0), (1, "a", "en", 1, "x", 0), (1, "b", "en", 1, "y", 0), (None, "a", None, None, None, 0), (2, "a", "en", 1, "z", 0)]
    documents = spark.createDataFrame(rows, SCHEMA)
    manifest = build_manifest(documents)
    assert manifest.root == build_manifest(documents.orderBy(F.desc("text"))).root
    copy = documents.where("doc_id IS NULL OR doc_id = 1").unionByName(spark.createDataFrame([(9, "a", "en", 1, "new", 0)], SCHEMA))
    got = check_copy(manifest, copy).collect()
    assert sorted((r.doc_id or 0, r.verified, r.folded_root == manifest.root) for r in got if r.doc_id != 9) == [(0, True, True), (1, True, True), (1, True, True), (1, True, True)]
    assert [(r.leaf, r.root, r.proof_sha256, r.folded_root, r.verified) for r in got if r.doc_id == 9] == [(None, None, None, None, False)]


def test_empty_dataset(spark):
    manifest = build_manifest(spark.createDataFrame([], SCHEMA))
    assert manifest.root is None and manifest.leaves.count() == 0
    assert check_copy(manifest, spark.createDataFrame([(1, "a", "en", 1, "x", 0)], SCHEMA)).first().verified is False
