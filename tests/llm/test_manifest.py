"""The Merkle manifest against trees built in one piece."""

import hashlib

import pytest

from staffload.llm.manifest import digest, manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The root of ``nodes`` and each one's siblings, level by level."""
    proofs, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf] += [nodes[x] for x in run if x != k]
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
        nodes = [sha(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("depth", [1, 2, 7])
def test_manifest_equals_whole_trees(spark, depth):
    sizes = {None: 1, "": 2, "a": 3, "b": 31, "é": 10, "z": 1}
    rows = [(source, None if k == 0 else k * 7 % 40, sha(f"{source} {k}")) for source, n in sizes.items() for k in range(n)]
    leaves = [(source, key, leaf, sha("x") if source == "b" and key == 7 else leaf) for source, key, leaf in rows]
    found = manifest(spark.createDataFrame(leaves, "source string, key long, leaf string, received string").repartition(5), depth).collect()
    named = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    subroots, want = [], {}
    for source in named:
        own = sorted((r for r in rows if r[0] == source), key=lambda r: (r[1] is not None, r[1] or 0))
        subroot, proofs = tree([leaf for _, _, leaf in own])
        subroots.append(subroot)
        want |= {(source, key): (leaf, subroot, proof) for (_, key, leaf), proof in zip(own, proofs)}
    root, proofs = tree(subroots)
    assert len(found) == len(rows)
    for row in found:
        leaf, subroot, proof = want[row["source"], row["key"]]
        assert (row["leaf"], row["subroot"], row["root"]) == (leaf, subroot, root)
        assert "".join(a + b for a, b in zip(row["lefts"], row["rights"])) == "".join(proof + proofs[named.index(row["source"])])
        assert row["verified"] == (row["folded_root"] == root) == ((row["source"], row["key"]) != ("b", 7))


def test_manifest_of_odd_rows(spark, odd_docs, no_docs):
    leaves = odd_docs.select("source", odd_docs.doc_id.alias("key"), digest("doc_id", "source", "text").alias("leaf"))
    rows = manifest(leaves.withColumn("received", leaves.leaf)).collect()
    assert len(rows) == 10 and all(row["verified"] for row in rows)
    assert {row["leaf"] for row in rows if row["key"] == 3} == {sha("1:3--")} and {row["leaf"] for row in rows if row["key"] == 4} == {sha("1:41:b0:")}
    assert manifest(leaves.withColumn("received", leaves.leaf).limit(0)).count() == 0
