"""Merkle manifests against a plain tree, with partitions so small that roots are swapped several times."""

from hashlib import sha256

import pytest

from tillroll.llm import merkle

SCHEMA = "doc_id long, lang string, text string, n long, n_found long, path string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes, fanout):
    """The root and, per leaf, the siblings' digests on every level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % fanout
            siblings[i].append("".join(nodes[k] for k in range(first, min(first + fanout, len(nodes))) if k != place))
            at[i] = place // fanout
        nodes = [digest(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], siblings


@pytest.mark.parametrize("fanout,depth", [(2, 1), (3, 1), (2, 10)])
def test_proofs_match_a_plain_tree(spark, fanout, depth):
    langs = ["en"] * 75 + [None] * 33 + [""] * 1 + ["é"] * 17 + ["z"] * 2
    rows = [(i * 7 % 128, lang, None if i % 9 == 0 else f"text é {i}", i, i, "kept out") for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    leaves = docs.select("doc_id", "lang", merkle.leaf("doc_id", "text").alias("leaf"), "path")
    got = {r.doc_id: r for r in merkle.add_proofs(leaves, "lang", "doc_id", fanout=fanout, depth=depth).collect()}
    trees = {}
    for r in sorted(rows):
        trees.setdefault(r[1], []).append((r[0], plain_leaf(r[0], r[2])))
    keys = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    built = [plain_tree([leaf for _, leaf in trees[k]], fanout) for k in keys]
    root, tops = plain_tree([subroot for subroot, _ in built], fanout)
    assert len(got) == len(rows)
    for key, (subroot, siblings), top in zip(keys, built, tops):
        for (doc_id, leaf), below in zip(trees[key], siblings):
            r = got[doc_id]
            assert (r.leaf, r.subroot, r.root) == (leaf, subroot, root)
            assert [level.replace(merkle.NODE, "") for level in r.path] == below + top
            assert merkle.fold(r.leaf, r.path) == root


def test_changed_rows_fail_the_audit(spark):
    # Made-up rows; every fourth one is deliberately corrupted after it was listed.
    rows = [(i // 2, "en" if i % 3 else None, "same" if i < 6 else f"t{i}", i, i + (i % 4 == 0), "x") for i in range(40)]  # ids repeat
    docs = spark.createDataFrame(rows, SCHEMA)
    audited = merkle.audit(docs, "lang", "doc_id", ["doc_id", "text", "n"], ["doc_id", "text", "n_found"]).collect()
    leaf_of = {plain_leaf(r[0], r[2], r[3]): r[3] == r[4] for r in rows}
    assert len(audited) == 40 and {r.leaf: r.verified for r in audited} == leaf_of
    assert len({r.root for r in audited}) == 1
    assert merkle.audit(docs.limit(0), "lang", "doc_id", ["text"], ["text"]).count() == 0
    single = merkle.audit(docs.limit(1), "lang", "doc_id", ["text"], ["text"]).first()
    assert single.leaf == single.root == single.subroot and single.path == [] and single.verified
