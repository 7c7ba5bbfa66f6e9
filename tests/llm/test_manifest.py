"""Dataset manifest against a hash tree built in plain Python. All rows are made up for the test."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from harvestpanel.llm import manifest
from harvestpanel.llm.manifest import document_proofs, folded, leaf_digest, prove

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """The root, and for each node what lies before and after it on every level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(ways, at):
            first = place - place % 16
            way.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 16])))
        at = [place // 16 for place in at]
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in order]
    trees = [tree([leaf(r) for r in group]) for group in groups]
    root, tops = tree([subroot for subroot, _ in trees])
    return [
        (row[0], leaf(row), subroot, root, way + top)
        for group, (subroot, ways), top in zip(groups, trees, tops)
        for row, way in zip(group, ways)
    ]


def proven(rows) -> list[tuple]:
    return sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in rows.collect())


def leaves(docs):
    return docs.withColumn("leaf", leaf_digest(*[F.col(c) for c in docs.columns]))


def test_proofs_equal_those_of_a_plain_tree(spark):
    rows = [(i, f"s{i % 19}" if i % 7 else "é", None if i % 3 else "", i, f"Text {i}") for i in range(700)]
    rows += [(701, None, None, None, None), (702, "alone", "x", 1, ""), (3, "s3", "x", 1, "again"), (3, "s3", "x", 1, "again")]
    assert proven(prove(leaves(spark.createDataFrame(rows, SCHEMA)))) == sorted(expected(rows))


def test_groups_of_several_blocks(spark):
    rows = [(i, "big" if i < 9000 else "small", None, i, "t") for i in range(9010)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert proven(prove(leaves(docs))) == sorted(expected(rows))


def test_one_row_and_none(spark):
    row = (1, "a", "b", 2, "c")
    assert proven(prove(leaves(spark.createDataFrame([row], SCHEMA)))) == [(1, leaf(row), leaf(row), leaf(row), [])]
    none = prove(leaves(spark.createDataFrame([], SCHEMA)))
    assert none.isEmpty() and none.columns == ["doc_id", "source", "lang", "n_chars", "text", "leaf", *manifest.ADDED]


def test_other_columns_stay_whatever_their_names(spark):
    rows = [(i, "a", f"t{i}", "p", "w", "r", {"k": i}) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tree string, place string, width string, root string, rest map<string,int>")
    out = prove(docs.withColumn("leaf", leaf_digest(F.col("doc_id"))))
    assert {(r.doc_id, r.tree, r.place, r.width, r.rest["k"]) for r in out.collect()} == {(i, f"t{i}", "p", "w", i) for i in range(20)}
    assert out.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_altered_documents_are_found(spark, tmp_path):
    rows = [(i, f"s{i % 3}", "x", 4, "Text" if i % 2 else "text") for i in range(100)] + [(100, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in document_proofs(spark, str(tmp_path)).collect()}
    tried = {r.i for r in spark.range(101).selectExpr("id AS i").where("crc32(cast(i AS string)) % 5 = 0").collect()}
    assert {i for i, r in out.items() if not r.verified} == {i for i in tried if i % 2}
    for doc_id, _, subroot, root, way in expected(rows):
        row = out[doc_id]
        assert (row.subroot, row.root, row.proof_sha256) == (subroot, root, digest("".join(a + b for a, b in way)))
