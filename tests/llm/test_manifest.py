"""Compare the manifest with a reference Merkle tree built and traversed in pure Python."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from afterbell.llm import manifest
from tests.llm.corpus import documents, make_edge_case_rows, rows_equal


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = (row[name] for name in manifest.DOCUMENT_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def tree(nodes, fanout):
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def brute_force(rows, fanout=16):
    """Return the expected document ID, leaf hash, subroot, root and proof for each row."""

    def sort_key(row):
        return (
            row.source is not None,
            (row.source or "").encode(),
            row.doc_id is None,
            row.doc_id or 0,
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row.source)
    ]
    trees = [tree(list(map(leaf_of, group)), fanout) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in trees], fanout)
    return [
        (row.doc_id, leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def entries(manifest_df):
    return [(*row[:4], list(map(tuple, row.proof))) for row in manifest_df.collect()]


def make_documents(spark, sizes):
    """Create a DataFrame with the given number of documents per source."""
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(spark, [(n, f"Text {n}") for n in range(len(sources))], sources)


@pytest.mark.parametrize(
    ("sizes", "fanout"),
    [
        (
            {
                "hot": 600,
                "full": 256,
                "one over": 17,
                "run": 16,
                None: 2,
                "": 1,
                "😀": 1,
                "\uffff": 3,
            },
            16,
        ),
        ({"deep": 70, **dict.fromkeys("abcd", 1)}, 2),
        ({"only": 1}, 16),
    ],
)
def test_digests_and_proofs_match_reference_tree(spark, monkeypatch, sizes, fanout):
    monkeypatch.setattr(manifest, "LEAVES_PER_COPY", 20)
    df = make_documents(spark, sizes)
    manifest_df = manifest.build_manifest(df, fanout=fanout)
    assert rows_equal(entries(manifest_df), brute_force(df.collect(), fanout))
    assert manifest.verify_leaves(manifest_df, "leaf").filter("NOT verified").isEmpty()


def test_edge_case_rows_match_reference_tree(spark):
    df = documents(spark, make_edge_case_rows() + [(7, "copy")] * 40).withColumns(
        {"leaf": lit(1), "digest": lit(1)}
    )
    assert rows_equal(
        entries(manifest.build_manifest(df, keep=["doc_id", "leaf"])),
        brute_force(df.collect()),
    )


def test_join_count_is_logarithmic_in_tree_height(spark, monkeypatch):
    jump_calls, original_jump = [], manifest._jump
    monkeypatch.setattr(
        manifest,
        "_jump",
        lambda pointers: jump_calls.append(1) or original_jump(pointers),
    )
    manifest_df = manifest.build_manifest(
        make_documents(spark, {"a": 128, "b": 1}), fanout=2
    )
    assert (
        manifest_df.agg(F.max(F.size("proof"))).first()[0] == 8 and len(jump_calls) == 3
    )


def test_audit_reports_status_of_each_row(spark):
    rows = [
        (1, "one"),
        (2, "two"),
        (3, "three"),
        (4, None),
        (5, "twice"),
        (5, "twice"),
        (None, "no id"),
    ]
    manifest_df = manifest.build_manifest(documents(spark, rows))
    root = manifest_df.first().root
    modified_df = documents(
        spark, [rows[0], (2, "Two"), (4, ""), *rows[5:], (6, "new")]
    )
    statuses = {
        1: "intact",
        2: "altered",
        3: "missing",
        4: "altered",
        5: "altered",
        6: "unlisted",
        None: "intact",
    }
    assert (
        dict(manifest.audit_rows(modified_df, manifest_df, root).collect()) == statuses
    )
    forged_audit_df = manifest.audit_rows(
        modified_df, manifest.build_manifest(modified_df), root
    )
    assert {row.status for row in forged_audit_df.collect()} == {"altered"}
