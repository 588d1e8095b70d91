"""Build a Merkle manifest: a root hash that commits to a whole dataset, and an inclusion proof for each row.

Each group of rows forms a Merkle tree, and the group roots (subroots) are the leaves of a top-level tree. A proof
lists a leaf's siblings at every level, so a row can be verified against the root without the rest of the data.

Proofs are assembled by pointer jumping. Each node starts with a pointer to its parent and the proof segment for
that edge. A self-join replaces the pointer with the ancestor's pointer and concatenates both segments. This doubles
the distance covered, so a tree of height h takes log2(h) joins. Sibling leaves share every proof step except the
first, so they stay in a single row until the final explode. Everything runs in Spark SQL.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    bool_and,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    equal_null,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from afterbell.llm.frames import Workspace, store
from afterbell.operators.ordered import with_sequence_columns

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_CHARS = 64
# Pointers converge on a few ancestors, which skews the join. Salt each node with one copy per this many leaves.
LEAVES_PER_COPY = 1 << 12


def _sha256_concat(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as '<UTF-8 byte length>:<string value>', or '-' if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    return _sha256_concat(
        *(
            coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
            for text in texts
        )
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: _sha256_concat(step["before"], digest, step["after"]),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of all sibling digests in a proof, concatenated level by level from left to right."""
    return _sha256_concat(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        )
    )


def _with_node_index(nodes: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add each node's zero-based `index` in its `tree` and the tree's `width`. Large trees span multiple tasks."""
    numbered = with_sequence_columns(nodes, ["tree"], order_cols)
    return numbered.withColumns(
        {"index": col("position") - 1, "width": col("group_size")}
    )


def _build_parent_level(nodes: DataFrame, level: int, fanout: int) -> DataFrame:
    """Build one parent for every `fanout` consecutive nodes, with its `children` and their `digests`.

    A tree already reduced to one node passes its digest through unchanged, so all trees end at the same level.
    """
    index, width = (
        call_function("div", n, lit(fanout))
        for n in (col("index"), col("width") + fanout - 1)
    )
    children = collect_list(struct("index", "digest", "node"))
    sorted_children = array_sort(
        children, lambda left, right: (left["index"] - right["index"]).cast("int")
    )
    parents = nodes.groupBy("tree", "width", index.alias("parent")).agg(
        sorted_children.alias("run"), F.sum("leaves").alias("leaves")
    )
    is_single_node = col("width") == 1
    child_digests = array_join("run.digest", "")
    return parents.select(
        "tree",
        "leaves",
        col("parent").alias("index"),
        width.alias("width"),
        struct("tree", lit(level).alias("level"), "parent", "leaves").alias("node"),
        when(is_single_node, child_digests)
        .otherwise(_sha256_concat(child_digests))
        .alias("digest"),
        col("run.node").alias("children"),
        child_digests.alias("digests"),
        is_single_node.alias("is_lone"),
    )


def _levels(
    nodes: DataFrame, first_level: int, fanout: int, workspace: Workspace
) -> list[DataFrame]:
    """Build levels above `nodes` until every tree is reduced to a single node. Always returns at least one level."""
    levels = [store(_build_parent_level(nodes, first_level, fanout))]
    max_width = levels[0].agg(F.max("width")).first()[0] or 0
    while max_width > 1:
        levels.append(
            workspace.store(
                _build_parent_level(levels[-1], first_level + len(levels), fanout)
            )
        )
        max_width = -(-max_width // fanout)
    return levels


def _explode_children(level_df: DataFrame) -> DataFrame:
    """Return one row per `child`, with its digest and the proof `step` to its parent (an array of 0 or 1 steps)."""
    start = DIGEST_CHARS * col("place")
    digests = col("digests")
    step = struct(
        F.left(digests, start).alias("before"),
        substr(digests, start + DIGEST_CHARS + 1).alias("after"),
    )
    return level_df.select(
        "*", posexplode("children").alias("place", "child")
    ).withColumns(
        {
            "child_digest": substr(digests, start + 1, lit(DIGEST_CHARS)),
            "step": when(col("is_lone"), array()).otherwise(array(step)),
        }
    )


def _build_parent_pointers(
    levels: Sequence[DataFrame], subroot_level: int
) -> DataFrame:
    """Map each internal `node` to its parent as `ancestor`. The root has a null ancestor and its digest in `root`."""
    parent_pointers = _explode_children(reduce(DataFrame.union, levels[1:])).select(
        col("child").alias("node"),
        col("node").alias("ancestor"),
        col("step").alias("segment"),
        when(col("child.level") == subroot_level, col("child_digest")).alias("subroot"),
    )
    root_df = levels[-1].select(
        "node", array().alias("segment"), col("digest").alias("root")
    )
    return parent_pointers.unionByName(root_df, allowMissingColumns=True)


def _jump(pointers: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, pointing each node to its ancestor's ancestor.

    The join is salted so that each join key holds at most the nodes covering about `LEAVES_PER_COPY` leaves.
    """

    def salt_count(node_col: str) -> Column:
        return ceil(col(f"{node_col}.leaves") / LEAVES_PER_COPY)

    is_resolved = col("ancestor").isNull()
    ancestors = pointers.select(
        col("node").alias("ancestor"),
        explode(sequence(lit(0), salt_count("node") - 1)).alias("copy"),
        struct("ancestor", "segment", "subroot", "root").alias("onward"),
    )
    pending = pointers.filter(~is_resolved).withColumn(
        "copy", pmod(xxhash64("node"), salt_count("ancestor"))
    )
    # Force a sort-merge join: segments compress so well that file size badly underestimates the broadcast size.
    advanced = pending.join(ancestors.hint("merge"), ["ancestor", "copy"]).select(
        "node",
        "onward.ancestor",
        concat("segment", "onward.segment").alias("segment"),
        coalesce("subroot", "onward.subroot").alias("subroot"),
        "onward.root",
    )
    return advanced.unionByName(pointers.filter(is_resolved))


def build_manifest(
    rows: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_by: str = "source",
    order_by: str = "doc_id",
    fanout: int = 16,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns with its `leaf` digest, group `subroot`, `root` and inclusion `proof`.

    Digests are lowercase hex SHA-256 and are concatenated as strings. Within a group, leaves are sorted ascending
    by `order_by`. Every `fanout` consecutive nodes are hashed into a parent until one node remains; a trailing chunk
    of one node is hashed too. A group's only leaf is its own subroot. Subroots are sorted by group, nulls first, and
    reduced to the root in the same way. A proof has one step per hash on the path to the root, holding the siblings
    `before` and `after` that path.

    Null and empty fields hash differently, and text is never truncated. Null ids sort last, and ties on id are
    broken by leaf digest. Duplicate rows become adjacent leaves, each with its own proof. Empty input returns no
    rows and therefore no root. Only digests and the `keep` columns are shuffled, not the hashed text.
    """
    if fanout < 2:
        raise ValueError("a node needs room for at least two children")
    keep = [
        name
        for name in keep
        if name.lower() not in ("leaf", "subroot", "root", "proof")
    ]
    leaves = rows.select(
        struct(col(group_by).alias("name")).alias("tree"),
        struct(isnull(order_by).alias("is_null"), col(order_by).alias("id")).alias(
            "turn"
        ),
        leaf_digest(*fields).alias("digest"),
        # A unique tiebreaker lets the sort spread any number of duplicate rows across tasks.
        monotonically_increasing_id().alias("serial"),
        struct(*keep).alias("node"),
        lit(1).alias("leaves"),
    )
    with Workspace(rows.sparkSession) as workspace:
        group_levels = _levels(
            _with_node_index(workspace.store(leaves), ["turn", "digest", "serial"]),
            1,
            fanout,
            workspace,
        )
        top_tree_key = struct(
            lit(None).cast(rows.schema[group_by].dataType).alias("name")
        )
        subroots = group_levels[-1].select(
            col("tree").alias("turn"),
            top_tree_key.alias("tree"),
            "digest",
            "node",
            "leaves",
        )
        levels = group_levels + _levels(
            _with_node_index(subroots, ["turn"]),
            len(group_levels) + 1,
            fanout,
            workspace,
        )
        pointers, distance = _build_parent_pointers(levels, len(group_levels)), 1
        while (distance := 2 * distance) < len(levels):
            pointers = workspace.store(_jump(pointers))
        paths = store(_jump(pointers))
    leaf_paths = _explode_children(levels[0].join(paths.hint("merge"), "node"))
    proof = concat("step", "segment").alias("proof")
    return leaf_paths.select(
        "child.*", col("child_digest").alias("leaf"), "subroot", "root", proof
    )


def verify_leaves(
    manifest: DataFrame, leaf: Column | str, root: Column | str = "root"
) -> DataFrame:
    """Add `folded_root`, recomputed from the claimed `leaf` and its `proof`, and `verified`, true if it equals `root`.

    If the manifest itself is untrusted, pass the published root as a literal.
    """
    recomputed = manifest.withColumn("folded_root", compute_root_from_proof(leaf))
    return recomputed.withColumn("verified", equal_null("folded_root", root))


def audit_rows(
    rows: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
) -> DataFrame:
    """Reconcile a copy of the data against a manifest and its published `root`, returning a `status` per `key`.

    The manifest must include the `key` column. A key is 'intact' if its rows match the manifest exactly and their
    proofs verify, 'missing' if it is only in the manifest, 'unlisted' if it is only in the copy, and 'altered'
    otherwise. Null is treated as a regular key.
    """
    expected = verify_leaves(manifest, "leaf", lit(root)).select(
        col(key).alias("id"), "leaf", "verified"
    )
    actual = rows.select(col(key).alias("id"), leaf_digest(*fields).alias("leaf"))
    grouped_leaves = expected.unionByName(actual, allowMissingColumns=True).groupBy(
        "id", "leaf"
    )
    counts = grouped_leaves.agg(
        count("verified").alias("listed"),
        count_if("verified").alias("proven"),
        count_if(isnull("verified")).alias("found"),
    )
    is_intact = bool_and(
        (col("proven") == col("listed")) & (col("listed") == col("found"))
    )
    status = (
        when(F.sum("found") == 0, "missing")
        .when(F.sum("listed") == 0, "unlisted")
        .when(is_intact, "intact")
    )
    return counts.groupBy(col("id").alias(key)).agg(
        status.otherwise("altered").alias("status")
    )
