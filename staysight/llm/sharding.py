"""Place rows on a weighted tree of regions, racks and shards by hash draws.

At every level each child draws an exponential arrival time from the row's key
and its own name, with its weight as the rate; the earliest child takes the row.
A child therefore gets rows in proportion to its weight, and a changed weight
moves rows only into or out of that child: nothing moves between subtrees whose
weights stay the same. Added shards come in regions of their own, and so take rows
only into themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.texts import number_within, read_documents, stage, whole_text

SHARDS = 8
SHARDS_PER_RACK = 2
RACKS_PER_REGION = 2


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. A shard has a number and a weight; the others have children."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = field(default=1.0)

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def cluster_tree(shards: int, per_rack: int = SHARDS_PER_RACK, per_region: int = RACKS_PER_REGION) -> Node:
    """Equal shards filled into racks and regions in order of their numbers."""
    leaves = [Node(f"shard-{i}", shard=i) for i in range(shards)]
    racks = [Node(f"rack-{i // per_rack}", tuple(leaves[i:i + per_rack])) for i in range(0, shards, per_rack)]
    return Node("cluster", tuple(Node(f"region-{i // per_region}", tuple(racks[i:i + per_region]))
                                 for i in range(0, len(racks), per_region)))


def add_shard(tree: Node) -> Node:
    """The same tree with one more shard, which takes rows from all others and moves none between them."""
    def numbers(node: Node) -> list[int]:
        return [node.shard] if node.shard is not None else [n for child in node.children for n in numbers(child)]

    shard = max(numbers(tree)) + 1
    rack = Node(f"rack-of-{shard}", (Node(f"shard-{shard}", shard=shard),))
    return Node(tree.name, (*tree.children, Node(f"region-of-{shard}", (rack,))))


def _arrival(key: Column, node: Node) -> Column:
    # 52 hash bits as a number strictly between 0 and 1.
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 12).cast("double") + 0.5) / float(1 << 52)
    return -F.log(drawn) / F.lit(node.weight)


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that ``key`` falls to, found by one draw per level of the tree."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    children = [c for c in tree.children if c.weight > 0]
    if len(children) == 1:
        return shard_of(key, children[0])
    arrivals = [_arrival(key, c) for c in children]
    first = F.least(*arrivals)
    chosen = F.when(arrivals[0] == first, shard_of(key, children[0]))
    for arrival, child in zip(arrivals[1:], children[1:]):
        chosen = chosen.when(arrival == first, shard_of(key, child))
    return chosen


def shard_documents(docs: DataFrame, tree: Node, grown: Node | None = None) -> DataFrame:
    """Place every document on a shard of ``tree`` by its doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard,
    slot (a gapless number within the shard, from 0) and grown_shard, the shard
    under the ``grown`` tree. Rows with equal doc_ids share a shard; rows without
    a doc_id share one too.
    """
    key, text = F.coalesce(F.col("doc_id").cast("string"), F.lit("")), whole_text()
    placed = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(key, tree).cast("int").alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None)).cast("int").alias("grown_shard"))
    return number_within(stage(placed), "shard", ["doc_id", "text_crc32"], "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents on eight equal shards, and where a ninth would take them."""
    placed = shard_documents(read_documents(spark, data_dir), cluster_tree(SHARDS), add_shard(cluster_tree(SHARDS)))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), "grown_shard")
