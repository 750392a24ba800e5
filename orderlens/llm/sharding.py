"""Place rows in shards by a hierarchical weighted hash tree.

Regions hold racks and racks hold shards. At each level a row draws a number for every
child from a hash of its id and the child's name, scaled by the child's weight, and
descends into the least draw. A changed weight therefore moves rows only into or out of
the subtree it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.numbering import with_offsets

RACKS, SHARDS = 2, 5  # racks in a full region, shards in a full rack


def topology(shards: int) -> dict[int, dict[int, list[int]]]:
    """Shards 0 to ``shards`` - 1 as {region: {rack: [shard]}}, filled in order."""
    tree: dict[int, dict[int, list[int]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS
        tree.setdefault(rack // RACKS, {}).setdefault(rack, []).append(shard)
    return tree


def place(key: Column, tree: dict[int, dict[int, list[int]]], weights: dict[int, float] | None = None) -> Column:
    """The shard of each key; ``weights`` by shard, 1 where not named. A null key is a key like others."""
    given = weights or {}
    racks = {r: sum(given.get(s, 1.0) for s in shards) for below in tree.values() for r, shards in below.items()}
    region = _descend(key, "region", _children({g: sum(racks[r] for r in below) for g, below in tree.items()}))
    rack = _descend(key, "rack", _of(region, {g: {r: racks[r] for r in below} for g, below in tree.items()}))
    of_rack = {r: {s: given.get(s, 1.0) for s in shards} for below in tree.values() for r, shards in below.items()}
    return _descend(key, "shard", _of(rack, of_rack))


def _children(weights: dict[int, float]) -> Column:
    return F.array(*(F.struct(F.lit(name).alias("name"), F.lit(float(w)).alias("weight")) for name, w in weights.items()))


def _of(parent: Column, below: dict[int, dict[int, float]]) -> Column:
    """The children of the parent that a row has reached."""
    return F.element_at(F.create_map(*(x for name, weights in below.items() for x in (F.lit(name), _children(weights)))), parent)


def _descend(key: Column, level: str, children: Column) -> Column:
    """The child with the least draw; draws are exponential with the weight as rate."""

    def draw(child: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(level), child["name"], key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(unit) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(children, draw))["name"]


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, law, shard, slot, grown_shard) for each row.

    The id and the number of shards alone decide the shard, so rows never wait for each
    other. ``grown_shard`` is the place after one more shard joins. When the present racks
    are full, as with 40 shards, the new one is a subtree of its own and takes rows only
    into itself; otherwise rows also move inside the region it joins. ``size`` is the text's
    bytes plus 16 for the record, ``slot`` numbers the rows of a shard without gaps.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    placed = docs.select(
        key,
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(key, topology(shards)).alias("shard"),
        place(key, topology(shards + 1)).alias("grown_shard"),
        F.lit(1).alias("_one"),
    )
    return with_offsets(placed, "_one", group="shard", name="slot").select(id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
