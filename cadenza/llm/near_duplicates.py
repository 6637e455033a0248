"""Near-duplicate documents: banded MinHash, odd sketches, exact links, components.

A document is the set of its distinct word shingles.  Documents are linked
when the Jaccard similarity of their sets reaches a threshold, and a group is
whatever links connect.  The steps:

1. Sign each text: MinHash samples give band keys, and folded into a bitmap of
   parities (an odd sketch) they give a similarity estimate from the population
   count of an XOR.
2. Sets that share a band key gather around one of them, the hub.  For a link
   between two members their distances to the hub may differ by little, so a
   wide gap in the estimated distances cuts a gathering apart.
3. What hangs together is compared in blocks: sketches pick candidates, and
   every link is confirmed on the full sets.  A large gathering is first
   compared within its blocks, each of which also holds one common member.  That
   connects copies of one text, and only what is still apart meets again.

No step lists all pairs of a group, and equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm import words as W
from cadenza.llm.blocks import BLOCK_ROWS, gather, meet_other_parts, meet_with_first
from cadenza.llm.bloom import DOCUMENT, document_key, join_few
from cadenza.llm.components import connected_components
from cadenza.llm.storage import Scratch

BANDS, ROWS = 30, 5  # a pair at 0.85 shares no band key once in 40 million
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Estimates are at least this much off once in a million at most.
SLACK = 0.2

_random = np.random.default_rng(1)
_FLIP = _random.integers(0, 1 << 32, SAMPLES, np.uint32)
_TIMES = _random.integers(0, 1 << 31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SAMPLES minima for each set; all ones for an empty set."""
    out = np.full((len(sets), SAMPLES), 0xFFFFFFFF, np.uint32)
    for i, own in enumerate(sets):
        low = (own >> np.uint64(16)).astype(np.uint32)
        for a in range(0, len(low), 1024):
            part = (low[a:a + 1024, None] ^ _FLIP) * _TIMES
            np.minimum(out[i], part.min(axis=0), out=out[i])
    return out


def odd_sketches(minima: np.ndarray) -> np.ndarray:
    """Parity of the samples that fall on each of SKETCH_BITS bits, as rows of int64."""
    sample = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
    bit = (W.mix(minima.astype(np.uint64) + sample) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flat = bit + SKETCH_BITS * np.arange(len(minima))[:, None]
    odd = np.bincount(flat.ravel(), minlength=SKETCH_BITS * len(minima)) & 1
    return np.packbits(odd.reshape(len(minima), SKETCH_BITS).astype(bool), axis=1).view(np.int64)


def similarity(differing_bits):
    """Jaccard similarity that an XOR population count stands for (numpy)."""
    differing = np.minimum(differing_bits, SKETCH_BITS / 2 - 1)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log1p(-2 * differing / SKETCH_BITS)


def band_keys(minima: np.ndarray) -> np.ndarray:
    rows = W.mix(minima.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    return W.mix(rows.reshape(len(minima), BANDS, ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64)


SIGNED = "doc_id long, text_id long, n_shingles long, set_id long, sketch array<long>, bands array<long>"


def _signer(shingle_words: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.small_slices(batches):
            sets = W.shingles(W.scan(part.column("text"), W.UNSPACED), shingle_words)
            minima = minhashes(sets)
            n = np.array([len(x) for x in sets], np.int64)
            ids = np.array([set_id(x) for x in sets], np.int64)
            empty = n == 0
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("text_id"), pa.array(n), pa.array(ids, mask=empty),
                W.lists(list(odd_sketches(minima)), pa.int64()),
                W.lists([x[:0] if e else x for x, e in zip(band_keys(minima), empty)], pa.int64()),
            ], names=["doc_id", "text_id", "n_shingles", "set_id", "sketch", "bands"])
    return sign


def set_id(own: np.ndarray) -> int:
    """Hash of a sorted set."""
    order = np.arange(len(own), dtype=np.uint64)
    return int(W.mix(W.mix(own + order).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own))).view(np.int64)[0])


def _gatherings(sets: DataFrame, threshold: float) -> DataFrame:
    """Edges (a, b) that hold together all sets between which a link is possible."""
    # The samples' error comes on top of what two linked sets may differ by.
    gap = 1 - threshold + SLACK
    keyed = sets.select("set_id", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("other"))
    near = (keyed.join(hubs.where("hub <> other").select("band", "hub"), "band")
            .select("hub", "set_id").distinct())
    sketches = sets.select("set_id", "sketch")
    placed = (near.join(sketches, "set_id")
              .join(sketches.select(F.col("set_id").alias("hub"), F.col("sketch").alias("hub_sketch")), "hub"))
    differing = F.aggregate(F.zip_with("sketch", "hub_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, bits: total + bits)
    kept = 1 - 2 * F.least(differing, F.lit(SKETCH_BITS // 2 - 1)) / SKETCH_BITS
    steps = 64
    placed = placed.select("hub", "set_id", F.floor(-F.log(kept) * SKETCH_BITS / (4 * SAMPLES) * steps).alias("step"))
    # At most a few dozen steps for a hub, so its window stays small.
    rings = placed.groupBy("hub", "step").agg(F.min("set_id").alias("a"))
    by_step = Window.partitionBy("hub").orderBy("step")
    inward = rings.select(
        "a", F.when(F.col("step") - F.lag("step").over(by_step) <= gap * steps + 1, F.lag("a").over(by_step)).alias("b"))
    return (placed.join(rings, ["hub", "step"]).select("a", F.col("set_id").alias("b"))
            .union(inward.where("b is not null")))


def _linker(shingle_words: int, percent: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in W.whole_groups(batches, "meeting"):
            found: list[tuple[int, int]] = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if b - a > 1:
                    found += links_of(table.slice(a, b - a), shingle_words, percent)
            ends = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])
    return link


def _sketches(members: pa.Table) -> np.ndarray:
    """A row of unsigned words for each member."""
    sketch = members.column("sketch").combine_chunks()
    return np.asarray(sketch.flatten()).view(np.uint64).reshape(len(members), -1)


def _may_link(sketch: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    estimate = similarity(np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64))
    return estimate >= percent / 100 - SLACK


def _candidate_picker(percent: int):
    """Pick the members of each meeting that may link with one in another part."""
    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in W.whole_groups(batches, "meeting"):
            ids, sketch = table.column("set_id").to_numpy(), _sketches(table)
            part = np.unique(table.column("part").to_numpy(), return_inverse=True)[1]
            picked = np.zeros(len(ids), bool)
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                largest = np.bincount(part[a:b]).argmax()
                for i in (a + np.flatnonzero(part[a:b] != largest)).tolist():
                    apart = a + np.flatnonzero(part[a:b] != part[i])
                    apart = apart[_may_link(sketch[i], sketch[apart], percent)]
                    picked[apart] = True
                    picked[i] |= len(apart) > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[picked])], names=["set_id"])
    return pick


def links_of(members: pa.Table, shingle_words: int, percent: int) -> list[tuple[int, int]]:
    """Confirmed links that connect whatever is connected among ``members``; those of one part already are."""
    ids, sketch = members.column("set_id").to_numpy(), _sketches(members)
    sets = [own for part in W.small_slices(members.select(["text"]).to_batches())
            for own in W.shingles(W.scan(part.column("text"), W.UNSPACED), shingle_words)]
    size = np.array([len(x) for x in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], np.repeat(np.arange(len(sets)), size)[order]
    label, found = np.unique(members.column("part").to_numpy(), return_inverse=True)[1], []
    for i, own in enumerate(sets):
        apart = np.flatnonzero(label != label[i])
        apart = apart[apart > i]
        apart = apart[_may_link(sketch[i], sketch[apart], percent)]
        if not len(apart):
            continue
        low, high = np.searchsorted(flat, own, "left"), np.searchsorted(flat, own, "right")
        hits = np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())
        both = np.bincount(owner[hits], minlength=len(ids))[apart]
        for j in apart[100 * both >= percent * (size[apart] + len(own) - both)].tolist():
            if label[i] != label[j]:
                label[label == label[j]] = label[i]
                found.append((int(ids[i]), int(ids[j])))
    return found


def _roots(texts: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Connected components (id, root) of the sets in ``members`` (DOCUMENT, root, set_id, sketch).

    Only sets with one root, the smallest set_id among them, can be linked.
    """
    scratch, link = Scratch(texts.sparkSession), _linker(shingle_words, percent)

    def links(dealt: DataFrame) -> DataFrame:
        few = dealt.select(*DOCUMENT, F.struct("meetings", "set_id", "part", "sketch").alias("member"))
        with_text = join_few(texts, few, "member").where("member is not null").select("member.*", "text").dropDuplicates(["set_id"])
        return gather(with_text).mapInArrow(link, "a long, b long")

    members = scratch.store(members.withColumn("part", F.col("set_id")), "members")
    roots = connected_components(links(meet_with_first(members, "root", "set_id", BLOCK_ROWS)))
    large = members.groupBy("root").count().where(F.col("count") > BLOCK_ROWS).select("root")
    if large.isEmpty():
        return roots
    # Blocks of large gatherings haven't met.  Their sketches do, and texts only where these may link parts.
    parts = roots.select(F.col("id").alias("set_id"), F.col("root").alias("found"))
    apart = scratch.store(members.join(large, "root", "left_semi").join(parts, "set_id", "left")
                          .withColumn("part", F.coalesce("found", "set_id")).drop("found"), "parts")
    met = gather(meet_other_parts(apart.drop(*DOCUMENT), "root", "part", "set_id", BLOCK_ROWS))
    picked = scratch.store(met.mapInArrow(_candidate_picker(percent), "set_id long").distinct(), "picked")
    if picked.isEmpty():
        return roots
    again = meet_other_parts(apart.join(picked, "set_id", "left_semi"), "root", "part", "set_id", BLOCK_ROWS)
    known = roots.select(F.col("root").alias("a"), F.col("id").alias("b"))
    return connected_components(links(again).unionByName(known))


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """doc_id, text_id, n_shingles and root for each row of ``docs``; root is NULL for an empty set."""
    if percent < 80:
        raise ValueError("band keys find similarities of 80 percent and more")
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(*document_key(), "text")
    signed = scratch.store(texts.mapInArrow(_signer(shingle_words), SIGNED), "signed")
    # One text stands for all that have its set.
    sets = scratch.store(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(*DOCUMENT)).alias("source"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")), "sets")
    gathered = connected_components(_gatherings(sets, percent / 100))
    members = sets.join(gathered, sets.set_id == gathered.id).select("source.*", "root", "set_id", "sketch")
    roots = _roots(texts, members, shingle_words, percent)
    scratch.drop(sets)
    grouped = signed.select(*DOCUMENT, "n_shingles", "set_id").join(roots, F.col("set_id") == F.col("id"), "left")
    return grouped.select(*DOCUMENT, "n_shingles", F.coalesce("root", "set_id").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group near duplicates among ``docs`` (doc_id, text; further columns are ignored).

    ``percent`` is the least Jaccard similarity of a link, at 80 or more.
    Returns for each row doc_id, n_shingles (distinct shingles), component_id
    (smallest doc_id of its group, itself included) and kept (doc_id is
    component_id).  A text of fewer words than a shingle is one shingle; NULL
    and wordless texts are empty sets that link with nothing.  Repeated rows
    are in one group and share its fate; NULL ids yield to any other id.
    """
    grouped = _grouped(docs, shingle_words, percent)
    first = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return (grouped.join(first, "root", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    Of repeated rows one stays, and of equal ids with different texts any one.
    NULL and wordless texts all stay.
    """
    grouped = _grouped(docs, shingle_words, percent).where("root is not null")
    place = F.struct(F.col("doc_id").isNull().alias("last"), *DOCUMENT)
    first = grouped.groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    judged = grouped.join(first, "root").groupBy(*DOCUMENT).agg(
        F.struct(F.max(place.eqNullSafe(F.col("first"))).alias("stays"), F.count("*").alias("n")).alias("verdict"))
    packed = docs.select(*document_key(), F.struct("*").alias("row"))
    found = join_few(packed, Scratch(docs.sparkSession).store(judged, "judged"), "verdict")
    single = found.where("verdict is null or verdict.stays and verdict.n = 1")
    repeated = found.where("verdict.stays and verdict.n > 1").dropDuplicates([*DOCUMENT])
    return single.unionByName(repeated).select("row.*")
