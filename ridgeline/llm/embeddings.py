"""Near-duplicate embeddings through product quantisation.

Unit vectors are kept in inverted lists, one for each coarse centre.  What is left of a
vector after its centre is taken away is cut into parts, and each part is replaced by the
number of the closest entry of a codebook.  A vector looks into its own list and those
beside it.  Tables of the distances from its parts to all codebook entries give its
distance to every coded vector by look-ups; ones that may be close enough, given how far
each code is from its vector, are compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.blocks import meeting_blocks
from ridgeline.llm.components import components
from ridgeline.session import materialize

#: Vectors (and numbers in them) that centres and codebooks are fitted on, at most.
SAMPLE, SAMPLE_NUMBERS = 1 << 16, 1 << 24
#: Entries of a codebook, and how many numbers a part of a vector has.
ENTRIES, PART = 256, 8
#: Numbers in the vectors of one block, about.
BLOCK_NUMBERS = 1 << 20
#: Queries that are compared at once.
AT_ONCE = 256


def unit_vectors(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors of length 1 in double precision, filled up with zeros to ``dims`` numbers."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), dims))
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, initial=0, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres ** 2).sum(axis=1) / 2
    return np.concatenate([(rows[i:i + 4096] @ centres.T - half).argmax(axis=1) for i in range(0, len(rows), 4096)] or [np.zeros(0, np.int64)])


def _centres(rows: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """``n`` centres by k-means, started from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, n).astype(int)].copy()
    for _ in range(rounds):
        of = _nearest(rows, centres)
        used, starts = np.unique(np.sort(of), return_index=True)
        centres[used] = np.add.reduceat(rows[np.argsort(of, kind="stable")], starts) / np.diff(starts, append=len(of))[:, None]
    return centres


@dataclass
class Quantizer:
    """Coarse centres, and a codebook for each part of what they leave."""

    dims: int
    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantizer:
        sample = np.pad(sample, ((0, 0), (0, -sample.shape[1] % PART))).astype(np.float32)
        centres = _centres(sample, lists)
        rest = (sample - centres[_nearest(sample, centres)]).reshape(len(sample), -1, PART)
        return cls(sample.shape[1], centres, np.stack([_centres(rest[:, i], min(ENTRIES, len(sample))) for i in range(rest.shape[1])]))

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's list, codes, and distance from what the codes stand for."""
        home = _nearest(units, self.centres)
        rest = (units - self.centres[home]).reshape(len(units), -1, PART)
        codes = np.stack([_nearest(rest[:, i], book) for i, book in enumerate(self.codebooks)], axis=1)
        coded = self.codebooks[np.arange(codes.shape[1]), codes]
        return home, codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(axis=(1, 2)))

    def visits(self, units: np.ndarray, home: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
        """Vector numbers and earlier lists whose border is at most ``margin`` away."""
        squares = ((self.centres ** 2).sum(axis=1) - 2 * units @ self.centres.T)
        apart = np.sqrt(np.maximum(((self.centres[:, None] - self.centres) ** 2).sum(axis=2), 1e-12))
        near = squares - squares[np.arange(len(home)), home][:, None] <= 2 * margin * apart[home]
        return np.nonzero(near & (np.arange(len(self.centres)) < home[:, None]))

    def distances(self, queries: np.ndarray, which: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each query to each coded vector of one list, by table look-ups."""
        rest = (queries - self.centres[which]).reshape(len(queries), -1, 1, PART).astype(np.float32)
        total = np.zeros((len(queries), len(codes)), np.float32)
        for i, book in enumerate(self.codebooks):
            total += ((rest[:, i] - book) ** 2).sum(axis=2)[:, codes[:, i]]
        return np.sqrt(total)


class Groups:
    """Members that are joined step by step; each group is known by its smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, members: np.ndarray) -> None:
        roots = np.unique(self.root[members])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]


def links_in_list(model: Quantizer, which: int, units: np.ndarray, node: np.ndarray, copies: np.ndarray, home: np.ndarray, asks: np.ndarray,
                  offered: np.ndarray, codes: np.ndarray, errors: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each row is linked with, and the first row of its group.

    Members of the list (``home``) find each other from both sides; a visitor also counts for those it finds.
    """
    links, groups = np.zeros(len(node), np.int64), Groups(len(node))
    asking, there = np.flatnonzero(asks), np.flatnonzero(offered)
    reach = np.sqrt(max(2 - 2 * cosine, 0)) + errors[there] + 1e-4
    for i in range(0, len(asking), AT_ONCE):
        part = asking[i:i + AT_ONCE]
        able = model.distances(units[part], which, codes[there]) <= reach
        some = np.flatnonzero(able.any(axis=0))
        found = able[:, some] & (units[part] @ units[there[some]].T >= cosine) & (node[part, None] != node[there[some]])
        links[part] += found @ copies[there[some]]
        links[there[some]] += (copies[part] * ~home[part]) @ found
        for row in np.flatnonzero(found.any(axis=1)):
            groups.join(np.append(there[some[found[row]]], part[row]))
    return links, groups.root


def _fitted(groups: DataFrame, dims: int) -> Quantizer:
    """Quantizer for all vectors, from a sample of bounded size."""
    n = groups.count()
    size = max(1, min(SAMPLE, SAMPLE_NUMBERS // dims))
    sample = groups.select("vector").orderBy(F.xxhash64("node")).limit(size).toArrow().column(0).combine_chunks()
    lists = max(1, min(int(n ** 0.5 / 16), len(sample) // 64))
    return Quantizer.fit(unit_vectors(sample, dims), lists)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, reach: float = 0.5, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Rows with equal, non-null labels are linked when their cosine is at least ``cosine``.
    ``n_links`` counts a row's direct links, ``component_id`` is the smallest id reachable
    through links, and ``kept`` marks the row that has it.  Vectors that are null, empty or
    zero, or that hold a null or non-finite number, link with nothing, as do rows without a
    label.  A shorter vector counts as if filled up with zeros.  Equal vectors are compared
    once and counted as often as they occur; rows that repeat an id count separately.

    A link between two lists can be missed only if more than the share ``reach`` of the
    largest distance between linked vectors lies across the border of the lists, which is
    rare when there are many dimensions.  With ``reach`` = 1 none can be missed, but far
    more lists are searched.
    """
    vector = F.col(vector_col)
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.col(label_col).isNotNull() & F.coalesce(numbers, F.lit(False))
    value = F.when(usable, F.struct(F.xxhash64(label_col, vector), F.xxhash64(F.lit(1), vector, label_col)))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), vector.alias("vector"), value.alias("value"))
    groups = (rows.where("value is not null").groupBy("value")
              .agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
              .withColumn("node", F.monotonically_increasing_id()))
    groups = materialize(groups, "vector_groups")
    dims = groups.agg(F.max(F.size("vector"))).first()[0]
    if dims is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    model = _fitted(groups, dims)
    margin = reach * max(2 - 2 * cosine, 0) ** 0.5

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_vectors(batch["vector"], model.dims)
            home, codes, errors = model.encode(units)
            row, where = model.visits(units, home, margin)
            row, where = np.concatenate((np.arange(len(home)), row)), np.concatenate((home, where))
            own = np.arange(len(row)) < len(home)
            out = batch.take(pa.array(row))
            packed = pa.array([c.tobytes() for c in codes], pa.binary()).take(pa.array(row, mask=~own))
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(where, pa.int32()), packed, pa.array(errors[row], pa.float64()), pa.array(own), pa.array(np.full(len(row), True))],
                names=[*out.schema.names, "list", "codes", "error", "offered", "asks"])

    def find(block: pa.Table) -> pa.Table:
        block = block.sort_by("key").combine_chunks()
        key = block["key"].to_numpy()
        starts = np.flatnonzero(np.diff(key, prepend=key[0] - 1 if len(key) else 0))
        out = [pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})]
        for start, end in zip(starts, np.append(starts[1:], len(key)), strict=True):
            part = block.slice(start, end - start)
            node, copies, home, asks, offered, errors = (part[c].to_numpy() for c in ("node", "copies", "home", "asks", "offered", "error"))
            codes = np.zeros((len(node), len(model.codebooks)), np.uint8)
            codes[home] = np.frombuffer(b"".join(c for c in part["codes"].to_pylist() if c is not None), np.uint8).reshape(-1, codes.shape[1])
            units = unit_vectors(part["vector"].combine_chunks(), model.dims)
            links, root = links_in_list(model, part["list"][0].as_py(), units, node, copies, home, asks, offered, codes, errors, cosine)
            some = np.flatnonzero(links)
            out.append(pa.table({"node": node[some], "links": links[some], "root": node[root[some]]}))
        return pa.concat_tables(out)

    element = dict(groups.dtypes)["vector"]
    placed = (groups.select("node", "copies", "label", "vector")
              .mapInArrow(assign, f"node long, copies long, label {dict(groups.dtypes)['label']}, vector {element}, list int, codes binary, "
                                  "error double, offered boolean, asks boolean")
              .withColumn("home", F.col("offered")).withColumn("key", F.xxhash64("label", "list")).drop("label"))
    found = materialize(meeting_blocks(materialize(placed, "inverted_lists"), max(64, BLOCK_NUMBERS // dims)).groupBy("block")
                        .applyInArrow(find, "node long, links long, root long"), "vector_links")
    roots = components(found.select("node", "root"))
    linked = (groups.select("value", "node", "least", "copies").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    linked = materialize(linked, "linked_vectors")
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    known = linked.join(least, "root").select("value", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.when(F.col("value").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.select("vec_id", "value").join(known, "value", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
