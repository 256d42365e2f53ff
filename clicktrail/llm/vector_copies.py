"""Near copies among embeddings, found by sorting along random projections.

In every pass each vector gets a short code: after a random projection, the number of
the component that is largest in size, and its sign, for several projections one after
the other. Similar vectors tend to agree in their first symbols, so rows are sorted by
code, and each is compared with a bounded window of its neighbours. Pairs above the
threshold are links; links of all passes together give the components. How many passes
are needed follows from the number of rows and from how often vectors at the threshold
agree in a symbol.

A window does not hold all links of a large group, so links are counted afterwards,
within components. A component of bounded size is compared as a whole. A larger one has
a centre: members within half the threshold's angle of it are all linked to each other
and only counted; the others are compared with the members in blocks that are spread
over tasks. Pairs are never written out.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import discard, join_groups, stored
from clicktrail.llm.components import connected_components
from clicktrail.llm.simhash import spanning_links
from clicktrail.llm.vectors import binary, is_finite, sorted_groups

#: Neighbours in sorted order that a vector is compared with, on either side.
WINDOW = 1_000
#: Share of pairs right at the threshold that the passes together should find; closer pairs are found more often.
RECALL = 0.98
SYMBOLS, AXES = 6, 64
#: Rows of one task in a pass, at least (if there are as many) and at most. A pass misses pairs that the cut
#: between two tasks separates; other passes cut elsewhere.
TASK_ROWS = 5 * WINDOW, 200 * WINDOW
#: Vectors of a group that one task compares as a whole.
GROUP_ROWS = 500


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, whatever their size."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def units(column: pa.Array | pa.ChunkedArray, kind: str) -> np.ndarray:
    """Equally long vectors, stored as bytes of numbers of `kind`, scaled to length one."""
    return unit(np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype("f8"))


def similar(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Which rows of two matrices of unit vectors have a cosine of at least `least`, decided in double precision."""
    cosine = x.astype("f4") @ y.astype("f4").T
    found = cosine >= least
    i, j = np.nonzero(np.abs(cosine - least) < 1e-4)
    found[i, j] = np.einsum("ij,ij->i", x[i], y[j]) >= least
    return found


@functools.lru_cache(maxsize=8)
def projections(components: int, turn: int) -> np.ndarray:
    return np.random.default_rng([components, turn]).normal(size=(components, SYMBOLS * AXES))


def codes(x: np.ndarray, turn: int) -> np.ndarray:
    """For each row its code in a pass: one byte per symbol."""
    along = (x @ projections(x.shape[1], turn)).reshape(len(x), SYMBOLS, AXES)
    largest = np.abs(along).argmax(axis=2)
    negative = np.take_along_axis(along, largest[:, :, None], axis=2)[:, :, 0] < 0
    return (2 * largest + negative).astype("u1")


def agreement(least: float) -> float:
    """How often two vectors with this cosine agree in a symbol."""
    draw = np.random.default_rng(0)
    x, other = draw.normal(size=(2, 10_000, AXES))
    x = unit(x)
    across = unit(other - (other * x).sum(axis=1, keepdims=True) * x)
    y = least * x + math.sqrt(1 - least * least) * across
    return float((codes(x, 0) == codes(y, 0)).mean())


def passes_needed(rows: int, least: float) -> int:
    """Passes after which `RECALL` of the pairs at the threshold have met in a window."""
    symbols = max(0.0, math.log(max(1, rows) / WINDOW) / math.log(2 * AXES))
    met = min(agreement(least) ** symbols, 0.9)
    return math.ceil(math.log(1 - RECALL) / math.log(1 - met))


def window_links(vectors: DataFrame, kind: str, turn: int, tasks: int, least: float) -> DataFrame:
    """Links (a, b) between nodes that one pass connects, by one or several similar pairs of a window."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["vector"]).to_numpy()
            code = np.zeros((len(batch), SYMBOLS), "u1")
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                code[rows] = codes(units(batch["vector"].take(pa.array(rows)), kind), turn)
            columns = [batch["label"], pa.array(sizes, pa.int64()), batch["node"], batch["vector"]]
            order = pa.array([row.tobytes() for row in code], pa.binary())
            yield pa.record_batch([*columns, order], ["label", "size", "node", "vector", "code"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, x = None, np.empty(0, "i8"), np.empty((0, 0))
        for batch in sorted_pieces(batches):
            first = batch["label"][0].as_py(), batch["size"][0].as_py()
            if first != key:
                key, nodes, x = first, np.empty(0, "i8"), np.empty((0, first[1] // np.dtype(kind).itemsize))
            old = len(nodes)
            nodes = np.concatenate([nodes, batch["node"].to_numpy()])
            x = np.concatenate([x, units(batch["vector"], kind)])
            pairs = np.argwhere(similar(x[old:], x, least)) + [old, 0]
            label = spanning_links(pairs[pairs[:, 0] != pairs[:, 1]], len(nodes))
            other = np.flatnonzero(label != np.arange(len(nodes)))
            links = [nodes[label[other]], nodes[other]]
            yield pa.record_batch([pa.array(side, pa.int64()) for side in links], ["a", "b"])
            nodes, x = nodes[-WINDOW:], x[-WINDOW:]

    sort_key = ["label", "size", "code", "tie"]
    tie = F.xxhash64("node", F.lit(turn))  # vectors with equal codes meet others in each pass
    return (
        vectors.mapInArrow(coded, "label bigint, size bigint, node bigint, vector binary, code binary")
        .withColumn("tie", tie)
        .repartitionByRange(tasks, *sort_key)
        .sortWithinPartitions(*sort_key)
        .select("label", "size", "node", "vector")
        .mapInArrow(compared, "a bigint, b bigint")
    )


def sorted_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At most `WINDOW` rows at a time, all with one label and size."""
    for batch in batches:
        for run in sorted_groups(iter([batch]), 2):
            for piece in run.to_batches(max_chunksize=WINDOW):
                yield piece


def counted(nodes: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(nodes, pa.int64()), pa.array(links, pa.int64())], ["node", "n_links"])


def links_in_small(members: DataFrame, kind: str, least: float) -> DataFrame:
    """node, n_links of every member of components that fit a task."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 1):
            x = units(group["vector"], kind)
            yield counted(group["node"].to_numpy(), similar(x, x, least).sum(axis=1) - 1)

    by_component = members.select("component", "node", "vector").repartition("component")
    return by_component.sortWithinPartitions("component").mapInArrow(compared, "node bigint, n_links bigint")


def links_in_large(members: DataFrame, kind: str, least: float, group_rows: int) -> DataFrame:
    """node, n_links of every member of larger components."""
    parts = F.ceil(F.col("size") / group_rows).cast("int")
    dealt = members.select(
        "component", F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"), "node", "vector", parts.alias("parts")
    )

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 1):
            mean = units(group["vector"], kind).sum(axis=0)
            columns = [group["component"][:1].combine_chunks(), group["parts"][:1].combine_chunks()]
            yield pa.record_batch([*columns, pa.array([mean.astype("<f8").tobytes()])], ["component", "parts", "centre"])

    half_angle = math.acos(least) / 2 * (1 - 1e-9)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 2):
            middle = np.frombuffer(group["centre"][0].as_py(), "<f8")
            x = units(group["vector"], kind)
            middle = middle / max(np.linalg.norm(middle), 1e-300)
            inner = np.arccos(np.clip(x @ middle, -1, 1)) <= half_angle
            table = group.select(["component", "part", "node", "vector", "parts"]).append_column("inner", pa.array(inner))
            yield from table.to_batches()

    # Any centre gives right counts; that of one part, a random share of the members, is near the middle.
    one_part = dealt.filter("part = 0").repartition("component").sortWithinPartitions("component")
    centres = one_part.mapInArrow(centre, "component bigint, parts int, centre binary")
    everywhere = centres.select("component", "centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    key = ["component", "part"]
    near = stored(
        dealt.join(everywhere, key)
        .sortWithinPartitions(*key)
        .mapInArrow(placed, "component bigint, part int, node bigint, vector binary, parts int, inner boolean"),
        "large-components",
    )
    sizes = near.groupBy("component").agg(
        F.count_if("inner").alias("within"), F.ceil(F.count_if(~F.col("inner")) / group_rows).cast("int").alias("blocks")
    )
    sizes = F.broadcast(stored(sizes, "large-component-sizes"))  # one row per group_rows rows at most
    known = near.filter("inner").join(sizes, "component").select("node", (F.col("within") - 1).alias("n_links"))
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    spread = near.join(sizes.filter("blocks > 0"), "component")
    outer = spread.filter(~F.col("inner")).select(
        "component", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.lit(True).alias("outer"), "inner", "node", "vector",
    )
    all_members = spread.select(
        "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "part",
        F.lit(False).alias("outer"), "inner", "node", "vector",
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            x, nodes = units(group["vector"], kind), group["node"].to_numpy()
            is_outer, inner = (group[c].to_numpy(zero_copy_only=False) for c in ("outer", "inner"))
            linked = similar(x[is_outer], x[~is_outer], least)
            linked &= nodes[is_outer][:, None] != nodes[~is_outer][None, :]
            yield counted(nodes[is_outer], linked.sum(axis=1))
            here = inner[~is_outer]
            yield counted(nodes[~is_outer][here], linked[:, here].sum(axis=0))

    key = ["component", "block", "part"]
    blocks = outer.unionByName(all_members).repartition(*key).sortWithinPartitions(*key)
    return known.unionByName(blocks.mapInArrow(compared, "node bigint, n_links bigint"))


def vector_copies(embeddings: DataFrame, least_cosine: float = 0.93, group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per vector: how many others it is linked to, and the component it lies in.

    Rows (vec_id, label, embedding) link if their labels are equal and the cosine of their
    vectors is at least `least_cosine` (above 0). A row links with nothing if its id, label
    or vector is NULL, or if the vector is zero or holds a NULL, infinite or NaN component; vectors
    of different length don't link either. Repeated rows are vectors of their own that link
    with each other. An empty table gives no rows. Other columns are ignored.

    Columns: vec_id, n_links, component_id (the least vec_id reachable by links), kept
    (whether the row's id is its component's; true for a NULL id).
    """
    usable = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    usable &= F.col("vec_id").isNotNull() & F.col("label").isNotNull()

    kind = "<f4" if embeddings.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["embedding"]
            lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
            vectors = binary(column.flatten().to_numpy(zero_copy_only=False).astype(kind), lengths)
            vectors = pc.if_else(column.is_valid(), vectors, None)
            yield pa.record_batch([batch["vec_id"], batch["label"], vectors], ["vec_id", "label", "vector"])

    rows = stored(
        embeddings.select(
            F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.when(usable, F.col("embedding")).alias("embedding")
        )
        .mapInArrow(packed, "vec_id bigint, label bigint, vector binary")
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    vectors = rows.filter("vector IS NOT NULL")
    most = vectors.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    least_tasks, most_tasks = ((most[1] or 0) // size for size in reversed(TASK_ROWS))
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, min(most_tasks, max(usual, least_tasks)))
    passes = [
        stored(window_links(vectors, kind, turn, tasks, least_cosine), "vector-links")
        for turn in range(passes_needed(most[0] or 0, least_cosine))
    ]
    links = stored(functools.reduce(DataFrame.unionByName, passes).distinct(), "vector-links")
    for found in passes:
        discard(found)
    components = connected_components(links)
    members = stored(
        components.join(vectors, "node").select("component", "node", "vec_id", "vector"), "linked-vectors"
    )
    groups = stored(
        members.groupBy("component").agg(F.min("vec_id").alias("component_id"), F.count(F.lit(1)).alias("size")),
        "vector-components",
    )
    sized = join_groups(members, groups, "component", "size")
    counts = (
        links_in_small(sized.filter(F.col("size") <= group_rows), kind, least_cosine)
        .unionByName(links_in_large(sized.filter(F.col("size") > group_rows), kind, least_cosine, group_rows))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    found = join_groups(members.select("component", "node"), groups, "component", "size").join(counts, "node")
    component_id = F.coalesce("component_id", "vec_id")
    return rows.select("node", "vec_id").join(found, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(True)).alias("kept"),
    )
