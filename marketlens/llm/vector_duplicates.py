"""Near-duplicate embeddings by navigable small-world graphs, one per shard.

Vectors with equal labels are split into shards of bounded size.  Each shard gets a
hierarchical graph, and every vector queries every shard of its label.  Beams widen
until a whole beam is no longer similar, and until an audit against brute force finds
every neighbour.  Cosines are then verified in double precision, and links become
components.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.tables import store

LEAST_COSINE = 0.98
#: Distinct vectors of a shard; links per node and layer; first beam width.
SHARD, NEIGHBOURS, BEAM = 4_000, 12, 48
#: Queries per audit, and the recall that it must reach.
AUDITED, LEAST_RECALL = 50, 0.99


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        heights = np.random.default_rng(len(vectors)).exponential(1 / np.log(NEIGHBOURS), len(vectors)).astype(int)
        self.layers: list[dict[int, list[int]]] = [{} for _ in range(heights.max(initial=0) + 1)]
        self.entry = 0
        top = -1
        for node, height in enumerate(heights):
            near = [self.entry]
            for level in range(top, -1, -1):
                found = self._search(vectors[node], near, BEAM if level <= height else 1, level)
                near = [i for _, i in found]
                if level <= height:
                    self._link(node, found, level)
            for level in range(top + 1, height + 1):
                self.layers[level][node] = []
                self.entry, top = node, level

    def _link(self, node: int, found: list[tuple[float, int]], level: int) -> None:
        layer, room = self.layers[level], NEIGHBOURS * (2 if level == 0 else 1)
        layer[node] = self._spread(found, NEIGHBOURS)
        for other in layer[node]:
            links = layer[other]
            links.append(node)
            if len(links) > room:
                near = self.vectors[links] @ self.vectors[other]
                order = np.argsort(-near, kind="stable")
                layer[other] = self._spread([(float(near[i]), links[i]) for i in order], room)

    def _spread(self, found: list[tuple[float, int]], room: int) -> list[int]:
        """Close nodes that are not closer to one already chosen; the closest others fill up."""
        nodes = [i for _, i in found]
        between = self.vectors[nodes] @ self.vectors[nodes].T
        chosen: list[int] = []
        for k, (near, _) in enumerate(found):
            if len(chosen) < room and (not chosen or between[k, chosen].max() < near):
                chosen.append(k)
        taken = set(chosen)
        chosen += [k for k in range(len(nodes)) if k not in taken][: room - len(chosen)]
        return [nodes[k] for k in chosen]

    def _search(self, query: np.ndarray, starts: list[int], width: int, level: int) -> list[tuple[float, int]]:
        """The most similar nodes that a beam of this width reaches, best first."""
        layer, seen = self.layers[level], set(starts)
        first = self.vectors[starts] @ query
        todo = [(-float(s), i) for s, i in zip(first, starts)]
        heapq.heapify(todo)
        best = [(-s, i) for s, i in todo]
        heapq.heapify(best)
        while len(best) > width:
            heapq.heappop(best)
        while todo:
            near, node = heapq.heappop(todo)
            if len(best) >= width and -near < best[0][0]:
                break
            fresh = [i for i in layer[node] if i not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for s, i in zip((self.vectors[fresh] @ query).tolist(), fresh):
                if len(best) < width or s > best[0][0]:
                    heapq.heappush(todo, (-s, i))
                    heapq.heappush(best, (s, i))
                    if len(best) > width:
                        heapq.heappop(best)
        return sorted(best, reverse=True)

    def similar(self, query: np.ndarray, least: float, width: int) -> list[int]:
        """Nodes with at least this cosine.  The beam doubles while all that it holds is similar."""
        near = [self.entry]
        for level in range(len(self.layers) - 1, 0, -1):
            near = [i for _, i in self._search(query, near, 1, level)]
        while True:
            found = self._search(query, near, width, 0)
            if found[-1][0] < least or width >= len(self.vectors):
                return [i for s, i in found if s >= least]
            width *= 2


def audited_width(graph: SmallWorld, queries: np.ndarray, least: float) -> int:
    """The beam width at which a spread of the queries finds what brute force finds."""
    sample = queries[:: max(1, len(queries) // AUDITED)]
    truth = sample @ graph.vectors.T >= least
    width = BEAM
    while width < len(graph.vectors):
        hits = sum(truth[k, graph.similar(q, least, width)].sum() for k, q in enumerate(sample))
        if hits >= LEAST_RECALL * truth.sum():
            break
        width *= 2
    return width


def _matrix(column: pd.Series) -> np.ndarray:
    matrix = np.stack(column.to_numpy()).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("rep")
    graph = (rows["rep"].to_numpy(), rows["copies"].to_numpy(), SmallWorld(_matrix(rows["vector"])))
    return pd.DataFrame({"kind": [rows["kind"].iloc[0]], "shard": [rows["home"].iloc[0]], "graph": [pickle.dumps(graph)]})


def _found(queries: np.ndarray, graph: SmallWorld) -> np.ndarray:
    """For each query, which vectors of the graph the search finds and the exact check confirms."""
    slack = 1e-9  # the last digit of a product may differ between layouts; the exact check follows
    width = audited_width(graph, queries, LEAST_COSINE - slack)
    found = np.zeros((len(queries), len(graph.vectors)), bool)
    for row, query in zip(found, queries):
        row[[i for i in graph.similar(query, LEAST_COSINE - slack, width) if float(np.dot(query, graph.vectors[i])) >= LEAST_COSINE]] = True
    return found


def _heads(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row that each row and each column is joined to, or -1 where nothing is linked."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for first in np.flatnonzero(linked.any(1)):
        new = np.array([first]) if rows[first] < 0 else np.array([], int)
        while len(new):
            rows[new] = first
            reached = np.flatnonzero(linked[new].any(0) & (columns < 0))
            columns[reached] = first
            new = np.flatnonzero(linked[:, reached].any(1) & (rows < 0))
    return rows, columns


def _joined(key: tuple, graphs: pd.DataFrame) -> pd.DataFrame:
    """Links within one shard or between two, searched from both sides.

    Each linked vector leaves the task once, with one vector of its group and the number of
    its links, so a large group of like vectors gives no more rows than it has members.
    """
    _, low, high = key
    sides = [pickle.loads(graph) for graph in graphs.sort_values("shard")["graph"]]
    if low != high and len(sides) < 2:  # the other shard is empty
        return pd.DataFrame({"rep": [], "head": [], "others": []}, dtype="int64")
    (ids, copies, graph), (other_ids, other_copies, other) = sides[0], sides[-1]
    linked = _found(graph.vectors, other)
    linked |= (linked if low == high else _found(other.vectors, graph)).T.copy()
    if low == high:
        np.fill_diagonal(linked, True)
        rows, _ = _heads(linked)
        parts = [(ids, ids[rows], linked @ copies - copies)]
    else:
        rows, columns = _heads(linked)
        parts = [(ids, ids[rows], linked @ other_copies), (other_ids, ids[columns], copies @ linked)]
    found = pd.concat([pd.DataFrame(dict(zip(("rep", "head", "others"), part))) for part in parts])
    return found[found["others"] > 0]


def vector_duplicates(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors are compared only within one label and one length, and are linked from a
    cosine of 0.98.  Missing labels, missing or zero vectors, and vectors with missing or
    infinite parts are linked with nothing.  Equal vectors are searched once and counted
    each.  ``component_id`` is the smallest linked ``vec_id``; ``kept`` marks that vector.
    """
    whole = F.transform(vector, lambda x: x.cast("double"))
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(whole, lambda x: x != 0), F.lit(False)
    )
    rows = store(vectors.select(
        F.col("vec_id").cast("long"), F.when(sound, F.concat_ws(":", F.size(vector), F.col("label"))).alias("kind"), F.when(sound, whole).alias("vector")
    ).withColumn("same", F.xxhash64("kind", "vector")), "vectors")
    classes = rows.where("kind is not null").groupBy("kind", "same").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    shards = classes.groupBy("kind").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    placed = store(classes.join(shards, "kind").withColumn("home", F.expr("int(pmod(xxhash64(rep), shards))")), "vector_classes")
    graphs = placed.groupBy("kind", "home").applyInPandas(_build, "kind string, shard int, graph binary")

    pairs = graphs.join(shards, "kind").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    found = store(
        pairs.groupBy("kind", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"))
        .applyInPandas(_joined, "rep long, head long, others long"), "vector_links",
    )
    near = found.groupBy("rep").agg(F.sum("others").alias("others"))
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("head").alias("b"))).withColumnRenamed("id", "rep")
    by_class = placed.select("kind", "same", "rep", "copies").join(near, "rep", "left").join(groups, "rep", "left").select(
        "kind", "same", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id")
    )
    return rows.select("vec_id", "kind", "same").join(by_class, ["kind", "same"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
