"""Group embeddings that point in nearly the same direction.

An index learnt from a bounded sample divides the vectors into lists around coarse
centres. What a centre leaves over of a vector is product-quantised: its dimensions
are cut into subspaces, and each part is replaced by the nearest of 256 code words.

Every vector is stored in the list of its nearest centre and visits as many lists as
hold nearly all neighbours at the threshold. In each it builds tables of its distances
to the code words, and the sum of table entries gives its distance to any stored
vector. How far a stored vector lies from its code is known, so this sum rules out only
pairs that can't be linked. The cosine of the others is calculated exactly.

Links are counted and joined inside the lists: what leaves a task is a count and one
edge per vector, never a row per pair. Equal vectors are looked at once, and a list too
long for one task is cut into parts, each of which every visitor of the list meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.near_dedup import joined_classes
from churnkit.session import checkpointed

SAMPLE = 20_000  # vectors that the index is learnt from, at most
LISTS = 1_000  # at most, so that each has enough of the sample
SUBSPACES = 8
CODES = 256
FOUND = 0.99  # share of neighbours at the threshold that lie in a list visited
PART = 20_000  # vectors of a list that one task holds at once
PAIRS = 2_000_000  # distances calculated at once


def units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # first, since squares of large numbers overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each point the nearest centre."""
    size = max(1, PAIRS // len(centres))
    offset = (centres**2).sum(axis=1) / 2
    parts = [np.argmax(points[i : i + size] @ centres.T - offset, axis=1) for i in range(0, len(points), size)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def k_means(points: np.ndarray, centres: np.ndarray, rounds: int = 8) -> np.ndarray:
    for _ in range(rounds):
        own = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


@dataclass
class VectorIndex:
    """Coarse centres, code words per subspace, and how many lists a vector visits."""

    centres: np.ndarray
    words: list[np.ndarray]
    probes: int

    @staticmethod
    def learn(sample: np.ndarray, lists: int, similarity: float, seed: int = 0) -> "VectorIndex":
        """``sample`` holds unit vectors; ``probes`` covers neighbours made up at exactly ``similarity``."""
        rng = np.random.default_rng(seed)
        sample = sample[rng.permutation(len(sample))]
        # Centres start well apart: a large group of near copies would otherwise fill many lists, all to be visited.
        apart, start = np.ones(len(sample), bool), []
        while len(start) < lists and apart.any():
            start.append(int(np.argmax(apart)))
            apart &= sample @ sample[start[-1]] < similarity - 0.2
        centres = k_means(sample, sample[start])
        rest = sample - centres[nearest(sample, centres)]
        words = [k_means(part, part[:CODES]) for part in np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)]

        tried = sample[:2000]
        aside = rng.standard_normal(tried.shape)
        aside -= (aside * tried).sum(axis=1, keepdims=True) * tried
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        homes = nearest(similarity * tried + (1 - similarity**2) ** 0.5 * aside, centres)
        order = np.argsort(-VectorIndex.closeness(tried, centres), axis=1)
        places = np.argmax(order == homes[:, None], axis=1)
        return VectorIndex(centres, words, 1 + int(np.quantile(places, FOUND, method="higher")))

    @staticmethod
    def closeness(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return vectors @ centres.T - (centres**2).sum(axis=1) / 2

    def visited(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest lists of each vector, its own first."""
        return np.argsort(-self.closeness(vectors, self.centres), axis=1, kind="stable")[:, : self.probes]

    def encode(self, vectors: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code word per subspace for each vector, and how far the vector lies from what the codes say."""
        parts = np.array_split(vectors - self.centres[home], len(self.words), axis=1)
        codes = np.stack([nearest(part, words) for part, words in zip(parts, self.words)], axis=1)
        off = sum(((part - words[code]) ** 2).sum(axis=1) for part, words, code in zip(parts, self.words, codes.T))
        return codes.astype(np.uint8), np.sqrt(off)

    def distances(self, queries: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """From each query to each coded vector of the list ``home``, by table lookup."""
        total = np.zeros((len(queries), len(codes)), np.float32)
        parts = np.array_split(queries - self.centres[home], len(self.words), axis=1)
        for part, words, code in zip(parts, self.words, codes.T):
            table = (part**2).sum(axis=1)[:, None] - 2 * part @ words.T + (words**2).sum(axis=1)
            total += table.astype(np.float32)[:, code]
        return np.sqrt(np.maximum(total, 0))


class ListPart:
    """Stored vectors of one list, as far as one task holds them, and what visitors found among them."""

    def __init__(self, index: VectorIndex, home: int, stored: pd.DataFrame, dtype: str, similarity: float):
        self.index, self.home, self.similarity, self.dtype = index, home, similarity, dtype
        self.row, self.copies, self.size = (stored[c].to_numpy() for c in ("row", "copies", "size"))
        self.visits = np.stack(stored["visits"].to_numpy())
        self.codes = np.frombuffer(b"".join(stored["code"]), np.uint8).reshape(len(stored), -1)
        self.reach = (2 - 2 * similarity) ** 0.5 + stored["off"].to_numpy() + 1e-3  # for single precision
        self.units = units(matrix(stored["vector"], dtype))
        self.group = np.arange(len(stored))  # stored vectors that visitors have linked so far
        self.credit = np.zeros(len(stored), np.int64)

    def meet(self, visitors: pd.DataFrame) -> pd.DataFrame:
        """Per visitor with links: their number and one stored vector that it is linked with."""
        own = units(matrix(visitors["vector"], self.dtype))
        found = []
        step = max(1, PAIRS // len(self.row))
        for i in range(0, len(own), step):
            part = visitors.iloc[i : i + step]
            near = self.index.distances(own[i : i + step], self.home, self.codes) <= self.reach.astype(np.float32)
            near &= part["row"].to_numpy()[:, None] != self.row
            near &= part["size"].to_numpy()[:, None] == self.size
            some = np.flatnonzero(near.any(axis=0))
            linked = near[:, some] & (own[i : i + step] @ self.units[some].T >= self.similarity)
            # A stored vector that doesn't visit the visitor's own list won't find it there.
            homes, copies = part["visits"].str[0].to_numpy(), part["copies"].to_numpy()
            for home in np.unique(homes[linked.any(axis=1)]):
                unaware = ~(self.visits[some] == home).any(axis=1)
                self.credit[some[unaware]] += copies[homes == home] @ linked[homes == home][:, unaware]
            for k in np.flatnonzero(linked.any(axis=1)):
                to = some[linked[k]]
                groups = self.group[to]
                if (groups != groups[0]).any():
                    self.group[np.isin(self.group, groups)] = groups.min()
                found.append((part["row"].iat[k], int(self.copies[to].sum()), self.row[to[0]]))
        return pd.DataFrame(found, columns=["row", "n", "to"])

    def rest(self) -> pd.DataFrame:
        """The same for stored vectors: links only seen from here, and which ones visitors have joined."""
        told = np.flatnonzero((self.credit > 0) | (self.group != np.arange(len(self.row))))
        return pd.DataFrame({"row": self.row[told], "n": self.credit[told], "to": self.row[self.group[told]]})


def matrix(vectors: pd.Series, dtype: str) -> np.ndarray:
    """Stored vectors as rows, shorter ones filled up with zeros."""
    parts = [np.frombuffer(v, dtype) for v in vectors]
    width = max(map(len, parts))
    return np.stack([p if len(p) == width else np.pad(p, (0, width - len(p))) for p in parts])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_vectors(vectors: DataFrame, similarity: float = 0.9, sample: int = SAMPLE, lists: int = LISTS, part: int = PART) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine is at least ``similarity``. ``n_links``
    counts the other vectors linked directly, equal ones included; ``component_id`` is
    the smallest id that links lead to, the own one included. A vector that is null,
    empty, zero or holds a null or non-finite component has no links, and vectors of
    different lengths are never linked. Rows that share a ``vec_id`` are vectors of their
    own. An empty table gives no rows. No link below the threshold is reported; about
    one in a hundred at exactly the threshold may be missed, fewer above it.
    """
    single = isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType)
    dtype = "<f4" if single else "<f8"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stored = [np.asarray(v, dtype).tobytes() for v in batch["vector"]]
            yield pd.DataFrame({"row": batch["row"], "digest": [xxhash.xxh3_128_digest(v) for v in stored], "vector": stored})

    rows = checkpointed(vectors.select("vec_id", F.col("embedding").alias("vector")).withColumn("row", F.monotonically_increasing_id()))
    told = rows.where(usable(F.col("vector"))).select("row", "vector" if single else F.col("vector").cast("array<double>"))
    told = checkpointed(told.mapInPandas(read, "row long, digest binary, vector binary"))
    copies = checkpointed(told.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("copies")))
    distinct = told.join(copies.select(F.col("first").alias("row"), "copies"), "row").select("row", "copies", "vector")

    total = copies.count()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not total:
        return alone
    chosen = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < min(1.0, sample / total) * (1 << 30))
    learnt = chosen.select("vector").limit(2 * sample).toPandas()["vector"]  # about ``sample``; the limit only bounds chance
    if not len(learnt):
        learnt = distinct.limit(1).toPandas()["vector"]
    width = int(told.agg(F.max(F.octet_length("vector"))).first()[0]) // np.dtype(dtype).itemsize
    fill = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
    index = VectorIndex.learn(units(fill(matrix(learnt, dtype))), min(lists, 1 + int(total**0.5)), similarity)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = units(fill(matrix(batch["vector"], dtype)))
                visits = index.visited(own)
                codes, off = index.encode(own, visits[:, 0])
                yield batch.assign(visits=list(visits), code=[c.tobytes() for c in codes], off=off, size=batch["vector"].str.len())

    schema = "row long, copies long, vector binary, visits array<int>, code binary, off double, size int"
    coded = checkpointed(distinct.mapInPandas(placed, schema))
    sizes = {r["home"]: r["count"] for r in coded.groupBy(F.col("visits")[0].alias("home")).count().collect()}  # one per list
    parts = F.array(*[F.lit(-(-sizes.get(i, 0) // part)) for i in range(len(index.centres))])

    home = F.col("visits")[0]
    stored = coded.select(home.alias("list"), F.pmod(F.xxhash64("row"), parts[home]).cast("int").alias("part"), F.lit(False).alias("visitor"), "*")
    visiting = coded.select(F.explode("visits").alias("list"), "*").where(parts[F.col("list")] > 0)
    visiting = visiting.select("list", F.explode(F.sequence(F.lit(0), parts[F.col("list")] - 1)).alias("part"), F.lit(True).alias("visitor"), *coded.columns)
    meeting = stored.union(visiting).repartition("list", "part").sortWithinPartitions("list", "part", "visitor")

    def met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, waiting, held = None, [], None
        for batch in batches:
            for (place, number, visitor), some in batch.groupby(["list", "part", "visitor"]):
                if (place, number) != current:
                    if held is not None:
                        yield held.rest()
                    current, waiting, held = (place, number), [], None
                if not visitor:
                    waiting.append(some)
                elif waiting or held is not None:  # a part can stay empty by chance
                    if held is None:
                        held, waiting = ListPart(index, place, pd.concat(waiting), dtype, similarity), []
                    yield held.meet(some)
        if held is not None:
            yield held.rest()

    found = checkpointed(meeting.mapInPandas(met, "row long, n long, to long"))
    counts = found.groupBy("row").agg(F.sum("n").alias("n"))
    labels = found.select("row").union(found.select("to")).distinct().select(F.col("row").alias("doc"), F.col("row").alias("class"))
    classes = joined_classes(checkpointed(labels), found.select(F.col("row").alias("a"), F.col("to").alias("b")))

    groups = copies.join(counts, copies["first"] == counts["row"], "left").drop("row")
    groups = groups.join(classes, groups["first"] == classes["doc"], "left")
    groups = groups.select(
        "digest", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("class", "first").alias("class")
    )
    members = checkpointed(rows.select("row", "vec_id").join(told.select("row", "digest").join(groups, "digest"), "row", "left"))
    smallest = members.groupBy("class").agg(F.min("vec_id").alias("component_id"))
    linked = members.where("n_links > 0").join(smallest, "class").select("vec_id", "n_links", "component_id")
    single_rows = members.where("coalesce(n_links, 0) = 0")
    return linked.union(single_rows.select("vec_id", F.lit(0).cast("long"), F.col("vec_id")))
