"""Near-duplicate embeddings, found through an inverted multi-index.

Vectors are cut in half and each half has its own codebook; the two nearest codewords name a cell of
the product grid. A vector visits the cells around it by rising distance, walking the two sorted
lists of codewords as a staircase, up to the distance within which a neighbour at the similarity
threshold lies with the target recall. Vectors in visited cells are compared exactly, in double
precision. Of each pair the vector with the smaller id visits the other, so a pair is found once.

The number of cells grows with the table. A vector travels once to each row of the grid that it visits,
not to each cell. Rows with many vectors are dealt into blocks of bounded size, of members as well as of
visitors, and every two blocks meet in a task of their own.

Vectors link only within one label. Null and zero vectors, those with null or non-finite components,
those whose length is not the most common one and those without a label link with nothing. Equal vectors
are compared once and counted as often as they occur. Rows with a null id count as links of others but
never name a component.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, FloatType, LongType, StructField, StructType

from landframe.llm import frames
from landframe.operators.components import components

MIN_COSINE = 0.93
SAMPLE = 10_000         # vectors that the codebooks are fitted on
CODEWORDS = (8, 512)    # least and largest size of a codebook
CELL_VECTORS = 50       # vectors a cell should hold, as far as the codebooks can grow
TARGET_RECALL = 0.999
GROUP = 2_000           # members, and visitors, that meet in one task


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how much further than the nearest cell a search goes."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    def distances(self, x: np.ndarray) -> list[np.ndarray]:
        """Squared distances of each half to its codewords."""
        halves = np.split(x, [self.books[0].shape[1]], axis=1)
        return [(h ** 2).sum(1)[:, None] - 2 * h @ b.T + (b ** 2).sum(1) for h, b in zip(halves, self.books)]

    def row(self, x: np.ndarray) -> np.ndarray:
        """The row of the grid each vector lies in."""
        return self.distances(x)[0].argmin(1)

    def visited(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, row of the grid) for every row with a cell within reach."""
        first = self.distances(x)[0]
        return np.nonzero(first - first.min(1)[:, None] <= self.reach)

    def cells_within(self, x: np.ndarray, row: int) -> np.ndarray:
        """Whether each vector visits each cell of a row."""
        first, second = self.distances(x)
        excess = first[:, row] - first.min(1)
        return second - second.min(1)[:, None] <= (self.reach - excess)[:, None]


def unit(vectors) -> np.ndarray:
    x = np.stack([np.asarray(v, float) for v in vectors])
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Codewords by Lloyd's method."""
    book = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(15):
        near = ((book ** 2).sum(1) - 2 * x @ book.T).argmin(1)
        book = np.stack([x[near == k].mean(0) if (near == k).any() else book[k] for k in range(len(book))])
    return book


def fit_index(sample: np.ndarray, min_cosine: float, size: int, recall: float = TARGET_RECALL) -> MultiIndex:
    """Fit codebooks of ``size`` codewords, and the reach by neighbours put at the threshold in random directions."""
    rng = np.random.default_rng(7)
    half = (sample.shape[1] + 1) // 2
    index = MultiIndex((codebook(sample[:, :half], size, rng),
                        codebook(sample[:, half:], size, rng)), 0.0)
    noise = rng.standard_normal(sample.shape)
    noise -= (noise * sample).sum(1)[:, None] * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    other = min_cosine * sample + np.sqrt(max(0.0, 1 - min_cosine ** 2)) * noise
    own, theirs = index.distances(sample), index.distances(other)
    further = sum(np.take_along_axis(o, t.argmin(1)[:, None], 1)[:, 0] - o.min(1) for o, t in zip(own, theirs))
    index.reach = float(np.quantile(further, recall)) + 1e-9
    return index


def forest(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links between rows and columns, pairs of (row or column, row) that connect the same nodes."""
    rows, columns = near.shape
    row, column = np.arange(rows), np.full(columns, rows)
    while True:
        column = np.minimum(column, np.where(near, row[:, None], rows).min(0, initial=rows))
        least = np.minimum(row, np.where(near, column, rows).min(1, initial=rows))
        if (least == row).all():
            return row, column
        row = least


def _longs(*names: str) -> list[StructField]:
    return [StructField(name, LongType()) for name in names]


def near_members(index: MultiIndex, q: pd.DataFrame, x: pd.DataFrame, row: int, min_cosine: float) -> np.ndarray:
    """Which visitors are near which members of a row, cell by cell."""
    visitors, members = unit(q.embedding), unit(x.embedding)
    cell = index.distances(members)[1].argmin(1)
    visits = index.cells_within(visitors, row)
    near = np.zeros((len(q), len(x)), bool)
    for c in np.unique(cell).tolist():
        here, there = np.flatnonzero(visits[:, c]), np.flatnonzero(cell == c)
        near[np.ix_(here, there)] = visitors[here] @ members[there].T >= min_cosine
    return near & (q.id.to_numpy()[:, None] < x.id.to_numpy())


def linked(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for rows of ``vec_id``, ``embedding``, ``label``."""
    single = vectors.schema["embedding"].dataType == ArrayType(FloatType())
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").alias("label"),
                             F.col("embedding").cast(f"array<{'float' if single else 'double'}>").alias("embedding"))
    size = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = (F.col("label").isNotNull() & F.coalesce(F.forall("embedding", number), F.lit(False))
              & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
              & (F.size("embedding") == (size.size if size else 0)))
    classes = frames.stored(
        vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("n"))
        .withColumn("id", F.monotonically_increasing_id()), "vectors")
    n_classes = classes.count()
    if not n_classes:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    sample = classes.select("embedding").sample(min(1.0, 1.2 * SAMPLE / n_classes), seed=7).limit(SAMPLE).toPandas()
    if sample.empty:
        sample = classes.select("embedding").limit(SAMPLE).toPandas()
    index = fit_index(unit(sample.embedding), min_cosine,
                      int(np.clip(np.sqrt(n_classes / CELL_VECTORS), *CODEWORDS)))

    def dealt(batches):
        """Every vector as a member of its row and as a visitor of all rows it visits."""
        for pdf in batches:
            for part in (pdf[i:i + 500] for i in range(0, len(pdf), 500)):
                x = unit(part.embedding)
                who, row = index.visited(x)
                yield part.assign(row=index.row(x), visits=False)
                yield part.iloc[who].assign(row=row, visits=True)

    def sizes(batches):
        for pdf in batches:
            for part in (pdf[i:i + 500] for i in range(0, len(pdf), 500)):
                x = unit(part.embedding)
                who, row = index.visited(x)
                label = part.label.to_numpy()
                yield pd.concat([pd.DataFrame({"label": label, "row": index.row(x), "members": 1, "visitors": 0}),
                                 pd.DataFrame({"label": label[who], "row": row, "members": 0, "visitors": 1})]).groupby(
                    ["label", "row"], as_index=False).sum()

    columns = classes.select("id", "n", "label", "embedding")
    of_label = StructType([classes.schema["label"]])
    blocks = frames.stored(classes.select("label", "embedding").mapInPandas(
        sizes, StructType([*of_label, *_longs("row", "members", "visitors")])).groupBy("label", "row").agg(
        *[F.ceil(F.sum(c) / GROUP).cast("int").alias(c) for c in ("members", "visitors")]), "blocks")
    own = lambda among: F.pmod(F.xxhash64("id"), F.greatest(among, F.lit(1)))
    every = lambda among: F.sequence(F.lit(0), F.greatest(among, F.lit(1)) - 1)
    of_members, of_visitors = F.col("members"), F.col("visitors")
    met = (columns.mapInPandas(dealt, StructType([*columns.schema, *_longs("row"), StructField("visits", BooleanType())]))
           .join(blocks, ["label", "row"])
           .withColumn("block", F.when(F.col("visits"), own(of_visitors)).otherwise(own(of_members)).cast("int"))
           .withColumn("other", F.explode(F.when(F.col("visits"), every(of_members)).otherwise(every(of_visitors))))
           .select("id", "n", "embedding", "label", "row", "visits",
                   F.when(F.col("visits"), F.col("block")).otherwise(F.col("other")).alias("visitor_block"),
                   F.when(F.col("visits"), F.col("other")).otherwise(F.col("block")).alias("member_block")))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        q, x = pdf[pdf.visits], pdf[~pdf.visits]
        out = pd.DataFrame({"id": np.zeros(0, np.int64), "links": np.zeros(0, np.int64), "other": np.zeros(0, np.int64)})
        if not len(q) or not len(x):
            return out
        near = near_members(index, q, x, int(pdf.row.iloc[0]), min_cosine)
        q, x, near = q[near.any(1)], x[near.any(0)], near[near.any(1)][:, near.any(0)]
        qi, xi = q.id.to_numpy(), x.id.to_numpy()
        row, column = forest(near)
        return pd.concat([out, *(pd.DataFrame({"id": ids, "links": links, "other": qi[to]}) for ids, links, to in (
            (qi, near @ x.n.to_numpy(), row), (xi, q.n.to_numpy() @ near, column)))])

    found = frames.stored(met.groupBy("label", "row", "visitor_block", "member_block").applyInPandas(
        compare, "id long, links long, other long"), "vector_links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = (classes.join(links, "id", "left").join(groups, classes.id == groups.node, "left")
             .withColumn("component", F.coalesce("component", "id")))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(least, "component").select(
        "label", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                          F.col("vec_id").alias("component_id"))
    return (vectors.where(usable).join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
            .unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return linked(frames.read_table(spark, data_dir, "embeddings"))
