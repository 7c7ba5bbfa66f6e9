"""Compare the sources of each language by the words they use.

For each pair of sources of a language the audit gives the distance of their
word shares, and for each source the words that it uses more than its language
does, so that odd sources and what makes them odd can be seen at once.

Ranking the words of a source needs few of them. A word can't be among the
first k if k others have a higher count in the source, a lower one in the
language and an earlier spelling. Each part of the words keeps those that
fewer than k others of the part dominate in this way (its skyband). The
skybands of all parts together hold all words that can rank, and only these
are ranked by their exact shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestpanel.llm import text as T
from harvestpanel.sources.storage import cut_lineage

#: A term is a run of ASCII letters and of characters outside ASCII.
_TERMS = bytes(b | 0x20 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 0x20 for b in range(256))
#: Shares are whole numbers out of so many, and every count is raised by ``PRIOR``.
SCALE, PRIOR = 1_000_000_000, 5
#: Terms of a language that one task compares for dominance, and cells of its table of shares.
PART_TERMS, PART_CELLS = 20_000, 500_000
_STEP = 256


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source."""
    for batch in T.pieces(batches):
        words = T.split_words(T.translated(batch.column("text"), _TERMS))
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
        langs, sources = (groups.field(i).dictionary_encode() for i in (0, 1))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        n = len(words.vocabulary)
        doc = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
        in_doc, times = np.unique(doc * n + words.codes, return_counts=True)
        if not len(in_doc):
            continue
        cell, at, docs = np.unique(group[in_doc // n] * n + in_doc % n, return_inverse=True, return_counts=True)
        of = cell // n
        yield pa.RecordBatch.from_arrays(
            [
                langs.dictionary.take(pa.array(of // len(sources.dictionary))),
                sources.dictionary.take(pa.array(of % len(sources.dictionary))),
                words.vocabulary.take(pa.array(cell % n)),
                pa.array(np.bincount(at, times, len(cell)).astype(np.int64)),
                pa.array(docs),
            ],
            names=["lang", "source", "term", "count", "docs"],
        )


def share(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term in whole parts of ``SCALE``, exactly; null without any terms."""
    parts = F.lit(SCALE).cast("decimal(10,0)") * (count + PRIOR).cast("decimal(20,0)")
    return 1 + F.call_function("div", parts, F.nullif((total + PRIOR * terms).cast("decimal(20,0)"), F.lit(0)))


def skyband(count: np.ndarray, common: np.ndarray, k: int) -> np.ndarray:
    """Places of the terms, given in order of spelling, that fewer than ``k`` others dominate.

    An earlier term dominates a later one if its ``count`` is no lower and its
    count in the language, ``common``, no higher. Who is dominated by k terms
    is dominated by k terms of the skyband, so only these are kept to compare with.
    """
    kept = np.empty(0, np.int64)
    for start in range(0, len(count), _STEP):
        new = np.arange(start, min(start + _STEP, len(count)))
        rivals = np.concatenate((kept, new))
        above = (count[rivals] >= count[new][:, None]) & (common[rivals] <= common[new][:, None])
        above &= rivals < new[:, None]
        kept = np.concatenate((kept, new[above.sum(1) < k]))
    return kept


def _retain(k: int):
    def retain(part: pa.Table) -> pa.Table:
        part = part.take(pc.sort_indices(part, [("term", "ascending")]))
        return part.take(pa.array(skyband(part["count"].to_numpy(), part["lang_count"].to_numpy(), k))).drop(["part"])

    return retain


def _distances(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences of all pairs of sources over some terms of a language."""
    names = sources["source"].combine_chunks()
    rest = sources["rest"].fill_null(0).to_numpy()
    terms = shares["term"].combine_chunks().dictionary_encode()
    table = np.repeat(rest[:, None], len(terms.dictionary), 1)
    table[pc.index_in(shares["source"].combine_chunks(), names).to_numpy(), terms.indices.to_numpy()] = shares["p"].to_numpy()
    far = np.zeros((len(names), len(names)), np.int64)
    for i in range(len(names) - 1):
        far[i, i + 1 :] = far[i + 1 :, i] = np.abs(table[i + 1 :] - table[i]).sum(1)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([sources["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": far[a, b]})


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    return rows.withColumn("rank", F.row_number().over(order))


def audit(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """How far the sources of each ``lang`` are apart, and which terms set them apart.

    Only terms in at least ``min_docs`` documents of a language count. A term's
    share in a source is its count, raised by 5, out of all counts, in
    billionths. Rows with ``part`` ``pair`` give each other source of the
    language as ``item`` and the summed difference of all shares as ``value``;
    there is one for every ordered pair. Rows with ``part`` ``term`` give the
    ``top`` terms that a source uses more than its language does, and by how
    much. ``rank`` counts from 1, ties by UTF-8 bytes.

    A null text, language or source counts as an empty one. Repeated rows are
    documents of their own. A source without terms has the same share for all.
    """
    keys = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    docs = docs.select(*keys, "text")
    found = docs.mapInArrow(_counted, "lang string, source string, term string, count long, docs long")
    cells = found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    both = {"lang_count": F.sum("count").over(of_term), "lang_docs": F.sum("docs").over(of_term)}
    cells = cut_lineage(cells.withColumns(both).where(F.col("lang_docs") >= min_docs).drop("docs", "lang_docs"))

    langs = cells.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_distinct("term").alias("terms"))
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "lang_total", "terms"]).withColumn(
        "parts", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("lang")) * F.col("terms") / PART_CELLS)
    )
    groups = cut_lineage(groups.withColumn("parts", F.greatest("parts", F.lit(1))))
    told = cells.join(groups, ["lang", "source"])

    part = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / PART_TERMS)).alias("part")
    columns = ["lang", "source", "term", "count", "lang_count", "total", "lang_total", "terms"]
    types = ", ".join(f"{c} {t}" for c, t in told.select(*columns).dtypes)
    bands = told.select(*columns, part).groupBy("lang", "source", "part").applyInArrow(_retain(top), types)
    excess = share(F.col("count"), F.col("total"), F.col("terms")) - share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    terms = bands.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value"))
    terms = _ranked(terms.where("value > 0")).where(F.col("rank") <= top)

    shares = told.select(
        "lang", "source", "term", share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        F.pmod(F.xxhash64("term"), "parts").alias("part"),
    )
    each = groups.select(
        "lang", "source", share(F.lit(0), F.col("total"), F.col("terms")).alias("rest"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    apart = shares.groupBy("lang", "part").cogroup(each.groupBy("lang", "part"))
    pairs = apart.applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return _ranked(pairs).union(terms)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of all documents, and their telling terms."""
    return audit(T.read(spark, data_dir, "documents"))
