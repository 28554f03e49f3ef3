"""How the wording of each source of a language differs from its other sources.

Every source gives each known term a share, smoothed so that missing terms have
one too.  Two sources differ by the sum of the differences between their shares.

A share depends only on how often the source has the term, and most terms have
one of a few counts.  So the terms with equal counts are kept as one bit each in
a set per source and count.  For two sources, the intersection of two such sets
says how many terms have that pair of counts, and the difference of their shares
is multiplied by it.  Terms that a source lacks are the complement of its sets.
Sets are cut into words of 64 terms and blocks of ``BLOCK_TERMS``, which are
compared independently and added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwash.llm.portions import portions
from ledgerwash.llm.staging import staged

#: Terms in a block, and sources whose sets are compared in one task.
BLOCK_TERMS, TILE_SOURCES = 512, 32
SCALE = 1_000_000_000
PRIOR = 5
GROUP = ["lang", "source"]
#: Each byte of a term in lower case, 0 for bytes between terms.
_LETTERS = np.array([x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x >= 128 else 0 for x in range(256)], np.uint8)
_COUNTED = "lang string, source string, term string, count long, documents long"
_CELLS = "lang string, a string, b string, value long"


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """For each term of some texts, the text's number and the term."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = _LETTERS[np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]]
    inside = letters > 0
    border = np.zeros(len(letters) + 1, bool)
    border[offsets - offsets[0]] = True
    starts = np.flatnonzero(inside & (border[:-1] | ~np.concatenate([[False], inside[:-1]])))
    owners = np.searchsorted(offsets - offsets[0], starts, "right") - 1
    ends = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside)).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters[inside]))
    return owners, terms


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table({name: batch.column(k) for k, name in enumerate(GROUP)})
        for at, n in portions(batch.column(2)):
            owners, terms = _terms(batch.column(2).slice(at, n))
            counted = pa.table({"owner": owners, "term": terms}).group_by(["owner", "term"]).aggregate([([], "count_all")])
            rows = groups.slice(at, n).take(counted["owner"]).append_column("term", counted["term"]).append_column("count", counted["count_all"])
            sums = rows.group_by([*GROUP, "term"]).aggregate([("count", "sum"), ([], "count_all")])
            yield from sums.select([*GROUP, "term", "count_sum", "count_all"]).rename_columns(
                [*GROUP, "term", "count", "documents"]).cast(pa.schema([*[(x, pa.string()) for x in (*GROUP, "term")], ("count", pa.int64()), ("documents", pa.int64())])).to_batches()


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences of each term in each source of a language, and the documents that hold it.

    A term is a run of letters A-Z, in either case, and characters beyond ASCII.
    """
    counted = documents.select(*GROUP, "text").mapInArrow(_count, _COUNTED)
    return counted.groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: str | Column, total: str | Column, terms: str | Column) -> Column:
    """A term's smoothed share of its source, in thousand-millionths, at least 1; exact for any counts."""
    wide = lambda x: (F.col(x) if isinstance(x, str) else x).cast("decimal(20,0)")
    top, bottom = (wide(count) + PRIOR) * F.lit(SCALE).cast("decimal(10,0)"), wide(total) + wide(terms) * PRIOR
    return F.lit(1) + F.call_function("div", top, bottom)


def _compare(key: tuple, group: pa.Table) -> pa.Table:
    """Add up the differences of all pairs of sources over one block of terms."""
    lang, _, rows, columns = (x.as_py() for x in key)
    group = group.sort_by([("source", "ascending")])
    source = pc.dictionary_encode(group["source"].combine_chunks())
    names, owner = source.dictionary, source.indices.to_numpy()
    word, shares, bits, tile = (group[x].to_numpy() for x in ("word", "p", "bits", "tile"))
    blank, bits = word < 0, bits.view(np.uint64)
    held = int(bits[blank][0])
    tile_of = np.zeros(len(names), np.int64)
    tile_of[owner[blank]] = tile[blank]
    absent = np.zeros(len(names), np.int64)
    absent[owner[blank]] = shares[blank]
    first, second = np.flatnonzero(tile_of == rows), np.flatnonzero(tile_of == columns)
    totals = np.zeros((len(first), len(second)), np.int64)
    for k in range(-(-held // 64)):
        here = word == k
        owners, sets, values = owner[here], bits[here], shares[here]
        seen = np.zeros(len(names), np.uint64)
        np.bitwise_or.at(seen, owners, sets)
        full = np.uint64((1 << min(64, held - 64 * k)) - 1)
        owners, values = np.append(owners, np.arange(len(names))), np.append(values, absent)
        sets = np.append(sets, full & ~seen)
        order = np.argsort(owners, kind="stable")
        owners, values, sets = owners[order], values[order], sets[order]
        left, right = np.isin(owners, first), np.isin(owners, second)
        cells = np.bitwise_count(sets[left][:, None] & sets[right][None, :]) * np.abs(values[left][:, None] - values[right][None, :])
        begins = lambda side, owners=owners: np.flatnonzero(np.diff(owners[side], prepend=-1))
        totals += np.add.reduceat(np.add.reduceat(cells, begins(left), 0), begins(right), 1)
    a, b = np.repeat(first, len(second)), np.tile(second, len(first))
    once = a < b if rows == columns else np.ones(len(a), bool)
    return pa.table({"lang": pa.array([lang] * int(once.sum()), pa.string()), "a": names.take(pa.array(a[once])).cast(pa.string()),
                     "b": names.take(pa.array(b[once])).cast(pa.string()), "value": totals.ravel()[once]})


def compare_sources(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed differences of each pair of sources, as ``lang``, ``a``, ``b`` and ``value``.

    ``counts`` has each kept term's ``p`` and ``count`` by source, its number ``id``
    in its block and the block.  ``groups`` has every source with ``absent``, the
    share of a term that it lacks, its ``tile`` and the number of ``tiles`` of the language.
    """
    levels = counts.groupBy(*GROUP, "block", F.expr("cast(id div 64 as int)").alias("word"), "count", "p").agg(
        F.bit_or(F.expr("shiftleft(1L, cast(id % 64 as int))")).alias("bits"))
    blocks = counts.groupBy("lang", "block").agg((F.max("id") + 1).cast("long").alias("bits"))
    blanks = groups.join(blocks, "lang").select(*GROUP, "block", F.lit(-1).alias("word"), F.col("absent").alias("p"), "bits", "tile", "tiles")
    rows = levels.join(groups.select(*GROUP, "tile", "tiles"), GROUP).select(*blanks.columns).union(blanks)
    others = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    tiled = rows.select("*", others).select(
        "lang", "block", F.least("tile", "other").alias("rows"), F.greatest("tile", "other").alias("columns"), "source", "word", "p", "bits", "tile")
    found = tiled.groupBy("lang", "block", "rows", "columns").applyInArrow(_compare, _CELLS)
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """Rank what sets each source of a language apart.

    Reads ``text``, ``lang`` and ``source``; null counts as empty text, and other
    columns are ignored.  Terms in fewer than ``least_documents`` documents of
    the language don't count; each input row is a document, also when it
    repeats.  Rows with ``part`` ``pair`` hold every other source of the
    language and the summed difference of all shares, 0 when no term is known.
    Rows with ``part`` ``term`` hold up to ``most_terms`` terms that the source
    uses more than the language as a whole, and by how much.  ``rank`` counts
    from 1 for the largest value; equal ones are ordered by item.  An empty
    table gives no rows.
    """
    texts = documents.select(*[F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in (*GROUP, "text")])
    counts = staged(count_terms(texts), "term-counts")
    known = staged(
        counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least_documents).drop("documents"), "known-terms")
    langs = staged(known.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total")), "languages")
    in_block = Window.partitionBy("lang", "block").orderBy(F.desc("lang_count"), "term")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS))
    numbered = staged(
        known.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks)).select(
            "lang", "term", "block", (F.row_number().over(in_block) - 1).alias("id"), share("lang_count", "lang_total", "terms").alias("q")),
        "numbered-terms")
    kept = counts.join(numbered, ["lang", "term"]).select(*GROUP, "term", "count", "block", "id", "q")
    sums = kept.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    none = F.lit(0).cast("long")
    sized = texts.select(*GROUP).distinct().join(sums, GROUP, "left").join(langs, "lang", "left").select(
        *GROUP, F.coalesce("total", none).alias("total"), F.coalesce("terms", none).alias("terms"))
    in_lang = Window.partitionBy("lang")
    tile = F.expr(f"cast((row_number() over (partition by lang order by source) - 1) div {TILE_SOURCES} as int)")
    groups = staged(sized.select("*", tile.alias("tile"), F.when(F.col("terms") > 0, share(none, "total", "terms")).alias("absent"))
                    .withColumn("tiles", F.max("tile").over(in_lang) + 1), "sources")
    counted = staged(kept.join(groups.select(*GROUP, "total", "terms"), GROUP).withColumn("p", share("count", "total", "terms")), "shares")

    side = lambda name: groups.select("lang", F.col("source").alias(name))
    every = side("a").join(side("b"), "lang").where("a < b")
    pairs = every.join(compare_sources(counted, groups), ["lang", "a", "b"], "left").select("lang", "a", "b", F.coalesce("value", none).alias("value"))
    both = F.inline(F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")]))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = lambda part, rows: rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    higher = counted.where("p > q").select(*GROUP, F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return ranked("pair", pairs.select("lang", "value", both)).union(ranked("term", higher).where(F.col("rank") <= most_terms))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each source of ``documents`` apart from its language and from the other sources."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
