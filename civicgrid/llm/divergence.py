"""How far the word use of a corpus's sources lies apart, for every pair of sources of a language.

Each source is a row of a matrix: a smoothed share for each term. Rows are
compared by row accumulation, as in sparse matrix products: a source takes
its terms one by one, looks up in the term-major index which peers use them
too, and adds each peer's part to one dense accumulator. No pair of postings
leaves a task.

A term that a source lacks has a small share as well, the source's baseline.
So the accumulator starts from what two baselines give, and every used term
corrects that by the difference it makes.

All arithmetic is exact: shares are whole billionths, at least 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicgrid.llm.text import map_texts, split_words, text_slices
from civicgrid.session import write_table

SLICE_BYTES = 1 << 22
LEAST_BLOCK, MOST_BLOCK = 1 << 16, 1 << 21
SLAB_CELLS = 1 << 22

# Term bytes stay, with A-Z lower-cased; all others part the terms.
TERM_BYTES = np.full(256, ord(" "), np.uint8)
TERM_BYTES[ord("a") : ord("z") + 1] = TERM_BYTES[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
TERM_BYTES[128:] = np.arange(128, 256)


def _only_terms(texts: pa.Array) -> pa.StringArray:
    """``texts`` with every byte that belongs to no term replaced by a space."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return texts
    cleaned = TERM_BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(cleaned))


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term in a group, and documents that hold it.

    Every group also has a row with a null term.
    """
    source = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(2), SLICE_BYTES):
                groups = pa.StructArray.from_arrays([batch.column(i).slice(first, len(texts)) for i in (0, 1)], names=["lang", "source"])
                names = [pc.struct_field(groups, i).dictionary_encode() for i in (0, 1)]
                wide = len(names[1].dictionary)
                pairs, group = np.unique(names[0].indices.to_numpy().astype(np.int64) * wide + names[1].indices.to_numpy(), return_inverse=True)
                words = split_words(_only_terms(texts))
                terms = max(1, len(words.distinct))
                cells, n = np.unique(np.repeat(np.arange(len(texts)), words.sizes) * terms + words.ids, return_counts=True)
                keys, slot, held = np.unique(group[cells // terms] * terms + cells % terms, return_inverse=True, return_counts=True)
                total = np.bincount(slot, weights=n, minlength=len(keys)).astype(np.int64)
                owner = np.concatenate([keys // terms, np.arange(len(pairs))])
                term = pa.array(np.concatenate([keys % terms, np.zeros(len(pairs), np.int64)]), mask=np.arange(len(owner)) >= len(keys))
                none = np.zeros(len(pairs), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        names[0].dictionary.take(pa.array(pairs[owner] // wide)),
                        names[1].dictionary.take(pa.array(pairs[owner] % wide)),
                        words.distinct.take(term),
                        pa.array(np.concatenate([total, none])),
                        pa.array(np.concatenate([held, none])),
                    ],
                    names=["lang", "source", "term", "n", "docs"],
                )

    counted = map_texts(source, run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in whole billionths, plus 1."""
    wide = [c.cast("decimal(27,0)") for c in (count, total, terms)]
    return F.call_function("div", (wide[0] + 2) * F.lit(1_000_000_000), wide[1] + 2 * wide[2]) + 1


def apart(p, q):
    """How far two shares lie apart; for columns and for arrays."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) ** 2 // (p + q)


def accumulate_rows(term: np.ndarray, source: np.ndarray, p: np.ndarray, baselines: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Summed distances of the sources ``rows`` from all sources, over the terms of these postings.

    Postings say that a source uses a term with share ``p``. ``baselines``
    has each source's share for terms that it doesn't use.
    """
    order = np.lexsort((source, term))
    term, source, p = term[order], source[order], p[order]
    starts = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else np.array([], np.int64)
    sizes = np.diff(np.append(starts, len(term)))
    column = np.repeat(np.arange(len(starts)), sizes)
    # Sources use many terms equally often, so each share is worked out once.
    used, times = np.unique(np.stack([source, p]), axis=1, return_counts=True)
    by_source = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[by_source], np.arange(len(baselines) + 1))

    out = np.empty((len(rows), len(baselines)), np.int64)
    for i, row in enumerate(rows):
        own = baselines[row]
        both_lack = apart(own, baselines)
        total = len(starts) * both_lack
        np.add.at(total, used[0], times * (apart(own, used[1]) - both_lack[used[0]]))
        shares = used[0] == row
        for share, n in zip(used[1, shares], times[shares]):
            total += n * (apart(share, baselines) - both_lack)
        mine = by_source[bounds[row] : bounds[row + 1]]
        n = sizes[column[mine]]
        peers = np.repeat(starts[column[mine]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        mine, theirs, who = np.repeat(p[mine], n), p[peers], source[peers]
        np.add.at(total, who, apart(mine, theirs) - apart(mine, baselines[who]) - apart(own, theirs) + both_lack[who])
        out[i] = total
    return out


def _compare_groups(groups: DataFrame, postings: DataFrame) -> DataFrame:
    """``(lang, source, peer, value)`` for all pairs of a language's groups.

    The index is cut into blocks of terms, and the groups into slabs of rows
    whose accumulators fit a task. A block's sums for a slab are one task.
    """
    sizes = postings.groupBy("lang").agg(F.count("*").alias("postings"))
    cells = F.col("sources") * F.col("sources")
    block = F.least(F.greatest(cells, F.lit(LEAST_BLOCK)), F.lit(MOST_BLOCK))
    cuts = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(sizes, "lang", "left").select(
        "lang",
        F.greatest(F.lit(1), F.ceil(F.coalesce("postings", F.lit(0)) / block)).cast("int").alias("blocks"),
        F.ceil(cells / SLAB_CELLS).cast("int").alias("slabs"),
    )
    every_slab = F.explode(F.sequence(F.lit(0), F.col("slabs") - 1)).alias("slab")
    index = postings.join(cuts, "lang").select("lang", "term", "number", "p", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), every_slab)
    peers = groups.join(cuts, "lang").select("lang", "source", F.col("number").alias("row"), "baseline", "slabs", every_slab, "blocks")
    peers = peers.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def run(key: tuple, index: pa.Table, peers: pa.Table) -> pa.Table:
        lang, _, slab = (k.as_py() for k in key)
        peers = peers.sort_by("row")
        names = peers["source"].combine_chunks()
        rows = np.arange(slab, len(names), peers["slabs"][0].as_py() if len(names) else 1)
        term = index["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        value = accumulate_rows(term, index["number"].to_numpy(), index["p"].to_numpy(), peers["baseline"].to_numpy(), rows)
        source, peer = np.repeat(rows, len(names)), np.tile(np.arange(len(names)), len(rows))
        other = source != peer
        source, peer = source[other], peer[other]
        return pa.table({"lang": pa.array([lang] * len(source), pa.string()), "source": names.take(pa.array(source)), "peer": names.take(pa.array(peer)), "value": value.ravel()[other]})

    key = ["lang", "block", "slab"]
    sums = index.groupBy(key).cogroup(peers.groupBy(key)).applyInArrow(run, "lang string, source string, peer string, value long")
    return sums.groupBy("lang", "source", "peer").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 10) -> tuple[DataFrame, DataFrame]:
    """Distances between a language's sources, and of each source's terms from the whole language.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty, and
    other columns are not read. Terms are runs of letters and non-ASCII
    characters, A-Z lower-cased, held by ``least_docs`` of a language's
    documents or more. A term's share in a group is smoothed, in billionths.
    Two shares p and q lie ``(p - q)**2 // (p + q)`` apart.

    Returns ``(lang, source, peer, value)``, summed over all terms, and
    ``(lang, source, term, p, q, value)`` for terms that a source uses, q
    being the language's share. Every source that occurs is compared, at 0 if
    its language keeps no term; an empty table gives no rows.
    """
    counts = write_table(count_terms(docs), "term-counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    used = write_table(counts.where("n > 0").join(kept.drop("docs"), ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "term-postings")
    langs = used.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = F.coalesce("terms", F.lit(1))
    groups = counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang",
        "source",
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number"),
        F.coalesce("total", F.lit(0)).alias("total"),
        terms.alias("terms"),
        "lang_total",
        share(F.lit(0), F.coalesce("total", F.lit(0)), terms).alias("baseline"),
    )
    groups = write_table(groups, "term-groups")
    postings = used.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    by_term = postings.select("lang", "source", "term", "p", q.alias("q")).withColumn("value", apart(F.col("p"), F.col("q")))
    return _compare_groups(groups, postings), by_term
