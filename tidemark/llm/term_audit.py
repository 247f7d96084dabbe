"""Find out which sources of a language use other words than the rest, and which words those are.

Terms are counted inside the tasks, a few megabytes of text at a time: terms of up to 16 bytes become
one or two 64-bit words, which are radix-sorted and counted by runs; longer ones are sorted as bytes,
one bucket for each length. Spark adds up the counts. Every later number is a whole number, so the
result is exact and the same however the texts are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import short_batches
from tidemark.session import materialize

#: Terms of a language that fewer documents hold are left out.
MIN_DOCS = 3
#: Shares are given in parts of this.
PARTS = 1_000_000_000
#: Texts are counted in slices of this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20

#: What every byte becomes in a term: letters in lower case, all bytes of non-ASCII characters. 0 ends a term.
TERM_BYTES = np.zeros(256, dtype=np.uint8)
TERM_BYTES[ord("a"):ord("z") + 1] = TERM_BYTES[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
TERM_BYTES[128:] = np.arange(128, 256)


def source_divergence(docs: DataFrame, work: str, top: int = 200) -> DataFrame:
    """Compare the term shares of every ``source`` with each other source of its ``lang``, and with the language.

    ``docs`` has the string columns lang, source and text; nulls count as empty. A term's share is
    ``1 + floor(PARTS * (count + 1) / (all + terms))`` over the terms that ``MIN_DOCS`` documents of the
    language hold. Its divergence is ``floor((p - q)^2 / q)``, p being the source's share.

    Columns: lang, source, part, item, value, rank. In part ``pair``, item is another source and value the
    divergence from it, summed over all terms. In part ``term``, item is a term that the source uses more
    than its language does; only the first ``top`` of a source are listed. An empty table gives no rows.
    """
    terms = materialize(language_terms(docs), f"{work}/terms")
    used = terms.select("lang", "term", "total", F.inline("cells"))
    languages = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("source_total"))
    sources = materialize(
        docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
        .join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0, ["source_total", "n_terms", "lang_total"]), f"{work}/sources")

    p, q = _share("count", "source_total"), _share("total", "lang_total")
    marked = (used.join(sources, ["lang", "source"]).withColumns({"p": F.expr(p), "q": F.expr(q)}).where("p > q")
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                      F.expr("(p - q) * (p - q) div q").alias("value")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [t.withColumn("rank", F.row_number().over(by_value)) for t in (_pairs(terms, sources), marked)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))


def language_terms(docs: DataFrame) -> DataFrame:
    """The terms that ``MIN_DOCS`` documents of a language hold: lang, term, total, cells (source, count)."""
    short_batches(docs)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInArrow(_count_batches, "lang string, source string, term string, count long, docs long")
    cells = counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    return (cells.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"),
                 F.collect_list(F.struct("source", "count")).alias("cells"))  # as many as the language has sources
            .where(F.col("docs") >= MIN_DOCS).drop("docs"))


def _share(count: str, total: str) -> str:
    return f"1 + {PARTS} * ({count} + 1) div ({total} + n_terms)"


def _pairs(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """The summed divergence of every source from each other one of its language.

    Each task holds the shares of some terms in all sources of a language, one row a term, and adds up
    its own terms; what is shuffled is one row a task and pair.
    """
    members = sources.groupBy("lang", "n_terms").agg(
        F.array_sort(F.collect_list(F.struct("source", "source_total"))).alias("members"))
    shares = (terms.withColumn("counts", F.map_from_entries("cells")).join(members, "lang").selectExpr(
        "lang", f"transform(members, m -> {_share('coalesce(try_element_at(counts, m.source), 0)', 'm.source_total')}) shares"))
    parts = shares.mapInArrow(_divergences, "lang string, a int, b int, value long")
    sums = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    numbered = members.select("lang", F.posexplode("members.source").alias("a", "source"))
    others = numbered.toDF("lang", "b", "item")
    return (numbered.join(others, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))


def _divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        codes = langs.indices.to_numpy()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            mine = batch.column("shares").filter(pa.array(codes == code))
            p = mine.flatten().to_numpy().reshape(len(mine), -1)
            one = np.stack([((p - q) ** 2 // q).sum(axis=0) for q in (p[:, [b]] for b in range(p.shape[1]))], axis=1)
            sums[lang] = sums.get(lang, 0) + one
    for lang, total in sums.items():
        a, b = np.indices(total.shape, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * total.size), pa.array(a.ravel()), pa.array(b.ravel()), pa.array(total.ravel())],
            ["lang", "a", "b", "value"])


# ---------------------------------------------------------------------------------------
# Counting the terms of some texts
# ---------------------------------------------------------------------------------------


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)
        slices = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield from _count_slice(batch.slice(start, end - start))


def _count_slice(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Counts of every term of every (lang, source), terms of each length class in a batch of their own."""
    groups = [batch.column(c).dictionary_encode() for c in ("lang", "source")]
    code = groups[0].indices.to_numpy().astype(np.int64) * len(groups[1].dictionary) + groups[1].indices.to_numpy()
    order = np.argsort(code, kind="stable")  # texts of one group lie side by side
    text = batch.column("text").cast(pa.large_binary()).take(pa.array(order))
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[:len(order) + 1]
    # Zeros at the end, so that eight bytes can be read at any place.
    low = np.append(TERM_BYTES[np.frombuffer(data, dtype=np.uint8)[:offsets[-1]]] if offsets[-1] else [],
                    np.zeros(16)).astype(np.uint8)
    starts, lengths = _runs(low, offsets)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    group = code[order][doc]

    def counted(terms: np.ndarray, words: list[np.ndarray], which: np.ndarray, by: np.ndarray) -> pa.RecordBatch:
        """Run lengths of the sorted terms, and how many texts each run touches."""
        same = np.logical_and.reduce([w[by][1:] == w[by][:-1] for w in words] + [np.diff(group[which][by]) == 0])
        first = np.flatnonzero(np.append(True, ~same))
        new_doc = np.append(True, ~same | (np.diff(doc[which][by]) != 0))
        picked = which[by][first]
        texts = pa.array(order[doc[picked]])
        return pa.RecordBatch.from_arrays(
            [batch.column("lang").take(texts), batch.column("source").take(texts),
             pa.array(terms[by][first]).cast(pa.string()), pa.array(np.diff(np.append(first, len(by)))),
             pa.array(np.add.reduceat(new_doc, first, dtype=np.int64))], ["lang", "source", "term", "count", "docs"])

    for n_words in (1, 2):
        which = np.flatnonzero((lengths > 8 * (n_words - 1)) & (lengths <= 8 * n_words))
        if len(which):
            words = [pack(low, starts[which] + 8 * k, lengths[which] - 8 * k) for k in range(n_words)]
            terms = np.stack(words, axis=1).astype(">u8").view(f"S{8 * n_words}").ravel()
            yield counted(terms, words, which, radix_order(words))
    for length in np.unique(lengths[lengths > 16]):
        which = np.flatnonzero(lengths == length)
        terms = np.ndarray(len(low) - length + 1, f"S{length}", low, strides=(1,))[starts[which]]
        yield counted(terms, [terms], which, np.argsort(terms, kind="stable"))


def _runs(low: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where terms start, and how long they are; the end of a text ends a term."""
    inside = low != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[offsets] |= inside[offsets]
    last = offsets[offsets > 0] - 1
    ends[last] |= inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1 - starts


def pack(low: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first eight bytes of every term as one number, zeros behind a shorter one."""
    words = np.ndarray(len(low) - 7, ">u8", low, strides=(1,))[starts].astype(np.uint64)
    unused = (8 * (8 - np.minimum(lengths, 8))).astype(np.uint64)
    return words >> unused << unused


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of numbers made of several 64-bit words, first word first, by digits of 16 bits."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            order = order[np.argsort(digit[order], kind="stable")]  # a radix sort for 16-bit numbers
    return order
