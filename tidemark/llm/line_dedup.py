"""Line deduplication: of all lines that are alike, anywhere in the corpus, one is kept.

Lines are alike if their sets of character shingles have a Jaccard similarity of ``SIMILARITY`` or
more, or if they are linked through others.

- *Signatures.* Each distinct line gets the minima of its hashed shingles under several orders. A
  partial aggregate makes them, so a line on many documents is one row before any shuffle.
- *Bands.* Lines that agree in all minima of a band share a bucket. A pair at the least
  similarity shares one with a probability of 0.997.
- *Checks.* The shingle sets of candidates are compared exactly: first each line with its bucket's
  most frequent one, which settles a group of edited copies without its pairs. Lines of a bucket
  that are still in different components are compared. Where these pairs are more work than the
  bucket's shingles, only lines that share one of their rarest shingles are compared, as alike lines
  must. So lines of one template that differ in a number are not compared in pairs, and no bucket
  costs more than in proportion to its text.
- *Components.* Linked lines are united, and the first occurrence of a line of each component stays.

All steps are DataFrame expressions, so the work stays in Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import sieved, with_texts
from tidemark.operators.components import connected_components
from tidemark.session import materialize

SIMILARITY = 0.8
#: Characters (UTF-16 units) in a shingle. A shorter line is one shingle.
SHINGLE = 8
#: Minima in a signature. Each belongs to a range of hashes, named by their highest bits.
MINIMA, RANGE_BITS = 16, 27
#: Minima that make up each band. Any two bands share one minimum at most.
BANDS = ((0, 1, 2), (3, 4, 5), (6, 7, 8), (9, 10, 11), (12, 13, 14), (0, 3, 15), (1, 6, 9), (4, 7, 12), (10, 13, 15), (5, 8, 14))
#: 64-bit words of the outline that rules out most pairs before their texts are compared.
OUTLINE = 32
#: Outlines that are compared in the time that the search by rare shingles takes for one shingle.
WORTH = 8
#: At most so many pairs of one bucket are compared directly, since they are the work of one task.
MOST_PAIRS = 10_000_000
#: Shingles hashed in one row while minima are searched. More save little, since each costs its own hash.
TOGETHER = 4
LINE = ["h1", "h2"]


def split_lines(rows: DataFrame) -> DataFrame:
    """``(id, sum, place, line, h1, h2)`` of each line with a visible character; h1 and h2 name its text."""
    return (rows.select("id", "sum", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.col("line").rlike(r"\S"))
            .withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")}))


def last_start(units: Column) -> Column:
    """The place of the last shingle in a line's UTF-16 bytes."""
    return F.greatest(F.length(units) - 2 * SHINGLE + 1, F.lit(1))


def starts(units: Column, step: int = 1) -> Column:
    """The place of each shingle in a line's UTF-16 bytes, or of every ``step``-th one."""
    return F.sequence(F.lit(1), last_start(units), F.lit(2 * step))


def shingle(units: Column, start: Column) -> Column:
    return F.xxhash64(F.substr(units, start, F.lit(2 * SHINGLE)))


def signatures(lines: DataFrame) -> DataFrame:
    """``(h1, h2, times, minima)`` of every distinct line."""
    units = lines.select(*LINE, F.encode("line", "UTF-16BE").alias("units"))
    places = units.select(*LINE, "units", last_start(F.col("units")).alias("last"), F.explode(starts(F.col("units"), TOGETHER)).alias("at"))
    # At a line's end, the last shingle is taken again, which changes no minimum.
    hashes = [shingle(F.col("units"), F.least(F.col("at") + 2 * i, F.col("last"))) for i in range(TOGETHER)]
    hashed = places.select(*LINE, "at", *[F.shiftrightunsigned(h, 33).alias(f"x{i}") for i, h in enumerate(hashes)])
    minima = [F.min(F.least(*[F.col(f"x{i}").bitwiseXOR(F.lit(k << RANGE_BITS)) for i in range(TOGETHER)])).alias(f"m{k}")
              for k in range(MINIMA)]
    found = hashed.groupBy(*LINE).agg(F.sum((F.col("at") == 1).cast("long")).alias("times"), *minima)
    return found.select(*LINE, "times", F.array(*[F.col(f"m{k}").cast("int") for k in range(MINIMA)]).alias("minima"))


def shingles(units: Column) -> Column:
    return F.array_distinct(F.transform(starts(units), lambda at: shingle(units, at)))


def similarity(a: Column, b: Column) -> Column:
    """The Jaccard similarity of the shingle sets of two lines."""
    # A lambda's argument is computed once, while a plain column would be for every shingle.
    sets = F.transform(F.array(F.encode(a, "UTF-16BE"), F.encode(b, "UTF-16BE")), shingles)
    sizes = F.transform(F.array(sets), lambda s: F.struct(F.size(F.array_intersect(s[0], s[1])).alias("both"),
                                                          (F.size(s[0]) + F.size(s[1])).alias("all")))
    return F.transform(sizes, lambda n: n["both"] / (n["all"] - n["both"]))[0]


def outlines(texts: DataFrame) -> DataFrame:
    """``(node, size, o0, o1, ...)``: the size of each line's shingle set, and the parity of its members by hash.

    Two sets differ in at least as many shingles as their outlines do in bits.
    """
    members = texts.select("node", F.explode(F.transform(F.array(F.encode("line", "UTF-16BE")), shingles)[0]).alias("x"))
    bit = F.expr("shiftleft(1L, cast(x & 63 AS int))")
    word = F.shiftright("x", 6).bitwiseAND(F.lit(OUTLINE - 1))
    return members.groupBy("node").agg(F.count("*").alias("size"), *[
        F.bit_xor(F.when(word == k, bit).otherwise(F.lit(0).cast("long"))).alias(f"o{k}") for k in range(OUTLINE)])


def may_be_alike(least: float) -> Column:
    """False only for lines, given by outlines in structs ``x`` and ``y``, whose similarity is below ``least``."""
    apart = sum((F.bit_count(F.col(f"x.o{k}").bitwiseXOR(F.col(f"y.o{k}"))) for k in range(OUTLINE)), F.lit(0))
    return apart * (1 + least) <= (F.col("x.size") + F.col("y.size")) * (1 - least) + 1e-6


def links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The candidate pairs of lines ``a`` and ``b`` that are alike."""
    both = pairs.distinct().join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    return both.where(similarity(F.col("line_a"), F.col("line_b")) >= least).drop("line_a", "line_b")


def candidates(known: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b)`` of each line with the first one of a bucket, and ``(band, node)`` of larger buckets without that."""
    hashes = [F.xxhash64(F.lit(b), *[F.col("minima")[k] for k in band]) for b, band in enumerate(BANDS)]
    bands = known.select("node", F.explode(F.array(*hashes)).alias("band"))
    buckets = materialize(bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n"))
                          .where("n > 1"), f"{work}/buckets")
    large = buckets.where("n > 2").select("band", "first")
    members = materialize(sieved(bands, large, ["band"]).join(large, "band").where("node <> first"), f"{work}/members")
    pairs = buckets.where("n = 2").selectExpr("last AS a", "first AS b").union(members.selectExpr("node AS a", "first AS b"))
    return materialize(pairs.distinct(), f"{work}/pairs"), members.drop("first")


def rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """``(node, size, x, rank, short)``: shingles ``x`` of each line that one of two alike lines must share with the other.

    Each set of shingles is put in one order, by how many lines hold them. Of two alike sets, the longer has a shared
    one among its first, and the shorter among its first ``short`` ones. Shingles of one line alone come first and pair
    with nothing. So what all lines of a template hold is left out, unless the lines hold little else.
    """
    sets = texts.select("node", F.transform(F.array(F.encode("line", "UTF-16BE")), shingles)[0].alias("set"))
    held = sets.select("node", F.size("set").alias("size"), "set").select("node", "size", F.explode("set").alias("x"))
    shared = held.join(held.groupBy("x").agg(F.count("*").alias("n")).where("n > 1"), "x")
    lines = shared.groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("n", "x"))).alias("set"))
    ranked = lines.select("node", "size", (F.col("size") - F.size("set")).alias("alone"), F.posexplode("set").alias("at", "one"))
    found = ranked.select("node", "size", F.col("one.x").alias("x"), (F.col("alone") + F.col("at") + 1).alias("rank"))
    unlike = F.col("size") * (1 - least) + 1e-6
    return found.where(F.col("rank") <= unlike + 1).withColumn("short", F.col("rank") <= unlike / (1 + least) + 1)


def near_pairs(nodes: DataFrame, texts: DataFrame, least: float, work: str) -> DataFrame:
    """Pairs ``(a, b, component, other)`` of lines that may be alike, one of them a ``stray``, in different components."""
    rare = materialize(rare_shingles(texts, least).join(nodes, "node"), f"{work}/rare")
    own = rare.where("stray").selectExpr("node AS a", "component", "size AS size_a", "rank AS rank_a", "x",
                                         "explode(if(short, array(true, false), array(false))) AS a_first")
    others = rare.selectExpr("node AS b", "component AS other", "size AS size_b", "rank AS rank_b", "stray AS stray_b", "x",
                             "explode(if(short, array(true, false), array(true))) AS a_first")
    left = F.least(F.col("size_a") - F.col("rank_a"), F.col("size_b") - F.col("rank_b")) + 1
    enough = left >= (F.col("size_a") + F.col("size_b")) * least / (1 + least) - 1e-6
    a_is_first = F.struct("size_a", "a") < F.struct("size_b", "b")
    found = own.join(others, ["x", "a_first"]).where(
        (F.col("component") != F.col("other")) & (F.col("a_first") == a_is_first) & (F.col("a_first") | ~F.col("stray_b")) & enough)
    return found.select("a", "b", "component", "other").distinct()


def groups(pairs: DataFrame, members: DataFrame, texts: DataFrame, least: float, work: str) -> DataFrame:
    """``(node, component)`` of all distinct lines that are like another one."""
    found = connected_components(links(pairs, texts, least), f"{work}/first")
    rest = members.join(found, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    sizes = rest.groupBy("band", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "component"))["component"].alias("main"), (F.sum("n") - F.max("n")).alias("strays"))
    rest = materialize(rest.join(main.where("strays > 0"), "band"), f"{work}/rest")
    shape = outlines(texts.join(rest.select("node").distinct(), "node", "left_semi"))
    shape = materialize(shape.select("node", F.struct(*shape.columns).alias("x")), f"{work}/outlines")
    size = rest.join(shape.select("node", "x.size"), "node").groupBy("band").agg(F.sum("size").alias("shingles"), F.count("*").alias("n"))
    rest = rest.join(size, "band").withColumn("few", F.col("n") * F.col("strays") <= F.least(WORTH * F.col("shingles"), F.lit(MOST_PAIRS)))
    rest = materialize(rest.drop("shingles", "n"), f"{work}/sized")
    small = rest.where("few").join(shape, "node").select("band", "component", "main", "x")
    strays = small.where("component <> main").select("band", F.col("component").alias("other"), F.col("x").alias("y"))
    apart = strays.join(small, (strays.band == small.band) & (F.col("other") != F.col("component"))
                        & ((F.col("component") == F.col("main")) | (F.col("x.node") < F.col("y.node"))) & may_be_alike(least))
    crowd = rest.where("NOT few").groupBy("node", "component").agg(F.bool_or(F.expr("component <> main")).alias("stray"))
    crowd = materialize(crowd, f"{work}/crowd")
    near = near_pairs(crowd, texts.join(crowd.select("node"), "node", "left_semi"), least, work)
    near = near.join(shape.toDF("a", "x"), "a").join(shape.toDF("b", "y"), "b").where(may_be_alike(least)).drop("x", "y")
    more = links(near.union(apart.selectExpr("x.node", "y.node", "component", "other")), texts, least)
    joined = connected_components(more.select("component", "other"), f"{work}/second").toDF("node", "whole")
    return (found.join(joined.toDF("component", "whole"), "component", "left")
            .select("node", F.coalesce("whole", "component").alias("component"))
            .union(joined.join(found, "node", "left_anti")))


def remove_lines(docs: DataFrame, work: str, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``(row, text, n_lines, n_removed)`` of every document; ``row`` holds its columns and ``text`` the lines that stay.

    Of each group of alike lines, the first line of the document with the least key stays. Lines
    without a visible character always stay. A null text counts as empty. Rows that repeat both key and
    text count as one document, so they keep the same lines.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs[key].alias("id"),
                       F.coalesce(docs[text], F.lit("")).alias("text")).withColumn("sum", F.xxhash64("text"))
    lines = split_lines(rows)
    rarity = F.lit(63).cast("long") - F.floor(F.log2("times"))
    known = materialize(signatures(lines).withColumn("node", F.shiftleft(rarity, 57) + F.monotonically_increasing_id()), f"{work}/lines")
    pairs, members = candidates(known, work)
    compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("compared", F.lit(True))
    some = known.select("node", "times", *LINE).join(compared, "node", "left").where("times > 1 OR compared")
    some = materialize(some.drop("times"), f"{work}/some")
    seen = sieved(lines, some, LINE).join(some, LINE)
    seen = materialize(seen.select("node", F.struct("id", "sum", "place").alias("at"), F.when(F.col("compared"), F.col("line")).alias("line")),
                       f"{work}/seen")
    texts = materialize(seen.where("line IS NOT NULL").groupBy("node").agg(F.min("line").alias("line")), f"{work}/texts")
    seen = seen.drop("line").join(groups(pairs, members, texts, least, work), "node", "left")
    seen = materialize(seen.select(F.coalesce("component", "node").alias("component"), "at"), f"{work}/occurrences")
    stay = seen.groupBy("component").agg(F.min("at").alias("stays"))
    gone = seen.join(stay, "component").where("at <> stays OR (at.id IS NULL) <> (stays.id IS NULL)")
    gone = materialize(gone.groupBy("at.id", "at.sum").agg(F.collect_set("at.place").alias("gone")), f"{work}/gone")

    def told(text: Column, gone: Column) -> list[Column]:
        return ["row", text.alias("text"), F.size(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"\S"))).cast("long").alias("n_lines"),
                gone.cast("long").alias("n_removed")]

    cut = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("gone", k)), "\n")
    changed = with_texts(rows, gone, "left")
    changed = changed.select(*told(F.when(F.col("gone").isNull(), F.col("text")).otherwise(cut), F.coalesce(F.size("gone"), F.lit(0))))
    return sieved(rows, gone, ["id", "sum"], "left_anti").select(*told(F.col("text"), F.lit(0))).union(changed)
