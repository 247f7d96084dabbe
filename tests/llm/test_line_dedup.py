"""Alike lines against a brute-force version that compares all pairs of lines."""

from itertools import combinations

from pyspark.sql import functions as F

from tidemark.llm.line_dedup import SHINGLE, near_pairs, remove_lines


def shingles(line):
    return {line[i:i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def brute(docs):
    """Texts without every line that is like the first one of its component."""
    at = sorted((i, k, line) for i, text in docs for k, line in enumerate(text.split("\n")) if line.strip())
    root = {line: line for _, _, line in at}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    sets = {line: shingles(line) for line in root}
    for a, b in combinations(root, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    seen, gone = set(), set()
    for i, k, line in at:
        (gone if find(line) in seen else seen).add((i, k) if find(line) in seen else find(line))
    return {i: "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in gone) for i, text in docs}


def test_alike_lines_of_a_corpus(spark, tmp_path, rng):
    words = ["".join(rng.choice(list("abcdefgh é"), rng.integers(2, 9))) for _ in range(400)]
    line = lambda: " ".join(rng.choice(words, rng.integers(3, 40)))
    base = [line() for _ in range(60)]

    def copy(x):
        w = x.split(" ")
        for _ in range(rng.integers(0, 3)):
            w[rng.integers(len(w))] = str(rng.choice(words))
        return " ".join(w)

    texts = ["\n".join(copy(base[rng.integers(60)]) if rng.random() < 0.6 else line() for _ in range(rng.integers(1, 12))) for _ in range(80)]
    texts += ["", "\n \n", "same\nsame\n\nsame", "short", "short", base[0] + "\r\n", "x" * 50_000, "x" * 50_000 + "y"]
    docs = list(enumerate(texts))
    rows = [(i, t, "extra") for i, t in docs]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, line string")
    got = {r.row.doc_id: r.text for r in remove_lines(df, str(tmp_path)).collect()}
    wanted = brute(docs)
    assert sum(got[i] != wanted[i] for i in wanted) <= 1


def test_long_repetitive_lines(spark, tmp_path, rng):
    units = ["".join(rng.choice(list("abcdefghijklmnop "), 93)) for _ in range(8)]
    docs = [(k, "\n".join([u * 260, "-" + u * 260, u * 3])) for k, u in enumerate(units)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = {r.row.doc_id: r.text for r in remove_lines(df, str(tmp_path)).collect()}
    assert got == {k: u * 260 for k, u in enumerate(units)} == brute(docs)


def template_lines(spark, n):
    """Made-up lines that differ in a number only, too short to be alike."""
    line = F.format_string("Item %05d of the list is sold out, ask again soon", F.col("id"))
    return spark.range(0, 100_000, 100_000 // n).select(F.col("id").alias("node"), line.alias("line"))


def test_lines_of_a_template_are_not_all_compared(spark, tmp_path):
    few, many = (near_pairs(t.select("node", F.col("node").alias("component"), F.lit(True).alias("stray")), t, 0.8,
                            str(tmp_path / str(t.count()))).count() for t in (template_lines(spark, n) for n in (5_000, 20_000)))
    assert many < 5 * max(few, 5_000)
    docs = template_lines(spark, 50_000).selectExpr("node AS doc_id", "line AS text")
    out = remove_lines(docs, str(tmp_path / "lines"))
    assert out.agg(F.count("*"), F.sum("n_removed")).first() == (50_000, 0)


def test_long_lines_around_one_passage_are_compared_directly(spark, tmp_path, rng):
    """Their pairs are fewer than their shingles, so the search by rare shingles would be more work."""
    new = lambda n: "".join(rng.choice(list("abcdefghijklmnop "), n))
    passage = new(300)
    docs = [(k, new(50) + passage + new(50)) for k in range(300)]
    out = remove_lines(spark.createDataFrame(docs, "doc_id bigint, text string"), str(tmp_path))
    assert out.agg(F.count("*"), F.sum("n_removed")).first() == (300, 0)
    strays = spark.read.parquet(f"{tmp_path}/rest").agg(F.max("strays")).first()[0]
    assert strays > 50 and spark.read.parquet(f"{tmp_path}/crowd").isEmpty()


def test_near_pairs_hold_all_alike_lines(spark, tmp_path, rng):
    base = ["".join(rng.choice(list("abcdefgh "), n)) for n in (9, 30, 80, 200)]
    lines = []
    for _ in range(200):
        line = list(base[rng.integers(4)])
        for _ in range(rng.integers(0, 4)):
            line[rng.integers(len(line))] = str(rng.choice(list("xyz")))
        lines.append("".join(line) + "t" * int(rng.integers(0, 12)))
    lines = sorted(set(lines))
    sets = [shingles(x) for x in lines]
    alike = {(a, b) for a, b in combinations(range(len(lines)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    texts = spark.createDataFrame(list(enumerate(lines)), "node bigint, line string")
    nodes = texts.selectExpr("node", "node AS component", "node % 3 > 0 AS stray")
    got = {tuple(sorted((r.a, r.b))) for r in near_pairs(nodes, texts, 0.8, str(tmp_path)).collect()}
    assert len(alike) > 100 and {(a, b) for a, b in alike if a % 3 or b % 3} <= got


def test_odd_rows(spark, tmp_path):
    rows = [(None, "a line\nanother"), (1, None), (1, "a line"), (2, "a line"), (2, "a line"), (3, "\n\n")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    out = [(r.row.doc_id, r.text, r.n_lines, r.n_removed) for r in remove_lines(df, str(tmp_path / "a")).collect()]
    assert sorted(out, key=str) == sorted([(None, "a line\nanother", 2, 0), (1, "", 0, 0), (1, "", 1, 1), (2, "", 1, 1), (2, "", 1, 1),
                                           (3, "\n\n", 0, 0)], key=str)
    assert remove_lines(df.limit(0), str(tmp_path / "b")).collect() == []
