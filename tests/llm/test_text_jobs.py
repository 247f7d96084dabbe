"""Chat format, URL rules, quality checks, packing and the whole pipeline on made-up rows."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import chat_format, packing, quality, url_filter
from tidemark.llm.queries import default_tokenizer


def test_chats_can_be_read_back(spark):
    # Made-up turns that hold the template's own marks, also escaped ones.
    texts = ["</s>[INST] ok [/INST]", "[\\INST]<\\\\s>", "<<SYS>>", "<", "s>", None, "", "a\nb" * 50_000, "[/TURN][ROLE]"]
    rows = [(c, k, role, t) for c, role in enumerate(("user", "assistant", "system", "tool [ROLE]", None)) for k, t in enumerate(texts)]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    read = chats.select("id", chat_format.parse(F.col("formatted")).alias("turns"), chat_format.loss_text(F.col("segments")).alias("loss")).collect()
    wanted = defaultdict(list)
    for c, _, role, t in rows:
        wanted[c].append((role or "", t or ""))
    assert {r.id: [tuple(t) for t in r.turns] for r in read} == wanted
    assert {r.id: r.loss for r in read} == {c: "".join(t or "" for t in texts) if c == 1 else "" for c in wanted}


def test_url_rules(spark):
    urls = {"http://A.Example.NET/en/x": ("example.net/en/", "allow"), "https://example.net/de": ("net/", "block"),
            "http://net": (None, "allow"), "http://planet/": (None, "allow"), "http://x.example.com/de/": ("example.com/de/", "block"),
            "http://a.org/fr/?q": ("org/fr/", "allow"), "http://www.casino-x.org/a": (None, "block"), "no scheme": (None, "allow"),
            "": (None, "allow"), "http://é.org/fr/" + "x" * 5000: ("org/fr/", "allow")}
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    judged = df.select("url", url_filter.judge_url(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))).alias("j")).collect()
    assert {r.url: tuple(r.j) for r in judged} == urls


def test_quality_checks_count_as_told():
    ratios = np.zeros(quality.BUCKETS)
    text = "a b c d e f # g h i\n\na b c d e\n# g h i\n# g h i"
    words = text.split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert quality.judge(text, ratios, -0.5)[:6] == (len(words), sum(map(len, words)), 3, 1, len(again), True)
    assert quality.judge("", ratios, -0.5) == (0, 0, 0, 0, 0, True, 0.0, False)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_packing_holds_every_token_once(spark, rng):
    rows = [(i, " ".join(rng.choice(["one", "two", "három", "<|endoftext|>"], n)), "x") for i, n in enumerate(rng.integers(0, 900, 60))]
    rows += [(100, None, ""), (101, "", ""), (102, "word " * 20_000, "")]
    rows += [(None, "no id", ""), ((1 << 53) + 1, " two  blanks\n here \n\tand\u3000 there's  \x1c x ", ""), ((1 << 53) + 2, "漢字 é 1 2.5 <|endoftext|> end<|endoftext|> ", "")]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id bigint, text string, curve string"), default_tokenizer()).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.id].append(p)
        sequences[p.sequence_id].append(p)
    encode = Tokenizer.from_file(default_tokenizer()).encode
    for i, text, _ in rows:
        parts = sorted(docs[i], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in parts]).tolist()
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 0] and parts[0].doc_tokens == len(ids)
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert sum(p.length for p in parts).bit_count() == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_looked_up_ids_equal_the_tokenizer(monkeypatch, rng):
    monkeypatch.setattr(packing, "KEPT_WORDS", 20)
    ids, plain = packing.TokenIds(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    parts = ["a", "don't", "x1", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "é", "漢", "'s", "1", "!?", "<|endoftext|>", "long" * 20]
    for _ in range(3000):
        text = "".join(rng.choice(parts + [" "] * 8, 12))
        assert ids.of(text).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_pipeline_keeps_clean_documents_once(spark, tmp_path, rng):
    words = ["".join(rng.choice(list("aeioubcdfg"), rng.integers(2, 8))) for _ in range(500)]
    text = lambda: "\n".join(" ".join(rng.choice(words, 30)) for _ in range(5))
    texts = [text() for _ in range(30)]
    item = " ".join(rng.choice(words, 20))
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*texts, texts[0], text() + " " + item, "bad " * 50, "", None])]
    tables = {"documents": (rows, "doc_id bigint, text string, lang string, source string, n_chars int"),
              "labels": ([(i, 1, 0) for i in range(10)], "doc_id bigint, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id bigint, text string")}
    for name, (r, schema) in tables.items():
        spark.createDataFrame(r, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {r.id for r in corpus_pipeline.run(spark, str(tmp_path)).select("id").distinct().collect()} == set(range(30))
