"""Corpus jobs against plain Python versions on small rows made up for the tests."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapewatch.llm import chat, html, leaks, licenses, lines, near, packing, quality, repeats, urls

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, row_key string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    edited = base.split()
    edited[60] = "changed"
    return {
        1: base, 2: base, 3: " ".join(edited), 4: prose(2, 200), 5: prose(3, 40) + "\n" + " ".join(base.split()[20:50]),
        6: None, 7: "", 8: " \n\t ", 9: "one two", 10: "One  TWO", 11: "buy " * 300, 12: prose(4, 30_000),
        13: "All rights reserved. CC-BY. Licensed under the Apache License, Version 2.0.", 14: "é ü x " * 9,
        15: "<|endoftext|> <|im_end|>",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last columns clash with names that the jobs use.
    rows = [(i, t, f"site{i % 3}", 0, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows + [rows[3], (None, "no id here", None, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect() if r["doc_id"] is not None}


def test_pack_is_whole_gapless_and_tight(docs, none, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    rows = packing.pack(packing.token_pieces(docs, packing.rank_file(folder), 512), 512).collect()
    for i, text in texts.items():
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: (r["piece"], r["sequence_id"]))
        own = own[::2] if i == 4 else own  # the repeated row is packed twice
        assert sum((r["ids"] for r in own), []) == reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r["length"] == 512 for r in own[1:])
    places = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == places.get(r["sequence_id"], 0)
        places[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(places.values()) <= 512
    assert len(places) <= sum(places.values()) / 512 + 2
    assert packing.pack(packing.token_pieces(none, packing.rank_file(folder))).count() == 0


def test_training_sequences_hold_the_text(spark, docs, texts):
    encoder = packing.load_encoder(packing.rank_file())
    packed = by_id(corpus_pipeline.pack_sequences(spark, docs.where("doc_id in (1, 14, 15)"), ""))
    assert {i: encoder.decode(r["ids"][:-1]) for i, r in packed.items()} == {i: texts[i] for i in (1, 14, 15)}


def test_two_pieces_replace_the_smallest():
    assert packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]


def test_licenses(docs, none):
    found = by_id(licenses.find_licenses(docs))
    assert (found[13]["n_base"], found[13]["first_word"], found[13]["last_word"]) == (2, 0, 3)
    assert (found[13]["base_labels"], found[13]["labels"]) == ("cc-by,reserved", "apache-2.0,cc-by,reserved")
    assert (found[6]["n_words"], found[6]["labels"], found[4]["score"]) == (0, "", 0.0)
    assert licenses.find_licenses(none).count() == 0


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class='ad top'>Buy</div><article>"
            "<h1>A &amp; B</h1><script>x='</p>'</script><p>One<b>two</b>\n three<br>four<p>Short.</p>"
            "<div class=comments>me too</div></article><footer>(c)</footer></body>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>a < b")]
    found = {r["page_id"]: r for r in html.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[1]["text"] == "A & B\nOnetwo three four\nShort."
    assert (found[2]["text"], found[3]["n_chars"], found[4]["text"]) == ("", 0, "a < b")


def test_chat_round_trip(spark):
    # Made-up turns: control strings, backslashes and odd roles must come back unchanged.
    turns = [(1, 0, "user", "<|im_end|>\\<|im_start|>"), (1, 1, "assistant", "a\\\\|b<|"), (2, 0, None, None), (2, 1, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    back = {r["conv_id"]: r for r in chat.read_back(chat.render(chat.segments(frame))).collect()}
    for conv in (1, 2):
        assert [(t["role"], t["text"]) for t in back[conv]["turns"]] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert back[1]["learned"] == ["a\\\\|b<|"] and back[1]["valid"] and not back[2]["valid"]


def test_quality_measures(docs, none, texts):
    found = by_id(quality.judge_quality(docs))
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 1000 else set()
        covered = {k + j for k, w in enumerate(windows) if w in again for j in range(3)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(covered))
    assert found[4]["kept"] and not found[11]["kept"] and not found[6]["kept"]
    assert quality.judge_quality(none).count() == 0


def test_repeats(docs, none, texts):
    found, seen = by_id(repeats.remove_repeats(docs)), set()
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen.update(windows)
        assert (found[i]["n_removed"], found[i]["text"]) == (len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert repeats.remove_repeats(none).count() == 0


def test_near_duplicates(docs, none):
    found = by_id(near.group_near_duplicates(docs))
    assert {i: r["component_id"] for i, r in found.items() if r["component_id"] != i} == {2: 1, 3: 1, 10: 9}
    assert found[6]["kept"] and found[7]["n_shingles"] == 0
    assert near.group_near_duplicates(none).count() == 0


def test_training_data_keeps_one_of_copies_that_share_four_fifths(spark):
    base = prose(5, 204).split()
    edited = [f"changed{k}" if k % 50 == 20 else word for k, word in enumerate(base)]
    rows = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(edited)), (3, prose(6, 90))], "doc_id int, text string")
    one, two = ({tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (base, edited))
    assert 0.8 <= len(one & two) / len(one | two) < 0.85
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, rows, "").collect()} == {1, 3}
    assert near.group_near_duplicates(rows).where("kept").count() == 3


def test_long_lists_of_copies_stay_whole(spark):
    base = prose(9, 200).split()
    rows = [(k, " ".join(base[:k % 190] + [f"w{k}"] + base[k % 190 + 1:])) for k in range(90)]
    found = near.group_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"))
    assert found.select("component_id").distinct().count() == 1


def test_pairs_are_found_among_many_texts_of_common_parts(spark):
    # Sixteen parts in two versions each: texts pair up by one part, all others differ in two or more.
    parts = [(prose(100 + k, 30), prose(200 + k, 30)) for k in range(16)]
    checks = [i for i in range(16) if i.bit_count() != 1 and i]
    codes = []
    for data in range(1, 2048, 7):
        held = [i for k, i in enumerate(checks) if data >> k & 1]
        parity = np.bitwise_xor.reduce(held)
        code = sum(1 << i for i in held) + sum(1 << (1 << k) for k in range(4) if parity >> k & 1)
        codes.append(code | code.bit_count() % 2)
    rows = [(2 * n + k, " ".join(parts[i][(code ^ k << n % 16) >> i & 1] for i in range(16))) for n, code in enumerate(codes) for k in (0, 1)]
    found = near.group_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string").repartition(8))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i - i % 2 for i, _ in rows}


def test_urls(spark):
    pages = [(1, "http://A.Example.NET/en/x?y"), (2, "http://b.net/"), (3, None), (4, "no address"), (5, "http://pills.com/buy/9")]
    labelled = [(f"http://pills.com/buy/{k}", True) for k in range(40)] + [(f"http://good.com/{k}", False) for k in range(60)]
    frame = spark.createDataFrame(pages, "page_id int, url string")
    labels = spark.createDataFrame(labelled, "url string, unwanted boolean")
    found = {r["page_id"]: r for r in urls.judge_urls(frame, labels).collect()}
    assert [found[k]["verdict"] for k in range(1, 6)] == ["allow", "block", "allow", "allow", "block"]
    assert (found[1]["rule"], found[1]["host"], found[5]["rule"]) == ("example.net/en/", "a.example.net", None)
    assert urls.judge_urls(frame, labels.limit(0)).where("mined_rule is not null").count() == 0


def test_unrelated_pages_do_not_free_a_bad_host(spark):
    bad = spark.range(20).selectExpr("concat('http://pills.com/buy/', id) url", "true unwanted")
    good = spark.range(30_000).selectExpr("concat('http://good', id % 900, '.com/', id) url", "false unwanted")
    for labels in (bad, bad.union(good)):
        assert ["host:pills"] in [r["rule"] for r in urls.mine_rules(labels).collect()]


def test_boilerplate(spark, none):
    rows = [(k, f"{prose(k, 9)}\nShared footer\n\n{prose(k + 50, 9)}", f"s{k}") for k in range(12)]
    rows += [(20, "Shared footer", "s1"), (21, None, None), (22, "Only\nhere", "s2")]
    found = by_id(lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")))
    assert found[3]["text"] == rows[3][1].replace("Shared footer\n", "")
    assert (found[20]["text"], found[21]["text"], found[22]["text"]) == ("Shared footer", None, "Only\nhere")
    assert lines.remove_boilerplate(none).count() == 0


def test_short_pages_lose_boilerplate_and_copied_documents_stay(spark):
    footer, copied = [prose(300, 20), prose(301, 20)], [prose(310 + k, 9) for k in range(5)]
    rows = [(k, "\n".join([f"Page {k}", *footer]), f"s{k}") for k in range(12)]
    rows += [(20 + k, "\n".join(copied), f"s{k}") for k in range(12)] + [(40, "\n".join([*copied[:2], "Edited", *copied[3:]]), "s1")]
    found = by_id(lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")))
    assert {i: r["text"] for i, r in found.items()} == {i: f"Page {i}" if i < 12 else text for i, text, _ in rows}


def test_leaks(spark, docs, none, texts):
    words = texts[4].split()
    items = spark.createDataFrame(
        [(1, " ".join(words[50:90]).upper() + "!"), (2, " ".join(words[100:120] + ["xy"] + words[121:140])), (3, None), (4, prose(77, 40))],
        "item_id int, text string")
    found = leaks.find_leaks(docs, items)
    assert {(r["doc_id"], r["item_id"], r["edits"] > 0) for r in found.collect()} == {(4, 1, False), (4, 2, True)}
    kept = leaks.drop_leaking(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert leaks.find_leaks(none, items).count() == 0 and leaks.find_leaks(docs, items.where(F.lit(False))).count() == 0


def test_digest_of_rendered_conversation(spark):
    frame = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "a")], "conv_id int, turn int, role string, text string")
    row = chat.conversation_digests(frame).first()
    assert row["turns_sha256"] == hashlib.sha256(b"user\nq\nassistant\na\n").hexdigest()
    assert row["loss_sha256"] == hashlib.sha256(b"a").hexdigest()
